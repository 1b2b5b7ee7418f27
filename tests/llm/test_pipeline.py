import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tabwright.llm.recipes import TOKENIZER_FILE
from tests.llm.support import multiset, make_random_text, with_clashing_columns

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {"en": "thearion", "de": "schüzkgw"}


def make_document(doc_id, text, lang="en", source="src0"):
    return doc_id, text, lang, source, None if text is None else len(text)


@pytest.fixture(scope="module")
def stages(spark, table):
    """Run the pipeline and return the output rows by stage, adding clashing columns to each stage's input."""
    rows = [
        make_document(seed, make_random_text(seed, 150, LETTERS[lang]), lang)
        for seed, lang in enumerate(["en", "de"] * 20)
    ]
    rows += [
        make_document(100, None),
        make_document(101, "12345 !!!"),
        make_document(102, make_random_text(102, 150, LETTERS["de"]), None, None),
        make_document(103, rows[0][1]),
        make_document(104, make_random_text(104, 20_000, LETTERS["en"])),
        make_document(105, make_random_text(104, 20_001, LETTERS["en"])),
        # Dummy password for this test, not a real credential.
        make_document(
            106,
            make_random_text(106, 150, LETTERS["en"]) + " password=k3j4h5g6f7",
            source="src1",
        ),
        make_document(None, make_random_text(107, 150, LETTERS["en"])),
        rows[1],
    ]
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        rows = results[name] = stage(
            spark, with_clashing_columns(table(DOCS_SCHEMA, rows).coalesce(2)), ""
        ).collect()
    return results


def ids(rows):
    return multiset((row.doc_id,) for row in rows)


def test_intermediate_stages_return_document_columns(stages):
    assert [list(rows[0].asDict()) for rows in stages.values()][:-1] == [
        corpus_pipeline.DOCUMENT_COLUMNS
    ] * 4


def test_language_id_drops_only_documents_with_undetermined_language(stages):
    assert ids(stages["language_id"]) == multiset(
        zip([*range(40), 1, *range(102, 107), None])
    )
    assert [row.lang for row in stages["language_id"] if row.doc_id == 102] == ["de"]


def test_near_dedup_keeps_one_document_per_duplicate_group(stages):
    assert ids(stages["simhash_near_dedup"]) == multiset(
        zip([*range(40), 102, 104, 106, None])
    )


def test_secret_scan_redacts_only_the_secret(stages):
    (redacted,) = set(stages["secret_scan"]) - set(stages["simhash_near_dedup"])
    assert redacted.text.endswith(" password=[SECRET]") and redacted.n_chars == len(
        redacted.text
    )
    assert ids(stages["secret_scan"]) == ids(stages["simhash_near_dedup"])


def test_source_mixing_upsamples_small_sources(stages):
    assert set(stages["source_mixing"]) <= set(stages["secret_scan"])
    assert ids(stages["source_mixing"])[(106,)] == 2


def test_bpe_encodes_every_document_in_mixture(stages):
    library = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    mixed = stages["source_mixing"]
    expected = [
        (row.doc_id, *library.encode(row.text, add_special_tokens=False).ids)
        for row in mixed
    ]
    assert multiset(
        (row.doc_id, *row.token_ids) for row in stages["bpe_encoding"]
    ) == multiset(expected)


def test_pipeline_handles_empty_corpus(spark, table, tmp_path):
    table(DOCS_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
    ]
