"""Corpus preprocessing pipeline: language identification, deduplication, secret redaction, mixing and tokenization.

Each stage is a function of (spark, docs, data_dir) that takes the full output of the previous stage. All but the
last return only the columns of ``documents``. Every stage accepts an empty table, and texts are never truncated.
Each stage's output is checkpointed as Parquet on shared storage, so an executor failure requires recomputing at
most the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from tabwright.llm.language_id import fit_language_identifier
from tabwright.llm.mixing import mix_sources
from tabwright.llm.recipes import load_tokenizer, read_corpus, training_mixture
from tabwright.llm.secret_scan import redact_secrets
from tabwright.llm.simhash import drop_near_duplicates
from tabwright.storage import new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Low enough to keep a document that is half in one language and half in another.
MIN_LANGUAGE_SCORE = 0.4


def identify_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with no detectable language (including NULL texts or no letters) and impute a NULL ``lang``.

    The classifier is trained on the documents that have a ``lang``; if there are none, all rows are dropped.
    Duplicate rows are kept or dropped together, and NULLs in other columns have no effect.
    """
    accepted = (
        fit_language_identifier(docs)
        .predict(docs)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
    )
    return accepted.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per SimHash group, the one with the smallest id. NULL and empty texts form one group.

    Documents with a NULL id are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. No rows are dropped, and NULL texts stay NULL."""
    redacted = redact_secrets(docs.select(DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample the training mixture. A document appears once for each epoch it is sampled in, if any.

    Documents without words are dropped. A NULL language or source forms its own branch of the mixture, and
    duplicate rows are sampled together.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS), training_mixture()).select(
        DOCUMENT_COLUMNS
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``. A NULL text produces no tokens."""
    encoded = load_tokenizer(spark).encode(docs)
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``, and return the encoded mixture."""
    docs = read_corpus(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
