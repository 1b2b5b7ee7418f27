"""Check that operators ending in a shuffle return the same rows after partial loss of shuffle output."""

import pytest

from tabwright.llm.language_model import fit_language_model
from tabwright.llm.mixing import MixtureLevel, Mixture, mix_sources
from tabwright.llm.simhash import simhash_groups
from tabwright.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import make_random_text
from tests.support import assert_survives_lost_shuffles

OPERATORS = {
    "repeats": lambda docs: remove_duplicate_substrings(
        docs, block_bytes=2000, shard_contexts=100
    ),
    "travelling probes": lambda docs: fit_language_model(docs, shard_bytes=4000).score(
        docs, 0, block_bytes=2000
    ),
    "simhash": simhash_groups,
    "mixing": lambda docs: mix_sources(
        docs, Mixture([MixtureLevel(docs.doc_id % 2)], corpus_share=1.5)
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_is_unchanged_after_partial_shuffle_loss(corpus, cluster_limits, name):
    assert_survives_lost_shuffles(
        OPERATORS[name](
            corpus(
                (doc_id, make_random_text(doc_id % 25, 20 + doc_id % 2))
                for doc_id in range(90)
            )
        )
    )
