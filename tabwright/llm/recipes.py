"""Shared inputs and configuration for the built-in jobs and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tabwright.llm.bpe import BpeTokenizer, read_tokenizer
from tabwright.llm.mixing import MixtureLevel, Mixture

TOKENIZER_FILE = "word_bpe_49k.json"

# Sources by domain. Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3"],
    "news": ["src4", "src5", "src6", "src7", "src8"],
    "forums": ["src9", "src10", "src11", "src12"],
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "news": 0.25, "forums": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def training_mixture() -> Mixture:
    """Build a mixture sized at 80% of the corpus's tokens, weighted by domain, language, then equally by source."""
    domain_cases = (
        when(col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    levels = [
        MixtureLevel(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, default_weight=0.05),
        MixtureLevel("source"),
    ]
    return Mixture(levels, corpus_share=0.8, max_epochs=2)


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BpeTokenizer:
    """Load the end-of-word BPE tokenizer from ``tokenizer_dir``, defaulting to the local path in ``$TOKENIZER_DIR``."""
    directory = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return read_tokenizer(spark, f"{directory}/{TOKENIZER_FILE}")
