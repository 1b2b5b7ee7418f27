"""Synthetic texts and brute-force reference helpers shared across tests."""

import random
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "\x00",
    "İ ΟΔΟΣ ß 𝒳 😀 é  z\x1c",
    "点検" * 40,
    "12 345 !?",
]
# Output and intermediate column names that could collide with input columns.
CLASHING_COLUMNS = (
    "row node other component_id fingerprint block shard content digest first is_copy kept removed n_bytes n_tokens "
    "score lang_pred probabilities secrets suspect start end hash leaf identity epoch tokens_taken budget draw rank "
    "label token_ids decoded key file offset length payload original vector entry copies n_links leads rows"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CLASHING_COLUMNS})


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnoé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def plan_uses_python(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", physical_plan(df)))


def run_corpus_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()
