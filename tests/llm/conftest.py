from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def corpus(table) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds a two-partition DataFrame from (doc_id, text) rows."""
    return (
        lambda rows: table("doc_id long, text string", rows).coalesce(1).repartition(2)
    )
