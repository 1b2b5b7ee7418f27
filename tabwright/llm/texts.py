"""Helpers for passing whole texts to Python in size-bounded slices, regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.functions.base import ColumnLike
from tabwright.llm.kernels.arrays import weighted_slices

MEGABYTE = 1 << 20
_ROWS_PER_BATCH = 256


def text_or_empty(text: ColumnLike = "text") -> Column:
    """Replace NULL text with an empty string."""
    return coalesce(text, lit(""))


def text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive texts totalling at most ``slice_bytes``. An oversized text gets its own slice."""
    for row_slice in weighted_slices(pc.binary_length(texts).to_numpy(), slice_bytes):
        yield row_slice
        # Arrow's pool would otherwise retain the memory freed after each slice, leaving it unavailable to NumPy.
        pa.default_memory_pool().release_unused()


def map_texts(
    text: ColumnLike,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF, with NULLs replaced by empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, slice_bytes):
                yield func(texts[row_slice])

    # Mark the UDF nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    return arrow_udf(process_batches, result_type).asNondeterministic()(
        text_or_empty(text)
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, for steps that read or write one record at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + _ROWS_PER_BATCH]
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = func(
            row for chunk in chunks for row in zip(*chunk.to_pydict().values())
        )
        return (
            pa.record_batch(list(zip(*rows)), schema=arrow_schema)
            for rows in batched(results, _ROWS_PER_BATCH)
        )

    return df.mapInArrow(process_batches, schema)
