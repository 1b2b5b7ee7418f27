"""Reproducible random sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, log, sequence, struct

from tabwright.functions.base import all_not_null
from tabwright.functions.randomness import DEFAULT_SEED, row_hash, uniform
from tabwright.operators.joins import semi_join_lookup
from tabwright.operators.windows import keep_first
from tabwright.storage import checkpoint


def sample_n(
    df: DataFrame, n: int, id_column: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all rows if fewer. Rows sharing an id must be identical.

    Every row, including each duplicate, gets an independent exponential arrival time, and the ``n`` earliest are
    selected. Duplicates are interchangeable, so their times are generated in sorted order from inter-arrival times
    divided by the number of remaining duplicates. Only the ``n`` ids with the earliest first arrival can be selected.
    """
    uniform_draw = uniform(struct(id_column, "_copy"), seed, "sample")
    interval = -log(uniform_draw) / (col("_copies") - col("_copy"))

    counts_df = (
        df.groupBy(id_column)
        .agg(count("*").alias("_copies"))
        .withColumn("_copy", lit(0).cast("long"))
    )
    candidates_df = counts_df.orderBy(interval, id_column).limit(n)
    exploded_df = candidates_df.withColumn(
        "_copy", explode(sequence("_copy", least("_copies", lit(n)) - 1))
    )
    arrivals_df = exploded_df.withColumn(
        "_time", F.sum(interval).over(Window.partitionBy(id_column).orderBy("_copy"))
    )
    sampled_ids_df = checkpoint(
        arrivals_df.orderBy("_time", id_column).limit(n).select(id_column)
    )

    deduplicated_df = keep_first(
        semi_join_lookup(df, sampled_ids_df, id_column), [id_column], [id_column]
    )
    return deduplicated_df.join(sampled_ids_df, id_column).select(*df.columns)


def sample_entities(
    df: DataFrame, key: str, stratify_by: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` entities (or all, if fewer) per non-null ``stratify_by`` class and return all of their rows."""
    entities_df = (
        df.filter(all_not_null([stratify_by, key])).select(stratify_by, key).distinct()
    )
    return semi_join_lookup(
        df,
        keep_first(
            entities_df, [stratify_by], [row_hash(key, seed, "entities"), key], n
        ),
        key,
    )
