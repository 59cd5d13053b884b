"""Reduce each key to one row.

These operators use aggregates rather than ranking windows, so map-side partial aggregation limits
a hot key to one shuffled row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def first_per_key(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """Return the row with the lowest ``order`` for each key."""
    return _select_row_per_key(df, keys, order, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """Return the row with the highest ``order`` for each key."""
    return _select_row_per_key(df, keys, order, "max_by")


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Deduplicate a stream in update output mode, emitting the first row for each key once.

    ``dropDuplicates`` would shuffle all duplicates in a micro-batch and keep an arbitrary one. An
    aggregate keeps the first and reduces before the shuffle. It re-emits a key in every batch that
    contains it, so rows are kept only if the key's first batch is also its latest.
    """
    first_values = [
        F.min_by(name, order).alias(name)
        for name in stream_df.columns
        if name not in keys
    ]
    aggregated_df = (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(*first_values, F.expr("min(_batch_time) = max(_batch_time) AS _new"))
    )
    return aggregated_df.filter("_new").drop("_new")


def plurality_vote(votes_df: DataFrame, key: str, choice_col: str) -> DataFrame:
    """Return the most frequent ``choice_col`` value per key, breaking ties by lowest value.

    ``agreeing`` counts the votes for that value and ``votes`` counts all votes for the key.
    """
    counts_df = votes_df.groupBy(key, choice_col).agg(F.count("*").alias("_tally"))
    return counts_df.groupBy(key).agg(
        F.min_by(choice_col, F.struct(-F.col("_tally"), choice_col)).alias(choice_col),
        F.max("_tally").alias("agreeing"),
        F.sum("_tally").alias("votes"),
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: str | Column, agg_name: str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if isinstance(order, str) and isinstance(df.schema[order].dataType, NumericType):
        # Per-column aggregates allow column pruning and avoid a sort for numeric types. Each one
        # buffers its own copy of the order value, so this only pays off if that value is small.
        return grouped.agg(
            *[
                F.expr(f"{agg_name}(`{name}`, `{order}`) AS `{name}`")
                for name in value_cols
            ]
        )
    selected_row = F.call_function(agg_name, F.struct(*value_cols), order)
    return grouped.agg(selected_row.alias("_row")).select(*keys, "_row.*")
