"""Check whether a key has an event within a time range, without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askonce.functions.clock import floor_to
from askonce.operators.skew import join_with_skew_handling


def with_event_within(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    start: Column,
    event_time: Column,
    length: int,
    name: str,
    spread_by: str,
) -> DataFrame:
    """Add a flag ``name`` for rows whose keys have an event in ``[start, start + length]``.

    Time is split into buckets of size ``length``, so a range covers the end of one bucket and the
    start of the next. Only the last event in the first bucket and the first event in the second
    need to be checked. Events are aggregated to those two timestamps per bucket, so each row joins
    to at most one summary row regardless of how many events its key has.
    """
    exploded_df = events_df.select(
        *keys, event_time.alias("_time"), F.explode(F.lit([0, 1])).alias("_back")
    )
    timestamp = F.col("_time")
    is_same_bucket = F.col("_back") == 0
    bucket = floor_to(timestamp, length) - F.col("_back") * F.lit(length).cast("long")
    summary_df = exploded_df.groupBy(*keys, bucket.alias("_slot")).agg(
        F.max(F.when(is_same_bucket, timestamp)).alias("_last"),
        F.min(F.when(~is_same_bucket, timestamp)).alias("_next"),
    )
    bucketed_df = df.withColumn("_slot", floor_to(start, length))
    has_event = (F.col("_last") >= start) | (F.col("_next") <= start + length)
    joined_df = join_with_skew_handling(
        bucketed_df, summary_df, [*keys, "_slot"], spread_by
    )
    return joined_df.select(*df.columns, has_event.eqNullSafe(True).alias(name))
