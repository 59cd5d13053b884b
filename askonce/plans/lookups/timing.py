"""Estimate how cache write-back lag and poll interval affect the cost of a cold-cache run.

Both jobs use recorded traffic and make no service calls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.functions.clock import SECOND
from askonce.operators.skew import join_with_skew_handling
from askonce.plans.cache.policy import get_key_occurrences
from askonce.service.client import Service
from askonce.sources.tables import read_table

DELAYS_SECONDS = (1, 10, 60, 600, 3600)


def count_requests_by_lag(
    postings: DataFrame, lags_seconds: Sequence[int] = DELAYS_SECONDS
) -> DataFrame:
    """Count the billable requests for each cache write-back lag.

    Until a key's first response is visible, each of its postings triggers a request. This library
    has no such lag, so ``wasted`` is what it saves over writing responses back through a topic.
    """
    occurrences = get_key_occurrences(postings)
    count_exprs = [
        f"count_if(time - first_time < {lag * SECOND}L)" for lag in lags_seconds
    ]
    return (
        join_with_skew_handling(
            occurrences,
            _get_first_seen_times(occurrences),
            ["key"],
            spread_by="seq",
            how="inner",
        )
        .groupBy("key")
        .agg(F.expr(f"array({', '.join(count_exprs)}) AS early"))
        .select(F.explode(F.map_from_arrays(F.lit(list(lags_seconds)), "early")))
        .groupBy(F.col("key").alias("lag_seconds"))
        .agg(
            F.expr("sum(value) AS requests"),
            F.expr("sum(value - 1) AS wasted"),
            F.expr("count_if(value > 1) AS keys_affected"),
        )
        .withColumn("wasted_share", F.expr("wasted / requests"))
    )


def count_calls_by_poll_interval(
    postings: DataFrame,
    intervals_seconds: Sequence[int] = DELAYS_SECONDS,
    batch_size: int = Service.batch_size,
) -> DataFrame:
    """Compute the minimum call count and mean wait time for new keys at each poll interval."""
    interval_sql = f"(bigint(interval_seconds) * {SECOND})"
    return (
        _get_first_seen_times(get_key_occurrences(postings))
        .withColumn("interval_seconds", F.explode(F.lit(list(intervals_seconds))))
        .withColumn(
            "wait", F.expr(f"{interval_sql} - pmod(first_time, {interval_sql})")
        )
        .groupBy("interval_seconds", F.expr("first_time + wait AS poll"))
        .agg(F.expr("count(*) AS new_keys"), F.expr("sum(double(wait)) AS waited"))
        .groupBy("interval_seconds")
        .agg(
            F.expr("sum(new_keys) AS requests"),
            F.expr(f"sum((new_keys + {batch_size - 1}) div {batch_size}) AS calls"),
            F.expr("max(new_keys) AS peak_requests"),
            F.expr(f"sum(waited) / sum(new_keys) / {SECOND} AS mean_wait_seconds"),
        )
    )


def write_back_lag_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate requests sent before a key's first response reaches the cache."""
    return count_requests_by_lag(read_table(spark, data_dir, "postings"))


def poll_interval_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between call count and latency to help choose a poll interval."""
    return count_calls_by_poll_interval(read_table(spark, data_dir, "postings"))


def _get_first_seen_times(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("key").agg(F.min("time").alias("first_time"))
