"""Compute the minimal set of requests that covers the postings, without calling the service."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askonce.functions.postings import (
    is_lookup_eligible,
    is_known,
    build_seniority_request,
)
from askonce.functions.urls import last_path_segment
from askonce.operators.lookup import REQUEST
from askonce.operators.reduce import first_per_key
from askonce.seniority import get_current_entries, with_cache_key, label_from_cache
from askonce.sources.tables import read_tables
from askonce.sources.workspace import materialize_with_metrics

REQUEST_BUDGET = 1_000


def get_first_requests(postings: DataFrame) -> DataFrame:
    """Return each key's first eligible posting with its ``request``, regardless of seniority."""
    first_postings = first_per_key(
        with_cache_key(postings).filter(is_lookup_eligible()), ["cache_key"], "seq"
    )
    return first_postings.withColumn(REQUEST, build_seniority_request())


def get_uncached_requests(postings: DataFrame, cache_entries: DataFrame) -> DataFrame:
    """Filter :func:`get_first_requests` to keys that are uncached or cached as 0."""
    return get_first_requests(postings).join(
        cache_entries.filter(is_known()), "cache_key", "left_anti"
    )


def aggregate_misses_by_key(postings: DataFrame, cache_entries: DataFrame) -> DataFrame:
    """Count level-0 postings per key as ``waiting`` and keep the ``first`` eligible one, if any."""
    misses = label_from_cache(postings, cache_entries).filter(~is_known())
    first_eligible = F.min_by(F.struct("seq", "url", "company", "title"), "asking_seq")
    return (
        misses.withColumn("asking_seq", F.when(is_lookup_eligible(), F.col("seq")))
        .groupBy("cache_key")
        .agg(first_eligible.alias("first"), F.count("*").alias("waiting"))
    )


def allocate_request_budget(
    misses: DataFrame, budget: int = REQUEST_BUDGET
) -> DataFrame:
    """Select the top ``budget`` keys from :func:`aggregate_misses_by_key` by pending postings."""
    miss_counts, metrics = materialize_with_metrics(
        misses.selectExpr("cache_key", "waiting", "first IS NOT NULL AS askable"),
        waiting=F.sum("waiting"),
    )
    sort_order = [F.desc("waiting"), F.asc("cache_key")]
    # The window runs after the top-k, so it processes at most `budget` rows.
    priority_window = Window.orderBy(*sort_order)
    return (
        miss_counts.filter("askable")
        .orderBy(*sort_order)
        .limit(budget)
        .select(
            F.row_number().over(priority_window).alias("priority"),
            "cache_key",
            "waiting",
            F.sum("waiting").over(priority_window).alias("released"),
        )
        .withColumn("released_share", F.col("released") / F.lit(metrics["waiting"]))
    )


def distinct_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cache misses into one request per missing key."""
    postings, cache_log = read_tables(spark, data_dir, "postings", "cache_log")
    eligible_misses = aggregate_misses_by_key(
        postings, get_current_entries(cache_log)
    ).filter("first IS NOT NULL")
    return eligible_misses.select(
        "cache_key",
        F.col("first.seq").alias("first_seq"),
        last_path_segment(F.col("first.url")).alias("request_id"),
        "first.company",
        "first.title",
        "waiting",
    )


def lookup_budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 1,000 missing keys whose lookups would label the most postings."""
    postings, cache_log = read_tables(spark, data_dir, "postings", "cache_log")
    return allocate_request_budget(
        aggregate_misses_by_key(postings, get_current_entries(cache_log))
    )
