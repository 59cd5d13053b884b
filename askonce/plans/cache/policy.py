"""Simulate the cost of recorded traffic under alternative cache key and TTL policies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askonce.functions.clock import DAY, date_of, epoch_micros, from_epoch_micros
from askonce.functions.postings import cache_key, is_known, has_company_and_title
from askonce.functions.text import fold
from askonce.operators.expiry import renewals
from askonce.sources.tables import read_table

TTL_DAYS = (1, 7, 14)


def filter_needing_lookup(postings: DataFrame) -> DataFrame:
    """Return the postings that would each require a service request without a cache."""
    return postings.filter(has_company_and_title() & ~is_known())


def get_key_occurrences(postings: DataFrame) -> DataFrame:
    """Return ``seq``, ``key`` and ``time`` (epoch microseconds) for postings that need a lookup."""
    produced_us = epoch_micros("produced_at").alias("time")
    return filter_needing_lookup(postings).select(
        "seq", cache_key().alias("key"), produced_us
    )


def count_requests_by_key_policy(postings: DataFrame) -> DataFrame:
    """Count cold-start requests with no cache and with exact, normalized and title-only keys."""
    pairs = (
        filter_needing_lookup(postings)
        .groupBy("company", "title")
        .agg(F.count("*").alias("postings"))
    )
    normalized_columns = {
        f"folded_{name}": fold(F.col(name)) for name in ("company", "title")
    }
    totals = pairs.withColumns(normalized_columns).agg(
        F.expr("coalesce(sum(postings), 0) AS no_cache"),
        F.count_distinct(cache_key()).alias("exact"),
        F.count_distinct(cache_key("folded_company", "folded_title")).alias("folded"),
        F.count_distinct("folded_title").alias("title_only"),
    )
    return (
        totals.withColumn("baseline", F.col("no_cache"))
        .unpivot("baseline", totals.columns, "policy", "requests")
        .withColumn("saved_share", F.expr("try_divide(baseline - requests, baseline)"))
        .drop("baseline")
    )


def count_requests_by_ttl(
    postings: DataFrame, ttl_days: Sequence[int] = TTL_DAYS
) -> DataFrame:
    """Count daily first lookups, renewals and cache hits for each TTL in ``ttl_days``."""
    lookups = (
        renewals(get_key_occurrences(postings), [days * DAY for days in ttl_days])
        .groupBy(
            F.expr(f"int(lifetime div {DAY}) AS ttl_days"),
            from_epoch_micros(F.col("time")).cast("date").alias("posting_date"),
        )
        .agg(
            F.expr("count_if(renewal = 0) AS first_lookups"),
            F.expr("count_if(renewal > 0) AS renewals"),
        )
    )
    return (
        filter_needing_lookup(postings)
        .groupBy(date_of("produced_at").alias("posting_date"))
        .agg(F.count("*").alias("postings"))
        .withColumn("ttl_days", F.explode(F.lit(list(ttl_days))))
        .join(lookups, ["ttl_days", "posting_date"], "left")
        .fillna(0, ["first_lookups", "renewals"])
        .withColumn("hits", F.expr("postings - first_lookups - renewals"))
        .drop("postings")
    )


def build_weekly_cohorts(postings: DataFrame) -> DataFrame:
    """Group keys into cohorts by first-seen week and compute weekly activity and retention."""
    week = F.trunc(date_of("produced_at"), "week").alias("week")
    activity = postings.groupBy(cache_key().alias("cache_key"), week).agg(
        F.count("*").alias("n")
    )
    cohorts = (
        activity.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("cache_key"))
        )
        .groupBy(
            "cohort_week", F.expr("int(datediff(week, cohort_week) div 7) AS age_weeks")
        )
        .agg(F.count("*").alias("active_keys"), F.sum("n").alias("postings"))
    )
    cohort_size = F.max("active_keys").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("retention", F.col("active_keys") / cohort_size)


def key_policy_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cache key policies by the requests they save."""
    return count_requests_by_key_policy(read_table(spark, data_dir, "postings"))


def cache_expiry_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily requests needed with a cache TTL of 1, 7 or 14 days."""
    return count_requests_by_ttl(read_table(spark, data_dir, "postings"))


def key_cohort_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly key retention to show how long cached answers are reused."""
    return build_weekly_cohorts(read_table(spark, data_dir, "postings"))
