"""Service load and performance metrics: volume, peak rates, latency and outages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askonce.functions.clock import (
    HOUR,
    MINUTE,
    date_of,
    epoch_micros,
    floor_to,
    from_epoch_micros,
    hour_start,
)
from askonce.functions.postings import cache_key
from askonce.operators.ordered import in_order
from askonce.operators.skew import join_with_skew_handling, materialize_if_large
from askonce.plans.calls.log import (
    FAILED_CONDITION,
    answered_request_count,
    deduplicate_calls,
)
from askonce.sources.tables import read_table
from askonce.sources.workspace import materialize

PERCENTILES = (50, 95, 99)
# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def summarize_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls, first reducing arrays to counts to keep them out of the shuffle."""
    return deduplicate_calls(
        calls.select(
            "call_id",
            "sent_at",
            "worker",
            "status",
            "duration_ms",
            F.array_size("requests").alias("requests"),
            answered_request_count().alias("answered"),
        )
    )


def compute_hourly_usage(calls: DataFrame) -> DataFrame:
    """Aggregate calls, failures, requests, answers and total duration by hour and worker."""
    grouped = summarize_calls(calls).groupBy(
        hour_start("sent_at").alias("hour_start"), "worker"
    )
    return grouped.agg(
        F.expr("count(*) AS calls"),
        F.expr(f"count_if({FAILED_CONDITION}) AS failed_calls"),
        F.expr("sum(requests) AS requests"),
        F.expr("sum(answered) AS answered"),
        F.expr("sum(duration_ms) AS total_ms"),
    )


def detect_outages(calls: DataFrame) -> DataFrame:
    """Find runs of consecutive hours in which most calls failed, and count the affected keys."""
    hour = floor_to(epoch_micros("sent_at"), HOUR).alias("hour")
    # The unpartitioned window has only one row per outage hour.
    # Gaps and islands: hour - rank * HOUR is constant across consecutive hours.
    rank = F.row_number().over(Window.orderBy("hour")).cast("long")
    outage_hours = materialize(
        summarize_calls(calls)
        .groupBy(hour)
        .agg(
            F.expr("count(*) AS calls"),
            F.expr(f"count_if({FAILED_CONDITION}) AS failed_calls"),
        )
        .filter("2 * failed_calls > calls")
        .withColumn("outage", F.col("hour") - rank * HOUR)
    )
    failed_requests = calls.filter(FAILED_CONDITION).select(hour, F.inline("requests"))
    failed_keys = failed_requests.select("hour", cache_key().alias("cache_key"))
    affected_key_counts = (
        join_with_skew_handling(
            failed_keys, outage_hours, ["hour"], spread_by="cache_key", how="inner"
        )
        .groupBy("outage")
        .agg(F.count_distinct("cache_key").alias("keys_hit"))
    )
    outages = outage_hours.groupBy("outage").agg(
        from_epoch_micros(F.min("hour")).alias("started_at"),
        from_epoch_micros(F.max("hour") + HOUR).alias("ended_at"),
        F.sum("calls").alias("calls"),
        F.sum("failed_calls").alias("failed_calls"),
    )
    return (
        outages.join(affected_key_counts, "outage", "left")
        .fillna(0, "keys_hit")
        .drop("outage")
    )


def compute_daily_peaks(calls: DataFrame, window_us: int = MINUTE) -> DataFrame:
    """Compute each day's peak request count over the ``window_us`` microseconds ending at a call.

    A sliding window frame would be re-aggregated for every call. Instead, time is bucketed into
    slots of ``window_us``, and each call emits three deltas to a per-slot running sum: its requests
    are added to its own slot, carried over to the start of the next slot, and subtracted there
    ``window_us`` after the call was sent.
    """
    deltas_sql = f"""stack(3,
        slot, sent, requests, requests,
        slot + {window_us}, slot + {window_us}, requests, NULL,
        slot + {window_us}, sent + {window_us}, -requests, NULL) AS (slot, time, change, requests)"""
    sent_us = epoch_micros("sent_at")
    deltas = (
        summarize_calls(calls)
        .select(
            "requests",
            sent_us.alias("sent"),
            floor_to(sent_us, window_us).alias("slot"),
        )
        .selectExpr(deltas_sql)
        .groupBy("slot", "time")
        .agg(F.sum("change").alias("change"), F.sum("requests").alias("requests"))
    )
    return (
        in_order(materialize_if_large(deltas), ["slot"], ["time"])
        .running_sum("load", F.col("change"))
        .rows.filter("requests IS NOT NULL")
        .withColumn("sent_at", from_epoch_micros(F.col("time")))
        .groupBy(date_of("sent_at").alias("call_date"))
        .agg(
            F.expr("sum(requests) AS requests"),
            F.expr("max(load) AS peak_requests"),
            F.expr("max_by(sent_at, struct(load, -time)) AS peak_at"),
        )
    )


def estimate_latency_percentiles(calls: DataFrame) -> DataFrame:
    """Estimate latency percentiles by day and status."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx("duration_ms", quantiles, _PERCENTILE_ACCURACY)
    daily_stats = (
        summarize_calls(calls.filter("duration_ms IS NOT NULL"))
        .groupBy(date_of("sent_at").alias("call_date"), "status")
        .agg(F.count("*").alias("calls"), estimates.alias("estimates"))
    )
    columns = [
        f"double(estimates[{i}]) AS p{pct}_ms" for i, pct in enumerate(PERCENTILES)
    ]
    return daily_stats.selectExpr("call_date", "status", "calls", *columns)


def fit_latency_model(calls: DataFrame) -> DataFrame:
    """Fit a least-squares regression of successful call duration on batch size, per worker.

    If all of a worker's calls are the same size, the slope is null and the intercept is the mean.
    """
    ok_calls = summarize_calls(
        calls.filter(f"NOT {FAILED_CONDITION} AND duration_ms IS NOT NULL")
    )
    # Integer moments are summed exactly, so the fit does not depend on row order.
    x, y = "decimal(requests)", "decimal(duration_ms)"
    moments = ok_calls.groupBy("worker").agg(
        F.expr("count(*) AS calls"),
        F.expr(f"double(sum({x})) / count(*) AS mean_x"),
        F.expr(f"double(sum({y})) / count(*) AS mean_y"),
        *[
            F.expr(f"double(count(*) * sum({a} * {b}) - sum({a}) * sum({b})) AS {name}")
            for name, a, b in (("xx", x, x), ("xy", x, y), ("yy", y, y))
        ],
    )
    return moments.withColumn("slope", F.expr("try_divide(xy, xx)")).selectExpr(
        "worker",
        "calls",
        "mean_y - coalesce(slope, 0) * mean_x AS base_ms",
        "slope AS per_request_ms",
        "sqrt(greatest(yy - coalesce(try_divide(xy * xy, xx), 0), 0)) / calls AS rmse_ms",
    )


def call_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly service usage for cost accounting."""
    return compute_hourly_usage(read_table(spark, data_dir, "service_calls"))


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which most service calls failed."""
    return detect_outages(read_table(spark, data_dir, "service_calls"))


def peak_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's busiest one-minute sliding window, to help choose a rate limit."""
    return compute_daily_peaks(read_table(spark, data_dir, "service_calls"))


def approx_call_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles for successful calls and for each failure status."""
    return estimate_latency_percentiles(read_table(spark, data_dir, "service_calls"))


def call_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split latency into fixed overhead and per-request cost, to assess the benefit of batching."""
    return fit_latency_model(read_table(spark, data_dir, "service_calls"))
