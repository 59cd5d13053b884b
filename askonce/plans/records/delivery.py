"""Reconcile output receipts with the input to check completeness, duplicates and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.functions.clock import date_of, epoch_micros
from askonce.operators.ordered import in_order
from askonce.operators.skew import join_with_skew_handling
from askonce.sources.tables import read_tables
from askonce.sources.workspace import materialize

DELIVERED_CONDITION = "status = 'ok'"
PERCENTILES = (50, 95, 99)


def reconcile(postings: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return sequence numbers with missing, failed or duplicate writes, or no matching posting."""
    receipt_counts = (
        receipts.distinct()
        .groupBy(F.col("posting_seq").alias("seq"))
        .agg(
            F.expr(f"count_if({DELIVERED_CONDITION}) AS ok_receipts"),
            F.expr(f"count_if(NOT {DELIVERED_CONDITION}) AS failed_receipts"),
        )
    )
    problem_sql = """CASE WHEN posted IS NULL THEN 'unknown'
        WHEN ok_receipts + failed_receipts = 0 THEN 'missing'
        WHEN ok_receipts = 0 THEN 'dropped'
        WHEN ok_receipts > 1 THEN 'duplicated' END AS problem"""
    return (
        postings.selectExpr("seq", "true AS posted")
        .join(receipt_counts, "seq", "full")
        .fillna(0, ["ok_receipts", "failed_receipts"])
        .selectExpr("seq", problem_sql, "ok_receipts", "failed_receipts")
        .filter("problem IS NOT NULL")
    )


def undelivered(postings: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the postings without a successful delivery receipt."""
    delivered_seqs = (
        receipts.filter(DELIVERED_CONDITION).selectExpr("posting_seq AS seq").distinct()
    )
    return postings.join(delivered_seqs, "seq", "left_anti")


def compute_daily_latency(postings: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute exact daily latency percentiles, from ``produced_at`` to the first successful ack.

    Negative latencies are counted as clock errors and excluded. Spark's exact ``percentile``
    holds a day's values in one task, so ranks are computed from a cumulative histogram instead.
    """
    acks_by_seq = receipts.filter(DELIVERED_CONDITION).groupBy(
        F.col("posting_seq").alias("seq")
    )
    latency = epoch_micros("acked_at") - epoch_micros("produced_at")
    histogram = materialize(
        postings.join(acks_by_seq.agg(F.min("acked_at").alias("acked_at")), "seq")
        .groupBy(date_of("produced_at").alias("posting_date"), latency.alias("latency"))
        .agg(F.count("*").alias("postings"))
        .withColumn("timed", F.expr("if(latency >= 0, postings, 0)"))
    )
    daily_totals = histogram.groupBy("posting_date").agg(F.sum("timed").alias("total"))
    ranked = in_order(histogram, ["posting_date"], ["latency"]).running_sum(
        "rank", F.col("timed")
    )
    percentile_sql = (
        "min(latency) FILTER (WHERE timed > 0 AND 100 * rank >= {0} * total) AS p{0}_us"
    )
    return (
        join_with_skew_handling(
            ranked.rows,
            materialize(daily_totals),
            ["posting_date"],
            spread_by="latency",
        )
        .groupBy("posting_date")
        .agg(
            F.expr("sum(postings) AS delivered"),
            F.expr("sum(postings - timed) AS clock_errors"),
            *[F.expr(percentile_sql.format(percentile)) for percentile in PERCENTILES],
            F.expr("max(latency) FILTER (WHERE timed > 0) AS max_us"),
        )
    )


def output_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify exactly-once delivery for every posting."""
    return reconcile(*read_tables(spark, data_dir, "postings", "output_receipts"))


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily percentiles of end-to-end delivery latency."""
    return compute_daily_latency(
        *read_tables(spark, data_dir, "postings", "output_receipts")
    )
