"""Point-in-time history and growth of the cache."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askonce.functions.clock import date_of
from askonce.operators.ordered import in_order, runs
from askonce.operators.skew import materialize_if_large
from askonce.seniority import get_log_states
from askonce.sources.tables import read_table


def build_validity_intervals(log_df: DataFrame) -> DataFrame:
    """Return one row per log interval in which a key's level is unchanged. Deletes leave gaps."""
    states_df = materialize_if_large(get_log_states(log_df).distinct())
    return runs(states_df, "cache_key", ["seq"], F.col("seniority")).selectExpr(
        "cache_key",
        "int(run) AS version",
        "state AS seniority",
        "first AS from_seq",
        "next AS to_seq",
        "length AS writes",
    )


def compute_daily_growth(log_df: DataFrame) -> DataFrame:
    """Count inserts, updates and deletes per day, with a running total of cache entries."""
    writes_df = get_log_states(log_df, "written_at").select(
        "cache_key",
        "seq",
        F.expr("seniority IS NOT NULL AS live"),
        date_of("written_at").alias("log_date"),
    )
    daily_counts_df = (
        in_order(materialize_if_large(writes_df.distinct()), ["cache_key"], ["seq"])
        .previous("was_live", F.col("live"))
        .rows.fillna(False, "was_live")
        .groupBy("log_date")
        .agg(
            F.expr("count_if(live AND NOT was_live) AS inserts"),
            F.expr("count_if(live AND was_live) AS updates"),
            F.expr("count_if(NOT live AND was_live) AS deletes"),
            F.expr("count_if(NOT live AND NOT was_live) AS idle_deletes"),
        )
    )
    # Only one row per day remains, so an unpartitioned window is safe.
    entry_count = F.expr("sum(inserts - deletes)").over(Window.orderBy("log_date"))
    return daily_counts_df.withColumn("entries", entry_count)


def cache_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seniority level of each key at any position in the log."""
    return build_validity_intervals(read_table(spark, data_dir, "cache_log"))


def cache_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the size and churn of a cache that never expires."""
    return compute_daily_growth(read_table(spark, data_dir, "cache_log"))
