"""Monitor input data quality: schema drift, invalid postings and partition skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askonce.functions.clock import MINUTE, date_of, epoch_micros
from askonce.functions.postings import is_valid_grade, is_known, has_company_and_title
from askonce.functions.urls import has_request_id, request_id
from askonce.operators.json_records import explode_members
from askonce.operators.ordered import in_order
from askonce.operators.reduce import plurality_vote
from askonce.schemas import POSTING_FIELDS
from askonce.sources.tables import read_table

LATE_AFTER = MINUTE


def profile_json_fields(feed: DataFrame) -> DataFrame:
    """Count JSON objects per day by field name and type, with each pair's first-seen date."""
    payloads = feed.select(date_of("produced_at").alias("feed_date"), "payload")
    grouped_fields = explode_members(payloads, "payload").groupBy(
        "feed_date", "field_name", "json_type"
    )
    return grouped_fields.agg(F.count("*").alias("records")).withColumns(
        {
            "known": F.col("field_name").isin(*POSTING_FIELDS),
            "first_date": F.min("feed_date").over(
                Window.partitionBy("field_name", "json_type")
            ),
        }
    )


def count_daily_quality_issues(postings: DataFrame) -> DataFrame:
    """Count postings per day for each issue that blocks a lookup or yields an incorrect level."""
    flagged = postings.withColumn("has_id", has_request_id(F.col("url")))
    return flagged.groupBy(date_of("produced_at").alias("posting_date")).agg(
        F.expr("count(*) AS postings"),
        F.expr("count_if(company IS NULL) AS null_company"),
        F.expr("count_if(title IS NULL) AS null_title"),
        F.expr("count_if(company = '' OR title = '') AS empty_name"),
        F.expr("count_if(NOT has_id) AS no_request_id"),
        F.count_if(~(has_company_and_title() & F.col("has_id"))).alias("unaskable"),
        F.count_if(is_known() & ~is_valid_grade()).alias("odd_level"),
    )


def compute_partition_health(feed: DataFrame) -> DataFrame:
    """Compute the load, most frequent key and lateness of each input partition.

    Lateness is how far a record lags behind the maximum event time seen so far in its partition.
    """
    event_times = feed.select(
        "feed_partition", "seq", epoch_micros("produced_at").alias("clock")
    )
    lateness_stats = (
        in_order(event_times, ["feed_partition"], ["seq"])
        .running_max("newest", F.col("clock"))
        .rows.groupBy("feed_partition")
        .agg(
            F.expr("count(*) AS records"),
            F.expr(f"count_if(newest - clock > {LATE_AFTER}) AS late_records"),
            F.expr("max(newest - clock) AS max_late_us"),
        )
    )
    mean_load = feed.groupBy("feed_partition").count().agg(F.avg("count")).scalar()
    top_keys = plurality_vote(
        feed.filter("record_key IS NOT NULL"), "feed_partition", "record_key"
    )
    return lateness_stats.join(top_keys, "feed_partition", "left").select(
        "feed_partition",
        "records",
        (F.col("records") / mean_load).alias("load_factor"),
        F.expr("record_key AS top_key"),
        F.expr("coalesce(agreeing, 0) AS top_key_records"),
        "late_records",
        "max_late_us",
    )


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, renamed or retyped fields; one unknown field invalidates the whole record."""
    return profile_json_fields(read_table(spark, data_dir, "posting_feed"))


def url_request_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each posting's service request ID, or null if its URL is malformed."""
    postings = read_table(spark, data_dir, "postings")
    return postings.select("seq", request_id(F.col("url")).alias("request_id"))


def posting_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of issues that block a lookup or yield an incorrect level."""
    return count_daily_quality_issues(read_table(spark, data_dir, "postings"))


def feed_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input partition skew, which limits the benefit of adding replicas."""
    return compute_partition_health(read_table(spark, data_dir, "posting_feed"))
