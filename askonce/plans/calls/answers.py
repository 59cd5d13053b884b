"""Per-key analysis of the call log: redundant requests, answer drift and recovery times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.functions.clock import (
    MINUTE,
    SECOND,
    date_of,
    epoch_micros,
    from_epoch_micros,
)
from askonce.functions.postings import is_known
from askonce.operators.ordered import in_order, runs
from askonce.operators.skew import join_with_skew_handling, materialize_if_large
from askonce.operators.time_range import with_event_within
from askonce.plans.calls.log import REQUEST_ORDER, extract_answers
from askonce.seniority import get_log_states
from askonce.sources.tables import read_table

RACE_WINDOW = SECOND
WRITE_BACK_DEADLINE = MINUTE


def repeated_requests(answers: DataFrame) -> DataFrame:
    """Count each key's requests after its first answer, in total and within ``RACE_WINDOW``."""
    sort_key = F.struct(*REQUEST_ORDER)
    answered = answers.filter(is_known())
    first_answers = answered.groupBy("cache_key").agg(F.min(sort_key).alias("first"))
    is_redundant = sort_key > F.col("first")
    is_racing = is_redundant & F.expr(f"sent_us - first.sent_us <= {RACE_WINDOW}")
    return (
        join_with_skew_handling(
            answers, first_answers, ["cache_key"], spread_by="call_id", how="inner"
        )
        .groupBy("cache_key")
        .agg(
            F.count("*").alias("requests"),
            from_epoch_micros(F.min("first.sent_us")).alias("first_answered_at"),
            F.count_if(is_redundant).alias("redundant"),
            F.count_if(is_racing).alias("racing"),
        )
        .filter("redundant > 0")
    )


def compute_daily_drift(answers: DataFrame) -> DataFrame:
    """Compute how often a key's answer differed from its previous answer, per day."""
    daily_key_stats = (
        in_order(answers.filter(is_known()), ["cache_key"], REQUEST_ORDER)
        .previous("before", F.col("seniority"))
        .rows.filter("before IS NOT NULL")
        .groupBy(date_of("sent_at").alias("call_date"), "cache_key")
        .agg(
            F.expr("count(*) AS comparisons"),
            F.expr("count_if(seniority > before) AS raised"),
            F.expr("count_if(seniority < before) AS lowered"),
        )
    )
    daily_stats = daily_key_stats.groupBy("call_date").agg(
        *[F.sum(name).alias(name) for name in ("comparisons", "raised", "lowered")],
        F.expr("count(*) AS keys_compared"),
        F.expr("count_if(raised + lowered > 0) AS keys_changed"),
    )
    return daily_stats.withColumn("drift", F.expr("keys_changed / keys_compared"))


def find_unsaved_answers(answers: DataFrame, log: DataFrame) -> DataFrame:
    """Find answers not written to the cache log under their key within ``WRITE_BACK_DEADLINE``."""
    flagged_answers = with_event_within(
        answers.filter(is_known()),
        get_log_states(log, "written_at").filter(is_known()),
        keys=["cache_key", "seniority"],
        start=F.col("sent_us"),
        event_time=epoch_micros("written_at"),
        length=WRITE_BACK_DEADLINE,
        name="saved",
        spread_by="call_id",
    )
    unsaved = flagged_answers.filter("NOT saved")
    return unsaved.select("call_id", "request_no", "sent_at", "cache_key", "seniority")


def find_failure_episodes(answers: DataFrame) -> DataFrame:
    """Find each key's runs of consecutive unanswered requests and their time to recovery."""
    return runs(
        answers, "cache_key", REQUEST_ORDER, state=F.when(~is_known(), True)
    ).select(
        "cache_key",
        F.expr("int(run) AS episode"),
        from_epoch_micros(F.col("first")).alias("failed_at"),
        F.expr("length AS attempts"),
        from_epoch_micros(F.col("next")).alias("recovered_at"),
        F.expr("next - first AS wait_us"),
    )


def redundant_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redundant requests and how many of them raced the cache write."""
    return repeated_requests(_answers(spark, data_dir))


def answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in the service's model by comparing answers to repeated requests."""
    return compute_daily_drift(_answers(spark, data_dir))


def write_back_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service answers that were not written to the cache log within a minute."""
    return find_unsaved_answers(
        _answers(spark, data_dir), read_table(spark, data_dir, "cache_log")
    )


def key_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long keys stay unresolved when they are only retried on their next posting."""
    return find_failure_episodes(_answers(spark, data_dir))


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    answers = extract_answers(read_table(spark, data_dir, "service_calls"))
    return materialize_if_large(answers.drop("request_id", "outcome").distinct())
