"""Flatten the call log. Requests are matched to responses within each row, without a join."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.functions.clock import epoch_micros
from askonce.functions.postings import cache_key, level
from askonce.sources.tables import read_table

FAILED_CONDITION = "status != 'OK'"

# Columns of `extract_answers` that sort requests in the order they were sent.
REQUEST_ORDER = ("sent_us", "call_id", "request_no")

# Each request's response or null, in request order. A single-request call uses the first response.
# The outer transform is only there to evaluate the response id array once per call.
_MATCHED_RESPONSES_SQL = f"""CASE WHEN {FAILED_CONDITION} OR responses IS NULL THEN array()
    WHEN array_size(requests) = 1 THEN slice(responses, 1, 1)
    ELSE transform(array(responses.uuid), ids -> transform(
        requests, request -> get(responses, int(array_position(ids, request.uuid)) - 1)))[0] END"""


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate the call log by ``call_id``."""
    return calls.dropDuplicates(["call_id"])


def answered_request_count() -> Column:
    """Count the requests in a call that received a known seniority level."""
    return F.expr(
        f"array_size(filter({_MATCHED_RESPONSES_SQL}, response -> response.seniority != 0))"
    )


def extract_answers(calls: DataFrame) -> DataFrame:
    """Return one row per request, with its cache key, answer (``seniority``) and ``outcome``."""
    pairs_sql = f"zip_with(requests, {_MATCHED_RESPONSES_SQL}, (request, response) -> struct(request, response))"
    outcome_sql = f"""CASE WHEN {FAILED_CONDITION} THEN 'call_failed'
        WHEN pair.response IS NULL THEN 'no_response'
        WHEN pair.response.seniority != 0 THEN 'answered'
        ELSE 'unknown' END AS outcome"""
    pairs = calls.selectExpr(
        "call_id", "sent_at", "status", f"posexplode({pairs_sql}) AS (i, pair)"
    )
    return pairs.select(
        "call_id",
        F.expr("i + 1 AS request_no"),
        "sent_at",
        epoch_micros("sent_at").alias("sent_us"),
        F.expr("pair.request.uuid AS request_id"),
        cache_key("pair.request.company", "pair.request.title").alias("cache_key"),
        level("pair.response.seniority").alias("seniority"),
        F.expr(outcome_sql),
    )


def find_mismatched_calls(calls: DataFrame) -> DataFrame:
    """Find successful calls with unmatched or duplicate ids on either side. Nulls never match."""

    def count_unmatched(ids: str, other_ids: str) -> str:
        unmatched_ids = f"filter({ids}, id -> id IS NULL OR array_contains(absent, id))"
        missing_ids = f"array_except({ids}, {other_ids})"
        return (
            f"array_size(transform(array({missing_ids}), absent -> {unmatched_ids})[0])"
        )

    def count_duplicates(ids: str) -> str:
        non_null_ids = f"array_compact({ids})"
        return (
            f"array_size({non_null_ids}) - array_size(array_distinct({non_null_ids}))"
        )

    return (
        calls.filter(f"NOT {FAILED_CONDITION}")
        .selectExpr(
            "*", "requests.uuid AS asked", "coalesce(responses.uuid, array()) AS given"
        )
        .selectExpr(
            "call_id",
            "worker",
            f"{count_unmatched('asked', 'given')} AS unanswered",
            f"{count_unmatched('given', 'asked')} AS stray",
            f"{count_duplicates('asked')} AS repeated_requests",
            f"{count_duplicates('given')} AS repeated_responses",
        )
        .filter(
            "greatest(unanswered, stray, repeated_requests, repeated_responses) > 0"
        )
        .distinct()
    )


def apply_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the call log into one row per request, with its answer or failure reason."""
    calls = deduplicate_calls(read_table(spark, data_dir, "service_calls"))
    return extract_answers(calls).drop("sent_at", "sent_us")


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the calls whose responses do not match their requests one-to-one."""
    return find_mismatched_calls(read_table(spark, data_dir, "service_calls"))
