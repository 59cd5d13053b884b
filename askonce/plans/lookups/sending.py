"""Send service requests individually, in batches, with fixed or adaptive rates, or with retries.

Every job persists its responses before returning them, so rereading them triggers no new calls.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.functions.postings import is_known
from askonce.operators.enrich import ask
from askonce.operators.lookup import REQUEST
from askonce.plans.lookups.requests import get_first_requests, get_uncached_requests
from askonce.seniority import (
    STAND_IN_SERVICE,
    get_current_entries,
    build_seniority_enrichment,
)
from askonce.service.client import Service
from askonce.service.standins import (
    CongestedStandIn,
    KeyLengthStandIn,
    RecoveringStandIn,
    SingleRequestStandIn,
)
from askonce.sources.journal import Journal
from askonce.sources.tables import read_table, read_tables
from askonce.sources.workspace import new_workspace_path, store

RATE_LIMIT = 5_000
MAX_ATTEMPTS = 5

SINGLE_REQUEST_SERVICE = Service(SingleRequestStandIn, batch_size=1)
THROTTLED_SERVICE = Service(KeyLengthStandIn, rate_limit=RATE_LIMIT)
CONGESTED_SERVICE = Service(CongestedStandIn, rate_limit=RATE_LIMIT, overload_retries=8)


def send(requests: DataFrame, service: Service) -> DataFrame:
    """Add each response as ``seniority`` (0 on failure). Persist the result before using it."""
    return ask(requests, service, build_seniority_enrichment())


def send_with_retries(
    requests: DataFrame,
    service_factory: Callable[[int], Service],
    path: str,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Look up all keys and retry failures, for up to ``max_attempts`` attempts in total.

    Each attempt's responses are persisted under ``path`` before the next begins, so a restarted
    job resumes where it stopped. Keys that exhaust their attempts go to the ``unresolved`` table.
    Returns each key's number of ``attempts`` and final ``seniority``.
    """
    spark = requests.sparkSession
    pending = requests.select("cache_key", REQUEST)
    schema = pending.selectExpr(
        "*", "0 AS attempt", "0 AS seniority", "'' AS error"
    ).schema
    journal = Journal(spark, f"{path}/answers", schema)
    for attempt in range(1, max_attempts + 1):
        responses = send(pending.select("cache_key", REQUEST), service_factory(attempt))
        stored = journal.append(
            f"attempt-{attempt}", responses.withColumn("attempt", F.lit(attempt))
        )
        pending = stored.filter(~is_known())
        if pending.isEmpty():
            break
    Journal(spark, f"{path}/unresolved", schema).replace(
        f"after-{max_attempts}", pending
    )
    responses_by_key = journal.read().groupBy("cache_key")
    return responses_by_key.agg(
        F.max("attempt").alias("attempts"),
        F.max_by("seniority", "attempt").alias("seniority"),
    )


def remote_lookup(
    spark: SparkSession, data_dir: str, service: Service = SINGLE_REQUEST_SERVICE
) -> DataFrame:
    """Look up uncached keys in parallel, one request per call, returning failures as rows."""
    return _send_and_store(
        _load_uncached_requests(spark, data_dir), service
    ).selectExpr(
        "cache_key",
        "request.uuid AS request_id",
        "seniority",
        "error IS NOT NULL AS failed",
    )


def batched_lookup(
    spark: SparkSession, data_dir: str, service: Service = STAND_IN_SERVICE
) -> DataFrame:
    """Look up all keys with one call per batch; ``call_label`` identifies each key's batch."""
    requests = get_first_requests(read_table(spark, data_dir, "postings"))
    return _send_and_store(requests, service).selectExpr(
        "cache_key", "request.uuid AS request_id", "seniority", "call_label"
    )


def throttled_lookup(
    spark: SparkSession, data_dir: str, service: Service = THROTTLED_SERVICE
) -> DataFrame:
    """Look up uncached keys under a cluster-wide rate limit, recording each send time."""
    responses = _send_and_store(_load_uncached_requests(spark, data_dir), service)
    return responses.select("cache_key", "seniority", "sent_ms")


def adaptive_rate_lookup(
    spark: SparkSession, data_dir: str, service: Service = CONGESTED_SERVICE
) -> DataFrame:
    """Look up uncached keys, backing off and retrying so that none are lost to service overload.

    Each overload halves a worker's rate and batch size; successful calls gradually restore them.
    ``attempts``, ``call_size`` and ``sent_ms`` provide per-key diagnostics.
    """
    responses = _send_and_store(_load_uncached_requests(spark, data_dir), service)
    return responses.select(
        "cache_key", "seniority", "error", "attempts", "call_size", "sent_ms"
    )


def retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up uncached keys with retries against a service that has transient failures."""
    return send_with_retries(
        _load_uncached_requests(spark, data_dir),
        lambda attempt: Service(lambda: RecoveringStandIn(attempt)),
        new_workspace_path(spark, "retries"),
    )


def _load_uncached_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    postings, cache_log = read_tables(spark, data_dir, "postings", "cache_log")
    return get_uncached_requests(postings, get_current_entries(cache_log))


def _send_and_store(requests: DataFrame, service: Service) -> DataFrame:
    responses = send(requests.select("cache_key", REQUEST), service)
    return store(responses, new_workspace_path(requests.sparkSession, "answers"))
