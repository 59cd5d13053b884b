"""Daily batch enrichment, where a failed key is retried on the next day it has a posting."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askonce.functions.clock import date_of
from askonce.operators.enrich import ask, select_lookup_candidates, probe_cache
from askonce.operators.lookup import REQUEST
from askonce.operators.reduce import first_per_key
from askonce.operators.skew import materialize_if_large
from askonce.seniority import (
    create_cache_from_snapshot,
    with_cache_key,
    build_seniority_enrichment,
)
from askonce.service.client import Service
from askonce.service.standins import FlakyByDayStandIn
from askonce.sources.cache_store import SERVICE, CacheStore
from askonce.sources.tables import read_tables
from askonce.sources.workspace import materialize, new_workspace_path, store


def build_request_schedule(postings: DataFrame, cache_entries: DataFrame) -> DataFrame:
    """Select one posting per key and date to look up if the key is still unresolved by then.

    ``is_retry`` is true for all but a key's first attempt. Each key has at most two candidate
    postings per day, so its window partition is bounded by the number of dates.
    """
    spec = build_seniority_enrichment()
    dated = with_cache_key(postings).withColumn("run_date", date_of("produced_at"))
    candidates = select_lookup_candidates(dated, spec, ["run_date"])
    key_window = Window.partitionBy("cache_key")
    first_request_date = F.min(F.when(spec.lacks_value(), F.col("run_date"))).over(
        key_window
    )
    # A failed key is cached as 0, after which its labelled postings also trigger lookups.
    misses = (
        probe_cache(materialize_if_large(candidates), cache_entries, spec)
        .withColumn("is_retry", F.col("run_date") > first_request_date)
        .filter(spec.lacks_value() | F.col("is_retry"))
    )
    return first_per_key(misses, ["cache_key", "run_date"], "seq").withColumn(
        REQUEST, spec.request
    )


def run_daily(
    postings: DataFrame,
    cache: CacheStore,
    service_factory: Callable[[datetime.date], Service],
) -> None:
    """Populate the cache one date at a time, oldest first, using the run date as ``written_at``.

    Each run reads only its own partition of the schedule from :func:`build_request_schedule` and
    the keys that are still failing. The archive and the cache are rescanned only if another job
    has written to the cache in the meantime.
    """
    spec = build_seniority_enrichment()
    expected_commit_count = None
    dates = postings.agg(F.collect_set(date_of("produced_at"))).first()[0]
    for run_date in sorted(dates):
        if len(cache.log.commits()) != expected_commit_count:
            expected_commit_count = len(cache.log.commits())
            remaining_postings = postings.filter(date_of("produced_at") >= run_date)
            schedule = build_request_schedule(
                remaining_postings, cache.entries("seniority")
            )
            schedule = store(
                schedule,
                new_workspace_path(postings.sparkSession, "schedule"),
                "run_date",
            )
            failing_keys = schedule.select("cache_key").limit(0)
        daily_schedule = schedule.filter(f"run_date = DATE '{run_date}'")
        retries = daily_schedule.filter("is_retry").join(
            failing_keys, "cache_key", "left_semi"
        )
        requests = daily_schedule.filter("NOT is_retry").unionByName(retries)
        records = cache.answer_records(
            ask(requests, service_factory(run_date), spec), spec.order
        )
        dated = records.withColumn("written_at", F.expr(f"TIMESTAMP_NTZ '{run_date}'"))
        failing_keys = _update_failing_keys(
            failing_keys, cache.write(f"daily-{run_date}", dated)
        )
        expected_commit_count += 1


def retry_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily enrichment against a flaky service and list each key's attempts until resolved."""
    postings, snapshot = read_tables(spark, data_dir, "postings", "cache_snapshot")
    cache = create_cache_from_snapshot(snapshot, new_workspace_path(spark, "cache"))
    run_daily(
        postings, cache, lambda date: Service(lambda: FlakyByDayStandIn(date.day))
    )
    # A key is requested at most once a day, so its window partition has at most one row per date.
    attempt = F.row_number().over(Window.partitionBy("cache_key").orderBy("written_at"))
    service_records = cache.log.history().filter(F.col("source") == SERVICE)
    return service_records.select(
        date_of("written_at").alias("run_date"),
        "cache_key",
        attempt.alias("attempt"),
        "posting.seniority",
    )


def _update_failing_keys(failing_keys: DataFrame, responses: DataFrame) -> DataFrame:
    levels = responses.select("cache_key", "posting.seniority").union(
        failing_keys.selectExpr("*", "0")
    )
    outcomes = levels.groupBy("cache_key").agg(F.expr("every(seniority = 0) AS fails"))
    return materialize(outcomes.filter("fails").select("cache_key"), "failing")
