"""Backfill seniority for archived postings in one batch and report the lookup cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.functions.clock import date_of
from askonce.operators.enrich import (
    HIT,
    LOOKUP,
    PASSTHROUGH,
    enrich,
    fill_cache,
    is_resolved,
)
from askonce.outputs import ARRIVAL_SCHEMA, PostingOutput
from askonce.plans.records.delivery import undelivered
from askonce.schemas import POSTING_FIELDS
from askonce.seniority import (
    STAND_IN_SERVICE,
    create_cache_from_log,
    create_cache_from_snapshot,
    prepare_for_enrichment,
    with_cache_key,
    label_from_cache,
    open_cache,
    build_seniority_enrichment,
)
from askonce.service.client import Service
from askonce.sources.cache_store import SERVICE, CacheStore
from askonce.sources.tables import read_table, read_tables
from askonce.sources.workspace import materialize, new_workspace_path


class Backfill:
    """Cache-backed batch enrichment that appends named runs to the ``output`` at ``path``."""

    def __init__(
        self, cache: CacheStore, service: Service, path: str, fold_keys: bool = False
    ):
        cache.log.create_if_missing()
        self.output = PostingOutput(
            cache.log.spark, path, f"run string, {ARRIVAL_SCHEMA}"
        )
        self._cache = cache
        self._service = service
        self._fold_keys = fold_keys

    def run(self, postings: DataFrame, run_id: str, installments: int = 1) -> None:
        """Enrich postings and append them to the output. Reusing a ``run_id`` resumes that run.

        Answers are committed in ``installments`` batches, which limits the work lost in a crash.
        """
        prepared = prepare_for_enrichment(postings, self._fold_keys)
        spec = build_seniority_enrichment()
        enriched = enrich(
            prepared, spec, self._cache, self._service, run_id, installments
        )
        self.output.append(run_id, enriched.withColumn("run", F.lit(run_id)))

    def redrive(self, source_run_id: str, run_id: str) -> None:
        """Reprocess the unresolved postings of ``source_run_id`` in a new run."""
        self.run(self.output.unresolved().filter(F.col("run") == source_run_id), run_id)


def count_daily_outcomes(enriched: DataFrame) -> DataFrame:
    """Count postings per day by enrichment outcome and compute the cache hit rate."""
    outcome = F.col("outcome")
    daily_counts = enriched.groupBy(date_of("produced_at").alias("posting_date")).agg(
        F.count("*").alias("postings"),
        F.count_if(outcome == HIT).alias("hits"),
        F.count_if(outcome == LOOKUP).alias("lookups"),
        F.count_if(outcome == PASSTHROUGH).alias("passthroughs"),
        F.count_if(~is_resolved()).alias("unresolved"),
    )
    return daily_counts.withColumn("hit_rate", F.expr("hits / postings"))


def enrich_backfill(
    spark: SparkSession, data_dir: str, service: Service = STAND_IN_SERVICE
) -> DataFrame:
    """Enrich archived postings from the recorded cache, with one lookup per missing key."""
    postings, log = read_tables(spark, data_dir, "postings", "cache_log")
    enriched = _run_warm_backfill(postings, log, service).enriched()
    return enriched.select("seq", "cache_key", *POSTING_FIELDS, "outcome")


def unresolved_postings(
    spark: SparkSession, data_dir: str, service: Service = STAND_IN_SERVICE
) -> DataFrame:
    """Return the postings a backfill leaves unresolved (level 0), with the reason, for redrive."""
    postings, log = read_tables(spark, data_dir, "postings", "cache_log")
    unresolved = _run_warm_backfill(postings, log, service).unresolved()
    return unresolved.selectExpr(
        "seq", "cache_key", "seniority AS own_seniority", "reason"
    )


def redrive_undelivered(
    spark: SparkSession, data_dir: str, service: Service = STAND_IN_SERVICE
) -> DataFrame:
    """Reprocess the postings that a previous deployment failed to deliver."""
    postings, log = read_tables(spark, data_dir, "postings", "cache_log")
    undelivered_postings = undelivered(
        postings, read_table(spark, data_dir, "output_receipts")
    )
    enriched = _run_warm_backfill(
        materialize(undelivered_postings, "undelivered"), log, service
    ).enriched()
    return enriched.select("seq", "cache_key", "seniority", "outcome")


def enrich_cold_start(
    spark: SparkSession, data_dir: str, service: Service = STAND_IN_SERVICE
) -> DataFrame:
    """Enrich postings twice: with an empty cache, then with the cache warmed by the first run."""
    workspace = new_workspace_path(spark, "cold-start")
    backfill = Backfill(
        open_cache(spark, f"{workspace}/cache"), service, f"{workspace}/output"
    )
    for run_id in ("1", "2"):
        backfill.run(read_table(spark, data_dir, "postings"), run_id)
    return backfill.output.enriched().selectExpr(
        "int(run) AS run", "seq", "seniority", "outcome"
    )


def cache_stats(
    spark: SparkSession, data_dir: str, service: Service = STAND_IN_SERVICE
) -> DataFrame:
    """Report daily lookups, hits and unresolved postings for a run against the recorded cache."""
    postings, log = read_tables(spark, data_dir, "postings", "cache_log")
    cache = create_cache_from_log(log, new_workspace_path(spark, "cache"))
    return count_daily_outcomes(
        enrich(
            with_cache_key(postings),
            build_seniority_enrichment(),
            cache,
            service,
            "stats",
        )
    )


def cache_write_back(
    spark: SparkSession, data_dir: str, service: Service = STAND_IN_SERVICE
) -> DataFrame:
    """Look up every key that misses the cache and write the answers to a copy of the snapshot."""
    postings, snapshot = read_tables(spark, data_dir, "postings", "cache_snapshot")
    cache = create_cache_from_snapshot(snapshot, new_workspace_path(spark, "cache"))
    labeled_postings = label_from_cache(postings, snapshot)
    fill_cache(
        labeled_postings, build_seniority_enrichment(), cache, service, "write-back"
    )
    is_from_service = F.col("source") == SERVICE
    origin = (
        F.when(~is_from_service, "kept")
        .when(F.col("existed"), "retried")
        .otherwise("inserted")
    )
    existing_keys = snapshot.selectExpr("cache_key", "true AS existed")
    entries = cache.entries("seniority").join(existing_keys, "cache_key", "left")
    request_seq = F.when(is_from_service, F.col("seq")).alias("asked_seq")
    return entries.select("cache_key", "seniority", origin.alias("origin"), request_seq)


def _run_warm_backfill(
    postings: DataFrame, log: DataFrame, service: Service
) -> PostingOutput:
    workspace = new_workspace_path(postings.sparkSession, "backfill")
    backfill = Backfill(
        create_cache_from_log(log, f"{workspace}/cache"), service, f"{workspace}/output"
    )
    backfill.run(postings, "archive")
    return backfill.output
