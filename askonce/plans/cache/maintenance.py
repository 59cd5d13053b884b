"""Jobs that rebuild, repair, seed, migrate, refresh or evict from a persisted cache."""

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askonce.functions.clock import date_of
from askonce.functions.postings import (
    is_valid_grade,
    is_known,
    has_company_and_title,
    level,
)
from askonce.functions.text import fold
from askonce.operators.reduce import last_per_key, plurality_vote
from askonce.operators.skew import join_with_skew_handling
from askonce.plans.lookups.requests import get_first_requests
from askonce.plans.lookups.sending import send
from askonce.schemas import POSTING_FIELDS
from askonce.seniority import (
    STAND_IN_SERVICE,
    to_cache_records,
    create_cache_from_log,
    create_cache_from_snapshot,
    get_current_entries,
    with_cache_key,
    get_log_states,
    open_cache,
)
from askonce.service.client import Service
from askonce.sources.cache_store import EVICTION, CacheStore
from askonce.sources.tables import read_table, read_tables
from askonce.sources.workspace import materialize, new_workspace_path

STALE_AFTER_DAYS = 30
IDLE_AFTER_DAYS = 14


class CacheTable:
    """Wraps a ``cache`` that any enrichment can use and that can be rebuilt from a cache log."""

    def __init__(self, spark: SparkSession, path: str):
        self.cache = open_cache(spark, path)

    def rebuild(self, log: DataFrame) -> None:
        """Overwrite the table from the log, recording the highest ``seq`` in the commit label."""
        max_seq = log.agg(F.max("seq")).first()[0]
        label = f"rebuild-{uuid.uuid4().hex}_{'' if max_seq is None else max_seq}"
        self.cache.replace(
            label, get_current_entries(log, "written_at", "posting"), source="log"
        )

    def covered_position(self) -> int | None:
        """Return the highest log ``seq`` covered by the last rebuild, or None if there is none."""
        commits = self.cache.log.commits()
        labels = [
            commit.label for commit in commits if commit.label.startswith("rebuild-")
        ]
        max_seq = labels[-1].partition("_")[2] if labels else ""
        return int(max_seq) if max_seq else None

    def read(self) -> DataFrame:
        """Return the entries from the last completed rebuild and any written since."""
        entries = self.cache.entries().withColumn("seniority", level())
        return entries.select("cache_key", "seq", "written_at", *POSTING_FIELDS)


def merge_log(cache: CacheStore, log: DataFrame) -> DataFrame:
    """Atomically merge a newer log into the cache and return the change to each key."""
    before = cache.entries("seniority").select(
        "cache_key", level().alias("old_seniority")
    )
    cache.write(
        f"merge-{uuid.uuid4().hex}",
        last_per_key(log, ["cache_key"], "seq"),
        source="log",
    )
    after = cache.entries("seniority").select(
        "cache_key", level().alias("new_seniority")
    )
    action_sql = """CASE WHEN old_seniority IS NULL THEN 'insert'
        WHEN new_seniority IS NULL THEN 'delete'
        WHEN old_seniority != new_seniority THEN 'update'
        ELSE 'unchanged' END"""
    return before.join(after, "cache_key", "full").withColumn(
        "action", F.expr(action_sql)
    )


def find_overwritten_answers(log: DataFrame) -> DataFrame:
    """Return the last successful record of each key since overwritten only by failed lookups."""
    states = get_log_states(log, "posting")
    overwritten = (
        states.groupBy("cache_key")
        .agg(
            F.expr("max_by(posting, if(seniority != 0, seq, NULL)) AS posting"),
            F.expr("max(seq) FILTER (WHERE seniority != 0) AS good_seq"),
            F.expr("max(seq) FILTER (WHERE seniority IS NULL) AS deleted_seq"),
            F.expr("max(seq) AS last_seq"),
        )
        .filter(
            "good_seq < last_seq AND (deleted_seq IS NULL OR deleted_seq < good_seq)"
        )
    )
    failures = states.filter("seniority = 0").select("cache_key", "seq").distinct()
    failure_counts = (
        join_with_skew_handling(
            failures,
            overwritten.select("cache_key", "good_seq"),
            ["cache_key"],
            "seq",
            "inner",
        )
        .filter("seq > good_seq")
        .groupBy("cache_key")
        .agg(F.count("*").alias("zero_writes"))
    )
    return overwritten.join(failure_counts, "cache_key").select(
        "cache_key", "posting", "posting.seniority", "good_seq", "zero_writes"
    )


def repair_overwrites(log: DataFrame, cache: CacheStore) -> DataFrame:
    """Append :func:`find_overwritten_answers` to the cache, sequenced after the end of the log."""
    repairs = materialize(find_overwritten_answers(log), "repairs")
    max_seq = log.agg(F.max("seq")).first()[0] or 0
    restored = repairs.withColumn("seq", F.monotonically_increasing_id() + max_seq + 1)
    cache.write(f"repair-after-{max_seq}", restored, source="repair")
    return repairs.drop("posting")


def get_majority_labels(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the strict-majority sender label, if any, for each key without a cached level."""
    votes = with_cache_key(postings).filter(has_company_and_title() & is_valid_grade())
    majority_labels = plurality_vote(votes, "cache_key", "seniority").filter(
        "2 * agreeing > votes"
    )
    return majority_labels.join(entries.filter(is_known()), "cache_key", "left_anti")


def normalize_keys(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by normalized key, preferring the latest success over any failure."""
    grouped = entries.withColumn("new_key", fold(F.col("cache_key"))).groupBy("new_key")
    return grouped.agg(
        F.expr(
            "max_by(struct(seniority, cache_key), struct(seniority != 0, seq)) AS winner"
        ),
        F.expr("count(*) AS merged_entries"),
        F.expr(
            "min(nullif(seniority, 0)) IS DISTINCT FROM max(nullif(seniority, 0)) AS conflict"
        ),
    ).selectExpr(
        "new_key",
        "winner.seniority",
        "winner.cache_key AS source_key",
        "merged_entries",
        "conflict",
    )


def migrate_keys(entries: DataFrame, target: CacheStore) -> DataFrame:
    """Overwrite ``target`` for ``fold_keys`` jobs and return the :func:`normalize_keys` result."""
    normalized = materialize(normalize_keys(entries), "migration")
    levels = normalized.selectExpr("new_key AS cache_key", "seniority")
    target.replace(
        f"migration-{uuid.uuid4().hex}", to_cache_records(levels), source="migration"
    )
    return normalized


def refresh_stale(
    cache: CacheStore,
    postings: DataFrame,
    service: Service,
    max_age_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Refresh stale entries that postings still use. A failed lookup leaves the entry unchanged.

    Age is measured from the newest cache entry so that runs are reproducible.
    """
    entries = cache.entries("seniority")
    cutoff = entries.agg(
        F.expr(f"max(written_at) - INTERVAL {max_age_days} DAYS")
    ).scalar()
    stale_entries = entries.filter(F.col("written_at") < cutoff)
    requests = get_first_requests(postings).join(
        stale_entries.select("cache_key", level().alias("old_seniority")), "cache_key"
    )
    answers = materialize(send(requests, service), "refreshed")
    refreshed_records = cache.answer_records(answers.filter(is_known()), "seq")
    cache.write(f"refresh-{uuid.uuid4().hex}", refreshed_records)
    return answers.selectExpr(
        "cache_key",
        "old_seniority",
        "if(seniority = 0, old_seniority, seniority) AS new_seniority",
        "CASE seniority WHEN 0 THEN 'failed' WHEN old_seniority THEN 'confirmed'"
        " ELSE 'changed' END AS result",
    )


def last_active_date(postings: DataFrame) -> Column:
    """Return the latest date with over 1% of the postings on or after it.

    The threshold prevents a few bad timestamps from shifting the result.
    """
    daily_counts = (
        postings.groupBy(date_of("produced_at").alias("day")).count().dropna()
    )
    count_on_or_after = F.sum("count").over(Window.orderBy(F.desc("day")))
    total = F.sum("count").over(Window.partitionBy())
    is_active = count_on_or_after >= F.least(total, F.floor(total / 100) + 2)
    return (
        daily_counts.select(F.when(is_active, F.col("day")).alias("day"))
        .agg(F.max("day"))
        .scalar()
    )


def evict_idle(
    cache: CacheStore,
    postings: DataFrame,
    idle_days: int = IDLE_AFTER_DAYS,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Evict and return the entries that were neither used nor written within ``idle_days``.

    Days are counted back from ``as_of``, which defaults to the postings' :func:`last_active_date`.
    If neither is available, nothing is evicted. The cache is then compacted to reclaim space.
    """
    key_usage = (
        with_cache_key(postings)
        .groupBy("cache_key")
        .agg(F.max("produced_at").alias("last_used"))
    )
    reference_date = last_active_date(postings) if as_of is None else F.lit(as_of)
    cutoff = F.date_sub(reference_date, idle_days).cast("timestamp_ntz")
    idle_entries = materialize(
        cache.entries("seniority")
        .join(key_usage, "cache_key", "left")
        .filter(F.greatest("last_used", "written_at") < cutoff)
        .select("cache_key", level().alias("seniority"), "written_at", "last_used"),
        "evicted",
    )
    cache.write(
        f"evict-{uuid.uuid4().hex}", idle_entries.select("cache_key"), source=EVICTION
    )
    cache.compact()
    return idle_entries


def cache_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cache table from its log, without losing answers or calling the service."""
    table = CacheTable(spark, new_workspace_path(spark, "cache-table"))
    table.rebuild(read_table(spark, data_dir, "cache_log"))
    return table.read()


def cache_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into a copy of the snapshot and return the change to each key."""
    snapshot, log = read_tables(spark, data_dir, "cache_snapshot", "cache_log")
    return merge_log(
        create_cache_from_snapshot(snapshot, new_workspace_path(spark, "cache")), log
    )


def cache_repair_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore answers that a failed lookup overwrote with 0, working on a copy of the log."""
    log = read_table(spark, data_dir, "cache_log")
    return repair_overwrites(
        log, create_cache_from_log(log, new_workspace_path(spark, "cache"))
    )


def cache_seed_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-warm a copy of the cache from the postings' sender-provided seniority labels."""
    postings, log = read_tables(spark, data_dir, "postings", "cache_log")
    cache = create_cache_from_log(log, new_workspace_path(spark, "cache"))
    seeds = materialize(
        get_majority_labels(postings, cache.entries("seniority")), "seeds"
    )
    cache.write("sender-labels", to_cache_records(seeds), source="labels")
    return seeds


def cache_key_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate entries to a new cache with keys normalized for case, whitespace and Unicode form."""
    entries = get_current_entries(read_table(spark, data_dir, "cache_log"))
    return migrate_keys(
        entries, open_cache(spark, new_workspace_path(spark, "normalized-cache"))
    )


def cache_refresh_stale(
    spark: SparkSession, data_dir: str, service: Service = STAND_IN_SERVICE
) -> DataFrame:
    """Refresh the stale entries in a copy of the snapshot and return each lookup's result."""
    snapshot, postings = read_tables(spark, data_dir, "cache_snapshot", "postings")
    cache = create_cache_from_snapshot(snapshot, new_workspace_path(spark, "cache"))
    return refresh_stale(cache, postings, service)


def cache_evict_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evict entries not used or written for two weeks from a copy of the snapshot."""
    snapshot, postings = read_tables(spark, data_dir, "cache_snapshot", "postings")
    return evict_idle(
        create_cache_from_snapshot(snapshot, new_workspace_path(spark, "cache")),
        postings,
    )
