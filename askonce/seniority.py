"""Cached enrichment of job postings with a seniority level, keyed by company and title."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from askonce.functions.postings import (
    cache_key,
    is_lookup_eligible,
    level,
    build_level_only_posting,
    build_seniority_request,
)
from askonce.functions.text import fold
from askonce.operators.enrich import BAD_REQUEST, Enrichment, is_resolved, probe_cache
from askonce.operators.json_records import decode_json, encode_json
from askonce.operators.reduce import last_per_key
from askonce.schemas import POSTING_SCHEMA, POSTING_FIELDS
from askonce.service.client import Service
from askonce.service.standins import KeyLengthStandIn
from askonce.sources.cache_store import CacheStore
from askonce.sources.journal import COMPACT_AFTER

# The fake service that the built-in jobs use when no real service is provided.
STAND_IN_SERVICE = Service(KeyLengthStandIn)


def build_seniority_enrichment(order: str = "seq") -> Enrichment:
    """Build the enrichment config for postings returned by :func:`with_cache_key`."""
    return Enrichment(
        key="cache_key",
        order=order,
        value="seniority",
        request=build_seniority_request(),
        askable=is_lookup_eligible(),
        unknown=0,
    )


def with_cache_key(postings: DataFrame, normalize_keys: bool = False) -> DataFrame:
    """Add ``cache_key`` to postings and replace null levels with 0.

    Set ``normalize_keys`` for a cache migrated to keys that ignore case, spacing and Unicode form.
    """
    key = fold(cache_key()) if normalize_keys else cache_key()
    return postings.withColumns({"cache_key": key, "seniority": level()})


def prepare_for_enrichment(
    postings: DataFrame, normalize_keys: bool = False
) -> DataFrame:
    """Apply :func:`with_cache_key` and copy the input level as a fallback for unresolved rows."""
    return with_cache_key(postings, normalize_keys).withColumn(
        "own_seniority", F.col("seniority")
    )


def decode_postings(records: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Parse JSON payloads into posting columns, setting ``reason`` for invalid records."""
    return decode_json(records, payload_col, POSTING_SCHEMA).withColumn(
        "seniority", level()
    )


def decode_keeping_invalid_payloads(
    records: DataFrame, payload_col: str = "payload"
) -> DataFrame:
    """Like :func:`decode_postings`, but keep the raw payload only for invalid records."""
    is_invalid = F.col("reason").isNotNull()
    return decode_postings(records, payload_col).withColumn(
        payload_col, F.when(is_invalid, F.col(payload_col))
    )


def encode_postings(postings: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode keyed postings as ``seq``, ``record_key``, a JSON ``payload`` and ``extra_cols``."""
    payload = encode_json(POSTING_FIELDS).cast("binary").alias("payload")
    return postings.select(
        "seq", F.col("cache_key").alias("record_key"), payload, *extra_cols
    )


def open_cache(
    spark: SparkSession, path: str, compact_after: int = COMPACT_AFTER
) -> CacheStore:
    """Open the seniority cache at ``path``. It is empty if nothing has been written there yet."""
    key_field = StructField("cache_key", StringType())
    record_field = StructField("posting", POSTING_SCHEMA)
    return CacheStore(spark, path, key_field, record_field, compact_after)


def create_cache_from_log(cache_log: DataFrame, path: str) -> CacheStore:
    """Create a cache seeded from a recorded cache log."""
    cache = open_cache(cache_log.sparkSession, path)
    cache.write("recorded-log", cache_log, source="log")
    return cache


def create_cache_from_snapshot(snapshot: DataFrame, path: str) -> CacheStore:
    """Create a cache seeded from a snapshot of keys and levels."""
    cache = open_cache(snapshot.sparkSession, path)
    cache.write("snapshot", to_cache_records(snapshot), source="snapshot")
    return cache


def to_cache_records(levels: DataFrame) -> DataFrame:
    """Convert rows with ``cache_key`` and ``seniority`` to records for :meth:`CacheStore.write`."""
    return levels.withColumn("posting", build_level_only_posting())


def get_log_states(cache_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``cache_key``, ``seq``, ``seniority`` and ``extra_cols`` for log rows with a key.

    ``seniority`` is null if and only if the row is a delete.
    """
    state = F.when(F.col("posting").isNotNull(), level("posting.seniority")).alias(
        "seniority"
    )
    return cache_log.filter("cache_key IS NOT NULL").select(
        "cache_key", "seq", state, *extra_cols
    )


def get_current_entries(cache_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest state of each key in the cache log, excluding deleted keys."""
    latest = last_per_key(get_log_states(cache_log, *extra_cols), ["cache_key"], "seq")
    return latest.filter("seniority IS NOT NULL")


def label_from_cache(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``cache_key`` and ``matched``; on a cache hit, use the cached level even if it is 0."""
    return probe_cache(with_cache_key(postings), entries, build_seniority_enrichment())


def count_by_level(
    postings: DataFrame, entries: DataFrame, *group_cols: str
) -> DataFrame:
    """Count postings by level; much cheaper than :func:`label_from_cache` for count-only reports.

    Postings are aggregated by key, input level and ``group_cols`` before the cache join. The result
    has those columns, ``postings``, ``own_seniority``, ``cached_seniority`` and ``seniority``.
    """
    own_seniority = F.col("seniority").alias("own_seniority")
    counts = (
        with_cache_key(postings)
        .groupBy("cache_key", own_seniority, *group_cols)
        .agg(F.count("*").alias("postings"))
    )
    cached_levels = entries.selectExpr("cache_key", "seniority AS cached_seniority")
    return counts.join(cached_levels, "cache_key", "left").withColumn(
        "seniority", F.coalesce("cached_seniority", "own_seniority")
    )


def clear_scrape_details(postings: DataFrame, is_cache_hit: Column) -> DataFrame:
    """Set ``scraped_on`` and ``uuid`` to null on cache hits, as downstream consumers expect."""
    scrape_cols = ("scraped_on", "uuid")
    return postings.withColumns(
        {name: F.when(~is_cache_hit, F.col(name)) for name in scrape_cols}
    )


def with_reason_if_unresolved(enriched: DataFrame) -> DataFrame:
    """Add a failure ``reason`` and restore the input level for postings still at level 0."""
    is_unresolved = ~is_resolved()
    reason = F.when(F.col("outcome") == BAD_REQUEST, BAD_REQUEST).otherwise(
        "lookup_failed"
    )
    seniority = F.when(is_unresolved, F.col("own_seniority")).otherwise(
        F.col("seniority")
    )
    return enriched.withColumns(
        {"reason": F.when(is_unresolved, reason), "seniority": seniority}
    )
