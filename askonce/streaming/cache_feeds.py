"""Keep persistent caches in sync with records from external producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askonce.operators.json_records import NULL_RECORD
from askonce.operators.reduce import last_per_key
from askonce.schemas import POSTING_FIELDS
from askonce.seniority import (
    create_cache_from_snapshot,
    decode_postings,
    get_log_states,
)
from askonce.session import run_concurrently
from askonce.sources.cache_store import CacheStore
from askonce.sources.journal import Journal, KeyedTable
from askonce.sources.replay import replay
from askonce.sources.tables import read_table
from askonce.sources.topics import REJECT_SCHEMA
from askonce.sources.workspace import new_workspace_path, persisted
from askonce.streaming.runner import start_foreach_batch


def apply_cache_records(
    decoded_df: DataFrame, cache: CacheStore, quarantine: Journal, label: str
) -> None:
    """Apply decoded records as upserts or deletes, quarantining invalid and null-key records.

    The record key determines the cache key, regardless of the company and title in the payload.
    """
    is_valid = F.expr(
        f"record_key IS NOT NULL AND (reason IS NULL OR reason = '{NULL_RECORD}')"
    )
    updates_df = decoded_df.filter(is_valid).selectExpr(
        "seq",
        "produced_at AS written_at",
        "record_key AS cache_key",
        f"if(reason IS NULL, struct({', '.join(POSTING_FIELDS)}), NULL) AS posting",
    )
    reason = F.expr(f"coalesce(nullif(reason, '{NULL_RECORD}'), 'no_key')")
    run_concurrently(
        decoded_df.sparkSession,
        lambda: cache.follow_feed(label, updates_df),
        lambda: quarantine.append(
            label, decoded_df.filter(~is_valid).withColumn("reason", reason)
        ),
    )


def open_cache_quarantine(spark: SparkSession, path: str) -> Journal:
    """Open the table of invalid and null-key records rejected by the prewarm stream at ``path``."""
    return Journal(spark, f"{path}/quarantine", REJECT_SCHEMA)


def start_prewarm(
    feed_df: DataFrame, cache: CacheStore, path: str, poll: str | None = None
) -> StreamingQuery:
    """Stream raw records into the cache, storing the checkpoint and quarantine under ``path``."""
    quarantine = open_cache_quarantine(feed_df.sparkSession, path)

    def process_batch(decoded_df: DataFrame, label: str) -> None:
        with persisted(decoded_df):
            apply_cache_records(decoded_df, cache, quarantine, label)

    return start_foreach_batch(
        decode_postings(feed_df), process_batch, f"{path}/checkpoint", poll
    )


class CacheMirror:
    """Maintain the latest state per key from a cache log whose rows may arrive out of order.

    Deleted keys keep a tombstone so that a late-arriving older value cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        journal = Journal(
            spark, f"{path}/table", "cache_key string, seq bigint, seniority int"
        )
        self._table = KeyedTable(journal, self._latest)

    def start(self, log_df: DataFrame, poll: str | None = None) -> StreamingQuery:
        """Start a streaming query that upserts log rows into the mirror."""

        def upsert_batch(states_df: DataFrame, label: str) -> None:
            self._table.upsert(label, self._latest(states_df))

        return start_foreach_batch(
            get_log_states(log_df), upsert_batch, self._checkpoint, poll
        )

    def read(self) -> DataFrame:
        """Return the latest state of every key seen, including deleted keys."""
        states_df = self._table.read()
        return states_df.selectExpr(
            "cache_key", "seq", "seniority IS NULL AS deleted", "seniority"
        )

    @staticmethod
    def _latest(states_df: DataFrame) -> DataFrame:
        return last_per_key(states_df, ["cache_key"], "seq")


def cache_prewarm(spark: SparkSession, data_dir: str, deliveries: int = 1) -> DataFrame:
    """Stream external upserts and deletes into a copy of the snapshot to reduce service calls."""
    workspace = new_workspace_path(spark, "prewarm")
    cache = create_cache_from_snapshot(
        read_table(spark, data_dir, "cache_snapshot"), f"{workspace}/cache"
    )
    for (feed_df,) in replay(spark, data_dir, "cache_feed", deliveries=deliveries):
        start_prewarm(feed_df, cache, workspace).awaitTermination()
    return cache.entries("seniority").selectExpr(
        "cache_key", "seniority", "seq AS source_seq"
    )


def stream_cache_table(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Keep a latest-value table in sync with the streamed cache log for downstream jobs."""
    mirror = CacheMirror(spark, new_workspace_path(spark, "cache-mirror"))
    for (log_df,) in replay(spark, data_dir, "cache_log", deliveries=deliveries):
        mirror.start(log_df).awaitTermination()
    return mirror.read()
