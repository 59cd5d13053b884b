"""Streaming monitors for traffic, service health and delivery.

None of them sets a watermark, because late rows must still be counted at their event time. Each
maintains a table under its ``path`` that can be read at any time, during or after the stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askonce.functions.clock import (
    MINUTE,
    epoch_micros,
    floor_to,
    from_epoch_micros,
    hour_start,
)
from askonce.functions.postings import is_known
from askonce.operators.narrow import prefilter_by_keys
from askonce.operators.ordered import in_order
from askonce.operators.reduce import deduplicate_stream
from askonce.operators.skew import join_with_skew_handling, materialize_if_large
from askonce.plans.calls.log import FAILED_CONDITION
from askonce.plans.records.delivery import DELIVERED_CONDITION
from askonce.seniority import count_by_level, with_cache_key, label_from_cache
from askonce.sources.journal import Journal, KeyedTable
from askonce.sources.pending import PendingTable
from askonce.sources.replay import replay
from askonce.sources.tables import read_table
from askonce.sources.workspace import new_workspace_path, persisted
from askonce.streaming.runner import start_foreach_batch, start_stateful_foreach_batch

ALERT_WINDOW = "60 minutes"
ALERT_SLIDE = "15 minutes"
MIN_FAILURES = 2
BURST_GAP = MINUTE
DELIVERY_DEADLINE = MINUTE


class HitRateMonitor:
    """Tracks the hourly hit rate of postings against a static cache."""

    _COUNTS = ("postings", "hits", "passthroughs")

    def __init__(self, spark: SparkSession, path: str):
        schema = "hour_start timestamp_ntz, postings bigint, hits bigint, passthroughs bigint"
        self._hours = KeyedTable(Journal(spark, f"{path}/hours", schema), self._add_up)
        self._checkpoint = f"{path}/checkpoint"

    def start(
        self, postings: DataFrame, cache_entries: DataFrame, poll: str | None = None
    ) -> StreamingQuery:
        """Start counting hits for a stream of postings against ``cache_entries``.

        A stream-static join would send all of a hot key's postings to one task, so each batch is
        pre-aggregated by key and its hourly counts are added to the table.
        """

        def update_counts(batch_df: DataFrame, label: str) -> None:
            cached = prefilter_by_keys(cache_entries, batch_df.select("cache_key"))
            counts = count_by_level(batch_df, cached, "hour_start").selectExpr(
                "*",
                "if(cached_seniority != 0, postings, 0) AS hits",
                "if(cached_seniority IS NULL AND own_seniority != 0, postings, 0) AS passthroughs",
            )
            self._hours.upsert(label, self._add_up(counts))

        postings_with_hour = with_cache_key(postings).withColumn(
            "hour_start", hour_start("produced_at")
        )
        projected = postings_with_hour.select(
            "cache_key", "company", "title", "seniority", "hour_start"
        )
        return start_foreach_batch(projected, update_counts, self._checkpoint, poll)

    def read(self) -> DataFrame:
        """Return the hits, pass-throughs, misses and hit rate per hour so far."""
        return self._hours.read().selectExpr(
            "*",
            "postings - hits - passthroughs AS misses",
            "hits / postings AS hit_rate",
        )

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start").agg(
            *[F.sum(name).alias(name) for name in self._COUNTS]
        )


class FailureRateMonitor:
    """Detects one-hour sliding windows in which most service calls failed."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "window_start timestamp_ntz, window_end timestamp_ntz,"
            " calls bigint, failed_calls bigint"
        )
        self._windows = KeyedTable(
            Journal(spark, f"{path}/windows", schema), self._add_up
        )
        self._checkpoint = f"{path}/checkpoint"

    def start(self, calls: DataFrame, poll: str | None = None) -> StreamingQuery:
        """Start consuming a stream of logged calls, in which duplicates may arrive at any time."""
        outcomes = calls.selectExpr(
            "call_id", "sent_at", f"int({FAILED_CONDITION}) AS failed_calls"
        )

        def update_counts(new_calls: DataFrame, label: str) -> None:
            windowed = new_calls.withColumn(
                "window", F.window("sent_at", ALERT_WINDOW, ALERT_SLIDE)
            )
            counts = windowed.selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "1 AS calls",
                "*",
            )
            self._windows.upsert(label, self._add_up(counts))

        unique_calls = deduplicate_stream(outcomes, ["call_id"], "sent_at")
        return start_stateful_foreach_batch(
            unique_calls, update_counts, self._windows.journal, self._checkpoint, poll
        )

    def read(self) -> DataFrame:
        """Return the windows with an active alert. Late-arriving successful calls can clear one."""
        alert_condition = f"failed_calls >= {MIN_FAILURES} AND 2 * failed_calls > calls"
        return self._windows.read().filter(alert_condition)

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "window_end").agg(
            F.sum("calls").alias("calls"), F.sum("failed_calls").alias("failed_calls")
        )


class MissBurstMonitor:
    """Sessionizes each key's cache misses into bursts, with gaps of at most ``BURST_GAP``.

    A session window would need a watermark and would merge a hot key in one task. Instead, misses
    are aggregated into time buckets one gap wide. All misses in a bucket belong to one burst, and
    buckets can be updated in any order, so a late posting can still merge two bursts.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "cache_key string, first_us bigint, last_us bigint, misses bigint"
        self._slots = KeyedTable(Journal(spark, f"{path}/slots", schema), self._by_slot)
        self._checkpoint = f"{path}/checkpoint"

    def start(
        self, postings: DataFrame, cache_entries: DataFrame, poll: str | None = None
    ) -> StreamingQuery:
        """Start monitoring a stream of postings for misses against ``cache_entries``."""

        def record_misses(batch_df: DataFrame, label: str) -> None:
            cached = prefilter_by_keys(cache_entries, batch_df.select("cache_key"))
            produced_us = epoch_micros("produced_at")
            misses = label_from_cache(batch_df, cached).filter(~is_known())
            intervals = misses.withColumns(
                {"first_us": produced_us, "last_us": produced_us, "misses": F.lit(1)}
            )
            self._slots.upsert(label, self._by_slot(intervals))

        projected = with_cache_key(postings).drop(
            "location", "scraped_on", "url", "uuid"
        )
        return start_foreach_batch(projected, record_misses, self._checkpoint, poll)

    def read(self) -> DataFrame:
        """Return the bursts of two or more misses so far, including those still open."""
        is_burst_start = F.expr(
            f"int((first_us - previous_us <= {BURST_GAP}) IS NOT TRUE)"
        )
        return (
            in_order(
                materialize_if_large(self._slots.read()), ["cache_key"], ["first_us"]
            )
            .previous("previous_us", F.col("last_us"))
            .running_sum("burst", is_burst_start)
            .rows.groupBy("cache_key", "burst")
            .agg(
                from_epoch_micros(F.min("first_us")).alias("started_at"),
                from_epoch_micros(F.max("last_us")).alias("ended_at"),
                F.sum("misses").alias("misses"),
            )
            .filter("misses > 1")
            .drop("burst")
        )

    @staticmethod
    def _by_slot(intervals: DataFrame) -> DataFrame:
        time_bucket = floor_to(F.col("first_us"), BURST_GAP).alias("slot")
        return intervals.groupBy("cache_key", time_bucket).agg(
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
            F.sum("misses").alias("misses"),
        )


class DeliveryTimeoutMonitor:
    """Tracks postings without a successful delivery receipt within the deadline.

    The deadline applies in both directions to allow for clock skew. Spark's stream-stream outer
    join needs a watermark, so postings and receipts are instead buffered in a table and evicted
    once matched. Only the few unmatched rows are retained.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "seq bigint, produced_at timestamp_ntz, cache_key string, acked_at timestamp_ntz"
        self._unmatched = PendingTable(
            spark, f"{path}/unmatched", schema, "seq", "acked_at"
        )
        self._checkpoint = f"{path}/checkpoint"

    def start(
        self, postings: DataFrame, receipts: DataFrame, poll: str | None = None
    ) -> StreamingQuery:
        """Start consuming both streams. Either may lag the other by any amount."""
        sent = with_cache_key(postings).select("seq", "produced_at", "cache_key")
        acked = receipts.filter(DELIVERED_CONDITION).selectExpr(
            "posting_seq AS seq", "acked_at"
        )
        events = sent.unionByName(acked, allowMissingColumns=True)
        return start_foreach_batch(events, self._match, self._checkpoint, poll)

    def read(self) -> DataFrame:
        """Return the postings with no confirmed on-time delivery."""
        return self._unmatched.read().filter("acked_at IS NULL").drop("acked_at")

    def _match(self, batch_df: DataFrame, label: str) -> None:
        receipts = batch_df.filter("acked_at IS NOT NULL").distinct()
        with persisted(
            batch_df.filter("acked_at IS NULL").unionByName(receipts)
        ) as new_events:
            events = self._unmatched.read(before=label, only=new_events).unionByName(
                new_events
            )
            with persisted(self._on_time(events)) as on_time_seqs:
                self._unmatched.update(label, new_events, cleared=on_time_seqs)

    @staticmethod
    def _on_time(events: DataFrame) -> DataFrame:
        postings = events.filter("acked_at IS NULL").select("seq", "produced_at")
        receipts = events.filter("acked_at IS NOT NULL").select("seq", "acked_at")
        delay_us = F.abs(epoch_micros("acked_at") - epoch_micros("produced_at"))
        joined = join_with_skew_handling(
            receipts, postings, ["seq"], spread_by="acked_at", how="inner"
        )
        return joined.filter(delay_us <= DELIVERY_DEADLINE).select("seq").distinct()


def stream_hit_rate(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Stream the postings against the cache snapshot and report its hourly hit rate."""
    monitor = HitRateMonitor(spark, new_workspace_path(spark, "hit-rate"))
    snapshot = read_table(spark, data_dir, "cache_snapshot")
    for (postings,) in replay(spark, data_dir, "postings", deliveries=deliveries):
        monitor.start(postings, snapshot).awaitTermination()
    return monitor.read()


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Stream the call log and alert on each one-hour sliding window in which most calls failed."""
    monitor = FailureRateMonitor(spark, new_workspace_path(spark, "failure-alerts"))
    for (calls,) in replay(spark, data_dir, "service_calls", deliveries=deliveries):
        monitor.start(calls).awaitTermination()
    return monitor.read()


def stream_miss_bursts(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Stream the postings and detect per-key miss bursts, which risk a cache stampede."""
    monitor = MissBurstMonitor(spark, new_workspace_path(spark, "miss-bursts"))
    snapshot = read_table(spark, data_dir, "cache_snapshot")
    for (postings,) in replay(spark, data_dir, "postings", deliveries=deliveries):
        monitor.start(postings, snapshot).awaitTermination()
    return monitor.read()


def stream_delivery_timeouts(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Stream postings and receipts together and flag postings not delivered within a minute."""
    monitor = DeliveryTimeoutMonitor(
        spark, new_workspace_path(spark, "delivery-timeouts")
    )
    for streams in replay(
        spark, data_dir, "postings", "output_receipts", deliveries=deliveries
    ):
        monitor.start(*streams).awaitTermination()
    return monitor.read()
