"""Start streaming queries with idempotent micro-batch processing."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from askonce.session import temporary_defaults
from askonce.sources.folders import create_marker, list_names
from askonce.sources.journal import Journal

EVERY_MINUTE = "1 minute"

# These jobs must never evict a key, so keep state on disk rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_stream_writer(
    stream_df: DataFrame, checkpoint_path: str, poll_interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every ``poll_interval``, or uses ``availableNow`` if unset."""
    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    return stream_df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    checkpoint_path: str,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_label)`` with the new or updated rows of each micro-batch.

    A retried batch gets the same label, so journals skip writes they have already committed. Batch
    IDs start at 0 for every checkpoint, so the label also includes a per-checkpoint stream ID to
    avoid collisions with an earlier stream's writes.
    """
    stream_id = _stream_id(stream_df.sparkSession, checkpoint_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, f"{stream_id}-{batch_id}")

    return (
        build_stream_writer(stream_df, checkpoint_path, poll_interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def start_stateful_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    journal: Journal,
    checkpoint_path: str,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, for a stateful stream that writes to a single journal.

    The state store only commits when a batch is fully evaluated, so a batch that was already
    written to ``journal`` before a crash is still evaluated against the ``noop`` sink.
    """

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if journal.holds(batch_label):
            batch_df.write.mode("append").format("noop").save()
        else:
            handler(batch_df, batch_label)

    with temporary_defaults(stream_df.sparkSession, _ROCKSDB_STATE_CONF):
        return start_foreach_batch(
            stream_df, process_batch, checkpoint_path, poll_interval
        )


def multiplex_streams(streams: Sequence[DataFrame]) -> DataFrame:
    """Union the streams, with one struct column per stream, so they can share a checkpoint."""
    wrapped_dfs = [
        df.select(F.struct("*").alias(f"part{i}")) for i, df in enumerate(streams)
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), wrapped_dfs
    )


def demultiplex_batch(batch_df: DataFrame) -> list[DataFrame]:
    """Split a micro-batch from :func:`multiplex_streams` into one DataFrame per input stream."""
    return [
        batch_df.filter(f"{column} IS NOT NULL").select(f"{column}.*")
        for column in batch_df.columns
    ]


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, stopping all of them if the wait raises an error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _stream_id(spark: SparkSession, checkpoint_path: str) -> str:
    identity_dir = f"{checkpoint_path}/identity"
    if not list_names(spark, identity_dir):
        create_marker(spark, f"{identity_dir}/{uuid.uuid4().hex}")
    return list_names(spark, identity_dir)[-1]
