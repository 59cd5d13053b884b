"""Pre-enrichment steps: decode the feed, deduplicate postings and enqueue cache misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askonce.functions.postings import is_lookup_eligible, level
from askonce.functions.urls import last_path_segment
from askonce.operators.json_records import encode_json
from askonce.operators.narrow import prefilter_by_keys
from askonce.operators.reduce import deduplicate_stream
from askonce.schemas import POSTING_FIELDS, TABLE_SCHEMAS
from askonce.seniority import decode_postings, with_cache_key
from askonce.sources.folders import make_folder
from askonce.sources.journal import Journal
from askonce.sources.replay import replay
from askonce.sources.tables import read_table
from askonce.sources.workspace import new_workspace_path, persisted
from askonce.streaming.runner import (
    demultiplex_batch,
    start_stateful_foreach_batch,
    multiplex_streams,
    build_stream_writer,
)

QUEUE_SCHEMA = (
    "cache_key string, seq bigint, request_id string, company string, title string"
)


def start_decoding(
    feed: DataFrame, path: str, poll: str | None = None
) -> StreamingQuery:
    """Append the valid postings of a raw feed to the Parquet table ``path/postings``."""
    valid = decode_postings(feed).filter("reason IS NULL")
    postings = valid.select("seq", "produced_at", *POSTING_FIELDS)
    make_folder(feed.sparkSession, f"{path}/postings")
    return build_stream_writer(postings, f"{path}/checkpoint", poll).start(
        f"{path}/postings", "parquet"
    )


def start_deduplication(
    postings: DataFrame, output: Journal, checkpoint: str, poll: str | None = None
) -> StreamingQuery:
    """Deduplicate postings on all seven fields with no time limit, keeping the first occurrence.

    The state holds only a SHA-256 of the fields and the first ``seq``, not the text. Full postings
    bypass the stateful operator and are semi-joined with the ``seq`` values it emits.
    """
    postings = postings.withColumn("seniority", level())
    digest = F.unhex(F.sha2(encode_json(POSTING_FIELDS), 256)).alias("digest")
    first_seqs = deduplicate_stream(
        postings.select(digest, "seq"), ["digest"], "seq"
    ).select("seq")

    def append_deduplicated(batch_df: DataFrame, label: str) -> None:
        with persisted(batch_df):
            batch_df.count()
            batch_postings, batch_first_seqs = demultiplex_batch(batch_df)
            output.append(
                label, batch_postings.join(batch_first_seqs, "seq", "left_semi")
            )

    return start_stateful_foreach_batch(
        multiplex_streams([postings, first_seqs]),
        append_deduplicated,
        output,
        checkpoint,
        poll,
    )


def start_queueing(
    postings: DataFrame,
    cache_entries: DataFrame,
    queue: Journal,
    checkpoint: str,
    poll: str | None = None,
) -> StreamingQuery:
    """Enqueue one request for each key that is a miss in the static ``cache_entries``.

    The posting that triggers the request depends on the cache: the first lookup-eligible one for a
    key cached as 0, or the first without its own level for an absent key. Both candidates are
    tracked so that the cache is joined per key rather than per posting.
    """
    candidates = (
        with_cache_key(postings)
        .filter(is_lookup_eligible())
        .selectExpr(
            "cache_key",
            "seq",
            "url",
            "company",
            "title",
            "explode(if(seniority = 0, array(0, NULL), array(0))) AS asks_if_cached",
        )
    )

    def enqueue_misses(batch_df: DataFrame, label: str) -> None:
        cached = cache_entries.selectExpr("cache_key", "seniority AS cached")
        probed = batch_df.join(
            prefilter_by_keys(cached, batch_df.select("cache_key")), "cache_key", "left"
        )
        misses = probed.filter("cached <=> asks_if_cached")
        queue.append(
            label, misses.withColumn("request_id", last_path_segment(F.col("url")))
        )

    first_candidates = deduplicate_stream(
        candidates, ["cache_key", "asks_if_cached"], "seq"
    )
    return start_stateful_foreach_batch(
        first_candidates, enqueue_misses, queue, checkpoint, poll
    )


def json_ingest(spark: SparkSession, data_dir: str, deliveries: int = 1) -> DataFrame:
    """Stream the raw feed into a typed table, skipping records that cannot be decoded."""
    workspace = new_workspace_path(spark, "json-ingest")
    for (feed,) in replay(spark, data_dir, "posting_feed", deliveries=deliveries):
        start_decoding(feed, workspace).awaitTermination()
    return spark.read.schema(TABLE_SCHEMAS["postings"]).parquet(f"{workspace}/postings")


def stream_drop_resends(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Stream the postings and drop redelivered duplicates."""
    workspace = new_workspace_path(spark, "resends")
    output = Journal(spark, f"{workspace}/output", TABLE_SCHEMAS["postings"])
    for (postings,) in replay(spark, data_dir, "postings", deliveries=deliveries):
        start_deduplication(
            postings, output, f"{workspace}/checkpoint"
        ).awaitTermination()
    return output.read()


def stream_request_queue(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Stream the postings and enqueue each key on its first miss against the cache snapshot."""
    snapshot = read_table(spark, data_dir, "cache_snapshot")
    workspace = new_workspace_path(spark, "request-queue")
    queue = Journal(spark, f"{workspace}/queue", QUEUE_SCHEMA)
    for (postings,) in replay(spark, data_dir, "postings", deliveries=deliveries):
        start_queueing(
            postings, snapshot, queue, f"{workspace}/checkpoint"
        ).awaitTermination()
    return queue.read()
