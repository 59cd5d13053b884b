"""Validate and serialize keyed JSON records for topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.seniority import decode_postings, encode_postings, with_cache_key
from askonce.sources.tables import read_table
from askonce.sources.topics import MAX_RECORD_BYTES, record_bytes
from askonce.sources.workspace import new_workspace_path, store


def validate_and_route_records(feed: DataFrame, path: str) -> DataFrame:
    """Write each record to ``verdict=valid`` or ``verdict=rejected``, and return both partitions.

    Rejected records keep their key and raw payload for repair and replay. Valid records keep only
    their sequence number and key, so the two partitions still account for the whole feed.
    """
    validated = decode_postings(feed).selectExpr(
        "seq",
        "record_key",
        "if(reason IS NULL, NULL, payload) AS payload",
        "reason",
        "if(reason IS NULL, 'valid', 'rejected') AS verdict",
    )
    return store(validated, path, "verdict")


def forward_within_limit(
    records: DataFrame, path: str, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Write records unchanged to ``verdict=accepted`` or, if oversized, ``verdict=rejected``.

    Size is checked before writing, so write errors need not be caught: any that occur are
    unexpected and fail the job.
    """
    verdict = F.when(record_bytes() <= max_bytes, "accepted").otherwise("rejected")
    validated = records.withColumns(
        {"record_bytes": record_bytes(), "verdict": verdict}
    )
    return store(validated, path, "verdict")


def json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed feed records with their raw payload and rejection reason for repair."""
    feed = read_table(spark, data_dir, "posting_feed")
    rejects = validate_and_route_records(
        feed, new_workspace_path(spark, "quarantine")
    ).filter("verdict = 'rejected'")
    return rejects.selectExpr(
        "seq", "bigint(octet_length(payload)) AS payload_bytes", "reason"
    )


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write postings as keyed JSON records for a topic, and return them with string payloads."""
    records = encode_postings(with_cache_key(read_table(spark, data_dir, "postings")))
    stored = store(records, new_workspace_path(spark, "records"))
    return stored.withColumn("payload", F.col("payload").cast("string"))


def oversize_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the feed to a size-limited sink, quarantining oversized records instead of failing."""
    feed = read_table(spark, data_dir, "posting_feed")
    stored = forward_within_limit(feed, new_workspace_path(spark, "forwarded"))
    return stored.selectExpr("seq", "record_bytes", "verdict = 'accepted' AS accepted")
