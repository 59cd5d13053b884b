"""Jobs that poll a bucket for new posting files and process each exactly once across restarts."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askonce.operators.enrich import enrich, is_resolved
from askonce.outputs import PostingOutput
from askonce.schemas import POSTING_DDL
from askonce.seniority import (
    STAND_IN_SERVICE,
    clear_scrape_details,
    create_cache_from_snapshot,
    prepare_for_enrichment,
    build_seniority_enrichment,
    decode_keeping_invalid_payloads,
)
from askonce.service.client import Service
from askonce.sources.bucket import LINE_SCHEMA, Bucket, restore_bucket
from askonce.sources.cache_store import CacheStore
from askonce.sources.journal import Journal
from askonce.sources.tables import read_table, read_tables
from askonce.sources.workspace import new_workspace_path, persisted
from askonce.streaming.runner import EVERY_MINUTE, start_foreach_batch

HIDDEN_NAME = "hidden_name"

_LINE_LOCATION_SCHEMA = "file_path string, line_no int"


class FileIngest:
    """Load valid lines into the typed ``output`` table, with their file path and line number."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self.output = Journal(
            spark, f"{path}/output", f"{_LINE_LOCATION_SCHEMA}, {POSTING_DDL}"
        )

    def start(self, bucket: Bucket, poll: str | None = EVERY_MINUTE) -> StreamingQuery:
        """Start polling the bucket. With ``poll=None``, process the available files and stop."""
        return _start_postings_stream(bucket, self._append, self._path, poll)

    def _append(self, postings_df: DataFrame, label: str) -> None:
        self.output.append(label, postings_df)


class FileEnrichment:
    """Enrich valid lines in arrival order and write them to ``output`` as JSON Lines files."""

    def __init__(
        self,
        cache: CacheStore,
        service: Service,
        path: str,
        normalize_keys: bool = False,
    ):
        self._cache = cache
        self._service = service
        self._fold_keys = normalize_keys
        self._path = path
        self.output = PostingOutput(
            cache.log.spark, f"{path}/output", _LINE_LOCATION_SCHEMA, "json"
        )

    def start(self, bucket: Bucket, poll: str | None = EVERY_MINUTE) -> StreamingQuery:
        """Start polling the bucket. With ``poll=None``, process the available files and stop."""
        return _start_postings_stream(bucket, self._enrich, self._path, poll)

    def _enrich(self, postings_df: DataFrame, label: str) -> None:
        arrival_order = F.struct("landed_us", "file_path", "line_no")
        prepared_df = prepare_for_enrichment(postings_df, self._fold_keys).withColumn(
            "arrival", arrival_order
        )
        spec = build_seniority_enrichment(order="arrival")
        enriched_df = enrich(prepared_df, spec, self._cache, self._service, label)
        is_cache_hit = F.col("matched") & is_resolved()
        self.output.append(label, clear_scrape_details(enriched_df, is_cache_hit))


def open_line_quarantine(spark: SparkSession, path: str) -> Journal:
    """Open the quarantine table under ``path``: invalid lines with file, line number and reason.

    A file that Spark cannot read because of its name is recorded as one row with a null line.
    """
    return Journal(spark, f"{path}/quarantine", f"{LINE_SCHEMA}, reason string")


def file_ingest(spark: SparkSession, data_dir: str, deliveries: int = 1) -> DataFrame:
    """Replay archived files into a bucket and load their postings into a typed table."""
    job = FileIngest(spark, new_workspace_path(spark, "file-ingest"))
    for bucket in restore_bucket(
        read_table(spark, data_dir, "bucket_files"), deliveries
    ):
        job.start(bucket, poll=None).awaitTermination()
    return job.output.read()


def enrich_bucket_files(
    spark: SparkSession,
    data_dir: str,
    service: Service = STAND_IN_SERVICE,
    deliveries: int = 1,
) -> DataFrame:
    """Replay archived files through bucket-to-bucket enrichment with a snapshot-seeded cache."""
    archive_df, snapshot_df = read_tables(
        spark, data_dir, "bucket_files", "cache_snapshot"
    )
    workspace = new_workspace_path(spark, "file-enrichment")
    job = FileEnrichment(
        create_cache_from_snapshot(snapshot_df, f"{workspace}/cache"),
        service,
        workspace,
    )
    for bucket in restore_bucket(archive_df, deliveries):
        job.start(bucket, poll=None).awaitTermination()
    return job.output.enriched().drop("outcome")


def _start_postings_stream(
    bucket: Bucket,
    batch_handler: Callable[[DataFrame, str], None],
    path: str,
    poll: str | None,
) -> StreamingQuery:
    quarantine = open_line_quarantine(bucket.spark, path)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with bucket.numbered(batch_df) as lines_df, persisted(
            decode_keeping_invalid_payloads(lines_df, "line")
        ) as decoded_df:
            quarantine.append(label, decoded_df.filter("reason IS NOT NULL"))
            batch_handler(
                decoded_df.filter("reason IS NULL").drop("line", "reason"), label
            )
        if poll:
            _quarantine_hidden_files(bucket, quarantine)

    _quarantine_hidden_files(bucket, quarantine)
    return start_foreach_batch(
        bucket.watch(), process_batch, f"{path}/checkpoint", poll
    )


def _quarantine_hidden_files(bucket: Bucket, quarantine: Journal) -> None:
    if paths := bucket.hidden_paths():
        rows = [(path, None, None, HIDDEN_NAME) for path in paths]
        hidden_df = bucket.spark.createDataFrame(rows, quarantine.schema)
        quarantined_df = quarantine.read().filter(F.col("reason") == HIDDEN_NAME)
        if not (
            new_df := hidden_df.join(quarantined_df, "file_path", "left_anti")
        ).isEmpty():
            quarantine.append(f"hidden-{uuid.uuid4().hex}", new_df)
