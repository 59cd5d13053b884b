"""End-to-end pipeline that turns raw posting records into keyed JSON records with a seniority."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askonce.operators.enrich import enrich
from askonce.schemas import POSTING_SCHEMA, POSTING_FIELDS, TABLE_SCHEMAS
from askonce.seniority import (
    clear_scrape_details,
    encode_postings,
    prepare_for_enrichment,
    open_cache,
    build_seniority_enrichment,
    decode_keeping_invalid_payloads,
    with_reason_if_unresolved,
)
from askonce.settings import Settings, build_service_from_settings, load_settings
from askonce.sources.cache_store import CacheStore
from askonce.sources.journal import Journal
from askonce.sources.replay import replay_tables
from askonce.sources.tables import get_stream_path
from askonce.sources.topics import (
    REJECT_SCHEMA,
    UNBOUNDED_BATCH_OPTIONS,
    publish,
    read_feed,
    record_bytes,
)
from askonce.sources.workspace import new_workspace_path, persisted
from askonce.streaming.cache_feeds import open_cache_quarantine, start_prewarm
from askonce.streaming.runner import start_foreach_batch

# Settings for a bounded run over recorded input, using a stub instead of the real service.
DRY_RUN_SETTINGS = {
    "service": {"client": "askonce.service.standins:KeyLengthStandIn"},
    "stream": {"poll": ""},
}

_ENRICHED_FILTER = "verdict = 'enriched'"


class FeedEnrichment:
    """A streaming enrichment job with its own checkpoint and outputs under ``path``.

    Every input record is written exactly once, to :meth:`output` or :meth:`rejects`. Both are
    partitions of one table, written in one pass and committed atomically. Rejects keep the record
    format, plus a reason (undecodable, unresolved or too large), so they can be replayed.
    """

    def __init__(self, cache: CacheStore, path: str, settings: Settings):
        spark = cache.log.spark
        schema = f"{REJECT_SCHEMA}, verdict string"
        self.records = Journal(
            spark, f"{path}/records", schema, partition_by=["verdict"]
        )
        self.cache_rejects = open_cache_quarantine(spark, f"{path}/prewarm")
        self.cache = cache
        self._path = path
        self._settings = settings
        self._service = build_service_from_settings(settings)
        for store in (cache.log, self.records, self.cache_rejects):
            store.create_if_missing()

    def start(
        self, postings: DataFrame, cache_feed: DataFrame | None = None
    ) -> StreamingQuery:
        """Enrich a stream of raw records; see :meth:`start_decoded`."""
        decoded = decode_keeping_invalid_payloads(
            postings.select("seq", "record_key", "payload")
        )
        return self.start_decoded(decoded, cache_feed)

    def start_decoded(
        self, decoded: DataFrame, cache_feed: DataFrame | None = None
    ) -> StreamingQuery:
        """Enrich a stream decoded by :func:`askonce.seniority.decode_keeping_invalid_payloads`.

        The cache feed's full backlog is loaded before the first posting. In polling mode, this is
        repeated before every micro-batch to avoid paid service calls for results already in the feed.
        """
        poll = self._settings["stream"]["poll"]

        def prewarm_cache() -> None:
            if cache_feed is not None:
                start_prewarm(
                    cache_feed, self.cache, f"{self._path}/prewarm"
                ).awaitTermination()

        def process_batch(batch_df: DataFrame, label: str) -> None:
            if poll:
                prewarm_cache()
            self._handle(batch_df, label)

        prewarm_cache()
        return start_foreach_batch(
            decoded, process_batch, f"{self._path}/checkpoint", poll
        )

    def output(self) -> DataFrame:
        """Return the records enriched so far: ``seq``, the cache key and the posting as JSON."""
        return self.records.read().filter(_ENRICHED_FILTER).drop("reason", "verdict")

    def rejects(self) -> DataFrame:
        """Return the records rejected so far, with their ``reason``."""
        return self.records.read().filter(f"NOT {_ENRICHED_FILTER}").drop("verdict")

    def enriched_postings(self) -> DataFrame:
        """Return the output so far, with the JSON payload parsed into posting columns."""
        posting = F.from_json(F.col("payload").cast("string"), POSTING_SCHEMA)
        records = self.output().withColumn("posting", posting)
        return records.selectExpr("seq", "record_key AS cache_key", "posting.*")

    def _handle(self, decoded: DataFrame, label: str) -> None:
        with persisted(decoded):
            written = self._enrich(decoded, label)
        if kafka_options := self._settings["output"]["kafka"]:
            publish(written.filter(_ENRICHED_FILTER), "kafka", kafka_options)
        if (sink := self._settings["answers"])["format"]:
            publish(
                self._answers(label), sink["format"], sink["options"], sink["producer"]
            )

    def _enrich(self, decoded: DataFrame, label: str) -> DataFrame:
        valid = decoded.filter("reason IS NULL")
        invalid = decoded.filter("reason IS NOT NULL")
        fold_keys = self._settings["stores"]["fold_keys"]
        postings = prepare_for_enrichment(
            valid.select("seq", *POSTING_FIELDS), fold_keys
        )
        enriched = enrich(
            postings, build_seniority_enrichment(), self.cache, self._service, label
        )
        encoded = self._encode(enriched)
        records = encoded.unionByName(invalid.select(encoded.columns))
        verdict = F.expr("if(reason IS NULL, 'enriched', 'rejected')")
        return self.records.append(label, records.withColumn("verdict", verdict))

    def _answers(self, label: str) -> DataFrame:
        """Encode a batch's service results, with the requesting postings, as cache feed records."""
        lookups = self.cache.log.history([label]).selectExpr(
            "seq", "written_at AS produced_at", "cache_key", "posting.*"
        )
        if not self._settings["output"]["keep_scrape_details"]:
            prior_entries = self.cache.entries("seniority", before=label, only=lookups)
            cached_keys = prior_entries.selectExpr("cache_key", "true AS matched")
            lookups = lookups.join(cached_keys, "cache_key", "left")
            lookups = clear_scrape_details(lookups, F.col("matched").isNotNull())
        return encode_postings(lookups, "produced_at")

    def _encode(self, enriched: DataFrame) -> DataFrame:
        """Encode postings, setting ``reason`` on rejects. Unresolved ones keep their input values."""
        options = self._settings["output"]
        postings = with_reason_if_unresolved(enriched)
        if not options["keep_scrape_details"]:
            postings = clear_scrape_details(postings, F.expr("matched AND resolved"))
        too_large = F.when(record_bytes() > options["max_record_bytes"], "too_large")
        records = encode_postings(postings, "reason")
        return records.withColumn("reason", F.coalesce("reason", too_large))


def open_feed_enrichment(spark: SparkSession, settings: Settings) -> FeedEnrichment:
    """Open the job and its stores under the configured root, creating any missing stores."""
    stores = settings["stores"]
    if not stores["root"]:
        raise ValueError("stores.root must name a folder that every executor can reach")
    cache = open_cache(spark, f"{stores['root']}/cache", stores["compact_after"])
    return FeedEnrichment(cache, stores["root"], settings)


def read_cache_feed(spark: SparkSession, settings: Settings) -> DataFrame | None:
    """Return the stream configured in the ``[cache_feed]`` section, if any."""
    section = settings["cache_feed"]
    if not section["format"]:
        return None
    return read_feed(
        spark, section["format"], section["options"], TABLE_SCHEMAS["cache_feed"]
    )


def start_feed_enrichment(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Start or resume the pipeline configured by ``settings``."""
    job = open_feed_enrichment(spark, settings)
    section = settings["postings"]
    if settings["stores"]["rebuild_cache_on_start"]:
        job.cache.compact()
    postings = read_feed(
        spark, section["format"], section["options"], TABLE_SCHEMAS["posting_feed"]
    )
    return job.start(postings, read_cache_feed(spark, settings))


def enrich_feed_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Replay the raw feed through the full pipeline and return the enriched postings."""
    stores = {"root": new_workspace_path(spark, "feed-enrichment")}
    cache_feed = {
        "format": "parquet",
        "options": {"path": get_stream_path(data_dir, "cache_feed")},
    }
    for (input_path,) in replay_tables(
        spark, data_dir, "posting_feed", deliveries=deliveries
    ):
        postings = {"options": {"path": input_path, **UNBOUNDED_BATCH_OPTIONS}}
        settings = load_settings(
            stores=stores, postings=postings, cache_feed=cache_feed, **DRY_RUN_SETTINGS
        )
        start_feed_enrichment(spark, settings).awaitTermination()
    return open_feed_enrichment(spark, settings).enriched_postings()
