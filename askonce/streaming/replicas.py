"""Run concurrent enrichment streams that each read one input partition and share a cache.

An upstream query decodes the feed and partitions it by cache key. Each key belongs to one replica,
so the replicas can call the service concurrently without locking or paying for the same key twice.
Each replica has its own checkpoint and outputs, and fails and recovers independently.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askonce.operators.reduce import first_per_key
from askonce.schemas import POSTING_FIELDS, TABLE_SCHEMAS
from askonce.seniority import (
    decode_postings,
    with_cache_key,
    open_cache,
    decode_keeping_invalid_payloads,
)
from askonce.settings import Settings, load_settings
from askonce.sources.cache_store import CacheStore
from askonce.sources.folders import make_folder
from askonce.sources.replay import replay
from askonce.sources.tables import read_table, get_stream_path
from askonce.sources.topics import UNBOUNDED_BATCH_OPTIONS, read_feed, read_published
from askonce.sources.workspace import new_workspace_path
from askonce.streaming.feed import DRY_RUN_SETTINGS, FeedEnrichment, read_cache_feed
from askonce.streaming.runner import await_all, build_stream_writer


class ReplicaGroup:
    """A group of :class:`FeedEnrichment` streams. Keep ``count`` the same across restarts.

    The configured rate limit is split evenly across the replicas.
    """

    def __init__(self, cache: CacheStore, path: str, settings: Settings, count: int):
        rate_limit = settings["service"]["rate_limit"]
        if 0 < rate_limit < count:
            raise ValueError(
                f"a rate limit of {rate_limit} cannot be shared by {count} replicas"
            )
        replica_settings = settings | {
            "service": settings["service"] | {"rate_limit": rate_limit // count}
        }
        self.members = [
            FeedEnrichment(
                cache, f"{path}/replica-{replica_id}-of-{count}", replica_settings
            )
            for replica_id in range(count)
        ]
        self._dealt = f"{path}/dealt-to-{count}"
        self._settings = settings

    def start(
        self, feed_df: DataFrame, read_options: dict[str, str] | None = None
    ) -> list[StreamingQuery]:
        """Partition the feed and start the replicas, passing ``read_options`` to their file source.

        The first replica loads the configured cache feed into the shared cache before any starts.
        """
        spark = feed_df.sparkSession
        settings = self._settings
        poll_interval = settings["stream"]["poll"]
        records_path = f"{self._dealt}/records"
        decoded_df = with_cache_key(
            decode_keeping_invalid_payloads(feed_df), settings["stores"]["fold_keys"]
        )
        partition_key = F.when(
            F.col("reason").isNull(), F.xxhash64("cache_key")
        ).otherwise(F.col("seq"))
        partitioned_df = decoded_df.withColumn(
            "replica", F.pmod(partition_key, len(self.members))
        ).drop("cache_key")
        make_folder(spark, records_path)
        writer = build_stream_writer(
            partitioned_df, f"{self._dealt}/checkpoint", poll_interval
        ).partitionBy("replica")
        queries = [writer.start(records_path, "parquet")]
        if not poll_interval:
            queries[0].awaitTermination()
        options = {
            "path": records_path,
            "recursiveFileLookup": "false",
            **(read_options or {}),
        }
        records_df = read_feed(spark, "parquet", options, partitioned_df.schema)
        for replica_id, replica in enumerate(self.members):
            cache_feed_df = None if replica_id else read_cache_feed(spark, settings)
            queries.append(
                replica.start_decoded(
                    records_df.filter(f"replica = {replica_id}"), cache_feed_df
                )
            )
        return queries

    def enriched_postings(self) -> DataFrame:
        """Return the union of all replica outputs, with the ``replica`` that wrote each posting."""
        output_dfs = [
            replica.enriched_postings().withColumn("replica", F.lit(replica_id))
            for replica_id, replica in enumerate(self.members)
        ]
        return reduce(DataFrame.unionByName, output_dfs)


def enrich_concurrent_replicas(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Pre-warm a shared cache and enrich the full recorded feed with concurrent replicas."""
    cache_feed_config = {
        "format": "parquet",
        "options": {"path": get_stream_path(data_dir, "cache_feed")},
    }
    settings = load_settings(
        cache_feed=cache_feed_config,
        output={"keep_scrape_details": True},
        **DRY_RUN_SETTINGS,
    )
    return _run_replicas(spark, data_dir, settings, count).enriched_postings()


def cache_topic_handover(
    spark: SparkSession,
    data_dir: str,
    count: int = 3,
    deliveries: int = 1,
    service: dict | None = None,
) -> DataFrame:
    """Publish the replicas' paid service responses to a topic and reuse them in a later deployment.

    The first deployment enriches the raw feed and the second enriches the archived postings. They
    share only the cache topic. Returns the first published record per deployment and cache key.
    """
    topic_path = new_workspace_path(spark, "cache-topic")
    read_table(spark, data_dir, "cache_feed").write.parquet(f"{topic_path}/outside")
    topic_config = {"format": "parquet", "options": {"path": topic_path}}
    overrides = DRY_RUN_SETTINGS | {
        "cache_feed": topic_config,
        "service": service or DRY_RUN_SETTINGS["service"],
    }
    first_settings, second_settings = (
        load_settings(answers=topic_config | {"producer": producer}, **overrides)
        for producer in ("1", "2")
    )
    _run_replicas(spark, data_dir, first_settings, count, deliveries)

    workspace = new_workspace_path(spark, "next-deployment")
    second_deployment = FeedEnrichment(
        open_cache(spark, f"{workspace}/cache"), workspace, second_settings
    )
    valid_record_exprs = (
        "string(NULL) AS record_key",
        "binary(NULL) AS payload",
        "string(NULL) AS reason",
    )
    for (postings_df,) in replay(spark, data_dir, "postings", deliveries=deliveries):
        cache_feed_df = read_cache_feed(spark, second_settings)
        second_deployment.start_decoded(
            postings_df.selectExpr("*", *valid_record_exprs), cache_feed_df
        ).awaitTermination()

    published_dfs = [
        read_published(
            spark, f"{topic_path}/{deployment_id}", TABLE_SCHEMAS["cache_feed"]
        ).selectExpr(
            f"{deployment_id} AS deployment",
            "record_key AS cache_key",
            "seq",
            "payload",
        )
        for deployment_id in (1, 2)
    ]
    first_records_df = first_per_key(
        published_dfs[0].union(published_dfs[1]), ["deployment", "cache_key"], "seq"
    )
    return decode_postings(first_records_df).select(
        "deployment", "cache_key", *POSTING_FIELDS
    )


def _run_replicas(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    count: int,
    deliveries: int = 1,
) -> ReplicaGroup:
    workspace = new_workspace_path(spark, "replicas")
    replicas = ReplicaGroup(
        open_cache(spark, f"{workspace}/cache"), workspace, settings, count
    )
    for (feed_df,) in replay(spark, data_dir, "posting_feed", deliveries=deliveries):
        await_all(replicas.start(feed_df, UNBOUNDED_BATCH_OPTIONS))
    return replicas
