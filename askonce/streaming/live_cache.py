"""Enrich postings while other writers concurrently upsert and delete cache entries.

Postings and cache records are aligned on a shared ``seq`` order, and each posting must see exactly
the records that precede it. Every record starts a new version (``era``) of its key. Within each
version the usual rule applies: the first miss triggers a lookup and later postings reuse the result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askonce.functions.postings import level
from askonce.operators.enrich import apply_answers, ask, select_first_misses
from askonce.operators.ordered import asof_join
from askonce.operators.reduce import last_per_key
from askonce.operators.skew import is_small, join_with_skew_handling
from askonce.outputs import PostingOutput
from askonce.schemas import TABLE_SCHEMAS
from askonce.seniority import (
    STAND_IN_SERVICE,
    prepare_for_enrichment,
    get_log_states,
    open_cache,
    build_seniority_enrichment,
)
from askonce.service.client import Service
from askonce.sources.cache_store import SERVICE, CacheStore
from askonce.sources.replay import get_last_positions, replay
from askonce.sources.workspace import new_workspace_path, persisted, scratch
from askonce.streaming.in_step import StreamAligner

LIVE_TABLES = ("postings", "cache_log")

# Sentinel version (``era``) for the cache state that predates the micro-batch.
_PRE_BATCH_SEQ = -(2**63)


def probe_live_cache(
    postings: DataFrame,
    cache_log: DataFrame,
    cache: CacheStore,
    label: str,
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Look up each keyed posting in the cache as of its ``seq``, applying the batch's log rows.

    Returns the postings, each with its point-in-time level, ``matched`` and ``era``, and the log
    rows to add to the cache. Rows that are no newer than their key's stored state, such as
    duplicates from an earlier batch, have no effect on either.

    Reused intermediate results go through ``materialize``, so the cache is merged only once.
    """
    cache_log = cache_log.filter("cache_key IS NOT NULL")
    if is_large := not is_small(cache_log):
        # Duplicate rows share a seq, so salting cannot spread them across partitions.
        cache_log = cache_log.distinct()
    keys = postings.select("cache_key").unionByName(cache_log.select("cache_key"))
    stored = cache.latest("seniority", before=label, only=keys)
    stored = stored if is_small(stored) else materialize(stored)
    from_service_expr = f"source = '{SERVICE}' AS asked"
    stored_seqs = stored.selectExpr("cache_key", "seq AS stored_seq", from_service_expr)
    updates = (
        join_with_skew_handling(cache_log, stored_seqs, ["cache_key"], spread_by="seq")
        .filter(
            "stored_seq IS NULL OR seq > stored_seq OR (seq = stored_seq AND asked)"
        )
        .select(*cache_log.columns, F.lit("log").alias("source"))
    )
    updates = materialize(updates) if is_large else updates
    initial_versions = stored.select(
        "cache_key",
        F.lit(_PRE_BATCH_SEQ).alias("seq"),
        F.when(~F.col("deleted"), level()).alias("seniority"),
    )
    versions = initial_versions.unionByName(get_log_states(updates))
    probed = asof_join(postings, versions, "cache_key", "seq", "entry")
    asof_cols = {
        "matched": F.expr("entry.seniority IS NOT NULL"),
        "seniority": F.coalesce("entry.seniority", "seniority"),
        "era": F.coalesce("entry.seq", F.lit(_PRE_BATCH_SEQ)),
    }
    return probed.withColumns(asof_cols).drop("entry"), updates


class LiveEnrichment:
    """The live-cache enrichment job, with its checkpoint and ``output`` under ``path``."""

    def __init__(self, cache: CacheStore, service: Service, path: str):
        self.output = PostingOutput(cache.log.spark, f"{path}/output")
        self._cache = cache
        self._service = service
        schemas = [TABLE_SCHEMAS[name] for name in LIVE_TABLES]
        self._streams = StreamAligner(cache.log.spark, path, schemas, self._enrich)

    def start(
        self,
        postings: DataFrame,
        cache_log: DataFrame,
        poll: str | None = None,
        ends: Sequence[int | None] | None = None,
    ) -> StreamingQuery:
        """Start consuming the posting and cache log streams; see :meth:`StreamAligner.start`."""
        return self._streams.start([postings, cache_log], poll, ends)

    def _enrich(self, postings: DataFrame, cache_log: DataFrame, label: str) -> None:
        with scratch(postings.sparkSession) as materialize:
            probed, updates = probe_live_cache(
                prepare_for_enrichment(postings),
                cache_log,
                self._cache,
                label,
                materialize,
            )
            self._answer(probed, updates, label)

    def _answer(self, probed: DataFrame, updates: DataFrame, label: str) -> None:
        cache = self._cache
        spec = build_seniority_enrichment()
        with persisted(probed), persisted(
            select_first_misses(probed, spec, ["era"])
        ) as misses:
            # A call made now is newer than every record in the batch, so it covers all versions of a
            # key. It is logged at the last miss, the only one that a later batch could depend on.
            responses = ask(
                last_per_key(misses, ["cache_key"], "seq"), self._service, spec
            )
            records = cache.answer_records(responses, "seq")
            written = cache.write(
                label, records.unionByName(updates, allowMissingColumns=True)
            )
            levels = cache.askers(written, probed.schema["seq"], "seniority").drop(
                "seq"
            )
            miss_keys = misses.select("cache_key", "era", "seq")
            results = join_with_skew_handling(
                miss_keys, levels, ["cache_key"], spread_by="seq"
            )
            self.output.append(label, apply_answers(probed, results, spec, ["era"]))


def enrich_live_cache(
    spark: SparkSession,
    data_dir: str,
    service: Service = STAND_IN_SERVICE,
    deliveries: int = 1,
) -> DataFrame:
    """Enrich streamed postings while applying upserts and deletes from the cache log stream."""
    workspace = new_workspace_path(spark, "live-enrichment")
    job = LiveEnrichment(open_cache(spark, f"{workspace}/cache"), service, workspace)
    ends = get_last_positions(spark, data_dir, *LIVE_TABLES)
    for postings, cache_log in replay(
        spark, data_dir, *LIVE_TABLES, deliveries=deliveries
    ):
        job.start(postings, cache_log, ends=ends).awaitTermination()
    return job.output.enriched().select("seq", "cache_key", "seniority", "outcome")
