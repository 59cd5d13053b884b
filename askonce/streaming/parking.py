"""Buffer postings with an unknown level until the cache log supplies one, so none are dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askonce.functions.postings import is_known
from askonce.operators.ordered import asof_join
from askonce.schemas import POSTING_DDL, TABLE_SCHEMAS
from askonce.seniority import with_cache_key, get_log_states, open_cache
from askonce.sources.journal import Journal
from askonce.sources.pending import PendingTable
from askonce.sources.replay import get_last_positions, replay
from askonce.sources.workspace import new_workspace_path, scratch
from askonce.streaming.in_step import StreamAligner
from askonce.streaming.live_cache import LIVE_TABLES, probe_live_cache

_POSTING_SCHEMA = f"seq bigint, cache_key string, {POSTING_DDL}"


class PendingPostingBuffer:
    """Buffers level-0 postings in ``parked``, moving them to ``released`` once their key has a level.

    Level-0 updates and deletes do not release postings. Buffered postings never expire, and the
    service is never called.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.parked = PendingTable(
            spark, f"{path}/parked", _POSTING_SCHEMA, key="seq", spread_by="seq"
        )
        self.released = Journal(
            spark, f"{path}/released", f"{_POSTING_SCHEMA}, release_seq bigint"
        )
        self._cache = open_cache(spark, f"{path}/cache")
        schemas = [TABLE_SCHEMAS[name] for name in LIVE_TABLES]
        self._streams = StreamAligner(spark, path, schemas, self._advance)

    def start(
        self,
        postings: DataFrame,
        cache_log: DataFrame,
        poll: str | None = None,
        ends: Sequence[int | None] | None = None,
    ) -> StreamingQuery:
        """Start consuming the posting and cache log streams; see :meth:`StreamAligner.start`."""
        return self._streams.start([postings, cache_log], poll, ends)

    def history(self) -> DataFrame:
        """Return every posting ever buffered, with the log row that released it, if any."""
        released = self.released.read().select(
            "seq", "cache_key", "release_seq", "seniority"
        )
        pending = self.parked.read().select("seq", "cache_key")
        return released.unionByName(pending, allowMissingColumns=True)

    def _advance(self, postings: DataFrame, cache_log: DataFrame, label: str) -> None:
        with scratch(postings.sparkSession) as materialize:
            probed, updates = probe_live_cache(
                with_cache_key(postings), cache_log, self._cache, label, materialize
            )
            levels = get_log_states(self._cache.write(label, updates)).filter(
                is_known()
            )
            pending = self.parked.matching(levels.select("cache_key"), before=label)
            new_pending = probed.filter(~is_known()).selectExpr(
                *pending.columns, "true AS is_new"
            )
            candidates = materialize(
                pending.withColumn("is_new", F.lit(False)).unionByName(new_pending)
            )
            joined = materialize(
                asof_join(
                    candidates, levels, "cache_key", "seq", "release", forward=True
                )
            )
            rows_to_release = joined.filter("release IS NOT NULL").withColumns(
                {
                    "release_seq": F.col("release.seq"),
                    "seniority": F.col("release.seniority"),
                }
            )
            self.released.append(label, rows_to_release)
            rows_to_buffer = joined.filter("is_new AND release IS NULL").select(
                pending.columns
            )
            self.parked.change(
                label, rows_to_buffer, rows_to_release.filter("NOT is_new")
            )


def stream_park_and_release(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Buffer streamed postings until the log supplies their missing level, and return the history."""
    buffer = PendingPostingBuffer(spark, new_workspace_path(spark, "parking"))
    ends = get_last_positions(spark, data_dir, *LIVE_TABLES)
    for postings, cache_log in replay(
        spark, data_dir, *LIVE_TABLES, deliveries=deliveries
    ):
        buffer.start(postings, cache_log, ends=ends).awaitTermination()
    return buffer.history()
