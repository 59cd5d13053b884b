"""Process multiple streams in a shared ``seq`` order, regardless of micro-batch boundaries."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from askonce.sources.journal import Journal, KeyedTable
from askonce.sources.workspace import persisted
from askonce.streaming.runner import (
    demultiplex_batch,
    start_foreach_batch,
    multiplex_streams,
)

_NOTHING_YET, _ENDED = -(2**63), 2**63 - 1
_FLUSH_PREFIX = "flush-"


class StreamAligner:
    """Calls ``handler(*stream_batches, label)`` with the streams' rows in ascending ``seq`` ranges.

    Each stream's ``seq`` must increase from one micro-batch to the next. Rows are processed only up
    to the lowest of the streams' high-water marks, and the rest are buffered in a table under
    ``path``. An idle stream therefore blocks the others until it emits a row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Sequence[str],
        handler: Callable[..., object],
    ):
        self._schemas = [StructType.fromDDL(schema) for schema in schemas]
        self._nothing = multiplex_streams(
            [spark.read.schema(schema).parquet() for schema in self._schemas]
        )
        # Each write also includes one progress row with every stream's high-water mark.
        progress_schema = StructType.fromDDL("seq bigint, reached array<bigint>")
        buffer_schema = StructType([*self._nothing.schema, *progress_schema])
        self._held = KeyedTable(
            Journal(spark, f"{path}/held", buffer_schema), self._unreleased
        )
        self._checkpoint = f"{path}/checkpoint"
        self._handle = handler

    def start(
        self,
        streams: Sequence[DataFrame],
        poll: str | None = None,
        ends: Sequence[int | None] | None = None,
    ) -> StreamingQuery:
        """Start the query. A stream at its last position in ``ends`` no longer blocks the others.

        Without ``poll`` and ``ends``, the streams are assumed to end with the data available now.
        The call then blocks until that data and all buffered rows have been processed.
        """
        commits = self._held.journal.commits()
        if commits and commits[-1].label.startswith(_FLUSH_PREFIX):
            self._flush(commits[-1].label)

        def process_batch(batch_df: DataFrame, label: str) -> None:
            with persisted(batch_df):
                self._advance(
                    batch_df, label, lambda max_seqs: _mark_ended(max_seqs, ends)
                )

        typed_streams = [
            stream.to(schema) for stream, schema in zip(streams, self._schemas)
        ]
        query = start_foreach_batch(
            multiplex_streams(typed_streams), process_batch, self._checkpoint, poll
        )
        if not poll and ends is None:
            query.awaitTermination()
            if not self._held.read().filter("seq IS NOT NULL").isEmpty():
                self._flush(f"{_FLUSH_PREFIX}{uuid.uuid4().hex}")
        return query

    def _flush(self, label: str) -> None:
        """Process all buffered rows. A restart retries the flush unless its final write committed."""
        written = self._advance(
            self._nothing, label, lambda max_seqs: [max(max_seqs)] * len(max_seqs)
        )
        self._held.upsert(f"after-{label}", written.limit(0))

    def _advance(
        self,
        batch_df: DataFrame,
        label: str,
        adjust_max_seqs: Callable[[list[int]], list[int]],
    ) -> DataFrame:
        seq_cols = [F.col(name)["seq"] for name in batch_df.columns]
        new_rows = batch_df.withColumns(
            {"seq": F.coalesce(*seq_cols), "reached": _bigint_array(None)}
        )
        rows = self._held.read(before=label).unionByName(new_rows)
        max_seq_exprs = [
            F.greatest(
                F.max(seq_col), F.max(F.col("reached")[index]), F.lit(_NOTHING_YET)
            )
            for index, seq_col in enumerate(seq_cols)
        ]
        max_seqs = adjust_max_seqs(list(rows.agg(*max_seq_exprs).first()))
        is_ready = F.col("seq") <= min(max_seqs)
        progress = batch_df.sparkSession.range(0, 1, 1, 1).select(
            _bigint_array(max_seqs).alias("reached")
        )
        rows_to_buffer = new_rows.filter(~is_ready).unionByName(
            progress, allowMissingColumns=True
        )
        written = self._held.upsert(label, rows_to_buffer)
        self._handle(
            *demultiplex_batch(rows.filter(is_ready).select(batch_df.columns)), label
        )
        return written

    @staticmethod
    def _unreleased(df: DataFrame) -> DataFrame:
        max_seqs = df.agg(F.max("reached")).first()[0]
        return df.filter(
            (F.col("seq") > min(max_seqs))
            | (F.col("reached") == _bigint_array(max_seqs))
        )


def _bigint_array(values: list[int] | None) -> Column:
    return F.lit(values).cast("array<bigint>")


def _mark_ended(max_seqs: list[int], ends: Sequence[int | None] | None) -> list[int]:
    if ends is None:
        return max_seqs
    return [
        _ENDED if end is None or max_seq >= end else max_seq
        for max_seq, end in zip(max_seqs, ends)
    ]
