"""File-based tables with exactly-once writes, using a label as the idempotency key.

``foreachBatch`` retries a batch after a crash, and a scheduler may rerun a batch job. To make
retries safe, each write goes to its own directory and is committed only once its marker exists::

    write_id=3f2a.../part-*.parquet
    _commits/0/0000000007.append.3f2a....<label>

A partial write has no marker and is invisible to readers; a write whose label is already committed
is skipped. Jobs may write concurrently under different labels, and may even share a position.

Committed writes are never modified or deleted. Reads are sped up by *summaries*: segments that
consolidate the writes in a range of positions. A summary records its write count and is used only
if that matches the commits in its range. If a slow writer later commits into the range, the summary
is ignored and no data is lost.
"""

import time
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from itertools import takewhile
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askonce.operators.narrow import prefilter_by_keys
from askonce.operators.skew import estimated_bytes
from askonce.sources.folders import (
    create_marker,
    list_names,
    make_folder,
    remove_owned_path,
)

COMMIT_COLUMN = "commit_no"
COMPACT_AFTER = 24

# Retention period for superseded summaries, so that in-flight reads can finish.
KEEP_SUPERSEDED_SECONDS = 3600

_WRITE_ID_COLUMN = "write_id"
_APPEND = "append"
_REPLACE = "replace"
_BUNDLE = "bundle"
_COMPACTION = "compaction"
# Commit positions per marker directory (page). Old pages are listed once and then cached.
_PAGE = 1000
# Bundle this many segments with equal write counts, if their total size is within the byte limit.
_BUNDLE_PIECES = 24
_BUNDLE_BYTES = 1 << 30


class JournalSegment(NamedTuple):
    """A data directory covering ``writes`` commits at positions ``first`` through ``last``."""

    first: int
    last: int
    writes: int
    kind: str
    write_id: str

    @property
    def folder(self) -> str:
        prefix = "_summaries/" if self.kind in (_BUNDLE, _COMPACTION) else ""
        return f"{prefix}{_WRITE_ID_COLUMN}={self.write_id}"


class Commit(NamedTuple):
    """A committed write. A ``replace`` supersedes all earlier writes."""

    position: int
    kind: str
    write_id: str
    label: str

    @property
    def piece(self) -> JournalSegment:
        return JournalSegment(self.position, self.position, 1, self.kind, self.write_id)


class Journal:
    """A table built from labelled, atomic writes. It reads as empty until the first commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self.partition_by = list(partition_by)
        self._in_old_pages: list[Commit] = []
        self._own_summaries: dict[JournalSegment, float] = {}

    def create_if_missing(self) -> None:
        """Create the table directory up front, so a bad path fails before any paid service call."""
        make_folder(self.spark, f"{self.path}/_commits")

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        cached, recent = self._in_old_pages, []
        while True:
            page = _next_position(recent or cached) // _PAGE
            page_commits = [
                Commit(int(position), *rest)
                for position, *rest in self._markers(page, 4)
            ]
            if _next_position(page_commits) // _PAGE <= page:
                return cached + recent + page_commits
            self._in_old_pages = cached = cached + recent
            recent = page_commits

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return _find_commit_index(self.commits(), label) is not None

    def pieces(self, before: str | None = None) -> list[JournalSegment]:
        """Return the fewest segments covering the table, now or before the given label's commit."""
        commits = self.commits()
        by_position = attrgetter("position")
        end = before and _find_commit_index(commits, before)
        end = len(commits) if end is None else end
        longest_summary_by_start = {}
        for summary in sorted(
            JournalSegment(*map(int, parts[:3]), *parts[3:])
            for parts in self._markers("sums", 5)
        ):
            start = bisect_left(commits, summary.first, key=by_position)
            if (
                start + summary.writes
                == bisect_right(commits, summary.last, key=by_position)
                <= end
            ):
                longest_summary_by_start[start] = summary
        index = next(
            (i for i in reversed(range(end)) if commits[i].kind == _REPLACE), 0
        )
        segments = []
        while index < end:
            segments.append(longest_summary_by_start.get(index, commits[index].piece))
            index += segments[-1].writes
        return segments

    def append(self, label: str, df: DataFrame) -> DataFrame:
        """Append rows unless the label is already committed, and return the label's stored rows."""
        stored_df = self._write_once(label, _APPEND, df)
        self._bundle()
        return stored_df

    def replace(self, label: str, df: DataFrame) -> DataFrame:
        """Like :meth:`append`, but the rows supersede all earlier writes."""
        return self._write_once(label, _REPLACE, df)

    def compact(self, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the :meth:`read_numbered` rows with ``merge_fn``, keeping concurrent writes."""
        if not _is_compacted(segments := self.pieces()):
            merged_df = merge_fn(self.read_numbered(segments))
            self._summarize(
                segments, _COMPACTION, merged_df.to(self.schema.toNullable())
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._load(self.pieces())

    def history(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Return all appended rows, including superseded ones, optionally filtered by label."""
        commits = [commit for commit in self.commits() if commit.kind == _APPEND]
        if labels is not None:
            escaped_labels = set(map(_escape_label, labels))
            commits = [commit for commit in commits if commit.label in escaped_labels]
        return self._load([commit.piece for commit in commits])

    def read_numbered(self, segments: Sequence[JournalSegment]) -> DataFrame:
        """Read segments with a ``commit_no`` column that increases with each write."""
        write_ids = ",".join(segment.write_id for segment in segments)
        commit_numbers = "".join(
            f", {segment.first << 16 | int(segment.write_id[:4], 16)}L"
            for segment in segments
        )
        commit_expr = (
            f"array(0L{commit_numbers})[find_in_set({_WRITE_ID_COLUMN}, '{write_ids}')]"
        )
        return self._load(
            segments, f"coalesce({COMMIT_COLUMN}, {commit_expr}) AS {COMMIT_COLUMN}"
        )

    def _markers(self, folder: int | str, num_fields: int) -> list[list[str]]:
        names = list_names(self.spark, f"{self.path}/_commits/{folder}")
        return [name.split(".", num_fields - 1) for name in names if name[0].isdigit()]

    def _load(self, segments: Sequence[JournalSegment], *extra_exprs: str) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(COMMIT_COLUMN, "long")
            .add(_WRITE_ID_COLUMN, "string")
        )
        reader = self.spark.read.format(self.file_format).schema(schema)
        paths = [f"{self.path}/{segment.folder}" for segment in segments]
        df = None
        for base_path in {path.rpartition("/")[0] for path in paths}:
            child_paths = [
                path for path in paths if path.rpartition("/")[0] == base_path
            ]
            group_df = reader.load(child_paths, basePath=base_path)
            df = group_df if df is None else df.unionByName(group_df)
        df = reader.load([]) if df is None else df
        return df.selectExpr(*[f"`{name}`" for name in self.schema.names], *extra_exprs)

    def _save(self, df: DataFrame, piece: JournalSegment) -> None:
        path = f"{self.path}/{piece.folder}"
        df.write.save(
            path,
            self.file_format,
            partitionBy=self.partition_by,
            ignoreNullFields=False,
        )

    def _write_once(self, label: str, kind: str, df: DataFrame) -> DataFrame:
        commits = self.commits()
        if (index := _find_commit_index(commits, label)) is not None:
            return self._load([commits[index].piece])
        segment = JournalSegment(0, 0, 1, kind, uuid.uuid4().hex)
        self._save(df.to(self.schema.toNullable()), segment)
        position = _next_position(self.commits())
        marker_name = (
            f"{position:010d}.{kind}.{segment.write_id}.{_escape_label(label)}"
        )
        create_marker(
            self.spark, f"{self.path}/_commits/{position // _PAGE}/{marker_name}"
        )
        return self._load([segment])

    def _bundle(self) -> None:
        """Consolidate small segments in tiers, so n writes are read from O(log n) directories."""
        while len(segments := self.pieces()) > _BUNDLE_PIECES:
            last_tier = list(
                takewhile(lambda s: s.writes == segments[-1].writes, segments[:0:-1])
            )
            if len(last_tier) % _BUNDLE_PIECES:
                return
            df = self.read_numbered(segments[-_BUNDLE_PIECES:])
            if estimated_bytes(df) > _BUNDLE_BYTES:
                return
            self._summarize(segments[-_BUNDLE_PIECES:], _BUNDLE, df.hint("rebalance"))

    def _summarize(
        self, segments: Sequence[JournalSegment], kind: str, df: DataFrame
    ) -> None:
        """Write a summary and delete this instance's superseded summaries past their retention."""

        def get_marker_path(piece: JournalSegment) -> str:
            return f"{self.path}/_commits/sums/{'.'.join(map(str, piece))}"

        num_writes = sum(segment.writes for segment in segments)
        summary = JournalSegment(
            segments[0].first, segments[-1].last, num_writes, kind, uuid.uuid4().hex
        )
        self._save(df, summary)
        now = time.monotonic()
        last_used = self._own_summaries
        last_used |= dict.fromkeys({summary} | last_used.keys() & self.pieces(), now)
        create_marker(self.spark, get_marker_path(summary))
        for segment, used_at in list(last_used.items()):
            if now - used_at > KEEP_SUPERSEDED_SECONDS and last_used.pop(segment, None):
                remove_owned_path(self.spark, get_marker_path(segment))
                remove_owned_path(self.spark, f"{self.path}/{segment.folder}")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a journal of deltas.

    The cost of an upsert depends on the size of its delta, not of the table. ``merge_fn`` reduces
    journal rows, which carry an increasing ``commit_no``, to one row per key. It must give the same
    result on partially merged input, because every ``compact_after`` writes the table is compacted
    if the deltas exceed half the base row count. Compaction drops merged rows that match the SQL
    predicate ``purge_condition``.
    """

    def __init__(
        self,
        journal: Journal,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_after: int = COMPACT_AFTER,
        purge_condition: str = "false",
    ):
        self.journal = journal
        self.merge = merge_fn
        self.compact_after = compact_after
        self.forgettable = purge_condition

    def upsert(self, label: str, delta_df: DataFrame) -> DataFrame:
        """Apply a delta idempotently by label and return the stored delta."""
        stored_df = self.journal.append(label, delta_df)
        base, *deltas = self.journal.pieces()
        if (
            deltas
            and sum(segment.writes for segment in deltas) % self.compact_after == 0
        ):
            delta_count, base_count = (
                self.journal.read_numbered(segments).count()
                for segments in (deltas, [base])
            )
            if 2 * delta_count > base_count:
                self.compact()
        return stored_df

    def read(
        self,
        before: str | None = None,
        only: DataFrame | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return the merged rows, skipping the merge and shuffle if the table is fully compacted.

        ``before`` reads the table as of just before that label's commit, so a retried batch sees
        the same state as its first attempt. ``only`` holds the key columns of the required rows;
        other rows may be filtered out before the merge. ``columns`` are SQL expressions to project
        first, and must include every column that ``merge`` needs.
        """
        segments = self.journal.pieces(before)
        df = self.journal.read_numbered(segments)
        if columns:
            df = df.selectExpr(*columns, COMMIT_COLUMN)
        if only is not None:
            df = prefilter_by_keys(df, only)
        merged_df = df if _is_compacted(segments) else self.merge(df)
        return merged_df.select([name for name in df.columns if name != COMMIT_COLUMN])

    def compact(self) -> None:
        """Merge the base and its deltas into a single compacted segment."""
        self.journal.compact(
            lambda df: self.merge(df).filter(f"({self.forgettable}) IS NOT TRUE")
        )


def _is_compacted(segments: Sequence[JournalSegment]) -> bool:
    return all(segment.kind == _COMPACTION for segment in segments)


def _find_commit_index(commits: Sequence[Commit], label: str) -> int | None:
    escaped = _escape_label(label)
    return next(
        (i for i in reversed(range(len(commits))) if commits[i].label == escaped), None
    )


def _next_position(commits: Sequence[Commit]) -> int:
    return commits[-1].position + 1 if commits else 0


def _escape_label(label: str) -> str:
    return quote(label, safe="").replace("%", "+")
