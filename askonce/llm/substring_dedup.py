"""Remove long substrings that also occur in an earlier document, using per-shard suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Merging all pairs of shards would be quadratic, so
the data is partitioned to co-locate identical windows:

1. A window's *anchor* is the minimum hash of its shorter substrings. The first document containing
   the anchor identifies its *anchor group* (the ``home`` column), so identical windows share a
   group. A window whose anchor occurs in no other document cannot be a duplicate and is skipped;
   the rest form passages, which are sorted by anchor group.
2. The sorted passages are split into shards. Each shard's suffix array and LCP array identify every
   window that also occurs in an earlier document within the shard.
3. Only a shard's first and last anchor groups can extend into other shards, possibly many. Their
   unresolved windows are stored as the text they cover, then shuffled as sorted runs and merged
   across shards by binary search.

Passages overlap, and individually shuffled windows are many times larger than their source text.
Steps 2 and 3 therefore run in passes, each of which frees its shuffle files before the next begins.

Hashes are used only for partitioning. Windows are compared for equality on their bytes.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askonce.llm import arrays
from askonce.llm.anchors import HOT_ANCHOR_GROUP, hash_ngrams, find_candidate_spans
from askonce.llm.corpus import (
    remove_spans,
    let,
    deduplicate_by_id,
    stored,
    count_text_bytes,
    select_texts,
)
from askonce.llm.parcels import PACKED_RECORDS_SCHEMA, RecordShuffle, make_records
from askonce.llm.suffix_array import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)

MIN_BYTES = 50
SHARD_BYTES = 1 << 19

_SPAN_DTYPE = np.dtype([("doc", "<i8"), ("start", "<i4"), ("end", "<i4")])
_SPANS_SCHEMA = "doc_id long, spans array<struct<start: int, end: int>>"
_UNRESOLVED_SCHEMA = "doc_id long, start int, length int, bytes binary"
_WINDOWS_PER_BUCKET = 1 << 20

# Uncompressed shuffle size per pass, as a fraction of the corpus. A small corpus needs one pass.
_PASS_FRACTION = 0.5
_MIN_PASS_BYTES = 128 << 20
# Shuffle overhead in bytes per passage, excluding its content.
_PASSAGE_OVERHEAD = 56


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a window that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, matches never cross document boundaries, and windows are
    matched against the original input. Returns ``doc_id``, ``n_bytes``, the maximal removed
    ``spans`` as zero-based ``(start, end)``, and the ``kept`` bytes, which may split a character.

    Null text is treated as empty. Repeats within a document are retained. Rows are deduplicated by
    id, and rows with a null id are excluded from matching. Other columns are ignored.
    """
    if min_bytes < 1 or 2 * shard_bytes + min_bytes > MAX_SHARD_BYTES:
        raise ValueError(
            f"Two shards and a window of a byte or more must fit {MAX_SHARD_BYTES} bytes"
        )
    docs = select_texts(deduplicate_by_id(docs)).withColumn(
        "text", F.col("text").cast("binary")
    )
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    total_bytes = count_text_bytes(docs_with_id)
    candidate_spans = find_candidate_spans(
        docs_with_id, total_bytes, min_bytes, shard_bytes
    )
    passages = stored(
        _extract_passages(docs, stored(candidate_spans, "stretches")), "passages"
    )
    pass_bytes = max(_MIN_PASS_BYTES, int(_PASS_FRACTION * total_bytes))
    spans = stored(
        _find_duplicate_spans(passages, min_bytes, shard_bytes, pass_bytes),
        "repeated-spans",
    )
    return docs.join(spans, "doc_id", "left").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        remove_spans(F.col("text"), F.col("spans")).alias("kept"),
    )


def _extract_passages(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    def add_span_bytes(text: Column) -> Column:
        return F.transform(
            "stretches",
            lambda span: span.withField(
                "bytes", F.substring(text, span["start"] + 1, span["length"])
            ),
        )

    return docs.join(stretches, "doc_id").select(
        "doc_id", F.inline(let(F.col("text"), add_span_bytes))
    )


def _find_duplicate_spans(
    passages: DataFrame, min_bytes: int, shard_bytes: int, pass_bytes: int
) -> DataFrame:
    num_passages, total_bytes = _count_and_size(passages)
    num_passes = (
        math.ceil((total_bytes + _PASSAGE_OVERHEAD * num_passages) / pass_bytes) or 1
    )
    num_buckets = math.ceil(total_bytes / _WINDOWS_PER_BUCKET)
    doc_shuffle = RecordShuffle(
        _SPAN_DTYPE, lambda spans: arrays.mix64(spans["doc"]), num_buckets
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct, duplicate_spans = _deduplicate_passages(batch)
            shards = arrays.split_batches([distinct], "bytes", shard_bytes)
            spans, unresolved = zip(
                *[_search_shard(shard, min_bytes) for shard in shards]
            )
            packed_spans = pa.table(
                doc_shuffle.send(np.concatenate([duplicate_spans, *spans]))
            )
            combined = pa.concat_tables(
                [packed_spans, *unresolved], promote_options="default"
            )
            yield from combined.to_batches()

    def run_search_pass(number: int) -> DataFrame:
        anchor_group = F.col("home")
        content_hash = F.xxhash64("bytes")
        # The hot anchor group sorts first in any shard, so it can also be split across passes.
        pass_key = F.when(anchor_group == HOT_ANCHOR_GROUP, content_hash).otherwise(
            F.xxhash64(anchor_group)
        )
        pass_df = passages.filter(F.pmod(pass_key, num_passes) == number)
        sort_keys = (anchor_group, content_hash, "doc_id")
        sorted_df = pass_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return sorted_df.mapInArrow(
            search_partition, f"{PACKED_RECORDS_SCHEMA}, {_UNRESOLVED_SCHEMA}"
        )

    shard_results = _run_in_passes(run_search_pass, num_passes, "shard-results")
    intra_shard_spans = shard_results.filter("bucket IS NOT NULL").select(
        "bucket", "parcel"
    )
    unresolved = shard_results.filter("bucket IS NULL").drop("bucket", "parcel")
    cross_shard_spans = _find_cross_shard_duplicates(
        unresolved, doc_shuffle, min_bytes, pass_bytes
    )
    return doc_shuffle.receive(
        intra_shard_spans.union(cross_shard_spans), _group_by_document, _SPANS_SCHEMA
    )


def _find_cross_shard_duplicates(
    unresolved: DataFrame, doc_shuffle: RecordShuffle, min_bytes: int, pass_bytes: int
) -> DataFrame:
    """Return packed spans of unresolved text that match an earlier document's unresolved text."""
    num_passages, total_bytes = _count_and_size(unresolved)
    num_windows = total_bytes - num_passages * (min_bytes - 1)
    window_dtype = _window_dtype(min_bytes)
    num_passes = math.ceil(num_windows * window_dtype.itemsize / pass_bytes) or 1
    window_shuffle = RecordShuffle(
        window_dtype,
        _window_hash,
        math.ceil(num_windows / num_passes / _WINDOWS_PER_BUCKET),
    )

    def emit_sorted_runs(
        number: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "bytes", _WINDOWS_PER_BUCKET):
            yield window_shuffle.send(
                _build_sorted_run(batch, min_bytes, number, num_passes)
            )

    def run_merge_pass(number: int) -> DataFrame:
        packed_runs = unresolved.mapInArrow(
            partial(emit_sorted_runs, number), PACKED_RECORDS_SCHEMA
        )
        duplicate_spans = window_shuffle.receive(
            packed_runs,
            lambda runs: doc_shuffle.send(_merge_shards(runs)),
            PACKED_RECORDS_SCHEMA,
        )
        return doc_shuffle.receive(
            duplicate_spans,
            lambda spans: doc_shuffle.send(_merge_spans(spans)),
            PACKED_RECORDS_SCHEMA,
        )

    return _run_in_passes(run_merge_pass, num_passes, "merge-results")


def _run_in_passes(
    run_pass: Callable[[int], DataFrame], num_passes: int, label: str
) -> DataFrame:
    return reduce(
        DataFrame.union,
        [stored(run_pass(number), label) for number in range(num_passes)],
    )


def _count_and_size(passages: DataFrame) -> tuple[int, int]:
    return tuple(passages.selectExpr("count(*)", "coalesce(sum(length), 0)").first())


def _window_dtype(min_bytes: int) -> np.dtype:
    return np.dtype([("bytes", f"S{min_bytes}"), ("doc", "<i8"), ("start", "<i4")])


def _window_hash(windows: np.ndarray) -> np.ndarray:
    starts = np.arange(len(windows)) * windows.itemsize
    lengths = np.full(len(windows), windows["bytes"].itemsize)
    return arrays.hash_spans(windows.view(np.uint8), starts, lengths)


def _deduplicate_passages(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the passages to index and the spans of their duplicates.

    Identical passages are adjacent in the input; only the earliest document's need to be indexed.
    """
    doc_ids, starts, lengths = (
        passages[name].to_numpy() for name in ("doc_id", "start", "length")
    )
    differs = pc.not_equal(passages["bytes"][1:], passages["bytes"][:-1])
    is_first = np.append(True, differs.to_numpy(zero_copy_only=False))
    is_duplicate = doc_ids > arrays.reduce_per_run(np.minimum, doc_ids, is_first)
    spans = make_records(
        _SPAN_DTYPE, len(doc_ids), doc=doc_ids, start=starts, end=starts + lengths
    )
    return passages.filter(~is_duplicate), spans.compress(is_duplicate)


def _search_shard(shard: pa.RecordBatch, min_bytes: int) -> tuple[np.ndarray, pa.Table]:
    """Return the duplicate spans within a shard and the text that needs a cross-shard check."""
    doc_ids, starts, anchor_groups = (
        shard[name].to_numpy() for name in ("doc_id", "start", "home")
    )
    data, offsets = arrays.flatten_bytes(shard["bytes"])
    suffix_array = build_suffix_array(data, min_bytes)
    window_ids = np.cumsum(build_lcp_array(data, suffix_array, min_bytes) < min_bytes)

    byte_to_passage = np.repeat(np.arange(len(shard), dtype=np.int32), np.diff(offsets))
    is_full_window = (
        suffix_array + min_bytes <= offsets[1:][byte_to_passage[suffix_array]]
    )
    suffix_array, window_ids = suffix_array[is_full_window], window_ids[is_full_window]
    passage_idx = byte_to_passage[suffix_array]
    is_duplicate = doc_ids[passage_idx] > arrays.reduce_per_run(
        np.minimum, doc_ids[passage_idx], arrays.changes(window_ids)
    )
    shift = starts - offsets[:-1]

    def windows_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the span and shard offset of each run of consecutive selected windows."""
        positions = np.sort(suffix_array[mask])
        run_starts, counts = arrays.runs(
            arrays.changes(
                positions - np.arange(len(positions)), byte_to_passage[positions]
            )
        )
        span_offsets = positions[run_starts]
        rows = byte_to_passage[positions[run_starts]]
        spans = make_records(
            _SPAN_DTYPE,
            len(span_offsets),
            doc=doc_ids[rows],
            start=span_offsets + shift[rows],
        )
        spans["end"] = spans["start"] + counts + min_bytes - 1
        return spans, span_offsets

    duplicate_spans, _ = windows_to_spans(is_duplicate)
    unresolved, span_offsets = windows_to_spans(
        ((anchor_groups == anchor_groups[0]) | (anchor_groups == anchor_groups[-1]))[
            passage_idx
        ]
        & ~is_duplicate
    )
    lengths = unresolved["end"] - unresolved["start"]
    content = arrays.to_binary_array(
        lengths, data[arrays.concat_ranges(span_offsets, lengths)]
    )
    columns = {
        "doc_id": unresolved["doc"],
        "start": unresolved["start"],
        "length": lengths,
        "bytes": content,
    }
    return duplicate_spans, pa.table(columns)


def _build_sorted_run(
    unresolved: pa.RecordBatch, min_bytes: int, number: int, num_passes: int
) -> np.ndarray:
    """Return the unresolved windows assigned to pass ``number``, sorted by their bytes."""
    doc_ids, starts, lengths = (
        unresolved[name].to_numpy() for name in ("doc_id", "start", "length")
    )
    data, offsets = arrays.flatten_bytes(unresolved["bytes"])
    positions = arrays.concat_ranges(offsets[:-1], lengths - min_bytes + 1)
    pass_keys = hash_ngrams(data, min_bytes // 8 * 8 or min_bytes, len(data))
    positions = positions[pass_keys[positions] % num_passes == number]
    rows = np.searchsorted(offsets, positions, "right") - 1
    content = np.ndarray(
        len(data) - min_bytes + 1, f"S{min_bytes}", data, strides=(1,)
    )[positions]
    fields = {
        "bytes": content,
        "doc": doc_ids[rows],
        "start": positions + (starts - offsets[:-1])[rows],
    }
    windows = make_records(_window_dtype(min_bytes), len(positions), **fields)
    return windows.take(np.argsort(content, kind="stable"))


def _merge_shards(windows: np.ndarray) -> np.ndarray:
    """Merge the shards' sorted runs and return spans of windows found in an earlier document."""
    windows = windows.take(merge_sorted_runs(windows["bytes"].copy()))
    min_doc_ids = arrays.reduce_per_run(
        np.minimum, windows["doc"], arrays.changes(windows["bytes"])
    )
    duplicates = windows.compress(windows["doc"] > min_doc_ids)
    ends = duplicates["start"] + duplicates["bytes"].itemsize
    return make_records(
        _SPAN_DTYPE,
        len(duplicates),
        doc=duplicates["doc"],
        start=duplicates["start"],
        end=ends,
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent spans within each document."""
    spans = spans.take(np.lexsort((spans["start"], spans["doc"])))
    doc_offsets = np.cumsum(arrays.changes(spans["doc"])) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    group_starts = np.flatnonzero(
        doc_offsets + spans["start"] > np.append(0, running_max_end[:-1])
    )
    merged = spans.take(group_starts)
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


def _group_by_document(spans: np.ndarray) -> pa.RecordBatch:
    spans = _merge_spans(spans)
    pairs = pa.StructArray.from_arrays([spans["start"], spans["end"]], ["start", "end"])
    starts, counts = arrays.runs(arrays.changes(spans["doc"]))
    return pa.record_batch(
        {"doc_id": spans["doc"][starts], "spans": arrays.to_list_array(counts, pairs)}
    )
