"""Use minimizers to find candidate text spans whose windows may occur in another document.

A window's anchor is the minimum hash of its half-length substrings (Roberts et al., "Reducing
Storage Requirements for Biological Sequence Comparison"). It depends only on the window's bytes
and rarely changes between adjacent windows, so one record covers a run of windows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from askonce.llm import arrays
from askonce.llm.corpus import limit_arrow_batch_size, repartition_small_input
from askonce.llm.parcels import PACKED_RECORDS_SCHEMA, RecordShuffle, make_records

# ``key`` holds the anchor for unassigned runs (_ASKED) and hot-anchor markers (_CROWD), and the
# group id for runs already assigned to a group (_HOUSED).
_RUN_DTYPE = np.dtype(
    [("key", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("count", "<i4"), ("kind", "u1")]
)
_ASKED, _CROWD, _HOUSED = range(3)
_CANDIDATE_SPANS_SCHEMA = (
    "doc_id long, stretches array<struct<home: long, start: int, length: int>>"
)

# Anchors found in more than this many documents of a batch are hot. They all share one group, and
# only a marker is shuffled by anchor for each. This prevents skew: an anchor that occurs in a third
# of the documents would otherwise fill a bucket.
_HOT_ANCHOR_THRESHOLD = 4
HOT_ANCHOR_GROUP = -(1 << 63)
_HOT_ANCHOR_KEY = HOT_ANCHOR_GROUP % (1 << 64)
_ROW_BITS = 24

_HASHING_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20
_BUCKET_BYTES = 16 << 20


def find_candidate_spans(
    docs: DataFrame, total_bytes: int, window_size: int, max_windows: int
) -> DataFrame:
    """Return, per ``doc_id``, byte spans (``stretches``) covering all windows shared across documents.

    Identical windows fall in spans with the same group id (``home``). Spans of more than
    ``max_windows`` windows are split into overlapping chunks. Document ids must be unique, and
    ``total_bytes`` is the combined size of the documents.
    """
    num_buckets = math.ceil(total_bytes / _BUCKET_BYTES)
    anchor_shuffle = RecordShuffle(_RUN_DTYPE, _initial_partition_key, num_buckets)
    doc_shuffle = RecordShuffle(_RUN_DTYPE, _doc_partition_key, num_buckets)
    # Colliding anchors are simply treated as one, so 32 bits within a bucket are enough.
    mask = (1 << min(anchor_shuffle.bits + 32, 64)) - 1

    def emit_anchor_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
            chunks = arrays.split_batches([batch], "text", _HASHING_BYTES)
            runs = np.concatenate(
                [_build_anchor_runs(chunk, window_size) for chunk in chunks]
            )
            runs["key"] &= mask
            yield anchor_shuffle.send(_assign_hot_anchors(runs))

    # Sort so that a retried task forms the same batches and detects the same hot anchors.
    anchor_runs = (
        limit_arrow_batch_size(repartition_small_input(docs))
        .sortWithinPartitions("doc_id")
        .mapInArrow(emit_anchor_runs, PACKED_RECORDS_SCHEMA)
    )
    assigned_runs = anchor_shuffle.receive(
        anchor_runs,
        lambda found: doc_shuffle.send(_assign_shared_anchors(found)),
        PACKED_RECORDS_SCHEMA,
    )
    return doc_shuffle.receive(
        assigned_runs,
        lambda found: _merge_consecutive_runs(found, window_size, max_windows),
        _CANDIDATE_SPANS_SCHEMA,
    )


def hash_ngrams(data: np.ndarray, ngram_size: int, count: int) -> np.ndarray:
    """Hash the first ``count`` byte n-grams. ``ngram_size`` must be below 8 or a multiple of 8."""
    blocks = arrays.sliding_uint64(data, max(count - len(data), 0) + ngram_size)
    blocks = blocks & np.uint64((1 << 8 * min(ngram_size, 8)) - 1)
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes += blocks[offset : offset + count]
        hashes *= arrays.GOLDEN_RATIO_64
        hashes ^= hashes >> 32
    return hashes


def compute_window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor of the window at each position, zero-padding the end of the data."""
    ngram_size = max(window_size // 2 // 8 * 8, min(window_size, 8))
    min_hashes = hash_ngrams(data, ngram_size, len(data) + window_size - ngram_size)
    covered = 1
    while step := min(covered, window_size - ngram_size + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _build_anchor_runs(batch: pa.RecordBatch, window_size: int) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(batch["text"])
    anchors = compute_window_anchors(data, window_size)
    is_run_start = np.append(arrays.changes(anchors), True)
    is_run_start[offsets] = True
    starts, counts = arrays.runs(is_run_start[:-1])
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    counts = np.minimum(counts, offsets[row_indices + 1] - window_size + 1 - starts)
    location = {
        "doc": batch["doc_id"].to_numpy()[row_indices],
        "start": starts - offsets[row_indices],
    }
    runs = make_records(
        _RUN_DTYPE,
        len(starts),
        key=arrays.mix64(anchors[starts]),
        count=counts,
        **location,
    )
    return runs.compress(counts > 0)


def _doc_partition_key(found: np.ndarray) -> np.ndarray:
    return arrays.mix64(found["doc"])


def _initial_partition_key(found: np.ndarray) -> np.ndarray:
    partition_keys = found["key"].copy()
    is_assigned = found["kind"] == _HOUSED
    partition_keys[is_assigned] = arrays.mix64(found["doc"][is_assigned])
    return partition_keys


def _assign_hot_anchors(found: np.ndarray) -> np.ndarray:
    shifted_keys = found["key"] << _ROW_BITS
    key_doc_pairs = np.sort(
        shifted_keys + np.cumsum(arrays.changes(found["doc"]), dtype=np.uint64)
    )
    per_doc_keys = (
        key_doc_pairs[arrays.changes(key_doc_pairs)] >> _ROW_BITS << _ROW_BITS
    )
    starts, doc_counts = arrays.runs(arrays.changes(per_doc_keys))
    hot_keys = pa.array(per_doc_keys[starts[doc_counts > _HOT_ANCHOR_THRESHOLD]])
    hot_indices = np.flatnonzero(
        pc.is_in(shifted_keys, hot_keys).to_numpy(zero_copy_only=False)
    )
    hot_anchors = np.unique(found["key"][hot_indices])
    found["key"][hot_indices], found["kind"][hot_indices] = _HOT_ANCHOR_KEY, _HOUSED
    return np.concatenate(
        [
            found,
            make_records(_RUN_DTYPE, len(hot_anchors), key=hot_anchors, kind=_CROWD),
        ]
    )


def _assign_shared_anchors(found: np.ndarray) -> np.ndarray:
    is_assigned = found["kind"] == _HOUSED
    pending = np.flatnonzero(~is_assigned)
    pending = found.take(pending[np.argsort(found["key"][pending])])
    is_key_start = arrays.changes(pending["key"])
    doc_ids = pending["doc"].copy()
    is_hot = arrays.reduce_per_run(np.maximum, pending["kind"], is_key_start) == _CROWD
    min_doc_ids = arrays.reduce_per_run(np.minimum, doc_ids, is_key_start)
    is_shared = is_hot | (
        min_doc_ids != arrays.reduce_per_run(np.maximum, doc_ids, is_key_start)
    )
    pending["key"] = np.where(
        is_hot, np.uint64(_HOT_ANCHOR_KEY), min_doc_ids.view(np.uint64)
    )
    shared_runs = pending.compress(is_shared & (pending["kind"] == _ASKED))
    return np.concatenate([shared_runs, found.compress(is_assigned)])


def _merge_consecutive_runs(
    found: np.ndarray, window_size: int, max_windows: int
) -> pa.RecordBatch:
    """Merge each document's consecutive runs that belong to the same group."""
    found = found.take(np.lexsort((found["start"], found["doc"])))
    cumulative_gaps = found["start"] - (np.cumsum(found["count"]) - found["count"])
    first_indices = np.flatnonzero(
        arrays.changes(found["doc"], found["key"], cumulative_gaps)
    )
    counts = np.add.reduceat(found["count"], first_indices)

    chunk_counts = -(-counts // max_windows)
    merged = found.take(np.repeat(first_indices, chunk_counts))
    chunk_offsets = max_windows * arrays.concat_ranges(0, chunk_counts)
    lengths = (
        np.minimum(np.repeat(counts, chunk_counts) - chunk_offsets, max_windows)
        + window_size
        - 1
    )
    fields = {
        "home": merged["key"].astype(np.int64),
        "start": (merged["start"] + chunk_offsets).astype(np.int32),
        "length": lengths.astype(np.int32),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    starts, span_counts = arrays.runs(arrays.changes(merged["doc"]))
    return pa.record_batch(
        {
            "doc_id": merged["doc"][starts],
            "stretches": arrays.to_list_array(span_counts, spans),
        }
    )
