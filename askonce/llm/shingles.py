"""Compute each document's word shingles and keep those shared with another document.

Most shingles in a corpus occur only once, and similarity depends only on their count. Identifying
them takes one shuffle of 64-bit hashes by shingle; the rest are then regrouped by document.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from askonce.llm import arrays
from askonce.llm.corpus import (
    limit_arrow_batch_size,
    repartition_small_input,
    count_text_bytes,
)
from askonce.llm.parcels import PACKED_RECORDS_SCHEMA, RecordShuffle, make_records

# Receives (doc_id, shingle count, shared shingles, their log frequencies) for each document.
Describe = Callable[[Iterator[tuple[int, int, np.ndarray, np.ndarray]]], pa.RecordBatch]

_POSTING_DTYPE = np.dtype(
    [("token", "<u8"), ("doc", "<i8"), ("kind", "u1"), ("commonness", "u1")]
)

# Posting kinds. ASKED (frequency lookup) and TALLY (partial count) are partitioned by shingle;
# SHARED and SIZE (shingle count, stored in ``token``) are partitioned by document.
_ASKED, _TALLY, _SHARED, _SIZE = range(4)

# A shingle in more than this many documents of one batch is known to be shared, so only its count
# is shuffled by shingle. This prevents very frequent shingles from skewing a bucket.
_HOT_SHINGLE_THRESHOLD = 4
_HOT_SHINGLE_LOG_FREQUENCY = 64

_BATCH_BYTES = 4 << 20
_BUCKET_BYTES = 8 << 20


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and their row indices.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_size`` words yields one shingle of all its words; a text without words yields none.
    """
    data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    starts, lengths, counts = arrays.find_word_spans(
        (data != 32) & (data - 9 > 4), offsets
    )
    row_starts = np.cumsum(counts + shingle_size) - counts - shingle_size
    padded = np.zeros(len(starts) + shingle_size * (len(counts) + 1), np.uint64)
    padded[arrays.concat_ranges(row_starts, counts)] = arrays.hash_spans(
        data, starts, lengths
    )
    rolling_hashes = padded[:-shingle_size].copy()
    for step in range(1, shingle_size):
        rolling_hashes *= arrays.GOLDEN_RATIO_64
        rolling_hashes += padded[step : step - shingle_size]
    counts = np.maximum(counts - shingle_size + 1, counts > 0)
    return arrays.distinct_per_row(
        arrays.mix64(rolling_hashes[arrays.concat_ranges(row_starts, counts)]), counts
    )


def count_shingles(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``doc_id`` and the distinct shingle count ``n_shingles`` for each row."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
            counts = np.bincount(
                hash_shingles(batch["text"], shingle_size)[1], minlength=len(batch)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": counts})

    return docs.mapInArrow(count_partition, "doc_id long, n_shingles long")


def map_shared_shingles(
    docs: DataFrame, shingle_size: int, map_func: Describe, schema: str
) -> DataFrame:
    """Apply ``map_func`` to the shared shingles of all documents. Document ids must be unique.

    Shared shingles are identified exactly, but their log frequencies are approximate.
    """
    num_buckets = math.ceil(count_text_bytes(docs) / _BUCKET_BYTES)
    shingle_shuffle = RecordShuffle(_POSTING_DTYPE, _initial_partition_key, num_buckets)
    doc_shuffle = RecordShuffle(_POSTING_DTYPE, _doc_partition_key, num_buckets)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
            yield shingle_shuffle.send(_build_postings(batch, shingle_size))

    # Sort so that a retried task forms the same batches and detects the same hot shingles.
    postings_df = (
        limit_arrow_batch_size(repartition_small_input(docs))
        .sortWithinPartitions("doc_id")
        .mapInArrow(emit_postings, PACKED_RECORDS_SCHEMA)
    )
    shared_df = shingle_shuffle.receive(
        postings_df,
        lambda postings: doc_shuffle.send(_drop_unique_shingles(postings)),
        PACKED_RECORDS_SCHEMA,
    )
    return doc_shuffle.receive(
        shared_df, lambda postings: map_func(_group_by_document(postings)), schema
    )


def _doc_partition_key(postings: np.ndarray) -> np.ndarray:
    return arrays.mix64(postings["doc"])


def _initial_partition_key(postings: np.ndarray) -> np.ndarray:
    keys = postings["token"].copy()
    is_resolved = postings["kind"] >= _SHARED
    keys[is_resolved] = arrays.mix64(postings["doc"][is_resolved])
    return keys


def _build_postings(batch: pa.RecordBatch, shingle_size: int) -> np.ndarray:
    doc_ids = batch["doc_id"].to_numpy()
    tokens, rows = hash_shingles(batch["text"], shingle_size)
    postings = make_records(
        _POSTING_DTYPE, len(tokens), token=tokens, doc=doc_ids[rows]
    )

    sorted_tokens = np.sort(tokens)
    starts, counts = arrays.runs(arrays.changes(sorted_tokens))
    hot_tokens = sorted_tokens[starts[counts > _HOT_SHINGLE_THRESHOLD]]
    log_counts = np.log2(counts[counts > _HOT_SHINGLE_THRESHOLD])
    hot_token_idx = pc.index_in(tokens, pa.array(hot_tokens)).fill_null(-1).to_numpy()
    resolved_idx = np.flatnonzero(hot_token_idx >= 0)
    postings["kind"][resolved_idx] = _SHARED
    postings["commonness"][resolved_idx] = (
        _HOT_SHINGLE_LOG_FREQUENCY + log_counts[hot_token_idx[resolved_idx]]
    )

    partial_counts = make_records(
        _POSTING_DTYPE,
        len(hot_tokens),
        token=hot_tokens,
        kind=_TALLY,
        commonness=log_counts,
    )
    shingle_counts = np.bincount(rows, minlength=len(doc_ids))
    headers = make_records(
        _POSTING_DTYPE, len(doc_ids), token=shingle_counts, doc=doc_ids, kind=_SIZE
    )
    return np.concatenate([postings, partial_counts, headers])


def _drop_unique_shingles(postings: np.ndarray) -> np.ndarray:
    is_resolved = postings["kind"] >= _SHARED
    unresolved = np.flatnonzero(~is_resolved)
    unresolved = postings.take(unresolved[np.argsort(postings["token"][unresolved])])
    weights = 1 << unresolved["commonness"].astype(np.int64)
    frequency = arrays.reduce_per_run(
        np.add, weights, arrays.changes(unresolved["token"])
    )
    shared_idx = np.flatnonzero((frequency > 1) & (unresolved["kind"] == _ASKED))
    shared_idx = shared_idx[np.argsort(unresolved["doc"][shared_idx])]
    shared = unresolved.take(shared_idx)
    shared["kind"], shared["commonness"] = _SHARED, np.log2(frequency[shared_idx])
    return np.concatenate([shared, postings.compress(is_resolved)])


def _group_by_document(
    postings: np.ndarray,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    is_header = postings["kind"] == _SIZE
    headers = postings.compress(is_header)
    shared = postings.compress(~is_header)
    shared = shared.take(np.argsort(shared["doc"]))
    doc_ids = shared["doc"].copy()
    tokens = shared["token"]
    log_frequencies = shared["commonness"]
    starts, ends = (
        np.searchsorted(doc_ids, headers["doc"], side) for side in ("left", "right")
    )
    for doc_id, num_shingles, start, end in zip(
        headers["doc"], headers["token"], starts, ends
    ):
        yield int(doc_id), int(num_shingles), tokens[start:end], log_frequencies[
            start:end
        ]
