"""Exact top-k inner-product search with vector-approximation files (Weber, Schek and Blott).

Vectors are hash-partitioned into shards of bounded size. Each shard's file stores the exact vectors
plus a few bits per component that identify its quantization cell. A query scans the cells to bound
every score, then reads exact vectors in descending order of estimated score until no remaining
candidate can enter its top k. With the negated score as the distance, this is lower-bound order.

Each (query block, shard) pair is searched in its own task, which emits at most k rows per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askonce.llm.corpus import deduplicate_by_id, stored

_INDEX_SCHEMA = "shard int, ids array<long>, low array<long>, width array<long>, cells binary, exact binary"
_HITS_SCHEMA = "query_id long, vec_id long, score long"

# By Cauchy-Schwarz, the score of two vectors with squared norms below this fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18
# Well above the rounding error of a double-precision dot product.
_ROUNDING_MARGIN = 1e-9
_QUERIES_PER_SCAN = 128


def quantize_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize each valid ``embedding`` as ``floor(scale * x)``; return ``vec_id`` and ``vector``.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if the
    vector's squared norm would overflow 64 bits. Rows are deduplicated by id.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = (
        embeddings.select(
            F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("scaled")
        )
        .filter(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
        .select("vec_id", F.transform("scaled", lambda x: F.floor(x)).alias("vector"))
    )
    return deduplicate_by_id(stored(valid_df, "vectors"), "vec_id", "vector")


def build_index(vectors: DataFrame, bits: int = 5, shard_rows: int = 8192) -> DataFrame:
    """Build approximation files from the output of :func:`quantize_embeddings`.

    The index has one row per shard and is written to shared storage.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8")

    def build_shard_index(rows: pa.Table) -> pa.Table:
        exact = _to_matrix(rows["vector"])
        low = exact.min(axis=0)
        width = ((exact.max(axis=0) - low) >> bits) + 1
        return pa.table(
            {
                "shard": rows["shard"].slice(0, 1),
                "ids": [rows["vec_id"].to_numpy()],
                "low": [low],
                "width": [width],
                "cells": [((exact - low) // width).astype(np.uint8).tobytes()],
                "exact": [exact.tobytes()],
            }
        )

    sharded_df, _ = _assign_hash_partitions(vectors, "shard", shard_rows)
    return stored(
        sharded_df.groupBy("shard").applyInArrow(build_shard_index, _INDEX_SCHEMA),
        "vector-index",
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 2048
) -> DataFrame:
    """Return up to ``k`` highest-scoring matches per query, breaking ties by the smaller id.

    ``queries`` must also come from :func:`quantize_embeddings`. A query never matches the row with
    its own id. Shorter vectors are zero-padded. Returns ``query_id``, ``rank`` (one-based),
    ``vec_id`` and ``score``; the result is empty if either input is empty.
    """
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    query_blocks, num_blocks = _assign_hash_partitions(queries, "block", block_rows)
    replicated_index = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    replicated_queries = query_blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(shard) and len(block):
            hits += ApproximationFile(shard).search(
                block["vec_id"].to_numpy(), block["vector"], k
            )
        return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])

    tiles = replicated_index.groupBy("shard", "block").cogroup(
        replicated_queries.groupBy("shard", "block")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.applyInArrow(search_tile, _HITS_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class ApproximationFile:
    """A searchable view of one index row. ``reads`` counts the exact vectors read."""

    def __init__(self, row: pa.Table):
        self._ids, low, width = (
            row[name][0].values.to_numpy() for name in ("ids", "low", "width")
        )
        shape = len(self._ids), len(low)
        cells = np.frombuffer(row["cells"][0].as_buffer(), np.uint8).reshape(shape)
        self._exact = np.frombuffer(row["exact"][0].as_buffer(), np.int64).reshape(
            shape
        )
        self._centres = low + cells * width + (width - 1) / 2
        max_magnitude = np.abs(self._centres).max(axis=0) + width
        self._radius = (width - 1) / 2 + _ROUNDING_MARGIN * max_magnitude
        self.reads = 0

    def search(
        self, query_ids: np.ndarray, vectors: pa.ChunkedArray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's top ``k`` in this shard as three rows: query id, vector ids, scores."""
        queries = _to_matrix(vectors, len(self._radius))[:, : len(self._radius)]
        for start in range(0, len(query_ids), _QUERIES_PER_SCAN):
            batch = slice(start, start + _QUERIES_PER_SCAN)
            estimates = queries[batch].astype(np.float64) @ self._centres.T
            for query_id, query, estimate in zip(
                query_ids[batch], queries[batch], estimates
            ):
                hit_ids, scores = self._refine(query_id, query, estimate, k)
                yield np.stack([np.full(len(hit_ids), query_id), hit_ids, scores])

    def _refine(
        self, query_id: int, query: np.ndarray, estimate: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` vectors.

        Every score is within ``error`` of its estimate, so most vectors are pruned without a read.
        """
        error = np.abs(query) @ self._radius
        is_candidate = self._ids != query_id
        if is_candidate.sum() > k:
            is_candidate &= (
                estimate + error >= np.partition(estimate[is_candidate], -k)[-k] - error
            )
        candidates = np.flatnonzero(is_candidate)
        candidates = candidates[np.argsort(-estimate[candidates])]
        hit_ids = scores = np.empty(0, np.int64)
        batch_size = 2 * k
        while len(candidates) and (
            len(hit_ids) < k or estimate[candidates[0]] + error >= scores[-1]
        ):
            rows = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            self.reads += len(rows)
            hit_ids = np.append(hit_ids, self._ids[rows])
            scores = np.append(scores, self._exact[rows] @ query)
            top_k = np.lexsort((hit_ids, -scores))[:k]
            hit_ids, scores = hit_ids[top_k], scores[top_k]
        return hit_ids, scores


def _assign_hash_partitions(
    vectors: DataFrame, column_name: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Assign balanced partitions by hashing the id, so that identical vectors do not cause skew."""
    num_partitions = max(1, math.ceil(vectors.count() / rows_per_partition))
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
    return (
        vectors.select("vec_id", "vector", partition_id.alias(column_name)),
        num_partitions,
    )


def _to_matrix(vectors: pa.ChunkedArray, min_columns: int = 1) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(min_columns, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
