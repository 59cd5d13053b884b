"""Exact deduplication using Grace hashing.

Records are partitioned by a hash of their text. Buckets that fit in memory are deduplicated with an
open-addressing hash table that compares full texts, so a collision cannot merge distinct documents.
Oversized buckets are spilled to the shared directory and recursively repartitioned with a new hash
until they all fit.

Rehashing cannot separate duplicates of the same text. Before each spill, records are therefore
pre-aggregated in bounded chunks with the same hash table, leaving one record per text per chunk.
A group that holds a third of the corpus shrinks by a factor of thousands at each level and is never
sent in full to a single task.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askonce.llm.arrays import split_batches
from askonce.llm.corpus import deduplicate_by_id, stored, select_texts
from askonce.operators.skew import get_bucket_count

BUCKET_BYTES = 32 << 20

_RECORD_OVERHEAD = 128
_GROUPS_SCHEMA = "doc_id long, keep_id long, group_size long"
_SPILL_SCHEMA = f"{_GROUPS_SCHEMA}, text binary"


def mark_exact_duplicates(
    docs: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Group documents with identical text and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and a ``row`` struct of the input
    columns listed in ``carry``. Null text is treated as empty, and rows are first deduplicated by
    id. A row with a null id is kept as its own group with a null ``keep_id``. Each task holds about
    ``bucket_bytes`` of text at a time, or a few texts if they individually exceed that size.
    """
    docs = deduplicate_by_id(docs)
    records = select_texts(docs).filter("doc_id IS NOT NULL")
    records = records.selectExpr(
        "doc_id", "1L AS group_size", "CAST(text AS binary) AS text"
    )

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", bucket_bytes):
            yield from _combine_duplicates(pa.table(batch)).to_batches()

    combined = records.withColumn("hash", F.xxhash64("text")).mapInArrow(
        combine_batches, _SPILL_SCHEMA
    )
    return (
        docs.select("doc_id", F.struct(*carry).alias("row"))
        .join(_spill_and_group(combined, bucket_bytes, level=1), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "keep_id",
            "coalesce(group_size, 1) AS group_size",
            "doc_id <=> keep_id AS kept",
            "row",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with all their columns."""
    return (
        mark_exact_duplicates(docs, bucket_bytes, carry=["*"])
        .filter("kept")
        .select("row.*")
    )


def find_first_occurrences(hashes: Sequence[int], values: Sequence[bytes]) -> list[int]:
    """Return the index of each value's first occurrence, using a linear-probing hash table."""
    mask = (2 << len(values).bit_length()) - 1
    table: list[int | None] = [None] * (mask + 1)
    first_indices = []
    for index, (hash_code, value) in enumerate(zip(hashes, values)):
        slot = hash_code & mask
        while (stored_index := table[slot]) is not None:
            if hashes[stored_index] == hash_code and values[stored_index] == value:
                break
            slot = (slot + 1) & mask
        else:
            table[slot] = stored_index = index
        first_indices.append(stored_index)
    return first_indices


def _spill_and_group(combined: DataFrame, bucket_bytes: int, level: int) -> DataFrame:
    """Spill combined records and resolve their final groups, partitioning only representatives."""
    derived_columns = {
        "hash": F.xxhash64(F.lit(level), "text"),
        "bytes": F.length("text") + _RECORD_OVERHEAD,
    }
    spilled = stored(combined.withColumns(derived_columns), f"spill-{level}")
    final_groups = _partition_and_group(
        spilled.filter("doc_id = keep_id").drop("keep_id"), bucket_bytes, level
    )
    doc_to_representative = spilled.select("doc_id", F.col("keep_id").alias("via"))
    return doc_to_representative.join(
        final_groups.withColumnRenamed("doc_id", "via"), "via"
    ).drop("via")


def _partition_and_group(
    records: DataFrame, bucket_bytes: int, level: int
) -> DataFrame:
    total_bytes = records.agg(F.sum("bytes")).first()[0] or 0
    num_buckets = max(
        get_bucket_count(records.sparkSession),
        math.ceil(2 * total_bytes / bucket_bytes),
    )
    records = records.withColumn(
        "bucket", F.shiftrightunsigned("hash", 24) % num_buckets
    )
    # Target at least two records per chunk so recursion progresses even on texts larger than a bucket.
    num_chunks = F.least(
        F.ceil(F.sum("bytes") / bucket_bytes), F.floor(F.count("*") / 2)
    )
    chunk_counts = records.groupBy("bucket").agg(num_chunks.alias("portions"))
    oversized_buckets = stored(chunk_counts.filter("portions > 1"), "large-buckets")
    if oversized_buckets.isEmpty():
        return records.groupBy("bucket").applyInArrow(_group_duplicates, _GROUPS_SCHEMA)

    small_bucket_records = records.join(oversized_buckets, "bucket", "left_anti")
    combined = (
        records.join(oversized_buckets, "bucket")
        .withColumn("portion", F.pmod(F.xxhash64(F.lit(level), "doc_id"), "portions"))
        .repartition(F.struct("bucket", "portion"))
        .groupBy(F.struct("bucket", "portion"))
        .applyInArrow(_combine_duplicates, _SPILL_SCHEMA)
    )
    resolved_groups = small_bucket_records.groupBy("bucket").applyInArrow(
        _group_duplicates, _GROUPS_SCHEMA
    )
    return resolved_groups.unionByName(
        _spill_and_group(combined, bucket_bytes, level + 1)
    )


def _group_duplicates(records: pa.Table) -> pa.Table:
    """Return each record's id with the maximum id and total size of its duplicate group."""
    first_indices = np.array(
        find_first_occurrences(records["hash"].to_pylist(), records["text"].to_pylist())
    )
    ids = records["doc_id"].to_numpy()
    max_ids = ids.copy()
    group_sizes = np.zeros(len(ids), np.int64)
    np.maximum.at(max_ids, first_indices, ids)
    np.add.at(group_sizes, first_indices, records["group_size"].to_numpy())
    return pa.table(
        {
            "doc_id": ids,
            "keep_id": max_ids[first_indices],
            "group_size": group_sizes[first_indices],
        }
    )


def _combine_duplicates(records: pa.Table) -> pa.Table:
    """Apply :func:`_group_duplicates`, keeping the text only on each group's representative."""
    groups = _group_duplicates(records)
    is_duplicate = groups["doc_id"].to_numpy() != groups["keep_id"].to_numpy()
    text_indices = pa.array(np.arange(len(groups)), mask=is_duplicate)
    return groups.append_column("text", records["text"].take(text_indices))
