"""Best-fit bin packing of documents into training sequences, planned from a length histogram.

Best-fit-decreasing treats chunks of equal length as interchangeable, so it only needs the count per
length. The plan size depends only on the sequence length. Chunks are then assigned to their planned
slots by joining on their length and their rank within that length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askonce.llm.arrays import concat_ranges, split_batches
from askonce.llm.corpus import (
    limit_arrow_batch_size,
    repartition_small_input,
    stored,
    select_texts,
    add_prefix_sum,
)
from askonce.llm.encoding import Encoder, load_tokenizer_definition

CAPACITY = 1024
END_OF_DOCUMENT = 2

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BATCH_BYTES = 2 << 20


class SlotRange(NamedTuple):
    """Contiguous slots for equal-length chunks, from ``first_offset`` in consecutive sequences."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    eos_token_id: int = END_OF_DOCUMENT,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Only a document's first chunk can be
    shorter than ``capacity``.

    Each row is treated as a separate document, even if its id is null or duplicated (e.g. after
    mixing). Null or empty text yields one chunk containing only ``eos_token_id``. Other columns are
    ignored.
    """
    definition = load_tokenizer_definition(tokenizer_path)
    eos = np.array([eos_token_id], "<u4")

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            encoder = encoder or Encoder(definition)
            encoded = [
                np.append(encoder.encode(text.as_py()), eos) for text in batch["text"]
            ]
            yield _pieces(batch["doc_id"], encoded, capacity)

    return limit_arrow_batch_size(
        repartition_small_input(select_texts(docs))
    ).mapInArrow(tokenize_and_chunk, _CHUNKS_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``chunks`` must have a ``length`` between 1 and ``capacity``. Any existing assignment is
    replaced, and other columns are passed through. Duplicate rows each get a slot, and empty input
    yields no rows. The assignment is independent of row order and partitioning.
    """
    chunks = stored(chunks.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(slots.T), list(SlotRange._fields))
    )

    rows = chunks.select("length", F.struct("*").alias("row"))
    ranked = add_prefix_sum(rows, "length", F.xxhash64("row"), F.lit(1))
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter("before >= first_rank AND before < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (before - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (before - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` per ``sequence_id`` and collect the ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit-decreasing packing for ``histogram[length]`` chunks of each length.

    Sequences with the same layout are handled as one range. The plan size is bounded because each
    length adds at most two ranges and a sequence holds at most sqrt(2 * capacity) distinct lengths.
    """
    plan, next_id = [], 0
    open_ranges: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit = bisect_left(open_ranges, (length,))
            if best_fit < len(open_ranges):
                free_space, first_id, n_seqs = open_ranges.pop(best_fit)
            else:
                free_space = capacity
                first_id = next_id
                n_seqs = -(-remaining // (capacity // length))
                next_id += n_seqs
            per_seq = min(free_space // length, remaining)
            n_used = min(n_seqs, remaining // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_seq,
                    first_id,
                    per_seq,
                    capacity - free_space,
                )
            )
            rank += n_used * per_seq
            insort(open_ranges, (free_space - per_seq * length, first_id, n_used))
            if n_used < n_seqs:
                insort(open_ranges, (free_space, first_id + n_used, n_seqs - n_used))
    return plan


def _pieces(
    doc_ids: pa.Array, encoded: list[np.ndarray], capacity: int
) -> pa.RecordBatch:
    sizes = np.array([len(ids) for ids in encoded])
    n_chunks = -(-sizes // capacity)
    doc_idx = np.repeat(np.arange(len(sizes)), n_chunks)
    chunk_idx = concat_ranges(0, n_chunks)
    ends = sizes[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    ids = [
        encoded[row][start:end].tobytes()
        for row, start, end in zip(doc_idx, starts, ends)
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.array(ids, pa.binary()),
        }
    )
