import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askonce.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_slots,
)
from askonce.llm.queries import best_fit_packing
from tests.llm.support import documents, in_order, make_unique_words, read_table_tuples
from tests.llm.test_token_counts import ids


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def contiguous_bin_loads(placements):
    loads = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


def expected_chunks(rows, capacity):
    for doc_id, text in rows:
        tokens = np.array(ids(text) + [2], "<u4")
        first_length = (len(tokens) - 1) % capacity + 1
        starts = [0, *range(first_length, len(tokens), capacity)]
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(tokens, starts[1:]))
        ):
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_slots_matches_best_fit_decreasing(lengths):
    placements = [
        (
            sequence_id + rank // per_sequence,
            offset + rank % per_sequence * length,
            length,
        )
        for length, start, end, sequence_id, per_sequence, offset in plan_slots(
            Counter(lengths), 20
        )
        for rank in range(end - start)
    ]
    assert contiguous_bin_loads(placements) == best_fit_loads(lengths, 20)


def test_packing_places_every_chunk_by_best_fit(spark, small_dir):
    chunks = list(
        expected_chunks(
            read_table_tuples(small_dir, "documents", "doc_id", "text"), 1024
        )
    )
    result = best_fit_packing(spark, small_dir).collect()
    assert sorted(row[:5] for row in result) == sorted(
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in chunks
    )
    loads = contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in result
    )
    assert loads == best_fit_loads([row.length for row in result], 1024)


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [(1, None), (2, ""), (None, "no id"), (3, " a" * 15), (4, " a" * 16)]
    rows += [(5, "the same row")] * 40 + [(6, " ".join(make_unique_words(0, 5_000)))]
    packed_df = pack_chunks(
        chunk_documents(documents(spark, rows, clashing=True), capacity=16), 16
    )
    chunks_by_fit = defaultdict(list)
    for sequence in assemble_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        chunks_by_fit[len(sequence.ids) <= 4 * 16] += zip(
            sequence.doc_ids, map(np.ndarray.tobytes, chunks)
        )
    assert in_order(chunks_by_fit[True]) == in_order(
        (row[0], row[-1]) for row in expected_chunks(rows, 16)
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(spark.range(1, 6).toDF("length"), capacity=4)
