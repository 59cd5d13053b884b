import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askonce.llm import substring_dedup
from askonce.llm.queries import suffix_array_dedup
from askonce.llm.substring_dedup import remove_duplicate_substrings
from askonce.llm.suffix_array import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from askonce.sources import workspace
from tests.llm.support import (
    documents,
    make_unique_words,
    collect_sorted_rows,
    read_table_tuples,
)


def brute_force(rows, window_size):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data = text.encode()
        windows = [
            data[offset : offset + window_size]
            for offset in range(len(data) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                duplicate_mask[offset : offset + window_size] = b"x" * window_size
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result.append((doc_id, len(data), spans, deduped))
    return result


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=40),
    st.integers(1, 30),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset : offset + depth]
    )
    prefixes = [text[offset : offset + depth] for offset in suffix_array]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


@given(st.lists(st.lists(st.binary(min_size=2, max_size=2)).map(sorted)))
def test_merges_sorted_runs(runs):
    keys = np.array([key for run in runs for key in run], "S2")
    order = merge_sorted_runs(keys)
    assert sorted(order) == list(range(len(keys)))
    assert keys[order].tobytes() == b"".join(sorted(key for run in runs for key in run))


def test_suffix_array_dedup_matches_brute_force(spark, medium_dir):
    expected = brute_force(
        read_table_tuples(medium_dir, "documents", "doc_id", "text"), 50
    )
    assert collect_sorted_rows(suffix_array_dedup(spark, medium_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in expected
    ]


@pytest.mark.parametrize("size, shard_bytes", [(50, 150), (7, 400)])
def test_finds_duplicates_across_many_small_shards(
    spark, no_broadcast, size, shard_bytes
):
    rng = random.Random(size)
    phrases = [
        " ".join(make_unique_words(seed, 1 + seed % 14)) for seed in range(60)
    ] + ["\0" * 60, "ab" * 40]
    weights = [30, *[1] * 61]
    rows = [
        (n, "".join(rng.choices(phrases[::-1], weights, k=n % 7)))
        for n in range(-9, 200)
    ]
    rows += [(n, "a third of all rows " * 9) for n in range(200, 300)]
    result = remove_duplicate_substrings(documents(spark, rows), size, shard_bytes)
    assert collect_sorted_rows(result) == brute_force(rows, size)


@pytest.fixture
def shared(tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    return tmp_path


def make_texts_with_common_phrases(num_docs, phrases_per_doc):
    """Generate (doc_id, text) rows that interleave unique words with a few shared phrases."""
    rng = random.Random(0)
    phrases = [" ".join(make_unique_words(seed, 8)) for seed in range(12)]
    return [
        (
            n,
            " ".join(
                word + rng.choice(phrases)
                for word in make_unique_words(100 + n, phrases_per_doc)
            ),
        )
        for n in range(num_docs)
    ]


def test_intermediate_files_stay_smaller_than_corpus_with_common_phrases(spark, shared):
    rows = make_texts_with_common_phrases(300, 20)
    assert collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, rows))
    ) == brute_force(rows, 50)
    stored_bytes = sum(file.stat().st_size for file in shared.rglob("*.parquet"))
    assert 0 < stored_bytes < sum(len(text) for _, text in rows)


def test_finds_duplicates_across_passes(spark, shared, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_MIN_PASS_BYTES", 1)
    rows = make_texts_with_common_phrases(60, 1)
    rows += [
        (n, " ".join(make_unique_words(n // 3, 40)[n % 3 :])) for n in range(600, 750)
    ]
    assert collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, rows), 50, 4000)
    ) == brute_force(rows, 50)
    assert all(
        len(list(shared.rglob(f"{step}-results-*"))) > 1 for step in ("shard", "merge")
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(make_unique_words(0, 90_000))
    window = "0123456789" * 4 + "abcdefghij"
    rows = [
        (2, ""),
        (3, window * 2),
        (4, window),
        (5, window[:25]),
        (6, window[25:]),
        (7, window[1:]),
    ]
    rows += [(8, long_text), (9, f"é{long_text}è")]
    docs = documents(
        spark, [*rows, (1, None), (3, window * 2), (None, window)], clashing=True
    )
    expected = [
        (None, 50, [], window.encode()),
        (1, 0, [], b""),
        *brute_force(rows, 50),
    ]
    assert collect_sorted_rows(remove_duplicate_substrings(docs)) == expected
