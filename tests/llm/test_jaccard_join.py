import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askonce.llm.jaccard_join import drop_near_duplicates, jaccard_components
from askonce.llm.queries import jaccard_join
from askonce.llm.shingles import hash_shingles
from askonce.llm.statements import NEAR_DUPLICATE_COMPONENTS_SQL
from tests.llm.support import (
    assert_matches_sql,
    documents,
    make_unique_words,
    collect_sorted_rows,
)


def shingles(text, size):
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force(rows, size, threshold):
    def is_similar(left, right):
        return left and len(left & right) >= threshold * len(left | right)

    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    neighbors = {
        a: [
            b
            for b in shingle_sets
            if a != b and is_similar(shingle_sets[a], shingle_sets[b])
        ]
        for a in shingle_sets
    }
    components = {}
    for root in sorted(shingle_sets):
        queue = [root]
        for node in queue:
            if node not in components:
                components[node] = root
                queue += neighbors[node]
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], len(neighbors[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("aAÉé\0 \t\x0b\xa0", max_size=40), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_hashes_map_one_to_one_to_shingles(texts, size):
    hashes, row_indices = hash_shingles(pa.array(texts), size)
    for row_index, text in enumerate(texts):
        shared_hashes = set(hashes[row_indices == row_index]) & set(
            hashes[row_indices == 0]
        )
        assert (row_indices == row_index).sum() == len(shingles(text, size))
        assert len(shared_hashes) == len(
            shingles(text, size) & shingles(texts[0], size)
        )


def test_jaccard_join_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jaccard_join(spark, medium_dir),
        NEAR_DUPLICATE_COMPONENTS_SQL,
        medium_dir,
        "documents",
    )


@pytest.mark.parametrize("size, threshold, group_size", [(5, "0.8", 7), (2, "0.6", 1)])
def test_finds_all_similar_pairs_across_groups(
    spark, no_broadcast, size, threshold, group_size
):
    rng = random.Random(size)
    replacement_words = make_unique_words("spare", 30)
    variants = [
        make_unique_words(seed, 8 + 12 * seed) + make_unique_words("boilerplate", 12)
        for seed in range(8)
    ]
    while len(variants) < 250:
        words = list(rng.choice(variants))
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = rng.choices(
            replacement_words, k=rng.randint(0, 2)
        )
        variants.append(words)
    rng.shuffle(variants)
    rows = [(i - 9, " ".join(words)) for i, words in enumerate(variants)]
    result_df = jaccard_components(
        documents(spark, rows), size, float(threshold), group_size
    )
    assert collect_sorted_rows(result_df) == brute_force(
        rows, size, Fraction(threshold)
    )


def test_handles_edge_case_rows(spark):
    long_doc_words = make_unique_words(0, 150_000)
    boundary_words = make_unique_words(1, 9)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two Words"),
        (4, "Two Words"),
        (5, "two\twords"),
    ]
    rows += [
        (None, "two words"),
        (6, " ".join(long_doc_words)),
        (7, " ".join(long_doc_words[9:])),
    ]
    rows += [
        (8, " ".join(boundary_words)),
        (9, " ".join(boundary_words[:8])),
        (10, " ".join(boundary_words[:7])),
    ]
    docs = documents(spark, rows, clashing=True)
    assert collect_sorted_rows(jaccard_components(docs)) == [
        (None, 1, None, 0),
        *[(doc_id, 0, doc_id, 0) for doc_id in (1, 2, 3)],
        *[(4, 1, 4, 1), (5, 1, 4, 1), (6, 149_996, 6, 1), (7, 149_987, 6, 1)],
        *[(8, 5, 8, 1), (9, 4, 8, 1), (10, 3, 10, 0)],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        8,
        10,
    ]
