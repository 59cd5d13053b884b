from collections import defaultdict

from askonce.llm import exact_dedup as operator
from askonce.llm.exact_dedup import (
    drop_exact_duplicates,
    find_first_occurrences,
    mark_exact_duplicates,
)
from askonce.llm.queries import exact_dedup
from askonce.llm.statements import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.support import assert_matches_sql, documents, collect_sorted_rows

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_exact_dedup_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        exact_dedup(spark, medium_dir),
        EXACT_DUPLICATE_GROUPS_SQL,
        medium_dir,
        "documents",
    )


def test_hash_collisions_do_not_merge_different_texts():
    assert find_first_occurrences([-1] * 5, [b"a", b"b", b"a", b"", b"b"]) == [
        0,
        1,
        0,
        3,
        1,
    ]


def test_oversized_buckets_spill_until_they_fit(spark, no_broadcast, monkeypatch):
    rows = [
        (n, "a third of all rows" if n % 3 == 0 else f"text {n % 211}")
        for n in range(900)
    ]
    rows += [(n, "larger than a bucket" * 200) for n in range(900, 906)]
    spill_names, original_stored = [], operator.stored
    monkeypatch.setattr(
        operator,
        "stored",
        lambda df, name: spill_names.append(name) or original_stored(df, name),
    )
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text].append(doc_id)
    expected = [
        (n, ids_by_text[text][-1], len(ids_by_text[text]), n == ids_by_text[text][-1])
        for n, text in rows
    ]
    assert (
        collect_sorted_rows(
            mark_exact_duplicates(documents(spark, rows), bucket_bytes=2000),
            *DEDUP_COLUMNS,
        )
        == expected
    )
    assert "spill-2" in spill_names


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, "a "),
        (5, "A"),
        (None, "a"),
        (-6, "a"),
    ]
    docs = documents(
        spark,
        [*rows, (7, long_text), (8, long_text), (9, long_text + "y")],
        clashing=True,
    )
    assert collect_sorted_rows(mark_exact_duplicates(docs), *DEDUP_COLUMNS) == [
        (None, None, 1, True),
        (-6, 3, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (7, 8, 2, False),
        (8, 8, 2, True),
        (9, 9, 1, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (n, "extra") for n in (None, 2, 3, 4, 5, 8, 9)
    ]
