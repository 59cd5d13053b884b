import random
from collections import Counter

import pytest

import corpus_pipeline
from askonce.llm.line_dedup import ShortRunThresholds, dedup_lines, drop_repeated_lines
from askonce.llm.queries import line_dedup
from tests.llm.support import (
    documents,
    in_order,
    collect_sorted_rows,
    read_table_tuples,
)


def non_blank_lines(text):
    lines = enumerate(text.encode().split(b"\n"))
    return [(i, line.strip()) for i, line in lines if line.strip()]


def iter_line_ngrams(indexed_lines, max_lines):
    for length in range(1, max_lines + 1):
        for start in range(len(indexed_lines) - length + 1):
            yield zip(*indexed_lines[start : start + length])


def brute_force(rows, min_lines, min_bytes=None, min_count=None):
    counts = Counter(
        ngram
        for _, text in rows
        for _, ngram in iter_line_ngrams(non_blank_lines(text), min_lines)
    )
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, non_blank = text.split("\n"), non_blank_lines(text)
        removed_indices = set()
        for indices, ngram in iter_line_ngrams(non_blank, min_lines):
            meets_short_run_rule = min_bytes and (
                sum(map(len, ngram)) >= min_bytes
                or counts[ngram] >= min_count
                or len(ngram) == len(non_blank)
            )
            if ngram in seen and (len(ngram) == min_lines or meets_short_run_rule):
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(ngram)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append(
            (doc_id, deduped_text, sum(i in removed_indices for i, _ in non_blank))
        )
    return result


def test_line_dedup_matches_brute_force(spark, medium_dir):
    expected = brute_force(
        read_table_tuples(medium_dir, "documents", "doc_id", "text"), 3, 50, 10
    )
    assert any(removed for *_, removed in expected)
    assert (
        collect_sorted_rows(
            line_dedup(spark, medium_dir), "doc_id", "text", "n_lines_removed"
        )
        == expected
    )


@pytest.mark.parametrize("min_lines, gram_lines", [(1, 1), (3, 2), (5, 2)])
def test_finds_all_duplicate_runs_in_repetitive_text(
    spark, no_broadcast, min_lines, gram_lines
):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "bé", "c", "d", "", "  "]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for n in range(-5, 90)
    ]
    # All of these lines are frequent, so the short-run rule would mask a missed long run.
    result = dedup_lines(documents(spark, rows), min_lines, gram_lines, short_runs=None)
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines_removed"
    ) == brute_force(rows, min_lines)
    result = dedup_lines(
        documents(spark, rows), min_lines, gram_lines, ShortRunThresholds(4, 200)
    )
    expected = brute_force(rows, min_lines, 4, 200)
    assert collect_sorted_rows(result, "doc_id", "text", "n_lines_removed") == expected


def test_removes_short_runs_by_size_frequency_or_whole_document_match(spark):
    at_threshold = "é" * 25
    below_threshold = "x" * 49
    line_pair = f"{'y' * 25}\n\n{'z' * 25}"
    first_text = f"{at_threshold}\n{below_threshold}\n{line_pair}"
    cases = [
        (first_text, first_text),
        (f"one\n {at_threshold}\ntwo", "one\ntwo"),
        (f"{line_pair}\nthree", "three"),
    ]
    cases += [
        (f"four\n {below_threshold} ",) * 2,
        ("tiny\ntext",) * 2,
        ("tiny\ntext", ""),
    ]
    cases += [(f"a{n}\nShare", f"a{n}" if n else "a0\nShare") for n in range(10)]
    cases += [(f"b{n}\nYes.",) * 2 for n in range(9)]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    expected = [(n, deduped_text) for n, (_, deduped_text) in enumerate(cases)]
    assert collect_sorted_rows(dedup_lines(docs), "doc_id", "text") == expected
    stage_df = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    assert collect_sorted_rows(stage_df, "doc_id", "text") == [
        (n, text) for n, text in expected if text
    ]


def test_handles_edge_case_rows(spark):
    run = "a\nb\nc"
    long_text = "\n".join(map(str, range(60_000)))
    rows = [
        (1, run),
        (1, run),
        (1, "a"),
        (2, run),
        (3, f"é\n{run}\nend"),
        (4, None),
        (5, ""),
    ]
    rows += [(None, run), (None, run), (6, long_text), (7, f"{long_text}\nmore")]
    docs = documents(spark, rows, clashing=True)
    result = drop_repeated_lines(docs)
    assert result.dtypes == docs.dtypes
    assert collect_sorted_rows(result, "doc_id", "text", "n_chars", "runs") == in_order(
        (doc_id, text, text and len(text) or None, "extra")
        for doc_id, text in [
            (1, run),
            (3, "é\nend"),
            (4, None),
            (5, ""),
            (6, long_text),
            (7, "more"),
        ]
        + [(None, run)] * 2
    )


def test_preserves_column_types(spark):
    rows = [(1, "a\nb\nc", 5), (2, "a\nb\nc\nnew", 9)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_chars int")
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df) == [rows[0], (2, "new", 3)]
