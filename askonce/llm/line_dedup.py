"""Remove duplicate runs of lines, keeping the first occurrence, by winnowing over line hashes.

1. Hash every ``gram_lines`` consecutive lines and select the minimum hash in each window as a
   fingerprint (Schleimer et al., "Winnowing"). Two identical runs of ``min_lines`` lines are
   guaranteed to share a fingerprint.
2. Use a join to find the positions of fingerprints that occur more than once.
3. Extend each match backwards and forwards into every possible run of ``min_lines`` lines. Each
   run is compared with its first occurrence rather than pairwise, so the cost is linear: a run
   shared by a billion documents produces a billion rows.
4. Fingerprint all shorter runs, down to single lines. Size and frequency thresholds distinguish
   copied passages and boilerplate from coincidental matches.
5. Merge overlapping matches into maximal runs and remove them from the text.

Only hashes and positions are shuffled until the last step.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askonce.llm.corpus import (
    nest_rows,
    remove_spans,
    deduplicate_by_id,
    repartition_small_input,
    stored,
    select_texts,
)
from askonce.operators.skew import join_with_skew_handling

MIN_LINES = 3
GRAM_LINES = 2

_WHITE_SPACE = " \t\n\x0b\x0c\r"


class ShortRunThresholds(NamedTuple):
    """Minimum size or occurrence count for a repeated short run to be treated as a duplicate."""

    min_bytes: int
    min_count: int


SHORT_RUN_THRESHOLDS = ShortRunThresholds(min_bytes=50, min_count=10)


def dedup_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    gram_lines: int = GRAM_LINES,
    short_runs: ShortRunThresholds | None = SHORT_RUN_THRESHOLDS,
) -> DataFrame:
    """Remove runs of lines that also start earlier in the corpus, ignoring likely coincidences.

    A duplicate run of at least ``min_lines`` lines is always removed. A shorter one is removed if
    its lines total at least ``short_runs.min_bytes``, if it occurs at least
    ``short_runs.min_count`` times, or if it makes up the entire document. With ``short_runs=None``,
    only the ``min_lines`` threshold applies.

    Occurrences are ordered by document id, then by position in the original input. Lines are split
    on LF, trimmed of ASCII whitespace and compared by 64-bit hash. Blank lines are ignored when
    matching and are removed only if they fall inside a match.

    Returns ``doc_id``, the remaining ``text``, ``n_runs`` and ``n_lines_removed`` (excluding blank
    lines). Text without duplicates is unchanged, and nulls are preserved. Rows are deduplicated by
    id; rows with a null id pass through unchanged. Other columns are ignored.
    """
    return _remove_duplicate_runs(docs, min_lines, gram_lines, short_runs).drop("row")


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    gram_lines: int = GRAM_LINES,
    short_runs: ShortRunThresholds | None = SHORT_RUN_THRESHOLDS,
) -> DataFrame:
    """Apply :func:`dedup_lines`, preserving all columns and updating ``n_chars`` if present.

    A document is dropped only if lines were removed from it and nothing but whitespace remains.
    Documents that were already empty are kept.
    """
    cleaned = _remove_duplicate_runs(docs, min_lines, gram_lines, short_runs)
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    is_unchanged = F.col("n_runs") == 0
    return (
        cleaned.filter(is_unchanged | (_trim_whitespace("text") != ""))
        .select(F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def _remove_duplicate_runs(
    docs: DataFrame,
    min_lines: int,
    gram_lines: int,
    short_runs: ShortRunThresholds | None,
) -> DataFrame:
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be from 1 to min_lines")
    docs = deduplicate_by_id(docs)
    lines = _hash_lines(
        repartition_small_input(select_texts(docs).filter("doc_id IS NOT NULL"))
    )
    fingerprints = stored(_winnow(lines, min_lines, gram_lines), "line-fingerprints")
    candidates = stored(
        _extend_matches(
            _filter_repeated_fingerprints(fingerprints), min_lines, gram_lines
        ),
        "line-matches",
    )
    matches = _find_duplicate_runs(candidates)
    if short_runs and min_lines > 1:
        short_candidates = stored(
            _enumerate_short_runs(lines, min_lines, short_runs.min_bytes),
            "short-line-runs",
        )
        matches = matches.unionByName(
            _find_duplicate_short_runs(short_candidates, short_runs.min_count)
        )
    runs = stored(_merge_matches(matches), "line-runs")

    # Append a trailing LF so that every line's byte span includes a line terminator.
    text_bytes = F.concat("row.text", F.lit("\n")).cast("binary")
    cleaned_text = F.regexp_replace(
        remove_spans(text_bytes, F.col("runs")).cast("string"), r"\n\z", ""
    )
    # Boilerplate means many documents have duplicate runs. A hash join avoids sorting the text.
    return (
        nest_rows(docs)
        .join(runs.hint("shuffle_hash"), "doc_id", "left")
        .select(
            "doc_id",
            "row",
            F.when(F.col("runs").isNull(), F.col("row.text"))
            .otherwise(cleaned_text)
            .alias("text"),
            F.coalesce(F.array_size("runs"), F.lit(0)).cast("long").alias("n_runs"),
            F.coalesce("n_lines", F.lit(0)).alias("n_lines_removed"),
        )
    )


def _trim_whitespace(column: str) -> Column:
    return F.btrim(column, F.lit(_WHITE_SPACE))


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's hash, number (skipping blanks), byte span and trimmed size."""
    doc_window = Window.partitionBy("doc_id").orderBy("pos")
    end = F.sum("bytes").over(
        doc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        docs.select("doc_id", F.posexplode(F.split("text", "\n")))
        .select(
            "doc_id",
            "pos",
            F.when(
                _trim_whitespace("col") != "", F.xxhash64(_trim_whitespace("col"))
            ).alias("hash"),
            (F.octet_length("col") + 1).alias("bytes"),
            F.octet_length(_trim_whitespace("col")).alias("size"),
        )
        .withColumn("end", end.cast("int"))
        .filter("hash IS NOT NULL")
        .withColumn("number", F.row_number().over(doc_window))
        .withColumn("line", F.expr("struct(hash, number, end - bytes AS start, end)"))
        .select("doc_id", "pos", "line", "size")
    )


def _winnow(lines: DataFrame, min_lines: int, gram_lines: int) -> DataFrame:
    """Select each window's minimum n-gram hash (rightmost on ties), with context in ``around``."""
    radius = min_lines - gram_lines
    doc_window = Window.partitionBy("doc_id").orderBy("pos")
    neighbours = [
        F.lead("line", offset).over(doc_window) for offset in range(-radius, min_lines)
    ]
    context = F.col("around")
    gram_hashes = [
        F.xxhash64(*[context[start + offset]["hash"] for offset in range(gram_lines)])
        for start in range(2 * radius + 1)
    ]
    current = gram_hashes[radius]
    is_selected = F.lit(False)
    for start in range(radius + 1):
        is_min = context[start].isNotNull() & context[start + min_lines - 1].isNotNull()
        for i in range(start, start + radius + 1):
            is_min &= (
                current <= gram_hashes[i] if i <= radius else current < gram_hashes[i]
            )
        is_selected |= is_min
    return (
        lines.select("doc_id", F.array(*neighbours).alias("around"))
        .filter(is_selected)
        .select("doc_id", current.alias("fingerprint"), "around")
    )


def _filter_repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    counts = fingerprints.groupBy("fingerprint").count()
    repeated = counts.filter("count > 1").select("fingerprint")
    return join_with_skew_handling(
        fingerprints, repeated, ["fingerprint"], "doc_id", "left_semi"
    )


def _extend_matches(matches: DataFrame, min_lines: int, gram_lines: int) -> DataFrame:
    """Return the hashes and span of every run of ``min_lines`` lines containing a fingerprint."""
    extensions = [
        F.slice("around", i + 1, min_lines) for i in range(min_lines - gram_lines + 1)
    ]
    first = F.col("lines")[0]
    last = F.col("lines")[min_lines - 1]
    return (
        matches.select("doc_id", F.explode(F.array(*extensions)).alias("lines"))
        .filter(first.isNotNull() & last.isNotNull())
        .select(
            "doc_id",
            F.col("lines.hash").alias("hashes"),
            first["start"].alias("start"),
            last["end"].alias("end"),
            first["number"].alias("first_line"),
            last["number"].alias("last_line"),
        )
    )


def _find_duplicate_runs(candidates: DataFrame) -> DataFrame:
    position = F.struct("doc_id", "start")
    earliest = candidates.groupBy("hashes").agg(F.min(position).alias("earliest"))
    joined = join_with_skew_handling(
        candidates, earliest, ["hashes"], "doc_id", "inner"
    )
    return joined.filter(position > F.col("earliest")).drop("hashes", "earliest")


def _enumerate_short_runs(
    lines: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    """Return all runs shorter than ``min_lines``, flagging those exempt from ``min_count``."""
    doc_window = Window.partitionBy("doc_id").orderBy("pos")
    line_with_size = F.col("line").withField("size", F.col("size"))
    lead_lines = F.array(
        *[F.lead(line_with_size, i).over(doc_window) for i in range(min_lines)]
    )
    lookahead = [F.col("ahead")[i] for i in range(min_lines)]

    def build_run(length: int) -> Column:
        first, last = lookahead[0], lookahead[length - 1]
        meets_min_bytes = sum(line["size"] for line in lookahead[:length]) >= min_bytes
        is_whole_doc = (first["number"] == 1) & lookahead[length].isNull()
        return F.struct(
            F.xxhash64(*[line["hash"] for line in lookahead[:length]]).alias(
                "fingerprint"
            ),
            (meets_min_bytes | is_whole_doc).alias("is_telling"),
            first["start"].alias("start"),
            last["end"].alias("end"),
            first["number"].alias("first_line"),
            last["number"].alias("last_line"),
        )

    return (
        lines.select("doc_id", lead_lines.alias("ahead"))
        .select("doc_id", F.inline(F.array(*map(build_run, range(1, min_lines)))))
        .filter("last_line IS NOT NULL")
    )


def _find_duplicate_short_runs(candidates: DataFrame, min_count: int) -> DataFrame:
    position = F.struct("doc_id", "start")
    counts = candidates.groupBy("fingerprint").agg(
        F.count("*").alias("count"), F.min(position).alias("earliest")
    )
    repeated = stored(counts.filter("count > 1"), "short-line-repeats")
    return (
        join_with_skew_handling(
            candidates, repeated, ["fingerprint"], "doc_id", "inner"
        )
        .filter(position > F.col("earliest"))
        .filter(F.col("is_telling") | (F.col("count") >= min_count))
        .drop("fingerprint", "is_telling", "count", "earliest")
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge each document's matches into maximal byte spans (``runs``) and total ``n_lines``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    # Use a running maximum: the previous match may be nested inside a longer one that ends later.
    max_prev_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_run = F.col("start") > F.coalesce(max_prev_end, F.lit(-1))
    return (
        matches.withColumn("starts_run", starts_run)
        .withColumn("run", F.count_if("starts_run").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            ),
            (F.max("last_line") - F.min("first_line") + 1).alias("n_lines"),
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("span")).alias("runs"),
            F.sum("n_lines").alias("n_lines"),
        )
    )
