"""An exact edit-distance join that avoids comparing all pairs within a group.

If a text is split into k + 1 segments, k edits leave at least one segment intact and near its
original position (Li et al., "Pass-Join"), so only texts that share such a segment are compared.
When many texts share one, like "senior " in a large employer's job titles, it is removed and the
remainder is split again until each bucket is small. No candidate pair is ever dropped.

A bucket can stay oversized even though its right texts differ in at most k characters, like
"Welder 甲" and "Welder 乙". Such texts are grouped into *hubs* by the characters they share with
a left text, which is then compared once per hub instead of once per hub member.
"""

from functools import partial, reduce
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from askonce.operators.reduce import first_per_key
from askonce.operators.skew import join_with_skew_handling
from askonce.sources.workspace import materialize, materialize_with_metrics

MAX_BUCKET_PAIRS = 10_000

# Spark's levenshtein takes quadratic time even with a threshold, so longer texts use a pandas UDF.
_LONG_TEXT_THRESHOLD = 500

_PRIVATE_USE_START = 0xF0000


class Hubs(NamedTuple):
    """A linear-space representation of many-to-many fuzzy matches.

    Attributes:
        reaches: ``left_id``, ``hub`` and ``edits``, an upper bound on the distance to any member.
        members: ``hub`` and ``right_id``, for the hubs that appear in ``reaches``.
    """

    reaches: DataFrame
    members: DataFrame


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    max_bucket_pairs: int = MAX_BUCKET_PAIRS,
) -> DataFrame:
    """Expand :func:`find_fuzzy_matches` into all (``left_id``, ``right_id``, ``edits``) rows."""
    pairs, hubs = find_fuzzy_matches(left, right, max_edits, max_bucket_pairs)
    if hubs is None:
        return pairs
    all_pairs = pairs.unionByName(hubs.reaches.join(hubs.members, "hub").drop("hub"))
    return all_pairs.groupBy("left_id", "right_id").agg(F.min("edits").alias("edits"))


def find_best_matches(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Return each left row's fuzzy match with the fewest edits, breaking ties by lowest id."""
    pairs, hubs = find_fuzzy_matches(left, right, max_edits)
    if hubs is not None:
        min_ids = hubs.members.groupBy("hub").agg(F.min("right_id").alias("right_id"))
        pairs = pairs.unionByName(
            join_with_skew_handling(hubs.reaches, min_ids, ["hub"], "left_id").drop(
                "hub"
            )
        )
    return first_per_key(pairs, ["left_id"], F.struct("edits", "right_id"))


def find_fuzzy_matches(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    max_bucket_pairs: int = MAX_BUCKET_PAIRS,
) -> tuple[DataFrame, Hubs | None]:
    """Match rows with the same ``scope`` whose ``text`` differs by at most ``max_edits`` edits.

    Both sides need non-null ``id``, ``scope`` and ``text`` columns. An edit inserts, deletes or
    replaces one code point. Each match is returned with its exact ``edits``, either as a pair
    (``left_id``, ``right_id``) or through a hub. ``max_bucket_pairs`` only affects which.
    """
    empty_cuts = "cast(array() AS array<struct<head: int, size: int>>) AS cuts"
    columns = ["scope", "text", "text AS rest", empty_cuts, "xxhash64(scope) AS bucket"]
    pending = left.selectExpr("id AS left_id", *columns, "true AS is_left").unionByName(
        right.selectExpr("id AS right_id", *columns, "false AS is_left"),
        allowMissingColumns=True,
    )
    pair_dfs, unsplittable_dfs = [], []
    while pending is not None:
        members = _split_buckets(pending, max_edits)
        pending = None
        oversized, metrics = materialize_with_metrics(
            _find_oversized_buckets(members, max_edits, max_bucket_pairs),
            buckets=F.count("*"),
            spent=F.count_if("is_spent"),
        )
        if metrics["buckets"]:
            flagged = join_with_skew_handling(
                members, oversized, ["bucket"], spread_by="text"
            )
            if metrics["spent"]:
                unsplittable_dfs.append(flagged.where("is_spent").drop("rest"))
            if metrics["spent"] < metrics["buckets"]:
                splittable = flagged.where("NOT is_spent").select(members.columns)
                pending = materialize(_strip_common_affixes(splittable.distinct()))
            members = flagged.where("is_spent IS NULL")
        pair_dfs.append(_compare_within_buckets(members, max_edits))
    pairs = _verify_long_pairs(reduce(DataFrame.unionByName, pair_dfs), max_edits)
    if not unsplittable_dfs:
        return pairs, None
    return pairs, _build_hubs(
        materialize(reduce(DataFrame.unionByName, unsplittable_dfs).distinct()),
        max_edits,
    )


def _segment_placements(max_edits: int) -> list[tuple[int, int, int]]:
    """List where a left text may contain an intact segment: (length diff, segment index, shift).

    Some intact segment i has at most i edits before it and at most ``max_edits - i`` after it.
    """
    offsets = range(-max_edits, max_edits + 1)
    return [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]


def _split_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign members to one sub-bucket per segment and remove that segment from ``rest``.

    ``cuts`` records the spans removed from the bucket's right texts, most recent first.
    """
    num_segments = max_edits + 1

    def to_array_sql(rows: list[tuple[int, int, int]]) -> str:
        template = "named_struct('extra', {}, 'segment', {}, 'shift', {})"
        return f"array({', '.join(template.format(*row) for row in rows)})"

    unshifted = [(0, segment, 0) for segment in range(num_segments)]
    placements = f"inline(if(is_left, {to_array_sql(_segment_placements(max_edits))}, {to_array_sql(unshifted)}))"
    segment_text = "substr(rest, head + 1, tail - head)"
    return (
        members.selectExpr("*", "length(rest) AS size", placements)
        .selectExpr(
            "*",
            f"int(segment * (size - extra) div {num_segments}) + shift AS head",
            f"int((segment + 1) * (size - extra) div {num_segments}) + shift AS tail",
        )
        .where("extra <= size AND head >= 0 AND tail <= size")
        .selectExpr(
            "left_id",
            "right_id",
            "scope",
            "text",
            "concat(left(rest, head), substr(rest, tail + 1)) AS rest",
            "array_prepend(cuts, struct(head - shift AS head, tail - head AS size)) AS cuts",
            f"xxhash64(bucket, size - extra, segment, {segment_text}) AS bucket",
            "is_left",
        )
    )


def _find_oversized_buckets(
    members: DataFrame, max_edits: int, max_pairs: int
) -> DataFrame:
    """Return buckets over ``max_pairs``; ``is_spent`` flags those with too little text to split."""
    sizes = members.groupBy("bucket").agg(
        F.expr("double(count_if(is_left)) * count_if(NOT is_left) AS pairs"),
        F.expr("max(if(is_left, 0, length(rest))) AS remaining"),
    )
    oversized = sizes.where(f"pairs > {max_pairs}")
    return oversized.selectExpr(
        "bucket", "remaining", f"remaining <= {max_edits} AS is_spent"
    )


def _build_hubs(members: DataFrame, max_edits: int) -> Hubs:
    """Build hubs for unsplittable buckets, whose right texts differ only at positions ``holes``.

    In an optimal alignment, the character at each such position either matches a nearby character
    in the left text or has no effect on the distance. A hub fixes the former and masks the latter.
    """
    hole_indices = range(max_edits)
    position_template = (
        "aggregate(cuts, {}, (at, cut) -> at + if(at >= cut.head, cut.size, 0))"
    )
    positions = ", ".join(
        f"if({i} < remaining, {position_template.format(i)}, NULL)"
        for i in hole_indices
    )
    members = members.selectExpr("*", f"array({positions}) AS holes")

    def explode_hub_keys(side_filter: str, radius: int) -> DataFrame:
        keyed = members.where(side_filter).selectExpr(
            "*", "cast(array() AS array<string>) AS fixed"
        )
        for i in hole_indices:
            nearby_chars = [
                f"substr(text, holes[{i}] + {1 + offset}, 1)"
                for offset in range(-radius, radius + 1)
            ]
            options = f"array_except(array('', {', '.join(nearby_chars)}), array(string(NULL)))"
            keyed = keyed.withColumn("option", F.expr(f"explode({options})"))
            keyed = keyed.withColumn("fixed", F.expr("fixed || array(option)"))
        return keyed.withColumn("hub", F.struct("bucket", "scope", "fixed"))

    right = explode_hub_keys("NOT is_left", 0)
    representatives = right.groupBy("hub").agg(F.min("text").alias("b"))
    candidates = join_with_skew_handling(
        explode_hub_keys("is_left", max_edits),
        representatives,
        ["hub"],
        "text",
        how="inner",
    )

    # There are more masks than characters near the differing positions, so one never collides.
    width = 2 * max_edits + 1
    masks = ", ".join(
        f"'{chr(_PRIVATE_USE_START + n)}'" for n in range(max_edits * width + 1)
    )
    context = f"transform(holes, at -> substr(text, greatest(at + 1 - {max_edits}, 1), {width}))"
    mask = f"filter(array({masks}), mask -> NOT contains(array_join({context}, ''), mask))[0]"
    for i in hole_indices:
        masked = f"if(fixed[{i}] = '', overlay(b, {mask}, holes[{i}] + 1), NULL)"
        candidates = candidates.withColumn("b", F.expr(f"coalesce({masked}, b)"))
    hub_matches = _filter_by_edit_distance(
        candidates.selectExpr("left_id", "hub AS right_id", "text AS a", "b"), max_edits
    )
    hub_matches = materialize(
        _verify_long_pairs(hub_matches, max_edits).withColumnRenamed("right_id", "hub")
    )
    matched_hubs = hub_matches.select("hub").distinct()
    hub_members = join_with_skew_handling(
        right.select("hub", "right_id"), matched_hubs, ["hub"], "right_id", "left_semi"
    )
    return Hubs(hub_matches, materialize(hub_members))


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which preserves edit distances."""

    def prefix_length_sql(text: str) -> str:
        char_matches = f"zip_with(split(min({text}), ''), split(max({text}), ''), (a, b) -> a <=> b)"
        return f"int(array_position(array_append({char_matches}, false), false)) - 1"

    affix_lengths = members.groupBy("bucket").agg(
        F.expr(f"least({prefix_length_sql('rest')}, min(length(rest))) AS prefix"),
        F.expr(f"{prefix_length_sql('reverse(rest)')} AS suffix"),
        F.expr("min(length(rest)) AS shortest"),
    )
    middle = "substr(rest, prefix + 1, length(rest) - least(prefix + suffix, shortest))"
    cuts = "array_prepend(cuts, struct(0 AS head, prefix AS size))"
    updates = {"rest": F.expr(middle), "cuts": F.expr(cuts)}
    stripped = join_with_skew_handling(
        members, affix_lengths, ["bucket"], "text"
    ).withColumns(updates)
    return stripped.select(*members.columns)


def _compare_within_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    left = members.where("is_left").selectExpr(
        "bucket", "scope", "left_id", "text AS a"
    )
    right = members.where("NOT is_left").selectExpr(
        "bucket", "scope", "right_id", "text AS b"
    )
    return _filter_by_edit_distance(left.join(right, ["bucket", "scope"]), max_edits)


def _filter_by_edit_distance(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Keep pairs (``a``, ``b``) within ``max_edits``; long pairs are kept with null ``edits``."""
    is_long = f"octet_length(a) > {_LONG_TEXT_THRESHOLD}"
    return candidates.selectExpr(
        "left_id",
        "right_id",
        f"if({is_long}, NULL, levenshtein(a, b, {max_edits})) AS edits",
        f"if({is_long}, a, NULL) AS a",
        f"if({is_long}, b, NULL) AS b",
    ).where("edits IS DISTINCT FROM -1")


def _verify_long_pairs(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Return distinct pairs within ``max_edits``, using a UDF only where ``edits`` is null."""

    @F.pandas_udf(IntegerType())
    def distance_udf(a: pd.Series, b: pd.Series) -> pd.Series:
        return a.combine(b, partial(_bounded_edit_distance, limit=max_edits)).astype(
            "int32"
        )

    pairs, metrics = materialize_with_metrics(pairs.distinct(), long=F.count("a"))
    short_pairs = pairs.where("edits IS NOT NULL").drop("a", "b")
    if not metrics["long"]:
        return short_pairs
    # Mark the UDF nondeterministic so Spark does not evaluate it again for the filter.
    long_pairs = pairs.where("edits IS NULL").withColumn(
        "edits", distance_udf.asNondeterministic()("a", "b")
    )
    return short_pairs.unionByName(
        long_pairs.where(F.col("edits") <= max_edits).drop("a", "b")
    )


def _bounded_edit_distance(a: str, b: str, limit: int) -> int:
    """Return the edit distance, capped at ``limit + 1``, by recursing at the first mismatch."""
    if a == b or limit == 0:
        return int(a != b)
    start = len(commonprefix([a, b]))
    offsets = ((1, 1), (1, 0), (0, 1))
    return 1 + min(
        _bounded_edit_distance(a[start + i :], b[start + j :], limit - 1)
        for i, j in offsets
    )
