"""Tests for fuzzy title matching against a brute-force reference, and for learned role families."""

import random
from collections import Counter

import pytest

from askonce.operators.edit_join import edit_distance_join
from askonce.plans.titles.families import title_role_families
from askonce.plans.titles.spelling import (
    level_propagation,
    nearest_cached_title,
    get_company_title_pairs,
    title_variant_groups,
    build_typo_graph,
)
from tests import model
from tests.support import (
    to_multiset,
    make_dataframe,
    make_log_row,
    posting,
    read_rows,
    table,
    write_tables,
)


class CompanyTitlePairs:
    """Posting counts and cached seniority levels per (company, title) pair in a data directory."""

    def __init__(self, data_dir):
        pairs = [
            (row["company"], row["title"]) for row in read_rows(data_dir, "postings")
        ]
        self.postings = Counter(pair for pair in pairs if None not in pair)
        levels = model.current_levels(read_rows(data_dir, "cache_log"))
        cached = {pair: levels.get("_".join(pair)) for pair in self.postings}
        self.known = {pair: level for pair, level in cached.items() if level}

    def near(self, pair, max_edits=1):
        company, title = pair[0], pair[1].lower()
        distances = {
            other: model.edit_distance(title, other[1].lower())
            for other in self.postings
            if other[0] == company
            and other != pair
            and abs(len(other[1]) - len(title)) < 9
        }
        return {
            other: distance
            for other, distance in distances.items()
            if distance <= max_edits
        }


@pytest.mark.parametrize(
    ("max_edits", "max_bucket_pairs"), [(1, 10_000), (1, 30), (2, 300), (1, 3)]
)
def test_edit_distance_join_matches_brute_force(spark, max_edits, max_bucket_pairs):
    rng = random.Random(max_edits)

    def random_text():
        middle = "".join(rng.choices("abé🚀", k=rng.randrange(6)))
        return rng.choice(["", "senior "]) + middle + rng.choice(["", "", " ii"])

    left, right = (
        [(n, rng.choice("xxy"), random_text()) for n in range(200)] for _ in range(2)
    )
    expected = [
        (a[0], b[0], edits)
        for a in left
        for b in right
        if a[1] == b[1] and (edits := model.edit_distance(a[2], b[2])) <= max_edits
    ]
    input_dfs = [
        make_dataframe(spark, "id bigint, scope string, text string", rows)
        for rows in (left, right)
    ]
    assert to_multiset(
        edit_distance_join(*input_dfs, max_edits, max_bucket_pairs)
    ) == to_multiset(expected)


def test_edit_distance_join_does_not_truncate_long_strings(spark):
    filler = "é " * 50_000
    affixes = [
        (prefix, suffix)
        for prefix in ("", "x", "yx")
        for suffix in ("", "z", "w", "zzz")
    ]
    rows = [
        (n, "scope", prefix + filler + suffix)
        for n, (prefix, suffix) in enumerate(affixes)
    ]
    texts_df = make_dataframe(spark, "id bigint, scope string, text string", rows)
    expected = [
        (i, j, edits)
        for i, a in enumerate(affixes)
        for j, b in enumerate(affixes)
        if (edits := sum(map(model.edit_distance, a, b))) <= 2
    ]
    assert to_multiset(
        edit_distance_join(texts_df, texts_df, max_edits=2)
    ) == to_multiset(expected)


@pytest.mark.usefixtures("no_broadcast")
def test_nearest_cached_title(spark, awkward_dir):
    pairs = CompanyTitlePairs(awkward_dir)
    expected = []
    for pair in pairs.postings.keys() - pairs.known.keys():
        neighbors = pairs.near(pair, max_edits=2)
        if matches := [
            (edits, other) for other, edits in neighbors.items() if other in pairs.known
        ]:
            edits, match = min(matches)
            expected.append((*pair, match[1], edits, pairs.known[match]))
    assert to_multiset(nearest_cached_title(spark, awkward_dir)) == to_multiset(
        expected
    )


@pytest.mark.usefixtures("no_broadcast")
def test_title_variant_groups(spark, awkward_dir):
    pairs = CompanyTitlePairs(awkward_dir)
    expected = []
    for pair in pairs.postings:
        group = model.shortest_path_lengths(pair, pairs.near).keys()
        _, canonical_title = min(
            sorted(group), key=lambda variant: -pairs.postings[variant]
        )
        expected.append(
            (*pair, canonical_title, len(group), sum(map(pairs.postings.get, group)))
        )
    assert to_multiset(title_variant_groups(spark, awkward_dir)) == to_multiset(
        expected
    )


@pytest.mark.usefixtures("no_broadcast")
def test_level_propagation(spark, awkward_dir):
    pairs = CompanyTitlePairs(awkward_dir)
    expected = []
    for pair in pairs.postings:
        hops = model.shortest_path_lengths(pair, pairs.near)
        sources = [
            (hops[node], pairs.known[node]) for node in hops if node in pairs.known
        ]
        expected.append((*pair, *min(sources, default=(None, None))))
    assert to_multiset(level_propagation(spark, awkward_dir)) == to_multiset(expected)


def test_single_character_variants_avoid_quadratic_edge_count(spark, tmp_path):
    titles = [f"welder {chr(0x4E00 + offset)} night" for offset in range(2_000)]
    postings = [
        posting(seq, title=title)
        for seq, title in enumerate([*titles, f"{titles[5]}s"])
    ]
    log_rows = [
        make_log_row(0, f"A_{titles[n]}", 2 + n % 3) for n in range(1_000, 2_000)
    ]
    data_dir = write_tables(tmp_path, postings=postings, cache_log=log_rows)
    _, edges_df, hubs = build_typo_graph(
        get_company_title_pairs(table(spark, "postings", postings))
    )
    assert edges_df.count() + hubs.reaches.count() + hubs.members.count() < 20 * len(
        titles
    )
    assert to_multiset(title_variant_groups(spark, data_dir).select("variants")) == {
        (2_001,): 2_001
    }
    propagated_df = (
        level_propagation(spark, data_dir)
        .filter("hops > 0")
        .select("hops", "seniority")
    )
    assert to_multiset(propagated_df) == {(1, 2): 1_000, (2, 2): 1}
    nearest_df = nearest_cached_title(spark, data_dir).select("matched_title", "edits")
    assert to_multiset(nearest_df) == {(titles[1_000], 1): 1_000, (titles[1_000], 2): 1}


def test_role_families_learn_typos_abbreviations_boilerplate_and_seniority(
    spark, tmp_path
):
    # The titles and the typo are synthetic.
    occupations = "Baker Joiner Welder Nurse Tailor Farmer Pilot Chemist Mason".split()
    templates = {
        "{}": ("plain", 3),
        "{} (m/w/d)": ("plain", 3),
        "{} 正社員": ("plain", 3),
        "{} - apply by the end of this very month": ("plain", 3),
        "{} I": ("junior", 2),
        "Junior {}": ("junior", 2),
        "Junior {} (m/w/d)": ("junior", 2),
        "Senior {}": ("senior", 4),
        "Sr. {}": ("senior", 4),
        "{}, SENIOR": ("senior", 4),
    }
    role_by_title = {
        template.format(occupation): (occupation, *seniority)
        for occupation in occupations
        for template, seniority in templates.items()
    }
    role_by_title["Senoir Baker"] = role_by_title["Senior Baker"]
    postings = [
        posting(seq, title=title)
        for seq, title in enumerate([*role_by_title, None, "", "?"])
    ]
    log_rows = [
        make_log_row(0, f"A_{title}", role[-1], title=title)
        for title, role in role_by_title.items()
    ]
    families_df = title_role_families(
        spark, write_tables(tmp_path, postings=postings, cache_log=log_rows)
    )
    actual = {row.title: (row.family, row.seniority) for row in families_df.collect()}
    assert (actual.pop(""), actual.pop("?")) == (("", None), ("?", None))
    role_family_pairs = {
        (role_by_title[title], family) for title, family in actual.items()
    }
    assert (
        len(role_family_pairs)
        == len(set(role_by_title.values()))
        == len(set(actual.values()))
    )
    assert all(role[-1] == level for role, (_, level) in role_family_pairs)


def test_role_families_reduce_cardinality_and_agree_with_reviewed_labels(
    spark, large_dir
):
    families = {
        row.title: row for row in title_role_families(spark, large_dir).collect()
    }
    family_sizes = Counter(row.family for row in families.values())
    assert all(row.titles == family_sizes[row.family] for row in families.values())
    assert len(family_sizes) < len(families) / 2
    seniority_matches = [
        families[row["title"]].seniority == row["seniority"]
        for row in read_rows(large_dir, "reviewed_titles")
        if row["seniority"]
        and row["title"] in families
        and families[row["title"]].seniority
    ]
    assert (
        len(seniority_matches) > 100
        and sum(seniority_matches) / len(seniority_matches) > 0.75
    )

    confusion_counts = Counter()
    for pair in read_rows(large_dir, "reviewed_pairs"):
        row_a = families.get(pair["title_a"])
        row_b = families.get(pair["title_b"])
        if row_a and row_b and pair["same_role"] is not None:
            cross_language = pair["language_a"] != pair["language_b"]
            confusion_counts[
                cross_language, pair["same_role"], row_a.family == row_b.family
            ] += 1
    for cross_language in (False, True):
        true_positives = confusion_counts[cross_language, True, True]
        assert (
            true_positives
            / (true_positives + confusion_counts[cross_language, False, True])
            > 0.9
        ), confusion_counts
        assert (
            true_positives
            / (true_positives + confusion_counts[cross_language, True, False])
            > 0.7
        ), confusion_counts
