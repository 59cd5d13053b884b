"""Fuzzy-match spelling variants of job titles within each company, ignoring case."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.functions.postings import cache_key, is_known, has_company_and_title
from askonce.operators.edit_join import Hubs, find_fuzzy_matches, find_best_matches
from askonce.operators.graph import connected_components, propagate_labels
from askonce.operators.reduce import first_per_key
from askonce.operators.skew import join_with_skew_handling
from askonce.seniority import get_current_entries
from askonce.sources.tables import read_table, read_tables
from askonce.sources.workspace import materialize

MAX_SUGGESTION_EDITS = 2

_SPELLING_KEYS = ["company", "text"]


def get_company_title_pairs(postings: DataFrame) -> DataFrame:
    """Return distinct pairs with lowercase ``text``, a ``postings`` count and minimum ``seq``."""
    pairs = postings.filter(has_company_and_title()).groupBy("company", "title")
    pair_counts = pairs.agg(F.count("*").alias("postings"), F.min("seq").alias("seq"))
    return pair_counts.withColumn("text", F.lower("title"))


def with_cached_level(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``seniority``, which is null unless the pair's key has a nonzero cache entry."""
    known_entries = entries.filter(is_known()).select("cache_key", "seniority")
    return pairs.withColumn("cache_key", cache_key()).join(
        known_entries, "cache_key", "left"
    )


def find_nearest_labelled_titles(
    pairs: DataFrame, max_edits: int = MAX_SUGGESTION_EDITS
) -> DataFrame:
    """Match each unlabelled pair to the company's nearest labelled title by edit distance."""
    pairs = materialize(pairs)
    unlabelled = pairs.filter("seniority IS NULL")
    # Deduplicate case variants before matching: ties always resolve to the title that sorts first.
    labelled = first_per_key(
        pairs.filter("seniority IS NOT NULL"), _SPELLING_KEYS, "title"
    )
    best_matches = find_best_matches(
        unlabelled.selectExpr(
            "struct(company, text) AS id", "company AS scope", "text"
        ).distinct(),
        labelled.selectExpr(
            "struct(title, seniority) AS id", "company AS scope", "text"
        ),
        max_edits,
    ).selectExpr(
        "left_id.*", "right_id.title AS matched_title", "edits", "right_id.seniority"
    )
    suggestions = join_with_skew_handling(
        unlabelled.drop("seniority"), best_matches, _SPELLING_KEYS, "title", how="inner"
    )
    return suggestions.select("company", "title", "matched_title", "edits", "seniority")


def build_typo_graph(pairs: DataFrame) -> tuple[DataFrame, DataFrame, Hubs | None]:
    """Return pairs with a ``node`` id, plus the edges and hubs linking spellings one edit apart."""
    pairs = materialize(pairs)
    nodes = materialize(pairs.groupBy(_SPELLING_KEYS).agg(F.min("seq").alias("node")))
    texts = nodes.selectExpr("node AS id", "company AS scope", "text")
    matches, hubs = find_fuzzy_matches(texts, texts, max_edits=1)
    edges = matches.filter("left_id != right_id").selectExpr(
        "left_id AS source", "right_id AS target"
    )
    return (
        join_with_skew_handling(pairs, nodes, _SPELLING_KEYS, spread_by="title"),
        edges,
        hubs,
    )


def group_title_variants(pairs: DataFrame) -> DataFrame:
    """Map each pair to the most frequent title in its connected component of the typo graph."""
    pairs_with_node, edges, hubs = build_typo_graph(pairs)
    if hubs is not None:
        hub_representatives = hubs.members.groupBy("hub").agg(
            F.min("right_id").alias("target")
        )
        hub_neighbours = hubs.members.selectExpr("hub", "right_id AS source")
        hub_neighbours = hub_neighbours.union(hubs.reaches.select("hub", "left_id"))
        edges = edges.unionByName(
            join_with_skew_handling(
                hub_neighbours, hub_representatives, ["hub"], "source"
            ).drop("hub")
        )
    pairs_with_root = join_with_skew_handling(
        pairs_with_node, connected_components(edges), ["node"], spread_by="title"
    )
    pairs_with_root = pairs_with_root.withColumn("root", F.coalesce("root", "node"))
    group_stats = pairs_with_root.groupBy("root").agg(
        F.expr("min_by(title, struct(-postings, title)) AS main_title"),
        F.expr("count(*) AS variants"),
        F.expr("sum(postings) AS group_postings"),
    )
    pairs_with_stats = join_with_skew_handling(
        pairs_with_root, group_stats, ["root"], spread_by="title"
    )
    return pairs_with_stats.select(
        "company", "title", "main_title", "variants", "group_postings"
    )


def propagate_levels(pairs: DataFrame) -> DataFrame:
    """Fill missing levels with the lowest level of the nearest labelled nodes in the typo graph."""
    pairs_with_node, edges, hubs = build_typo_graph(pairs)
    labelled = pairs_with_node.filter("seniority IS NOT NULL")
    seeds = labelled.groupBy("node").agg(F.min("seniority").alias("label"))
    hub_edges = hubs and (
        hubs.members.selectExpr("right_id AS source", "hub AS target"),
        hubs.reaches.selectExpr("hub AS source", "left_id AS target"),
    )
    propagated_labels = propagate_labels(
        materialize(edges), materialize(seeds), hub_edges
    )
    return join_with_skew_handling(
        pairs_with_node, propagated_labels, ["node"], spread_by="title"
    ).selectExpr(
        "company",
        "title",
        "if(seniority IS NULL, hops, 0) AS hops",
        "coalesce(seniority, label) AS seniority",
    )


def nearest_cached_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a level for misspelled titles from a cached title at most two edits away."""
    return find_nearest_labelled_titles(_load_pairs_with_levels(spark, data_dir))


def title_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each company's spellings of a title, so that one request can serve a whole group."""
    return group_title_variants(
        get_company_title_pairs(read_table(spark, data_dir, "postings"))
    )


def level_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate cached levels to uncached spellings and report the hop count for each."""
    return propagate_levels(_load_pairs_with_levels(spark, data_dir))


def _load_pairs_with_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    postings, cache_log = read_tables(spark, data_dir, "postings", "cache_log")
    return with_cached_level(
        get_company_title_pairs(postings), get_current_entries(cache_log)
    )
