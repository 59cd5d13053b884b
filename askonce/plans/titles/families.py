"""Group job title variants into role families across employers and languages.

No predefined dictionary is used. Five kinds of variation are learned from the data and normalized:

1. Typos: rare words within a small edit distance of a much more frequent word.
2. Abbreviations: short words that replace a longer word with the same first and last letters, in
   otherwise identical titles with the same level ("sr" for "senior").
3. Neutral suffixes, in any language: suffixes that appear on many different titles without changing
   their level ("(m/f/d)", "- Nights", "正社員").
4. Rank words: prefixes or suffixes that shift many different titles to one level. Those that map
   to the same level ("Junior ...", "Graduate ...", "... I") are treated as synonyms, as are words
   that employers swap between versions of one advert ("Head of ...", "... Director").
5. Languages: see :mod:`askonce.plans.titles.translation`.

Titles with the same words after normalization, in any order, form a family.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.functions.postings import is_valid_grade
from askonce.functions.text import normalize_nfc, words
from askonce.operators.edit_join import find_best_matches
from askonce.operators.reduce import first_per_key, plurality_vote
from askonce.operators.skew import join_with_skew_handling
from askonce.plans.titles.translation import (
    get_advert_titles,
    find_foreign_titles,
    translate,
)
from askonce.seniority import get_current_entries
from askonce.sources.tables import read_tables
from askonce.sources.workspace import materialize

# A correction needs at least this frequency ratio to its typo, and this many letters per edit.
TYPO_FREQUENCY_RATIO = 8
LETTERS_PER_EDIT = 3
# Minimum number of titles supporting a rewrite rule, and the fraction that must agree on its effect.
MIN_SUPPORT = 3
MIN_AGREEMENT = 0.6
# A word describes the occupation if at least this fraction of its adverts use it in every wording.
MIN_WORD_STABILITY = 0.7


def build_role_families(
    postings: DataFrame, entries: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return one row per title with its family and the family's most common cached level.

    Titles come from the postings and from the advert ``versions`` in other languages.
    ``family`` is the family's most posted title and ``titles`` is its size. ``agreement`` is the
    fraction of its cache entries that match ``seniority``; both are null if none has a valid grade.
    """
    occurrences = postings.selectExpr("title", "1 AS posted").union(
        versions.selectExpr("title", "0")
    )
    title_counts = (
        occurrences.filter("title IS NOT NULL")
        .groupBy("title")
        .agg(F.sum("posted").alias("postings"))
    )
    votes = materialize(
        entries.filter(is_valid_grade()).select("cache_key", "title", "seniority")
    )
    titles = materialize(
        title_counts.join(
            plurality_vote(votes, "title", "seniority"), "title", "left"
        ).select(
            "title",
            "postings",
            "seniority",
            words(normalize_nfc(F.col("title"))).alias("words"),
        )
    )
    foreign_titles = materialize(find_foreign_titles(titles))
    versions = materialize(get_advert_titles(versions))
    titles = titles.join(foreign_titles, "title", "left_anti")
    titles = _replace_words(titles, _find_typos(titles))
    titles = _replace_words(titles, _find_abbreviations(_get_labelled_wordings(titles)))
    word_stability = materialize(_compute_word_stability(titles, versions))
    titles = _with_matching_words(titles, word_stability, "is_constant", "work")
    titles = _replace_affixes(titles, _find_neutral_suffixes(titles))
    titles = _replace_affixes(titles, _find_rank_affixes(titles))
    titles = _replace_rank_with_level(titles.drop("work"), word_stability)
    titles = materialize(
        titles.unionByName(translate(foreign_titles, titles, versions))
    )
    # A title with no words is treated as its own role.
    role_sql = (
        "if(array_size(words) = 0, title, array_join(array_sort(words), ' ')) AS role"
    )
    members = titles.selectExpr("title", "postings", role_sql)
    role_votes = join_with_skew_handling(
        votes, members, ["title"], spread_by="cache_key", how="inner"
    )
    families = members.groupBy("role").agg(
        F.expr("min_by(title, struct(-postings, title)) AS family"),
        F.expr("count(*) AS titles"),
    )
    families = families.join(
        plurality_vote(role_votes, "role", "seniority"), "role", "left"
    )
    return join_with_skew_handling(
        members, families, ["role"], spread_by="title"
    ).selectExpr(
        "title", "family", "titles", "seniority", "agreeing / votes AS agreement"
    )


def title_role_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles across all languages into families that could share one seniority lookup."""
    postings, cache_log, versions = read_tables(
        spark, data_dir, "postings", "cache_log", "advert_versions"
    )
    return build_role_families(
        postings, get_current_entries(cache_log, "posting.title"), versions
    )


def _find_typos(titles: DataFrame) -> DataFrame:
    """Map rare words to their most likely spelling correction, as ``replacement``."""
    vocabulary = materialize(
        titles.selectExpr("explode(array_distinct(words)) AS word")
        .filter(r"word NOT RLIKE '\\p{N}'")
        .groupBy("word")
        .agg(F.count("*").alias("uses"))
        .selectExpr("struct(-uses AS rarity, word, uses) AS id", "word AS text")
    )
    frequent_words = vocabulary.filter(
        f"id.uses >= {TYPO_FREQUENCY_RATIO} AND length(text) > {LETTERS_PER_EDIT}"
    )
    # Use log2 frequency as the blocking key, so words are compared only with much more frequent ones.
    typo_candidates = vocabulary.withColumn("scope", F.expr("int(log2(id.uses))"))
    typo_buckets = F.expr(
        f"explode(sequence(0, int(log2(id.uses / {TYPO_FREQUENCY_RATIO}))))"
    )
    return (
        find_best_matches(
            typo_candidates,
            frequent_words.withColumn("scope", typo_buckets),
            max_edits=2,
        )
        .filter(f"right_id.uses >= {TYPO_FREQUENCY_RATIO} * left_id.uses")
        .filter(f"length(right_id.word) >= {LETTERS_PER_EDIT} * edits")
        .selectExpr("left_id.word", "right_id.word AS replacement")
    )


def _find_abbreviations(wordings: DataFrame) -> DataFrame:
    """Map two- and three-letter abbreviations to their expansion, as ``replacement``."""
    # A word's context is the XOR of all (word, position) hashes in the title except its own.
    word_hashes_sql = "transform(words, (word, place) -> xxhash64(word, place))"
    word_contexts = wordings.withColumn(
        "whole", F.expr(f"aggregate({word_hashes_sql}, 0L, (all, one) -> all ^ one)")
    ).selectExpr("whole", "seniority", "posexplode(words) AS (place, word)")
    word_contexts = word_contexts.selectExpr(
        "whole ^ xxhash64(word, place) AS context",
        "left(word, 1) || right(word, 1) AS outline",
        "word",
        "seniority",
    )
    join_keys = ["context", "outline"]
    expansions = first_per_key(
        word_contexts.filter("length(word) > 4"), join_keys, "word"
    )
    candidates = word_contexts.filter("length(word) IN (2, 3)").join(
        expansions.selectExpr(*join_keys, "word AS replacement", "seniority AS usual"),
        join_keys,
    )
    confirmed = _filter_level_preserving(candidates, "word", "replacement")
    return first_per_key(confirmed, ["word"], F.expr("struct(-evidence, replacement)"))


def _find_neutral_suffixes(titles: DataFrame) -> DataFrame:
    """Find suffixes that preserve a title's level. Their ``replacement`` is an empty array."""
    neutral_suffixes = _filter_level_preserving(
        _find_affixed_wordings(titles).filter("affix.at_end"), "affix"
    )
    return neutral_suffixes.selectExpr(
        "affix", "cast(array() AS array<string>) AS replacement"
    )


def _find_rank_affixes(titles: DataFrame) -> DataFrame:
    """Find affixes that shift titles to one level. Their ``replacement`` is that level's token."""
    level_changes = _find_affixed_wordings(titles).selectExpr(
        "affix", "if(seniority = usual, 0, seniority) AS target"
    )
    return (
        plurality_vote(level_changes, "affix", "target")
        .filter(
            f"target != 0 AND votes >= {MIN_SUPPORT} AND agreeing >= {MIN_AGREEMENT} * votes"
        )
        .selectExpr("affix", "array('#' || target) AS replacement")
    )


def _compute_word_stability(titles: DataFrame, versions: DataFrame) -> DataFrame:
    """Flag a word as ``is_constant`` if adverts that use it usually do so in every wording."""
    tokenized_versions = join_with_skew_handling(
        versions, titles.select("title", "words"), ["title"], "advert_id", "inner"
    )
    return (
        tokenized_versions.groupBy("advert_id")
        .agg(F.collect_set(F.array_sort("words")).alias("wordings"))
        .filter("array_size(wordings) > 1")
        .selectExpr("wordings", "explode(array_distinct(flatten(wordings))) AS word")
        .groupBy("word")
        .agg(
            F.expr("count(*) AS adverts"),
            F.expr(
                "avg(int(forall(wordings, each -> array_contains(each, word)))) AS constancy"
            ),
        )
        .filter(f"adverts >= {MIN_SUPPORT}")
        .selectExpr("word", f"constancy >= {MIN_WORD_STABILITY} AS is_constant")
    )


def _with_matching_words(
    titles: DataFrame, word_stats: DataFrame, condition: str, output_col: str
) -> DataFrame:
    """Join each title's words to ``word_stats`` and add those matching ``condition``, sorted."""
    occurrences = titles.selectExpr("title", "explode(array_distinct(words)) AS word")
    matching_words = F.expr(
        f"sort_array(collect_list(word) FILTER (WHERE {condition})) AS {output_col}"
    )
    words_by_title = (
        join_with_skew_handling(occurrences, word_stats, ["word"], "title")
        .groupBy("title")
        .agg(matching_words)
    )
    return materialize(titles.join(words_by_title, "title", "left"))


def _replace_rank_with_level(titles: DataFrame, word_stability: DataFrame) -> DataFrame:
    """Replace rank words with their most common level, or drop them if it is the default level."""
    with_rank = _with_matching_words(
        titles, word_stability, "NOT is_constant OR word LIKE '#%'", "rank"
    )
    rank_levels = plurality_vote(
        with_rank.filter("seniority IS NOT NULL"), "rank", "seniority"
    )
    rank_levels = materialize(
        rank_levels.selectExpr("rank", "array('#' || seniority) AS level")
    )
    default_level = (
        rank_levels.filter("array_size(rank) = 0").agg(F.first("level")).scalar()
    )
    level_tokens = F.array_except(
        F.coalesce("level", "rank"), F.coalesce(default_level, F.array())
    )
    normalized_words = F.coalesce(
        F.concat(F.array_except("words", "rank"), level_tokens), "words"
    )
    normalized = join_with_skew_handling(
        with_rank, rank_levels, ["rank"], spread_by="title"
    ).withColumn("words", normalized_words)
    return materialize(normalized.select(titles.columns))


def _find_affixed_wordings(titles: DataFrame) -> DataFrame:
    """Find labelled wordings that add an affix to a labelled stem, whose level is ``usual``."""
    wordings = _get_labelled_wordings(titles)
    word_counts = _distinct_word_counts(wordings, "array_size(words)")
    affix_lengths = F.transform(
        word_counts, lambda stem_length: F.array_size("words") - stem_length
    )
    stems = wordings.selectExpr("xxhash64(words) AS stem", "seniority AS usual")
    splits = _with_affixes(wordings, affix_lengths).withColumn(
        "stem", F.xxhash64("stem")
    )
    return join_with_skew_handling(
        splits, stems, ["stem"], spread_by="affix", how="inner"
    )


def _distinct_word_counts(df: DataFrame, word_count_sql: str) -> Column:
    """Collect distinct word counts as an array literal. W total words yield at most sqrt(2W)."""
    return F.lit(df.selectExpr(f"collect_set({word_count_sql})").first()[0]).cast(
        "array<int>"
    )


def _with_affixes(df: DataFrame, affix_lengths: Column) -> DataFrame:
    """Explode ``words`` into every ``stem`` and ``affix`` split allowed by ``affix_lengths``.

    Callers pass only the lengths that can match, to avoid splitting very long titles at every word.
    """
    return (
        df.withColumn("cut", F.explode(affix_lengths))
        .filter("cut > 0 AND cut < array_size(words)")
        .selectExpr("*", "explode(array(true, false)) AS at_end")
        .selectExpr(
            "* EXCEPT (words, cut, at_end)",
            "slice(words, if(at_end, 1, cut + 1), array_size(words) - cut) AS stem",
            "struct(cut, at_end, xxhash64(slice(words, if(at_end, -cut, 1), cut)) AS hash) affix",
        )
    )


def _replace_affixes(titles: DataFrame, affixes: DataFrame) -> DataFrame:
    """Replace each title's longest matching affix that leaves all ``work`` words in the stem."""
    affixes = materialize(affixes)
    splits = _with_affixes(titles, _distinct_word_counts(affixes, "affix.cut"))
    splits = splits.filter("array_size(array_except(work, stem)) = 0")
    matches = join_with_skew_handling(splits, affixes, ["affix"], "title", "inner")
    longest_match = F.expr("max_by(stem || replacement, affix) AS reworded")
    joined = titles.join(matches.groupBy("title").agg(longest_match), "title", "left")
    normalized = joined.withColumn("words", F.coalesce("reworded", "words"))
    return materialize(normalized.drop("reworded"))


def _get_labelled_wordings(titles: DataFrame) -> DataFrame:
    """Return each labelled word sequence with its most common level."""
    labelled = titles.filter("seniority IS NOT NULL")
    return plurality_vote(labelled, "words", "seniority").select("words", "seniority")


def _filter_level_preserving(candidates: DataFrame, *group_cols: str) -> DataFrame:
    """Keep rewrite rules that preserve the ``usual`` level with enough support and agreement."""
    rule_stats = candidates.groupBy(*group_cols).agg(
        F.expr("count(*) AS evidence"),
        F.expr("avg(int(seniority = usual)) AS agreement"),
    )
    return rule_stats.filter(
        f"evidence >= {MIN_SUPPORT} AND agreement >= {MIN_AGREEMENT}"
    )


def _replace_words(titles: DataFrame, replacements: DataFrame) -> DataFrame:
    """Apply word replacements to every title."""
    occurrences = titles.selectExpr("title", "explode(array_distinct(words)) AS word")
    replacements = materialize(replacements.select("word", "replacement"))
    replacement_maps = (
        join_with_skew_handling(
            occurrences, replacements, ["word"], spread_by="title", how="inner"
        )
        .groupBy("title")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(word, replacement))) AS changes"
            )
        )
    )
    normalized_words = F.expr("transform(words, word -> coalesce(changes[word], word))")
    normalized = titles.join(replacement_maps, "title", "left").withColumn(
        "words", normalized_words
    )
    return materialize(normalized.drop("changes"))
