"""Translate foreign-language titles into the vocabulary of posted titles, without a dictionary.

Employers publish one advert under titles in several languages. A character n-gram from the foreign
titles maps to a target-language word if most adverts containing the n-gram also contain that word.
Using n-grams rather than whole words handles compounds, inflected forms and typos.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askonce.operators.skew import join_with_skew_handling
from askonce.sources.workspace import materialize

NGRAM_LENGTH = 6
# Minimum co-occurrence of an n-gram and a word: advert count, and share of the n-gram's adverts.
MIN_ADVERTS = 3
MIN_SHARE = 0.65
# An id with more distinct titles than this is a placeholder shared by unrelated adverts.
MAX_TITLES_PER_ADVERT = 32


def get_advert_titles(versions: DataFrame) -> DataFrame:
    """Return distinct ``advert_id`` and ``title`` pairs, excluding nulls and placeholder ids."""
    advert_titles = versions.select("advert_id", "title").dropna().distinct()
    valid_adverts = (
        advert_titles.groupBy("advert_id")
        .count()
        .filter(f"count <= {MAX_TITLES_PER_ADVERT}")
    )
    return join_with_skew_handling(
        advert_titles, valid_adverts, ["advert_id"], spread_by="title", how="left_semi"
    )


def find_foreign_titles(titles: DataFrame) -> DataFrame:
    """Return titles whose ``words`` are mostly absent from titles that have ``postings``."""
    occurrences = titles.selectExpr(
        "title", "postings", "explode(array_distinct(words)) AS word"
    )
    vocabulary = occurrences.groupBy("word").agg(
        F.expr("bool_or(postings > 0) AS is_home")
    )
    vocabulary_coverage = (
        join_with_skew_handling(
            occurrences.filter("postings = 0"), vocabulary, ["word"], spread_by="title"
        )
        .groupBy("title")
        .agg(F.expr("avg(int(is_home)) AS home_share"))
    )
    return titles.join(
        vocabulary_coverage.filter("home_share < 0.5"), "title", "left_semi"
    )


def translate(
    foreign_titles: DataFrame, target_titles: DataFrame, advert_titles: DataFrame
) -> DataFrame:
    """Replace each foreign title's ``words`` with translations, or an empty array if none match.

    ``foreign_titles`` and ``target_titles`` both have ``title`` and ``words`` columns.
    ``advert_titles`` is the output of :func:`get_advert_titles`.
    """
    padded_text_expr = "'_' || array_join(words, '_') || '_'"
    ngrams_expr = f"regexp_extract_all({padded_text_expr}, '(?=(.[^_]{{{NGRAM_LENGTH - 2}}}.))', 1)"
    title_ngrams = materialize(
        foreign_titles.selectExpr(
            "title", f"explode(array_distinct({ngrams_expr})) AS run"
        )
    )
    translations = materialize(
        _infer_ngram_translations(title_ngrams, target_titles, advert_titles)
    )
    matched_ngrams = join_with_skew_handling(
        title_ngrams, translations, ["run"], spread_by="title", how="inner"
    )
    words_by_title = matched_ngrams.select(
        "title", F.explode("words").alias("word")
    ).groupBy("title")
    translated = foreign_titles.drop("words").join(
        words_by_title.agg(F.collect_set("word").alias("words")), "title", "left"
    )
    return translated.withColumn("words", F.coalesce("words", F.array()))


def _infer_ngram_translations(
    title_ngrams: DataFrame, target_titles: DataFrame, advert_titles: DataFrame
) -> DataFrame:
    """Map each n-gram (``run``) to target-language ``words`` based on co-occurrence."""
    advert_words = (
        join_with_skew_handling(
            advert_titles,
            target_titles.select("title", "words"),
            ["title"],
            "advert_id",
            how="inner",
        )
        .groupBy("advert_id")
        .agg(F.expr("min_by(words, struct(array_size(words), title)) AS words"))
    )
    ngrams_by_title = title_ngrams.groupBy("title").agg(
        F.collect_list("run").alias("runs")
    )
    aligned_titles = join_with_skew_handling(
        advert_titles, advert_words, ["advert_id"], spread_by="title", how="inner"
    )
    aligned_titles = join_with_skew_handling(
        materialize(aligned_titles),
        ngrams_by_title,
        ["title"],
        spread_by="advert_id",
        how="inner",
    )
    occurrences = materialize(aligned_titles).select(
        F.explode("runs").alias("run"), "words"
    )
    cooccurrence_counts = (
        occurrences.select("run", F.explode("words").alias("word"))
        .groupBy("run", "word")
        .count()
    )
    ngram_counts = occurrences.groupBy("run").agg(F.count("*").alias("total"))
    return (
        cooccurrence_counts.filter(f"count >= {MIN_ADVERTS}")
        .join(ngram_counts, "run")
        .filter(f"count >= {MIN_SHARE} * (total + 1)")
        .groupBy("run")
        .agg(F.collect_list("word").alias("words"))
    )
