"""Fallback sources of seniority for when neither the cache nor the service provides it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.functions.postings import is_valid_grade, is_known
from askonce.operators.reduce import plurality_vote
from askonce.operators.skew import join_with_skew_handling, materialize_if_large
from askonce.plans.calls.log import REQUEST_ORDER, extract_answers
from askonce.seniority import get_current_entries, with_cache_key, label_from_cache
from askonce.sources.tables import read_tables

MIN_TITLE_VOTES = 3


def label_from_calls(postings: DataFrame, calls: DataFrame) -> DataFrame:
    """Keep sender-provided levels and backfill the rest from each key's latest logged response."""
    latest_level = F.max_by("seniority", F.struct(*REQUEST_ORDER)).alias("recovered")
    recovered = (
        extract_answers(calls).filter(is_known()).groupBy("cache_key").agg(latest_level)
    )
    return (
        join_with_skew_handling(
            with_cache_key(postings), recovered, ["cache_key"], spread_by="seq"
        )
        .filter("seniority != 0 OR recovered IS NOT NULL")
        .selectExpr(
            "seq",
            "cache_key",
            "if(seniority != 0, seniority, recovered) AS seniority",
            "if(seniority != 0, 'own', 'call_log') AS origin",
        )
    )


def compute_title_consensus(cache_entries: DataFrame) -> DataFrame:
    """Return the majority grade for titles with enough entries and over two-thirds agreement."""
    votes = cache_entries.filter(is_valid_grade() & F.col("title").isNotNull())
    return (
        plurality_vote(votes, "title", "seniority")
        .filter(f"votes >= {MIN_TITLE_VOTES} AND 3 * agreeing > 2 * votes")
        .selectExpr("title", "seniority AS consensus")
    )


def label_with_title_fallback(
    postings: DataFrame, cache_entries: DataFrame
) -> DataFrame:
    """Label postings from the cache, falling back to the title consensus where seniority is 0."""
    labelled = label_from_cache(postings, cache_entries)
    origin_sql = """CASE WHEN seniority != 0 THEN if(matched, 'cache', 'own')
        ELSE if(consensus IS NULL, 'none', 'title') END AS origin"""
    consensus = materialize_if_large(compute_title_consensus(cache_entries))
    return join_with_skew_handling(
        labelled, consensus, ["title"], "seq", keys_like=postings
    ).selectExpr(
        "seq", "coalesce(nullif(seniority, 0), consensus, 0) AS seniority", origin_sql
    )


def enrich_from_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover seniority from the call log when both the cache and the service are unavailable."""
    return label_from_calls(*read_tables(spark, data_dir, "postings", "service_calls"))


def enrich_title_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avoid calls for new keys by using other employers' cache entries for the same title."""
    postings, cache_log = read_tables(spark, data_dir, "postings", "cache_log")
    return label_with_title_fallback(
        postings, get_current_entries(cache_log, "posting.title")
    )
