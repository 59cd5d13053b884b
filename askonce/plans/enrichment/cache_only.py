"""Label postings from the current or historical cache state without calling the service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.functions.postings import is_known
from askonce.operators.ordered import asof_join
from askonce.operators.skew import join_with_skew_handling, materialize_if_large
from askonce.schemas import POSTING_FIELDS
from askonce.seniority import (
    clear_scrape_details,
    get_current_entries,
    with_cache_key,
    label_from_cache,
    get_log_states,
)
from askonce.sources.tables import read_tables
from askonce.sources.workspace import new_workspace_path, store

# Branches that postings are routed to after the cache lookup.
NEEDS_SERVICE_BRANCH = "jobs-call-api"
READY_BRANCH = "jobs-default"


def label_as_of_arrival(postings: DataFrame, cache_log: DataFrame) -> DataFrame:
    """Label each posting from the cache as of its arrival, falling back to its own seniority."""
    arrivals = with_cache_key(postings).select("seq", "cache_key", "seniority")
    return asof_join(
        arrivals, get_log_states(cache_log), "cache_key", "seq", "entry"
    ).selectExpr(
        "seq",
        "cache_key",
        "if(entry.seniority IS NULL, NULL, entry.seq) AS entry_seq",
        "coalesce(entry.seniority, seniority) AS seniority",
    )


def route_postings(labelled: DataFrame, path: str) -> DataFrame:
    """Write labelled postings in one pass, partitioned by branch, and return all stored rows."""
    branch = F.when(is_known(), READY_BRANCH).otherwise(NEEDS_SERVICE_BRANCH)
    return store(labelled.withColumn("branch", branch), path, "branch")


def corrections(postings: DataFrame, cache_log: DataFrame) -> DataFrame:
    """Return postings whose cached seniority has changed since they were labelled on arrival.

    Only keys with at least two distinct levels in the log can need a correction, so postings for
    all other keys are filtered out before the point-in-time join.
    """
    states = get_log_states(cache_log)
    changed_keys = (
        states.groupBy("cache_key")
        .agg(
            F.expr("max_by(seniority, seq) AS new_seniority"),
            F.expr("max(seq) AS entry_seq"),
            F.expr("min(nullif(seniority, 0)) != max(nullif(seniority, 0)) AS varies"),
        )
        .filter("varies AND new_seniority != 0")
    )
    arrivals = with_cache_key(postings).select("seq", "cache_key")
    affected = join_with_skew_handling(
        arrivals, changed_keys, ["cache_key"], spread_by="seq", how="inner"
    )
    return (
        asof_join(materialize_if_large(affected), states, "cache_key", "seq", "old")
        .withColumn("old_seniority", F.col("old.seniority"))
        .filter("old_seniority NOT IN (0, new_seniority)")
        .select("seq", "cache_key", "old_seniority", "new_seniority", "entry_seq")
    )


def cache_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every posting from the current cache only, for runs that must not call the service."""
    postings, cache_log = read_tables(spark, data_dir, "postings", "cache_log")
    labelled = label_from_cache(postings, get_current_entries(cache_log))
    cleaned = clear_scrape_details(labelled, F.col("matched"))
    return cleaned.select("seq", "cache_key", "matched", *POSTING_FIELDS)


def cache_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce each posting's cache lookup result from a past run."""
    return label_as_of_arrival(*read_tables(spark, data_dir, "postings", "cache_log"))


def branch_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate postings that need a service lookup from those that are already labelled."""
    labelled = label_from_cache(
        *read_tables(spark, data_dir, "postings", "cache_snapshot")
    )
    routed = route_postings(labelled, new_workspace_path(spark, "branches"))
    return routed.select("seq", "cache_key", "seniority", "branch")


def output_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write corrections for postings labelled from a cache entry that has since changed."""
    corrections_df = corrections(*read_tables(spark, data_dir, "postings", "cache_log"))
    return store(corrections_df, new_workspace_path(spark, "corrections"))
