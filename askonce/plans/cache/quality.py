"""Data quality checks for cached seniority levels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askonce.functions.postings import cache_key, is_valid_grade, is_known
from askonce.operators.reduce import plurality_vote
from askonce.seniority import count_by_level, get_current_entries
from askonce.sources.tables import read_table, read_tables


def find_colliding_pairs(postings: DataFrame) -> DataFrame:
    """Find distinct (company, title) pairs that share a cache key, and thus a cached level."""
    pairs = postings.groupBy("company", "title").agg(
        F.min("seq").alias("first_seq"), F.count("*").alias("postings")
    )
    # A key maps to only a few pairs, one per underscore, so window partitions stay small.
    return (
        pairs.select(
            "first_seq", cache_key().alias("cache_key"), "company", "title", "postings"
        )
        .withColumn("pairs", F.count("*").over(Window.partitionBy("cache_key")))
        .filter("pairs > 1")
    )


def build_label_confusion_matrix(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Build a confusion matrix of sender labels against the cached levels that override them."""
    label_counts = (
        count_by_level(postings.filter(is_known()), entries)
        .filter("cached_seniority IS NOT NULL")
        .groupBy("own_seniority", "cached_seniority")
        .agg(F.sum("postings").alias("postings"), F.count("*").alias("distinct_keys"))
    )
    sender_label_total = F.sum("postings").over(Window.partitionBy("own_seniority"))
    return label_counts.withColumn("share", F.col("postings") / sender_label_total)


def compute_accuracy_by_grade(
    entries: DataFrame, reviewed_titles: DataFrame
) -> DataFrame:
    """Score cache entries against the most common reviewer grade for their title."""
    grades = plurality_vote(
        reviewed_titles.filter(is_valid_grade()), "title", "seniority"
    )
    return (
        entries.filter(is_known())
        .groupBy("title", "seniority")
        .agg(F.count("*").alias("n"))
        .join(grades.selectExpr("title", "seniority AS grade"), "title")
        .withColumn("error", F.expr("double(seniority) - grade"))
        .groupBy("grade")
        .agg(
            F.expr("sum(n) AS entries"),
            F.expr("sum(if(error = 0, n, 0)) / sum(n) AS exact_share"),
            F.expr("sum(if(abs(error) <= 1, n, 0)) / sum(n) AS within_one_share"),
            F.expr("sum(error * n) / sum(n) AS mean_error"),
        )
    )


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List (company, title) pairs whose cache keys collide because of the underscore delimiter."""
    return find_colliding_pairs(read_table(spark, data_dir, "postings"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often, and in which direction, the cache overrides a sender's label."""
    postings, log = read_tables(spark, data_dir, "postings", "cache_log")
    return build_label_confusion_matrix(postings, get_current_entries(log))


def cache_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current cache against manually reviewed titles."""
    log, reviewed_titles = read_tables(spark, data_dir, "cache_log", "reviewed_titles")
    return compute_accuracy_by_grade(
        get_current_entries(log, "posting.title"), reviewed_titles
    )
