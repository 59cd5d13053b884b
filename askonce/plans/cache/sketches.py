"""Approximate cache key statistics using compact sketches that can be persisted and merged."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askonce.functions.clock import date_of
from askonce.operators.bloom import KeyFilter
from askonce.seniority import get_current_entries, with_cache_key
from askonce.sources.tables import read_table, read_tables
from askonce.sources.workspace import materialize, new_workspace_path, store

# Theta sketches of 2^14 hashes: 128 KB a day at most, and a standard error of 0.8%.
SKETCH_BITS = 14

HOT_KEY_MIN_SHARE = 0.0045
# With this many counters, the frequent-items sketch's error is at most 3.5 / 16,384 of all rows.
_HOT_KEY_COUNTERS = 10_000

# Each scan task produces a sketch. These are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def build_daily_key_sketches(postings: DataFrame) -> DataFrame:
    """Return each day's posting count and a theta sketch of its cache keys, as ``keys``."""
    partial_sketch = F.theta_sketch_agg("cache_key", SKETCH_BITS).alias("keys")
    merged_sketch = F.theta_union_agg("keys", SKETCH_BITS).alias("keys")
    return (
        _with_merge_group(with_cache_key(postings))
        .groupBy(date_of("produced_at").alias("posting_date"), "merge_group")
        .agg(F.count("*").alias("postings"), partial_sketch)
        .groupBy("posting_date")
        .agg(F.sum("postings").alias("postings"), merged_sketch)
    )


def estimate_cumulative_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct keys. Pre-filter ``sketches`` for other ranges."""
    cumulative_sketch = F.theta_union_agg("keys", SKETCH_BITS).over(
        Window.orderBy("posting_date")
    )
    return sketches.select(
        "posting_date",
        "postings",
        F.theta_sketch_estimate("keys").alias("keys_on_date"),
        F.theta_sketch_estimate(cumulative_sketch).alias("keys_to_date"),
    )


def estimate_daily_key_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the key sets for every pair of days."""
    days = sketches.withColumn(
        "day_no", F.row_number().over(Window.orderBy("posting_date"))
    )
    earlier = days.selectExpr(
        "day_no", "posting_date AS earlier_date", "keys AS earlier_keys"
    )
    later = days.filter("day_no > 1").selectExpr(
        "explode(sequence(1, day_no - 1)) AS day_no",
        "posting_date AS later_date",
        "keys",
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("earlier_keys", "keys", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("earlier_keys", "keys")
    )
    return (
        later.repartition("day_no")
        .join(earlier, "day_no")
        .withColumn("either_keys", union_size)
        .withColumn("shared_keys", F.least(intersection_size, "either_keys"))
        .select("earlier_date", "later_date", "either_keys", "shared_keys")
    )


def estimate_hot_keys(
    postings: DataFrame, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find keys with an estimated ``min_share`` of postings or more. Only sketches are shuffled."""
    accumulate_sql = (
        f"approx_top_k_accumulate(cache_key, {_HOT_KEY_COUNTERS}) AS sketch"
    )
    combine_sql = f"approx_top_k_combine(sketch, {_HOT_KEY_COUNTERS}) AS sketch"
    top_k_sql = f"approx_top_k_estimate(sketch, {int(2 / min_share)})"
    return (
        _with_merge_group(with_cache_key(postings))
        .groupBy("merge_group")
        .agg(F.expr(accumulate_sql), F.expr("count(*) AS total"))
        .groupBy(F.lit("all"))
        .agg(F.expr(combine_sql), F.expr("sum(total) AS total"))
        .selectExpr("total", f"inline({top_k_sql}) AS (cache_key, postings)")
        .filter(F.col("postings") >= F.col("total") * min_share)
        .drop("total")
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct key count, which determines cold-start cost and cache size."""
    return estimate_cumulative_distinct_keys(_build_and_store_sketches(spark, data_dir))


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key overlap between days to measure potential cache reuse."""
    return estimate_daily_key_overlap(_build_and_store_sketches(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that dominate traffic, to pre-warm them and plan for skew."""
    return estimate_hot_keys(read_table(spark, data_dir, "postings"))


def cache_membership_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a Bloom filter of the cached keys and check posting keys using only the filter."""
    log, postings = read_tables(spark, data_dir, "cache_log", "postings")
    cached_keys = materialize(get_current_entries(log).select("cache_key"))
    bloom_filter = KeyFilter.build(
        cached_keys, "cache_key", new_workspace_path(spark, "key-filter")
    )
    key_counts = (
        with_cache_key(postings)
        .groupBy("cache_key")
        .agg(F.count("*").alias("postings"))
    )
    return bloom_filter.check(key_counts, "cache_key", "maybe_cached")


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)


def _build_and_store_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    sketches = build_daily_key_sketches(read_table(spark, data_dir, "postings"))
    return store(sketches, new_workspace_path(spark, "key-sketches"))
