"""Tests that a hot key with a third of the rows is split across tasks without changing results."""

from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from askonce.operators import skew
from askonce.operators.ordered import asof_join, in_order
from askonce.operators.skew import HotKeys, join_with_skew_handling, sample_keys
from tests.support import (
    to_multiset,
    make_dataframe,
    get_physical_plan,
    settings_changed,
)

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark, no_broadcast):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_changed(spark, shuffle_conf):
        yield spark.range(NUM_ROWS).selectExpr(
            "id",
            "if(id % 3 = 0, 0, id % 500) AS key",
            "nullif(hash(id) % 9, 0) AS value",
        )


def largest_task_share(df):
    rows = df.select("*", F.spark_partition_id().alias("task")).collect()
    return max(to_multiset((row.task,) for row in rows).values()) / NUM_ROWS


def test_detects_only_the_hot_key(skewed):
    hot_key_df = skewed.filter(HotKeys(skewed, ["key"]).matches())
    assert to_multiset(hot_key_df.select("key").distinct()) == to_multiset([(0,)])
    assert not HotKeys(skewed, ["id"])


def test_detects_hot_key_from_sample_of_large_table(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    sample_df = sample_keys(df, "key")
    assert sample_df.count() < 100_000
    assert df.filter(HotKeys(sample_df, ["key"]).matches()).count() == 200_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 500, 2).selectExpr("id AS key", "-id AS label")
    salted_df = join_with_skew_handling(
        skewed, lookup_df, ["key"], spread_by="id", how=how
    )
    assert to_multiset(salted_df) == to_multiset(skewed.join(lookup_df, "key", how))
    assert largest_task_share(salted_df) < 0.15


def test_null_keys_are_distributed_across_partitions(spark, skewed):
    df = skewed.withColumn("key", F.expr("nullif(key, 0)"))
    joined_df = join_with_skew_handling(
        df, spark.range(500).selectExpr("id AS key"), ["key"], spread_by="id"
    )
    assert largest_task_share(joined_df) < 0.15


def test_hot_key_stays_distributed_when_broadcast_size_is_underestimated(
    spark, skewed, monkeypatch
):
    long_labels_df = spark.range(500).selectExpr(
        "id % 499 AS key", "repeat(string(id), 200) AS label"
    )
    lookup_df = long_labels_df.groupBy("key").agg(F.max("label").alias("label"))

    def count_hot_key_partitions():
        joined_df = join_with_skew_handling(skewed, lookup_df, ["key"], spread_by="id")
        by_key = joined_df.withColumn("task", F.spark_partition_id()).groupBy("key")
        rows = by_key.agg(
            F.collect_set("task").alias("tasks"), F.max("label")
        ).collect()
        return len(min(rows).tasks)

    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert count_hot_key_partitions() > 1
        # Trusting the size estimate lets Spark reuse the aggregate's shuffle instead of broadcasting.
        monkeypatch.setattr(skew, "_MAX_COMPRESSION", 1)
        assert count_hot_key_partitions() == 1


def test_small_lookup_table_is_joined_without_shuffle(spark):
    df = spark.range(10**9).selectExpr("id", "id % 10 AS key")
    joined_df = join_with_skew_handling(
        df, spark.range(10).selectExpr("id AS key"), ["key"], spread_by="id"
    )
    assert "hashpartitioning" not in get_physical_plan(joined_df)


def test_running_aggregates_match_standard_window_functions(skewed):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    skew_aware_df = (
        in_order(skewed, ["key"], ["id"])
        .previous("previous", value)
        .running_sum("total", F.coalesce(value, F.lit(0)))
        .running_max("highest", value)
        .rows.select("id", "previous", "total", "highest")
    )
    baseline_df = skewed.select(
        "id",
        F.last(value, ignorenulls=True).over(preceding_window),
        F.sum(F.coalesce(value, F.lit(0))).over(window),
        F.max(value).over(window),
    )
    assert to_multiset(skew_aware_df) == to_multiset(baseline_df)
    assert (
        largest_task_share(skew_aware_df)
        < 0.15
        < 1 / 3
        < largest_task_share(baseline_df)
    )


def test_asof_join_deduplicates_versions_before_ordering(spark, skewed):
    duplicates_df = spark.range(NUM_ROWS).selectExpr("0L AS key", "10L AS id")
    with patch("askonce.operators.ordered.in_order", wraps=in_order) as in_order_spy:
        joined_df = asof_join(skewed, duplicates_df, "key", "id", "version")
    assert in_order_spy.call_args.args[0].count() == NUM_ROWS + 1
    assert (
        joined_df.filter("version.id = 10").count()
        == skewed.filter("key = 0 AND id > 10").count()
    )


def test_asof_join_forward_fills_sparse_versions_across_partitions(spark, skewed):
    versions_df = make_dataframe(spark, "key bigint, id bigint", [(0, 10), (0, 4000)])
    joined_df = asof_join(skewed, versions_df, "key", "id", "version").filter("key = 0")
    assert to_multiset(joined_df.select("id", "version.id")) == to_multiset(
        (
            row_id,
            max(
                (version_id for version_id in (10, 4000) if version_id < row_id),
                default=None,
            ),
        )
        for row_id in range(NUM_ROWS)
        if row_id % 3 == 0 or row_id % 500 == 0
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("forward", "wanted"), [(False, [None, None, 2, 2, 4]), (True, [2, 2, 4, 4, None])]
)
def test_asof_join_orders_rows_before_versions_on_ties(spark, forward, wanted):
    df = make_dataframe(
        spark, "key string, seq bigint", [("k", seq) for seq in range(1, 6)]
    )
    versions_df = make_dataframe(
        spark, "key string, seq bigint", [("k", 2), ("k", 4), ("k", 4), (None, 0)]
    )
    joined_df = asof_join(df, versions_df, "key", "seq", "version", forward)
    assert [
        row[0] for row in joined_df.orderBy("seq").select("version.seq").collect()
    ] == wanted
