"""Replay archived tables to a streaming job, unchanged and in arrival order.

Archive files are unordered, so limiting the files per micro-batch would deliver rows out of order.
Tables that fit in one micro-batch are streamed in place. Larger tables are range-partitioned by
arrival order in one pass, and the partitions are moved to an inbox one at a time. The caller runs
its job on each delivery before requesting the next, so every later run resumes from a checkpoint.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.operators.ordered import bucketize
from askonce.operators.skew import estimated_bytes
from askonce.schemas import TABLE_SCHEMAS
from askonce.sources.folders import list_names, make_folder, move_owned_folder
from askonce.sources.tables import read_tables, get_stream_path
from askonce.sources.topics import get_default_batch_bytes
from askonce.sources.workspace import new_workspace_path


def count_required_deliveries(min_deliveries: int, *tables: DataFrame) -> int:
    """Return the number of deliveries needed for each one to fit in a micro-batch."""
    total_bytes = sum(map(estimated_bytes, tables))
    return max(
        min_deliveries,
        math.ceil(total_bytes / get_default_batch_bytes(tables[0].sparkSession)),
    )


def delivery_number(df: DataFrame, order_col: str, num_deliveries: int) -> Column:
    """Bucket rows into ascending, roughly equal-sized ranges numbered below ``num_deliveries``."""
    percentiles = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = df.agg(
        F.percentile_approx(order_col, percentiles, 100 * num_deliveries)
    ).first()[0]
    return F.coalesce(bucketize(order_col, sorted(set(boundaries or [0]))), F.lit(0))


def get_last_positions(
    spark: SparkSession, data_dir: str, *names: str
) -> list[int | None]:
    """Return each table's maximum ``seq`` (the end of its stream), or ``None`` if it is empty."""
    return [
        df.agg(F.max("seq")).first()[0] for df in read_tables(spark, data_dir, *names)
    ]


def replay_tables(
    spark: SparkSession, data_dir: str, *names: str, deliveries: int = 1
) -> Iterator[list[str]]:
    """Yield the tables' streaming source paths after each of at least ``deliveries`` deliveries.

    All tables are split at the same boundaries on their first column, which defines arrival order.
    """
    tables = read_tables(spark, data_dir, *names)
    deliveries = count_required_deliveries(deliveries, *tables)
    if deliveries == 1:
        yield [get_stream_path(data_dir, name) for name in names]
        return
    tables = [df.withColumn("_arrival", df[0]) for df in tables]
    delivery_expr = delivery_number(tables[0], "_arrival", deliveries)
    replay_paths = [new_workspace_path(spark, "replay") for _ in names]
    for df, path in zip(tables, replay_paths):
        bucketed_df = df.withColumn("delivery", delivery_expr).drop("_arrival")
        bucketed_df.write.partitionBy("delivery").parquet(f"{path}/staged")
        make_folder(spark, f"{path}/inbox")
    for index in range(deliveries):
        for path in replay_paths:
            if f"delivery={index}" in list_names(spark, f"{path}/staged"):
                move_owned_folder(
                    spark, f"{path}/staged/delivery={index}", f"{path}/inbox/{index}"
                )
        yield [f"{path}/inbox/*" for path in replay_paths]


def replay(
    spark: SparkSession, data_dir: str, *names: str, deliveries: int = 1
) -> Iterator[list[DataFrame]]:
    """Yield the named tables as streaming DataFrames after each delivery."""
    for paths in replay_tables(spark, data_dir, *names, deliveries=deliveries):
        yield [
            spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(path)
            for name, path in zip(names, paths)
        ]
