"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askonce.operators.skew import estimated_bytes, get_bucket_count
from askonce.session import set_defaults, temporary_defaults
from askonce.sources.tables import get_table_path
from askonce.sources.workspace import SHUFFLE_CLEANUP_CONF, materialize

_STEP_SETTINGS = {**SHUFFLE_CLEANUP_CONF, "spark.sql.parquet.compression.codec": "zstd"}

# The JVM and each Python worker both buffer a few Arrow batches at a time and retain that memory.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# The typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in the shared directory, clean up its shuffle files and read it back."""
    with temporary_defaults(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows, purpose)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small single-file input so that expensive transformations use every core."""
    if estimated_bytes(rows) <= _ROW_GROUP_BYTES and len(rows.inputFiles()) == 1:
        return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return rows


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit."""
    set_defaults(rows.sparkSession, _BATCH_SETTINGS)
    return rows


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def nest_rows(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select the key and a ``row`` struct of all columns, to avoid name collisions in joins."""
    return rows.select(key, F.struct("*").alias("row"))


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep one row per id, choosing the maximum ``content_col``. Rows with a null id are all kept.

    The id column is checked first, so full rows are only shuffled if there are duplicates.
    """
    has_id = F.col(key).isNotNull()
    if not rows.filter(has_id).groupBy(key).count().filter("count > 1").count():
        return rows
    sort_key = F.struct(F.col("row")[content_col], F.xxhash64(F.to_json("row")))
    deduplicated = nest_rows(rows.filter(has_id), key).groupBy(key)
    deduplicated = deduplicated.agg(F.max_by("row", sort_key).alias("row"))
    return deduplicated.select("row.*").union(rows.filter(~has_id))


def add_prefix_sum(
    rows: DataFrame, key: str, order_hash: Column, amount: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` per key, ordered by ``order_hash``.

    To avoid skew, each key's rows are bucketed by the hash's leading bits, so only a hot key's
    bucket totals go to a single task. The result does not depend on the number of buckets.
    """
    bucket_bits = get_bucket_count(rows.sparkSession).bit_length()
    bucketed = rows.withColumns({"_order": order_hash, "_amount": amount.cast("long")})
    bucketed = bucketed.withColumn("_lane", F.shiftright("_order", 64 - bucket_bits))

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_amount").over(window) - F.col("_amount")

    bucket_totals = bucketed.groupBy(key, "_lane").agg(
        F.sum("_amount").alias("_amount")
    )
    bucket_offsets = bucket_totals.select(
        key, "_lane", sum_preceding("_lane", key).alias("_start")
    )
    prefix_sum = F.col("_start") + sum_preceding("_order", key, "_lane")
    return bucketed.join(bucket_offsets, [key, "_lane"]).select(
        *rows.columns, prefix_sum.alias("before")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it inside array functions."""
    return F.transform(F.array(value), body)[0]


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove sorted, disjoint, zero-based ``(start, end)`` byte spans. Null ``spans`` is a no-op."""

    def concat_remaining(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(data)))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", parts).cast("binary")

    return F.when(spans.isNull(), content).otherwise(let(content, concat_remaining))
