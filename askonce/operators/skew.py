"""Detect hot keys, which have too many rows for one task, and salt them in joins.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
A cache reduced to its latest entries does not, so hot keys are salted here instead.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.sources.workspace import materialize

# A bucket is a quarter of an average shuffle partition, so several can share one partition.
_BUCKETS_PER_PARTITION = 4
_MAX_BUCKETS = 8192

# Maximum expected ratio of shuffle size to Parquet size for the same rows.
_MAX_COMPRESSION = 64

# This sample size per bucket is sufficient to detect hot keys.
_SAMPLE_BYTES_PER_BUCKET = 16 << 10
# Sampling this many rows per boundary gives roughly equal-sized buckets.
_ROWS_PER_BOUNDARY = 32


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses for join planning, as shown by ``explain("cost")``."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(rows: DataFrame) -> bool:
    """Return whether the size estimate is within the broadcast threshold, so skew is irrelevant."""
    return estimated_bytes(rows) <= _get_broadcast_threshold(rows.sparkSession)


def is_broadcast_guaranteed(rows: DataFrame) -> bool:
    """Return whether the size estimate is far enough below the threshold to ensure a broadcast.

    Estimates are based on compressed file sizes. AQE may replace a planned broadcast with a
    shuffle once it knows the actual size.
    """
    return estimated_bytes(rows) * _MAX_COMPRESSION <= _get_broadcast_threshold(
        rows.sparkSession
    )


def with_shuffle_hint(lookup_df: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to the right side of a join unless a broadcast is guaranteed.

    A broadcast first collects its rows to the driver. A stream that broadcast the keys of each
    micro-batch would eventually collect all of its keys.
    """
    return (
        lookup_df
        if is_broadcast_guaranteed(lookup_df)
        else lookup_df.hint("shuffle_hash")
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame unless it is small, as hot key handling rescans it."""
    return rows if is_small(rows) else materialize(rows)


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of equal-sized buckets to use. A key that exceeds one bucket is hot."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(_BUCKETS_PER_PARTITION * num_partitions, _MAX_BUCKETS)


def sample_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """Sample enough rows of the given columns to detect :class:`HotKeys`."""
    projected_df = rows.select(*columns)
    num_buckets = get_bucket_count(rows.sparkSession)
    # Size estimates can be far too high, so sample at least one bucket's worth of rows.
    fraction = max(
        num_buckets * _SAMPLE_BYTES_PER_BUCKET / max(estimated_bytes(projected_df), 1),
        1 / num_buckets,
    )
    return projected_df if fraction >= 1 else projected_df.sample(fraction, seed=0)


class HotKeys:
    """A table's hot keys, detected by counting key hashes in the output of :func:`sample_keys`.

    Fewer than :func:`get_bucket_count` keys can be hot, so at most that many hashes are collected.
    They only affect partitioning: an unrepresentative sample or a hash collision can unbalance
    partitions but never changes the result.
    """

    def __init__(self, sample_df: DataFrame, keys: Sequence[str]):
        self._sample = sample_df
        self._pieces = get_bucket_count(sample_df.sparkSession)
        self._hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        rollup_df = sample_df.selectExpr(f"{self._hash} AS hash").rollup("hash").count()
        counts = dict(rollup_df.orderBy(F.desc("count")).take(self._pieces))
        self._piece_rows = counts.pop(None, 0) / self._pieces
        self._counts = {
            key: count for key, count in counts.items() if count > self._piece_rows
        }

    def __bool__(self) -> bool:
        return bool(self._counts)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.expr(
            f"{self._hash} IN ({', '.join(f'{key}L' for key in self._counts)})"
        )

    def parts(self) -> int:
        """Return the number of salt values, overprovisioned to balance hash partitioning."""
        min_salts = math.ceil(max(self._counts.values()) / self._piece_rows)
        return min(_BUCKETS_PER_PARTITION * min_salts, self._pieces)

    def borders(self, order_col: str) -> list[int]:
        """Return ascending boundaries of an integer column that split hot key rows evenly."""
        fraction = _ROWS_PER_BOUNDARY * self._pieces / sum(self._counts.values())
        hot_sample_df = self._sample.filter(self.matches()).sample(
            min(fraction, 1.0), seed=1 << 32
        )
        probabilities = ", ".join(
            f"{i / self._pieces}D" for i in range(1, self._pieces)
        )
        quantiles = F.expr(f"percentile_approx(`{order_col}`, array({probabilities}))")
        return sorted(set(hot_sample_df.agg(quantiles).first()[0] or [0]))


class SaltedJoiner:
    """Joins a table, or rows derived from it, to lookup tables with one row per key.

    Uses a plain join if the table is small or the lookup side is guaranteed to be broadcast.
    Otherwise, hot keys are salted with a hash of ``spread_by``, which must vary within a key, and
    their lookup rows are replicated for each salt value. Spark decides whether to broadcast. The
    salt is deterministic, so a retried task sends its rows to the same partitions.
    Hot keys are detected once and reused across joins.
    """

    _COLUMN = "_salt"

    def __init__(self, rows: DataFrame, keys: Sequence[str], spread_by: str):
        self._rows = rows
        self._keys = list(keys)
        self._spread_by = spread_by

    def may_shuffle_much(self, lookup_df: DataFrame) -> bool:
        """Return whether joining to ``lookup_df`` may require a large shuffle."""
        return not (is_small(self._rows) or is_broadcast_guaranteed(lookup_df))

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join on the keys. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        if not (self.may_shuffle_much(lookup_df) and self._hot):
            return rows.join(lookup_df, self._keys, how)
        num_salts = F.when(self._hot.matches(), self._hot.parts()).otherwise(1)
        rows = rows.withColumn(
            self._COLUMN, F.pmod(F.xxhash64(self._spread_by), num_salts).cast("int")
        )
        replicated_df = lookup_df.withColumn(
            self._COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return rows.join(replicated_df, [*self._keys, self._COLUMN], how).drop(
            self._COLUMN
        )

    @cached_property
    def _hot(self) -> HotKeys:
        return HotKeys(sample_keys(self._rows, *self._keys), self._keys)


def join_with_skew_handling(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with one row per key.

    See :class:`SaltedJoiner`. Hot key detection scans ``rows``; if they are expensive to compute,
    pass a cheaper DataFrame with the same keys as ``keys_like``.
    """
    return SaltedJoiner(rows if keys_like is None else keys_like, keys, spread_by).join(
        rows, lookup_df, how
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()
