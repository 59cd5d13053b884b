"""Skew-resistant, order-dependent computations per key.

A plain window sorts all rows for a key in a single task. Here, hot keys are split into range
buckets at quantiles of the order column. The window runs within each bucket, and the contribution
of preceding buckets is carried over from a summary with one row per bucket. Other keys are not
split and incur no extra cost.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askonce.operators.skew import HotKeys, is_small, sample_keys
from askonce.sources.workspace import persisted

_RANGE_COLUMN = "_piece"


@dataclass(frozen=True)
class KeyOrder:
    """Rows ordered within each key; see :func:`in_order`. Each method adds one column."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_hot: Column | None = None
    _last_piece: int = 0

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added so far."""
        return self._rows.drop(_RANGE_COLUMN)

    def previous(self, output_col: str, value: Column) -> "KeyOrder":
        """Add the last non-null ``value`` from the preceding rows with the same key."""
        bucket_agg = F.max_by(value, F.when(value.isNotNull(), F.struct(*self._order)))
        return self._scan(
            output_col, value, bucket_agg, _last_not_null, F.coalesce, frame_end=-1
        )

    def running_sum(self, output_col: str, value: Column) -> "KeyOrder":
        """Add the running sum of the non-null ``value``, including the current row."""
        return self._scan(
            output_col, value, F.sum(value), F.sum, _add_carry, frame_end=0
        )

    def running_max(self, output_col: str, value: Column) -> "KeyOrder":
        """Add the running maximum of ``value``, including the current row."""
        return self._scan(
            output_col, value, F.max(value), F.max, F.greatest, frame_end=0
        )

    def _scan(
        self,
        output_col: str,
        value: Column,
        bucket_agg: Column,
        window_fn: Callable[[Column], Column],
        merge_fn: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> "KeyOrder":
        partition_cols = (
            [*self._keys] if self._is_hot is None else [*self._keys, _RANGE_COLUMN]
        )
        window = _cumulative_window(partition_cols, self._order, frame_end)
        result_df = self._rows.withColumn(output_col, window_fn(value).over(window))
        if self._is_hot is not None:
            hot_df = self._rows.filter(self._is_hot & value.isNotNull())
            summary_df = hot_df.groupBy(*partition_cols).agg(bucket_agg.alias("_own"))
            result_df = (
                result_df.join(
                    self._carries(summary_df, window_fn), partition_cols, "left"
                )
                .withColumn(output_col, merge_fn(F.col(output_col), F.col("_carry")))
                .drop("_carry")
            )
        return replace(self, _rows=result_df)

    def _carries(
        self, summary_df: DataFrame, window_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Compute each bucket's carry-over, forward-filling across buckets with no summary."""
        carry = window_fn(F.col("_own")).over(
            _cumulative_window(self._keys, [_RANGE_COLUMN], 0)
        )
        bucket_window = Window.partitionBy(*self._keys).orderBy(_RANGE_COLUMN)
        end_bucket = F.lead(_RANGE_COLUMN, default=self._last_piece).over(bucket_window)
        target_bucket = F.explode(F.sequence(F.col(_RANGE_COLUMN) + 1, "_reach"))
        return (
            summary_df.withColumns({"_carry": carry, "_reach": end_bucket})
            .filter(F.col(_RANGE_COLUMN) < F.col("_reach"))
            .select(*self._keys, target_bucket.alias(_RANGE_COLUMN), "_carry")
        )


def in_order(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> KeyOrder:
    """Prepare rows for running aggregates per key, splitting hot keys into range buckets.

    Keys must not be null. The first ``order`` column must be a non-null integer, and the ``order``
    columns together should uniquely identify a row within its key.
    """
    if is_small(rows):
        return KeyOrder(rows, keys, order)
    with persisted(sample_keys(rows, *keys, order[0])) as sample_df:
        hot_keys = HotKeys(sample_df, keys)
        if not hot_keys:
            return KeyOrder(rows, keys, order)
        boundaries = hot_keys.borders(order[0])
    bucket = F.when(hot_keys.matches(), bucketize(order[0], boundaries)).otherwise(0)
    return KeyOrder(
        rows.withColumn(_RANGE_COLUMN, bucket),
        keys,
        order,
        hot_keys.matches(),
        len(boundaries),
    )


def asof_join(
    rows: DataFrame,
    versions_df: DataFrame,
    key: str,
    order: str,
    output_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest version of its key that strictly precedes it in ``order``.

    With ``forward``, match the first version at or after the row instead. The version's non-key
    columns are added as the struct ``output_col``, which is null if there is no match. Both sides
    are unioned into one timeline, so no row is ever paired with more than one version.
    """
    payload = F.struct(*[column for column in versions_df.columns if column != key])
    right_df = versions_df.filter(F.col(key).isNotNull()).select(
        key, order, payload.alias("_version")
    )
    if not is_small(right_df):
        # Duplicate versions share a position, so range bucketing cannot split them.
        right_df = right_df.distinct()
    is_version = F.col("_version").isNotNull()
    timeline_df = rows.unionByName(right_df, allowMissingColumns=True).withColumns(
        {
            "_position": F.bitwise_not(order) if forward else F.col(order),
            "_goes_last": ~is_version if forward else is_version,
        }
    )
    ordered = in_order(timeline_df, [key], ["_position", "_goes_last"])
    matched_df = ordered.previous(output_col, F.col("_version")).rows
    return matched_df.filter(~is_version).select(*rows.columns, output_col)


def runs(rows: DataFrame, key: str, order: Sequence[str], state: Column) -> DataFrame:
    """Collapse consecutive rows with the same key and non-null ``state`` (gaps and islands).

    A null state ends the current run without starting a new one. The result contains the key,
    ``run`` (1-based within the key), ``state``, ``length``, ``first`` and ``next``. The last two
    hold ``order[0]`` of the run's first row and of the row after the run (null if there is none).
    """
    previous_state = F.col("_before._state")
    current_state = F.col("_state")
    state_changed = ~current_state.eqNullSafe(previous_state)
    starts_run = (state_changed & current_state.isNotNull()).cast("int")
    numbered_df = (
        in_order(rows.select(key, *order, state.alias("_state")), [key], order)
        .previous("_before", F.struct("_state"))
        .running_sum("_run", starts_run)
        .rows
    )
    # A row at a state change can both belong to the new run and mark the end of the previous one.
    member_entry = F.struct(F.col("_run").alias("run"), F.lit(True).alias("member"))
    end_entry = F.struct(
        (F.col("_run") - starts_run).alias("run"), F.lit(False).alias("member")
    )
    ends_run = state_changed & previous_state.isNotNull()
    entries = F.array(
        F.when(current_state.isNotNull(), member_entry), F.when(ends_run, end_entry)
    )
    is_member = F.col("member")
    position = F.col(order[0])
    return (
        numbered_df.select(key, order[0], current_state, F.inline(entries))
        .filter(is_member.isNotNull())
        .groupBy(key, "run")
        .agg(
            F.min(F.when(is_member, current_state)).alias("state"),
            F.count_if(is_member).alias("length"),
            F.min(position).alias("first"),
            F.min(F.when(~is_member, position)).alias("next"),
        )
    )


def _cumulative_window(
    partition_cols: Sequence[str], order: Sequence[str], frame_end: int
):
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _last_not_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _add_carry(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


def bucketize(input_col: str, boundaries: Sequence[int]) -> Column:
    """Return the number of sorted boundaries at or below ``input_col``, using binary search."""
    boundary_array = F.expr(
        f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    )
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def search_step(acc: Column, step: Column) -> Column:
        can_advance = F.try_element_at(boundary_array, acc + step) <= F.col(input_col)
        return F.when(can_advance, acc + step).otherwise(acc)

    return F.aggregate(steps, F.lit(0), search_step)
