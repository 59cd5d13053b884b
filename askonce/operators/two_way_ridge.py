"""Ridge regression with one effect per row and one per column of a sparse two-way table.

MLlib would hold all effects in one local vector. Here they stay in a DataFrame: the column
effects are eliminated in closed form, and the reduced system for the row effects is solved by
preconditioned conjugate gradients, with two joins per iteration. Only a few scalar aggregates are
collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askonce.operators.skew import SaltedJoiner, join_with_skew_handling
from askonce.sources.workspace import materialize, materialize_with_metrics

_STATE_COLUMNS = ("row", "diagonal", "margin", "effect", "residual", "direction")


def fit_row_effects(cells: DataFrame, l2_penalty: float, tolerance: float) -> DataFrame:
    """Fit an ``effect`` for each ``row``, guaranteed to be within ``tolerance`` of the optimum.

    ``cells`` has ``row``, ``col``, the number of observations ``n`` and their sum ``total``. The
    effects minimize the squared error of the observations plus ``l2_penalty`` times the sum of all
    squared effects.
    """
    col_stats_df = cells.groupBy("col").agg(
        F.expr(f"1 / (sum(n) + {l2_penalty}D) AS shrink"),
        F.expr("sum(total) AS col_total"),
    )
    cells = materialize(
        join_with_skew_handling(cells, col_stats_df, ["col"], spread_by="row")
    )
    state_df = materialize(
        cells.groupBy("row").agg(
            F.expr(f"{l2_penalty}D + sum(n - shrink * n * n) AS diagonal"),
            F.expr(f"{l2_penalty}D * (1 + sum(shrink * n)) AS margin"),
            F.expr("0D AS effect"),
            F.expr("sum(total - shrink * n * col_total) AS residual"),
            F.expr("0D AS direction"),
        )
    )
    operator = _RowEffectOperator(cells, l2_penalty)
    previous_norm_sq = float("inf")
    while True:
        # The matrix has no positive off-diagonal entries and its row sums equal `margin`, so
        # the error in every effect is bounded by max(|residual| / margin).
        error_bound, norm_sq = state_df.selectExpr(
            "max(abs(residual) / margin)", "sum(residual * residual / diagonal)"
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state_df.select("row", "effect")
        direction = F.expr("residual / diagonal") + F.col("direction") * (
            norm_sq / previous_norm_sq
        )
        state_df, metrics = materialize_with_metrics(
            operator.with_product(state_df.withColumn("direction", direction)),
            curvature=F.expr("sum(direction * product)"),
        )
        step_size = norm_sq / metrics["curvature"]
        updates = {
            "effect": F.col("effect") + F.col("direction") * step_size,
            "residual": F.col("residual") - F.col("product") * step_size,
        }
        state_df = state_df.withColumns(updates).select(*_STATE_COLUMNS)
        previous_norm_sq = norm_sq


class _RowEffectOperator:
    """Matrix-free linear operator for the row effect equations."""

    def __init__(self, cells: DataFrame, l2_penalty: float):
        self._cells = cells
        self._penalty = l2_penalty
        self._by_row = SaltedJoiner(cells, ["row"], spread_by="col")
        self._by_col = SaltedJoiner(cells, ["col"], spread_by="row")

    def with_product(self, state_df: DataFrame) -> DataFrame:
        """Add ``product``, the matrix-vector product with ``direction``."""
        joined_df = self._by_row.join(self._cells, state_df.select("row", "direction"))
        col_sums_df = joined_df.groupBy("col").agg(
            F.expr("sum(shrink * n * direction) AS pull")
        )
        row_sums_df = (
            self._by_col.join(self._cells, col_sums_df)
            .groupBy("row")
            .agg(F.expr("sum(n) AS n"), F.expr("sum(n * pull) AS pull"))
        )
        product = F.expr(f"(n + {self._penalty}D) * direction - pull AS product")
        return state_df.join(row_sums_df, "row").select(*_STATE_COLUMNS, product)
