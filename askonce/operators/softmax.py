"""Multinomial logistic regression with more weights than can be collected at every step.

The examples are dealt into shards. In each round, every shard fits its own copy of the weights that
it needs, drawn towards the values agreed on so far, and a shuffle by feature averages the copies.
This is consensus ADMM (Boyd et al., "Distributed Optimization and Statistical Learning via the
Alternating Direction Method of Multipliers", 7.2), which has the same optimum as one joint fit. The
only things collected are each round's loss and, for scoring, the final weights.
"""

from collections import deque
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askonce.session import temporary_defaults
from askonce.sources.folders import remove_owned_path
from askonce.sources.workspace import SHUFFLE_CLEANUP_CONF, new_workspace_path, store

EXAMPLES_PER_SHARD = 10_000

# Intercept feature, added to every example. Its weights are not regularised.
_INTERCEPT = -1
_PROPOSAL_SCHEMA = (
    "shard int, feature int, pull float, proposed array<float>, loss double"
)
_ARRAY_COLUMNS = ("features", "counts", "proposed", "agreed")

# ADMM over-relaxation factor, which speeds up convergence.
_RELAXATION = 1.6
_STEPS_PER_ROUND = 20
_LBFGS_HISTORY_SIZE = 8
_MAX_LINE_SEARCH_STEPS = 12


class SoftmaxModel:
    """A fitted model, stored as a table of per-class ``weights`` for each ``feature``."""

    def __init__(self, weights_df: DataFrame):
        self.table = weights_df

    def chances(self, features: Column) -> Column:
        """Predict class probabilities from an array of distinct features, ignoring unseen ones."""
        return self._scorer(F.array_append(features, _INTERCEPT))

    @cached_property
    def _scorer(self) -> Callable[[Column], Column]:
        arrow_table = self.table.toArrow()
        feature_ids = arrow_table["feature"].to_numpy()
        values = _list_array_to_matrix(arrow_table["weights"])
        unseen_index = feature_ids.max() + 1
        weights = np.zeros((len(values), unseen_index + 2), np.float32)
        weights[:, feature_ids] = values

        def score(features: pa.Array) -> pa.Array:
            lengths = features.value_lengths().to_numpy()
            indices = np.minimum(features.flatten().to_numpy(), unseen_index)
            logits = _segment_sums(weights, indices, np.cumsum(lengths) - lengths)
            return _matrix_to_list_array(np.exp(_log_softmax(logits)))

        return F.arrow_udf(score, "array<double>")


def fit_softmax(
    examples_df: DataFrame,
    num_classes: int,
    l2_penalty: float,
    tolerance: float,
    max_rounds: int,
) -> tuple[SoftmaxModel, int]:
    """Minimise the total log loss plus ``l2_penalty / 2`` times the sum of squared weights.

    ``examples_df`` must not be empty. Each example has distinct zero-based ``features``, a
    ``label`` below ``num_classes`` and a positive ``weight``. Training stops when the relative
    change in loss is within ``tolerance``. Returns the model and the number of rounds.
    """
    spark = examples_df.sparkSession
    workspace_path = new_workspace_path(spark, "softmax")

    def checkpoint(df: DataFrame, name: str) -> DataFrame:
        with temporary_defaults(spark, SHUFFLE_CLEANUP_CONF):
            return store(df, f"{workspace_path}/{name}")

    counts_sql = ", ".join(
        f"float(sum(if(label = {label}, weight, 0)))" for label in range(num_classes)
    )
    by_features = examples_df.groupBy(
        F.array_append("features", _INTERCEPT).alias("features")
    )
    distinct_df = checkpoint(
        by_features.agg(F.expr(f"array({counts_sql}) AS counts")), "examples"
    )
    num_shards = -(-distinct_df.count() // EXAMPLES_PER_SHARD)
    row_hash = F.xxhash64("features")
    sharded_df = distinct_df.withColumns(
        {"place": row_hash, "shard": F.pmod(row_hash, num_shards).cast("int")}
    )

    feature_window = Window.partitionBy("feature")
    consensus_cols = {
        "agreed": _mean_proposal(
            num_classes, lambda column: F.sum(column).over(feature_window)
        ),
        "copies": F.count("*").over(feature_window),
    }
    # Converting long runs of null arrays to Arrow takes quadratic time, so use empty arrays.
    non_null_arrays = {name: F.coalesce(name, F.array()) for name in _ARRAY_COLUMNS}
    input_df, previous_loss = sharded_df, np.inf
    for round_num in range(1, max_rounds + 1):
        by_shard = input_df.repartitionById(num_shards, "shard").groupBy("shard")
        round_df = by_shard.applyInArrow(
            lambda table: _run_shard_round(table, l2_penalty), _PROPOSAL_SCHEMA
        )
        proposals_df = checkpoint(round_df, f"round-{round_num}")
        if round_num > 1:
            remove_owned_path(spark, f"{workspace_path}/round-{round_num - 1}")
        loss = proposals_df.agg(F.sum("loss")).first()[0]
        if abs(previous_loss - loss) <= tolerance * max(loss, 1):
            break
        consensus_df = proposals_df.drop("loss").withColumns(consensus_cols)
        input_df = sharded_df.unionByName(
            consensus_df, allowMissingColumns=True
        ).withColumns(non_null_arrays)
        previous_loss = loss
    weights_df = proposals_df.groupBy("feature").agg(
        _mean_proposal(num_classes, F.sum).alias("weights")
    )
    model = SoftmaxModel(checkpoint(weights_df, "weights"))
    for name in ("examples", f"round-{round_num}"):
        remove_owned_path(spark, f"{workspace_path}/{name}")
    return model, round_num


def _mean_proposal(num_classes: int, total: Callable[[Column], Column]) -> Column:
    rho = F.col("pull").cast("double")
    means = [
        total(rho * F.col("proposed")[label]) / total(rho)
        for label in range(num_classes)
    ]
    return F.array(*means).cast("array<float>")


def _run_shard_round(table: pa.Table, l2_penalty: float) -> pa.Table:
    """Run one ADMM round on a shard's examples and, after the first round, its local weights."""
    examples = table.filter(table["place"].is_valid()).sort_by("place")
    shard = _Shard(
        examples["features"].combine_chunks(), _list_array_to_matrix(examples["counts"])
    )
    local_l2 = np.float32(l2_penalty) * (shard.features != _INTERCEPT)
    if "agreed" in table.column_names:
        state = table.filter(table["feature"].is_valid()).sort_by("feature")
        proposed = _list_array_to_matrix(state["proposed"])
        consensus = _list_array_to_matrix(state["agreed"])
        local_l2 /= state["copies"].to_numpy()
    else:
        proposed = consensus = np.zeros(
            (shard.classes, len(shard.features)), np.float32
        )
    # More frequent features need a larger ADMM penalty (rho) to stay close to the consensus.
    rho = np.sqrt(shard.occurrences())
    proposed, loss = _solve_local_subproblem(shard, proposed, consensus, local_l2, rho)
    return pa.table(
        {
            "shard": pa.repeat(table["shard"][0], len(rho)),
            "feature": shard.features,
            "pull": rho,
            "proposed": _matrix_to_list_array(proposed),
            "loss": loss * (shard.features == _INTERCEPT),
        }
    )


class _Shard:
    """Examples for one task. Arrays have a row per class and a column per example or feature."""

    def __init__(self, features: pa.ListArray, counts: np.ndarray):
        lengths = features.value_lengths().to_numpy()
        self.features, self._columns, feature_counts = np.unique(
            features.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        self.classes = len(counts)
        self._rows = np.repeat(np.arange(len(lengths)), lengths)[
            np.argsort(self._columns)
        ]
        self._row_starts = np.cumsum(lengths) - lengths
        self._column_starts = np.cumsum(feature_counts) - feature_counts
        self._counts, self._totals = counts, counts.sum(0)

    def occurrences(self) -> np.ndarray:
        """Return the total weight of the examples containing each feature."""
        return _segment_sums(self._totals[None], self._rows, self._column_starts)[0]

    def loss(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the log loss and its gradient."""
        log_probs = _log_softmax(
            _segment_sums(weights, self._columns, self._row_starts)
        )
        errors = self._totals * np.exp(log_probs) - self._counts
        return -_dot(self._counts, log_probs), _segment_sums(
            errors, self._rows, self._column_starts
        )

    def curvature(self, weights: np.ndarray) -> np.ndarray:
        """Return the diagonal of the Hessian of the log loss."""
        probs = np.exp(
            _log_softmax(_segment_sums(weights, self._columns, self._row_starts))
        )
        return _segment_sums(
            self._totals * probs * (1 - probs), self._rows, self._column_starts
        )


def _solve_local_subproblem(
    shard: _Shard,
    proposed: np.ndarray,
    agreed: np.ndarray,
    local_l2: np.ndarray,
    pull: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return a shard's next proposal and its share of the regularised loss at ``agreed``.

    ``agreed`` holds the consensus weights and ``pull`` the per-feature ADMM penalty (rho).
    """
    target = 2 * agreed - proposed

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = shard.loss(weights)
        deviation = weights - target
        l2_gradient = local_l2 * weights
        proximal_gradient = pull * deviation
        penalties = _dot(l2_gradient, weights) + _dot(proximal_gradient, deviation)
        return loss + penalties / 2, gradient + l2_gradient + proximal_gradient

    local_weights = _minimize_lbfgs(
        objective, agreed, 1 / (shard.curvature(agreed) + local_l2 + pull)
    )
    loss = shard.loss(agreed)[0] + _dot(local_l2 * agreed, agreed) / 2
    return proposed + _RELAXATION * (local_weights - agreed), loss


def _minimize_lbfgs(
    objective: Callable, weights: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Run a few L-BFGS steps, with ``scale`` as the initial diagonal inverse Hessian estimate."""
    (value, gradient), history, gamma = (
        objective(weights),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
        1 / 16,
    )
    for _ in range(_STEPS_PER_ROUND):
        step, alphas = -gradient, []
        for weight_delta, gradient_delta, curvature in reversed(history):
            alphas.append(_dot(weight_delta, step) / curvature)
            step -= alphas[-1] * gradient_delta
        step *= gamma * scale
        for weight_delta, gradient_delta, curvature in history:
            step += (
                alphas.pop() - _dot(gradient_delta, step) / curvature
            ) * weight_delta
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            next_value, next_gradient = objective(weights + step)
            if next_value < value:
                break
            step /= 2
        else:
            break
        gradient_delta = next_gradient - gradient
        weights = weights + step
        value = next_value
        gradient = next_gradient
        if (curvature := _dot(step, gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))
            gamma = curvature / _dot(scale * gradient_delta, gradient_delta)
    return weights


def _segment_sums(
    values: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """For each class, sum the values at ``indices`` over the segments starting at ``offsets``."""
    rows = values.astype(np.float32, copy=False)
    return np.stack([np.add.reduceat(row.take(indices), offsets) for row in rows])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits.astype(np.float64) - logits.max(0)
    return shifted - np.log(np.exp(shifted).sum(0))


def _dot(one: np.ndarray, other: np.ndarray) -> float:
    return float(np.einsum("ij,ij->", one, other))


def _list_array_to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return (
        list_array.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(list_array), -1)
        .T.copy()
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())
