"""Tests for sharded softmax regression."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from askonce.operators import softmax
from askonce.sources import workspace

FEATURES, CLASSES, PENALTY = 30, 3, 3.0


def full_batch_probabilities(rows):
    """Return the class probabilities at the optimum found by full-batch gradient descent."""
    design = np.array(
        [[n in row[0] for n in range(FEATURES)] + [1] for row in rows], float
    )
    targets = np.eye(CLASSES)[[row[1] for row in rows]]
    sample_weights = np.array([row[2:] for row in rows])
    weights = np.zeros((FEATURES + 1, CLASSES))
    ridge = np.array([[PENALTY]] * FEATURES + [[0]])
    for _ in range(5000):
        probs = np.exp(design @ weights)
        probs /= probs.sum(1, keepdims=True)
        weights -= (
            design.T @ (sample_weights * (probs - targets)) + ridge * weights
        ) / sample_weights.sum()
    return probs


def test_sharded_fit_converges_to_global_optimum_and_keeps_only_final_weights(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(softmax, "EXAMPLES_PER_SHARD", 200)
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    rng = random.Random(0)
    feature_lists = [sorted(rng.sample(range(FEATURES), n % 5)) for n in range(800)]
    rows = [
        (features, rng.choice([*features, 0]) % CLASSES, rng.randint(1, 3))
        for features in feature_lists
    ]
    examples_df = spark.createDataFrame(
        rows, "features array<int>, label int, weight long"
    )
    fitted_model, rounds = softmax.fit_softmax(examples_df, CLASSES, PENALTY, 1e-5, 60)
    scored = examples_df.select(
        fitted_model.chances(F.array_append("features", 99_999))
    ).collect()
    assert np.array([row[0] for row in scored]) == pytest.approx(
        full_batch_probabilities(rows), abs=0.01
    )
    assert rounds < 60
    assert [path.name for path in tmp_path.glob("*/*/*")] == ["weights"]
