"""Use cross-validation to estimate how many service calls a local model could replace.

A title model predicts a probability for each grade. These are reweighted per company by how often
its other entries fall below, at or above their title predictions, relative to the global rates.
The company adjustment is a table of counts, so it scales to any number of companies.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.operators.skew import join_with_skew_handling
from askonce.plans.models.title_levels import (
    SKIP_CONFIDENCE,
    LevelModel,
    with_prediction,
    get_training_examples,
)
from askonce.schemas import GRADES
from askonce.seniority import get_current_entries
from askonce.session import run_concurrently
from askonce.sources.tables import read_table
from askonce.sources.workspace import materialize

FOLDS = 5
# Smoothing prior: pseudo-count added to each company, following the global distribution.
PRIOR_ENTRIES = 2

_DIRECTIONS = {"below": "<", "same": "=", "above": ">"}
_MIDDLE_GRADE = GRADES[len(GRADES) // 2]


def cross_validate(examples: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Return an out-of-fold prediction for each example, based on its company and title."""
    examples = materialize(examples.withColumn("fold", F.length("cache_key") % folds))
    fold_tasks = [
        partial(_predict_title_grades, examples, fold) for fold in range(folds)
    ]
    fold_predictions = run_concurrently(examples.sparkSession, *fold_tasks)
    title_predictions = materialize(reduce(DataFrame.unionByName, fold_predictions))
    company_weights = _compute_company_weights(examples, title_predictions, folds)
    scored = join_with_skew_handling(
        examples, title_predictions, ["fold", "title"], spread_by="cache_key"
    )
    with_weights = join_with_skew_handling(
        scored, company_weights, ["fold", "company"], "cache_key", keys_like=examples
    )
    weight_sql = (
        f"coalesce(weights[int(sign(place + {GRADES[0]} - suggested)) + 1], 1D)"
    )
    total_sql = "aggregate(chances, 0D, (total, chance) -> total + chance)"
    reweighted = with_weights.withColumn(
        "chances",
        F.expr(f"transform(chances, (chance, place) -> chance * {weight_sql})"),
    ).withColumn("chances", F.expr(f"transform(chances, each -> each / {total_sql})"))
    predictions = with_prediction(reweighted).fillna(_MIDDLE_GRADE, "predicted")
    return predictions.select(*examples.columns, "predicted", "confidence")


def confident_call_skipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate on held-out cache entries which requests a local model could safely replace."""
    cache_log = read_table(spark, data_dir, "cache_log")
    examples = get_training_examples(
        get_current_entries(cache_log, "posting.company", "posting.title")
    )
    skip_call = (F.col("confidence") >= SKIP_CONFIDENCE).alias("skip_call")
    predictions = cross_validate(examples)
    return predictions.select(
        "cache_key", "fold", "seniority", "predicted", "confidence", skip_call
    )


def _predict_title_grades(examples: DataFrame, fold: int) -> DataFrame:
    """Predict each title's probabilities and ``suggested`` grade, with ``fold`` held out."""
    model = LevelModel.fit(examples.filter(F.col("fold") != fold))
    predictions = with_prediction(model.chances(examples.select("title").distinct()))
    return predictions.selectExpr(
        f"{fold} AS fold", "title", "chances", "predicted AS suggested"
    )


def _compute_company_weights(
    examples: DataFrame, title_predictions: DataFrame, folds: int
) -> DataFrame:
    """Compute each company's below/same/above ``weights`` per fold, using only the other folds."""
    other_folds = F.explode(F.array_remove(F.lit(list(range(folds))), F.col("fold")))
    training_examples = examples.withColumn("fold", other_folds)
    counts = materialize(
        join_with_skew_handling(
            training_examples,
            title_predictions.drop("chances"),
            ["fold", "title"],
            spread_by="cache_key",
        )
        .groupBy("fold", "company")
        .agg(
            *[
                F.expr(f"count_if(seniority {op} suggested) AS {direction}")
                for direction, op in _DIRECTIONS.items()
            ]
        )
    )
    # Apply add-one smoothing to the global counts so that no prior is 0.
    total_sql = " + ".join(f"sum({direction}) + 1" for direction in _DIRECTIONS)
    prior_exprs = [
        F.expr(f"(sum({direction}) + 1) / ({total_sql}) AS usual_{direction}")
        for direction in _DIRECTIONS
    ]
    priors = materialize(counts.groupBy("fold").agg(*prior_exprs))
    weights_sql = ", ".join(
        f"{PRIOR_ENTRIES} + {direction} / usual_{direction}"
        for direction in _DIRECTIONS
    )
    return counts.join(priors, "fold").selectExpr(
        "fold", "company", f"array({weights_sql}) AS weights"
    )
