"""Predict seniority from a job title, as a service fallback or to reduce service calls."""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.functions.postings import is_valid_grade
from askonce.functions.text import words
from askonce.operators.softmax import SoftmaxModel, fit_softmax
from askonce.plans.models.fitting import MAX_ITERATIONS, check_converged
from askonce.schemas import GRADES
from askonce.seniority import get_current_entries
from askonce.sources.folders import list_names
from askonce.sources.tables import read_tables
from askonce.sources.workspace import new_workspace_path, persisted, store

logger = logging.getLogger(__name__)

# Minimum confidence for a prediction to replace a service call.
SKIP_CONFIDENCE = 0.8

# Maximum hash space size. Feature hashing caps the weights at 15 MB without dropping any terms.
MAX_FEATURES = 1 << 18
_FEATURES_PER_TERM = 4
# Spark ML collects a full gradient from each task on every iteration and keeps about twenty copies
# of the weights. Models that exceed these feature or row limits use sharded training instead.
MAX_COLLECTED_FEATURES = 1 << 15
_ROWS_PER_TASK = 50_000
_PENALTY = 3.0
_TOLERANCE = 1e-3

# Word bigrams distinguish "assistant to the chief" from "chief"; character n-grams tolerate typos.
_WORD_UNIGRAMS_SQL = "transform(_words, word -> '=' || word)"
_WORD_BIGRAMS_SQL = (
    "zip_with(array('') || _words, _words || array(''), (a, b) -> a || '+' || b)"
)
_CHAR_NGRAMS_SQL = (
    "regexp_extract_all('_' || array_join(_words, '_') || '_', '(?=(....))', 1)"
)


@dataclass(frozen=True)
class LevelModel:
    """Multinomial logistic regression on a title's word unigrams, bigrams and character n-grams.

    The ``stages`` pipeline hashes these terms. The classifier is its final stage or, for large
    models, is stored separately in ``sharded``.
    """

    stages: PipelineModel | None
    examples: int
    sharded: SoftmaxModel | None = None

    @classmethod
    def fit(cls, examples: DataFrame, max_features: int = MAX_FEATURES) -> "LevelModel":
        """Train on the output of :func:`get_training_examples`."""
        return cls.fit_counts(count_examples(examples), max_features)

    @classmethod
    def fit_counts(
        cls, counts: DataFrame, max_features: int = MAX_FEATURES
    ) -> "LevelModel":
        """Train on the output of :func:`count_examples` until the loss converges.

        The cost per iteration scales with distinct titles, regardless of how many employers use them.
        """
        labelled = counts.withColumn("label", F.col("seniority") - GRADES[0])
        with persisted(_with_terms(labelled)) as train_df:
            num_rows, num_examples, max_label = train_df.agg(
                F.count("*"), F.sum("weight"), F.max("label")
            ).first()
            if not num_rows:
                return cls(None, 0)
            num_terms = train_df.select(F.explode("_terms")).distinct().count()
            num_features = min(max_features, _FEATURES_PER_TERM * num_terms)
            hashing_tf = HashingTF(
                numFeatures=num_features,
                binary=True,
                inputCol="_terms",
                outputCol="features",
            )
            if num_features > MAX_COLLECTED_FEATURES or num_rows > _ROWS_PER_TASK:
                hashed = hashing_tf.transform(train_df).withColumn(
                    "features", _active_feature_indices()
                )
                sharded_model, iterations = fit_softmax(
                    hashed, max_label + 1, _PENALTY, _TOLERANCE, MAX_ITERATIONS
                )
                check_converged("The title model", iterations)
                return cls(PipelineModel([hashing_tf]), num_examples, sharded_model)
            coalesced = train_df.coalesce(1)
            feature_stages = _build_feature_stages(hashing_tf, coalesced)
            classifier = LogisticRegression(
                featuresCol=feature_stages[-1].getOutputCol(),
                family="multinomial",
                weightCol="weight",
                regParam=_PENALTY / num_examples,
                standardization=False,
                tol=_TOLERANCE,
                maxIter=MAX_ITERATIONS,
            )
            pipeline_model = Pipeline(stages=[*feature_stages, classifier]).fit(
                coalesced
            )
            check_converged(
                "The title model", pipeline_model.stages[-1].summary.totalIterations
            )
            return cls(pipeline_model, num_examples)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LevelModel":
        """Load a model written by :meth:`save`."""
        num_examples = spark.read.parquet(f"{path}/about").first().examples
        stages = PipelineModel.load(f"{path}/stages") if num_examples else None
        if "weights" not in list_names(spark, path):
            return cls(stages, num_examples)
        return cls(
            stages, num_examples, SoftmaxModel(spark.read.parquet(f"{path}/weights"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        if self.stages:
            self.stages.save(f"{path}/stages")
        if self.sharded:
            self.sharded.table.write.parquet(f"{path}/weights")
        spark.sql("SELECT ? AS examples", [self.examples]).write.parquet(
            f"{path}/about"
        )

    def chances(self, df: DataFrame) -> DataFrame:
        """Add class probabilities as ``chances``, lowest grade first; null if untrained."""
        if self.stages is None:
            return df.withColumn("chances", F.lit(None).cast("array<double>"))
        scored = self.stages.transform(_with_terms(df))
        if self.sharded:
            probabilities = self.sharded.chances(_active_feature_indices())
        else:
            probabilities = vector_to_array(F.col("probability"))
        return scored.select(*df.columns, probabilities.alias("chances"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``confidence``; null and 0 if there were no training examples."""
        return with_prediction(self.chances(df)).drop("chances")


def with_prediction(df: DataFrame) -> DataFrame:
    """Add the most likely grade in ``chances`` as ``predicted``, with its ``confidence``."""
    return df.selectExpr(
        "*",
        f"int(array_position(chances, array_max(chances))) + {GRADES[0] - 1} AS predicted",
        "coalesce(array_max(chances), 0D) AS confidence",
    )


def get_training_examples(entries: DataFrame) -> DataFrame:
    """Return the cache entries with a non-null title and a valid grade."""
    return entries.filter(is_valid_grade() & F.col("title").isNotNull())


def count_examples(examples: DataFrame) -> DataFrame:
    """Count the examples per ``title`` and ``seniority`` as ``weight``."""
    return examples.groupBy("title", "seniority").agg(F.count("*").alias("weight"))


def evaluate_accuracy(model: LevelModel, graded_titles: DataFrame) -> DataFrame:
    """Return one row with the number of manually graded titles and the model's accuracy on them."""
    return model.predict(graded_titles.filter(is_valid_grade())).agg(
        F.expr("count(*) AS graded"),
        F.expr("avg(int(predicted = seniority)) AS accuracy"),
    )


def title_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the cache, save the model and its accuracy, and classify every known title."""
    cache_log, postings, graded_titles = read_tables(
        spark, data_dir, "cache_log", "postings", "reviewed_titles"
    )
    workspace = new_workspace_path(spark, "title-model")
    model = LevelModel.fit(
        get_training_examples(get_current_entries(cache_log, "posting.title"))
    )
    model.save(spark, f"{workspace}/model")
    metrics = store(
        evaluate_accuracy(model, graded_titles), f"{workspace}/accuracy"
    ).first()
    logger.info(
        "Model in %s: accuracy %s on %d titles",
        workspace,
        metrics.accuracy,
        metrics.graded,
    )
    titles = (
        postings.select("title")
        .unionByName(graded_titles.select("title"))
        .dropna()
        .distinct()
    )
    return model.predict(titles).drop("confidence")


def _with_terms(df: DataFrame) -> DataFrame:
    terms = F.expr(f"{_WORD_UNIGRAMS_SQL} || {_WORD_BIGRAMS_SQL} || {_CHAR_NGRAMS_SQL}")
    tokenized = df.withColumn("_words", words(F.col("title")))
    return tokenized.withColumn("_terms", terms).drop("_words")


def _build_feature_stages(
    hashing_tf: HashingTF, train_df: DataFrame
) -> list[Transformer]:
    """Build stages that hash the terms and drop zero-variance features, unless none would remain.

    At least three quarters of the features are constant. They get no weight, but would still be
    collected with every gradient.
    """
    selector = VarianceThresholdSelector(outputCol="_varying").fit(
        hashing_tf.transform(train_df)
    )
    return [hashing_tf, selector] if selector.selectedFeatures else [hashing_tf]


def _active_feature_indices() -> Column:
    return F.unwrap_udt(F.col("features"))["indices"]
