"""Toxicity scoring with a classifier chain (Read et al., "Classifier Chains").

Logistic models predict the categories in sequence, each using the preceding categories'
probabilities as extra features. Training uses out-of-fold predictions for those features, so they
are as uncertain as the ones seen at inference time.

Text features come from :mod:`askonce.llm.terms`. A term can only raise a probability, so harmless
words do not outweigh an insult. A single task fits the chain on a bounded sample of labelled rows;
scoring then needs one pass and no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from askonce.llm.arrays import to_list_array, split_batches
from askonce.llm.corpus import (
    limit_arrow_batch_size,
    repartition_small_input,
    select_texts,
    text_or_empty,
)
from askonce.llm.logistic import TermMatrix, TermModel, fit_term_model
from askonce.llm.terms import extract_terms

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5

_BATCH_BYTES = 1 << 20
_MODELS_SCHEMA = "terms array<long>, weights array<double>, dense array<double>"


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order."""

    models: dict[str, TermModel]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        vocabulary = np.unique(
            np.concatenate([model.terms for model in self.models.values()])
        )
        matrix = TermMatrix(*extract_terms(texts, vocabulary), len(texts))
        chain_probs = np.empty((len(texts), 0))
        for model in self.models.values():
            chain_probs = np.column_stack(
                [chain_probs, model.predict(matrix, chain_probs)]
            )
        return chain_probs

    def probabilities(self, text: Column) -> Column:
        """Return a struct column of per-category probabilities. ``text`` must not be null."""

        @F.arrow_udf(
            StructType([StructField(name, DoubleType()) for name in self.models])
        )
        def score(texts: pa.Array) -> pa.Array:
            batches = split_batches(
                [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
            )
            scores = np.vstack([self.predict(batch["text"]) for batch in batches])
            return pa.StructArray.from_arrays(list(scores.T), list(self.models))

        return score(text)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    folds: int = 3,
) -> ClassifierChain:
    """Fit a chain on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    ``labels`` has a ``doc_id`` and a 0/1 column per category. A null label excludes the document
    from that category's fit, and conflicting labels resolve to 1. Texts are deduplicated to prevent
    leakage between folds. A category without a positive example is never predicted.
    """
    label_columns = [F.max(F.col(name).cast("double")) for name in categories]
    sampled_labels = (
        labels.dropna(subset=["doc_id"])
        .dropna("all", subset=list(categories))
        .groupBy("doc_id")
        .agg(F.array(*label_columns).alias("marks"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_df = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "marks")
    )
    # An unlabelled placeholder row does not affect the models but ensures the fit always runs.
    null_labels = F.lit([None] * len(categories)).cast("array<double>")
    placeholder_df = docs.sparkSession.range(0, 1, 1, 1).select(F.lit(""), null_labels)
    models_df = (
        limit_arrow_batch_size(labelled_df.union(placeholder_df))
        .mapInArrow(_featurize_examples, "terms array<int>, marks array<double>")
        .groupBy(F.xxhash64("terms").alias("key"), "marks")
        .agg(F.first("terms").alias("terms"))
        .repartition(1)
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_fit_models, categories=len(categories), folds=folds),
            _MODELS_SCHEMA,
        )
    )
    models = [
        TermModel(np.array(terms, np.uint32), np.array(weights), np.array(dense))
        for terms, weights, dense in models_df.collect()
    ]
    return ClassifierChain(dict(zip(categories, models, strict=True)))


def predict_out_of_fold(
    matrix: TermMatrix,
    chain_probs: np.ndarray,
    targets: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each example's probability with a model trained without its fold's labels."""
    predictions = np.zeros(len(targets))
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        model = fit_term_model(matrix, chain_probs, np.where(held_out, np.nan, targets))
        predictions[held_out] = model.predict(matrix, chain_probs)[held_out]
    return predictions


def score_documents(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return ``doc_id`` and ``p_<category>`` for every row, including duplicates and null ids.

    Null or empty text is scored like a text with no known terms.
    """
    texts = limit_arrow_batch_size(repartition_small_input(select_texts(docs)))
    scored_df = texts.withColumn("scores", chain.probabilities(F.col("text")))
    columns = [F.col("scores")[name].alias(f"p_{name}") for name in chain.models]
    return scored_df.select("doc_id", *columns)


def drop_flagged(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold`` in all of ``categories``, unchanged."""
    scores = chain.probabilities(text_or_empty())
    max_score = F.array_max(F.array(*[scores[name] for name in categories]))
    return limit_arrow_batch_size(docs).filter(max_score < threshold)


def _fit_models(
    batches: Iterator[pa.RecordBatch], categories: int, folds: int
) -> Iterator[pa.RecordBatch]:
    """Fit each category's model and yield one row per model, in chain order."""
    matrix, labels, keys = _collect_training_data(batches)
    chain_probs = np.empty((matrix.count, 0))
    for position, targets in enumerate(labels.reshape(-1, categories).T, start=1):
        model = fit_term_model(matrix, chain_probs, targets)
        terms = model.terms.astype(np.int64)
        yield pa.record_batch(
            {"terms": [terms], "weights": [model.weights], "dense": [model.dense]}
        )
        if position < categories:
            chain_probs = np.column_stack(
                [
                    chain_probs,
                    predict_out_of_fold(matrix, chain_probs, targets, keys % folds),
                ]
            )


def _collect_training_data(
    batches: Iterator[pa.RecordBatch],
) -> tuple[TermMatrix, np.ndarray, np.ndarray]:
    terms = bytearray()
    term_counts = []
    labels = []
    keys = []
    for batch in batches:
        terms += batch["terms"].flatten().to_numpy().data
        term_counts += batch["terms"].value_lengths().to_pylist()
        labels += batch["marks"].flatten().to_pylist()
        keys += batch["key"].to_pylist()
    rows = np.arange(len(keys), dtype=np.min_scalar_type(len(keys))).repeat(term_counts)
    # Drop terms that occur in only one example to avoid overfitting.
    matrix = TermMatrix(np.frombuffer(terms, np.uint32), rows, len(keys), min_rows=2)
    return matrix, np.array(labels, float), np.array(keys, np.int64)


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        terms, rows = extract_terms(batch["text"])
        term_lists = to_list_array(
            np.bincount(rows, minlength=len(batch)), terms.view(np.int32)
        )
        yield pa.record_batch({"terms": term_lists, "marks": batch["marks"]})
