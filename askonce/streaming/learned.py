"""Enrich a stream with a model trained on the cache, calling the service only on low confidence."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askonce.operators.enrich import (
    HIT,
    LOOKUP,
    apply_answers,
    ask,
    select_first_misses,
    probe_cache,
)
from askonce.operators.skew import with_shuffle_hint
from askonce.outputs import ARRIVAL_SCHEMA, PostingOutput
from askonce.plans.models.title_levels import (
    SKIP_CONFIDENCE,
    LevelModel,
    count_examples,
    get_training_examples,
)
from askonce.seniority import (
    create_cache_from_log,
    prepare_for_enrichment,
    build_seniority_enrichment,
)
from askonce.service.client import Service
from askonce.service.standins import TitleWordStandIn
from askonce.sources.cache_store import CacheStore
from askonce.sources.folders import create_marker, list_names
from askonce.sources.journal import Journal, KeyedTable
from askonce.sources.replay import replay
from askonce.sources.tables import read_table
from askonce.sources.workspace import new_workspace_path, persisted
from askonce.streaming.runner import start_foreach_batch

PREDICTED = "predicted"

# Retrain once new service results exceed this fraction of the model's training examples.
RETRAIN_GROWTH_THRESHOLD = 0.02


class LearnedEnrichment:
    """Resolves levels from the cache, falling back to the model and then to the service.

    Predictions are written to ``predictions`` and never cached, so the model trains only on
    service results and a recurring key is scored again. In ``output``, postings whose level
    came from the model have the outcome ``predicted`` and a ``confidence``.

    Cached titles are read once. After that, each batch adds its service results to the counts table
    used for training. Models are saved, so a restart resumes with the latest one.
    """

    def __init__(
        self,
        cache: CacheStore,
        service: Service,
        path: str,
        confidence: float = SKIP_CONFIDENCE,
    ):
        spark = cache.log.spark
        prediction_schema = (
            "cache_key string, seq bigint, seniority int, confidence double"
        )
        self.predictions = Journal(spark, f"{path}/predictions", prediction_schema)
        self.output = PostingOutput(
            spark, f"{path}/output", f"{ARRIVAL_SCHEMA}, confidence double"
        )
        self._cache = cache
        self._service = service
        self._confidence = confidence
        self._checkpoint = f"{path}/checkpoint"
        counts = Journal(
            spark, f"{path}/counts", "title string, seniority int, weight bigint"
        )
        self._counts = KeyedTable(counts, _add_up)
        self._models = f"{path}/models"
        self._model: LevelModel | None = None

    def start(self, postings: DataFrame, poll: str | None = None) -> StreamingQuery:
        """Start enriching a stream of postings."""
        return start_foreach_batch(
            prepare_for_enrichment(postings), self._enrich, self._checkpoint, poll
        )

    def _enrich(self, postings: DataFrame, label: str) -> None:
        cache = self._cache
        spec = build_seniority_enrichment()
        probed = probe_cache(
            postings, cache.entries("seniority", before=label, only=postings), spec
        )
        with persisted(probed), persisted(select_first_misses(probed, spec)) as misses:
            predictions = self._guess(misses, label)
            remaining_misses = misses.join(
                with_shuffle_hint(predictions), "cache_key", "left_anti"
            )
            responses = ask(remaining_misses, self._service, spec)
            written = cache.write(label, cache.answer_records(responses, "seq"))
            service_results = cache.askers(written, probed.schema["seq"], "seniority")
            self._counts.upsert(
                label,
                count_examples(get_training_examples(written.select("posting.*"))),
            )
            results = service_results.unionByName(predictions, allowMissingColumns=True)
            self.output.append(
                label, _mark_predicted(apply_answers(probed, results, spec))
            )

    def _guess(self, misses: DataFrame, label: str) -> DataFrame:
        scored = self._current_model(label).predict(misses)
        high_confidence = scored.filter(F.col("confidence") >= self._confidence)
        return self.predictions.append(
            label, high_confidence.withColumn("seniority", F.col("predicted"))
        )

    def _current_model(self, label: str) -> LevelModel:
        spark = self._cache.log.spark
        counts = self._counts
        if not counts.journal.commits():
            cache_entries = self._cache.entries("title", "seniority", before=label)
            counts.upsert(
                "cached", count_examples(get_training_examples(cache_entries))
            )
        if self._model is None and (
            saved_versions := list_names(spark, f"{self._models}/finished")
        ):
            self._model = LevelModel.load(spark, f"{self._models}/{saved_versions[-1]}")
        example_count = counts.journal.read().agg(F.sum("weight")).first()[0] or 0
        if (
            self._model is None
            or example_count > (1 + RETRAIN_GROWTH_THRESHOLD) * self._model.examples
        ):
            version = f"{example_count:019d}-{uuid.uuid4().hex}"
            self._model = LevelModel.fit_counts(counts.read())
            self._model.save(spark, f"{self._models}/{version}")
            create_marker(spark, f"{self._models}/finished/{version}")
        return self._model


def stream_learned_enrichment(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Enrich a stream with a continually retrained model, calling the service on low confidence."""
    workspace = new_workspace_path(spark, "learned-enrichment")
    cache = create_cache_from_log(
        read_table(spark, data_dir, "cache_log"), f"{workspace}/cache"
    )
    job = LearnedEnrichment(cache, Service(TitleWordStandIn), workspace)
    for (postings,) in replay(spark, data_dir, "postings", deliveries=deliveries):
        job.start(postings).awaitTermination()
    return job.output.enriched().select(
        "seq", "cache_key", "seniority", "outcome", "confidence"
    )


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("title", "seniority").agg(F.sum("weight").alias("weight"))


def _mark_predicted(enriched: DataFrame) -> DataFrame:
    is_predicted = F.col("confidence").isNotNull() & F.col("outcome").isin(LOOKUP, HIT)
    return enriched.withColumns(
        {
            "outcome": F.when(is_predicted, PREDICTED).otherwise(F.col("outcome")),
            "confidence": F.when(is_predicted, F.col("confidence")),
        }
    )
