"""Streaming enrichment of decoded postings, and a drill that stops it at the worst moment."""

from collections.abc import Callable, Iterable
from itertools import chain

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from askonce.operators.enrich import enrich
from askonce.outputs import PostingOutput
from askonce.seniority import (
    STAND_IN_SERVICE,
    create_cache_from_snapshot,
    prepare_for_enrichment,
    build_seniority_enrichment,
)
from askonce.service.client import Service
from askonce.sources.cache_store import CacheStore
from askonce.sources.replay import replay
from askonce.sources.tables import read_table
from askonce.sources.workspace import new_workspace_path
from askonce.streaming.runner import start_foreach_batch


class PlannedStop(Exception):
    """Ends a stream on purpose, to prove that it recovers."""


def start_enrichment(
    postings: DataFrame,
    cache: CacheStore,
    service: Service,
    write: Callable[[str, DataFrame], object],
    checkpoint: str,
    poll: str | None = None,
) -> StreamingQuery:
    """Enrich a stream of postings and pass each batch's label and rows to ``write``.

    A batch stores its answers first, then its output, and only then does Spark save the input
    position. Wherever it is stopped, running it again finds the finished steps under its label.
    """
    spec = build_seniority_enrichment()

    def on_postings(batch: DataFrame, label: str) -> None:
        write(label, enrich(batch, spec, cache, service, label))

    return start_foreach_batch(
        prepare_for_enrichment(postings), on_postings, checkpoint, poll
    )


def restart_drill(
    deliveries: Iterable[DataFrame],
    cache: CacheStore,
    service: Service,
    path: str,
    stop_in: int,
) -> DataFrame:
    """Enrich a stream delivery by delivery, killing one batch between its answers and its output.

    ``stop_in`` numbers that delivery, from 0. Returns the stored output, which must be that of an
    unbroken run.
    """
    output = PostingOutput(cache.log.spark, f"{path}/output")
    checkpoint = f"{path}/checkpoint"

    def stop(label: str, _: DataFrame) -> None:
        raise PlannedStop(label)

    for number, stream in enumerate(deliveries):
        if number == stop_in:
            try:
                start_enrichment(
                    stream, cache, service, stop, checkpoint
                ).awaitTermination()
            except StreamingQueryException as error:
                if PlannedStop.__name__ not in str(error):
                    raise
        start_enrichment(
            stream, cache, service, output.append, checkpoint
        ).awaitTermination()
    return output.enriched()


def enrich_stream_restart(
    spark: SparkSession,
    data_dir: str,
    service: Service = STAND_IN_SERVICE,
    deliveries: int = 3,
) -> DataFrame:
    """Survive a stop in mid-batch with every posting written once and no answer paid twice."""
    workspace = new_workspace_path(spark, "restart-drill")
    cache = create_cache_from_snapshot(
        read_table(spark, data_dir, "cache_snapshot"), f"{workspace}/cache"
    )
    streams = chain.from_iterable(
        replay(spark, data_dir, "postings", deliveries=deliveries)
    )
    output = restart_drill(streams, cache, service, workspace, stop_in=deliveries // 2)
    return output.select("seq", "cache_key", "seniority")
