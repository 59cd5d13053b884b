"""Working storage under ``spark.checkpoint.dir``, which outlives any executor."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession

from askonce.sources.folders import remove_owned_path

# Once a step is materialized to shared storage, its upstream shuffle files are no longer needed.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="askonce-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/askonce/{purpose}-{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame, purpose: str = "step") -> DataFrame:
    """Compute rows once and truncate their lineage. This also gives Spark accurate size stats."""
    return store(rows, new_workspace_path(rows.sparkSession, purpose))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize rows and collect global aggregates, such as a loop's termination condition."""
    stored_df = materialize(rows)
    return (
        stored_df,
        stored_df.agg(*[expr.alias(name) for name, expr in metrics.items()]).first(),
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    scratch_dir = new_workspace_path(spark, "scratch")
    try:
        yield lambda rows: store(rows, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        remove_owned_path(spark, scratch_dir)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context and unpersist it on exit.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
