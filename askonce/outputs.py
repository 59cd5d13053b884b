"""Output tables for postings after enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.operators.enrich import is_resolved
from askonce.schemas import POSTING_DDL
from askonce.seniority import with_reason_if_unresolved
from askonce.sources.journal import Journal

ARRIVAL_SCHEMA = "seq bigint, produced_at timestamp_ntz"


class PostingOutput:
    """Routes each posting to an enriched or an unresolved table, so that none is lost.

    The tables are the partitions ``verdict=enriched`` and ``verdict=unresolved``, written in one
    pass and committed together. ``extra_schema`` declares the columns stored in addition to the
    cache key and the posting fields.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extra_schema: str = ARRIVAL_SCHEMA,
        file_format: str = "parquet",
    ):
        schema = (
            f"{extra_schema}, cache_key string, {POSTING_DDL},"
            " outcome string, reason string, verdict string"
        )
        self._journal = Journal(
            spark, path, schema, file_format, partition_by=["verdict"]
        )
        self._journal.create_if_missing()

    def append(self, batch_label: str, enriched_df: DataFrame) -> None:
        """Append one batch. The write is idempotent per ``batch_label``."""
        verdict = F.when(is_resolved(), "enriched").otherwise("unresolved")
        with_reason_df = with_reason_if_unresolved(enriched_df)
        self._journal.append(batch_label, with_reason_df.withColumn("verdict", verdict))

    def enriched(self) -> DataFrame:
        """Return postings that have a seniority level, with the ``outcome`` that produced it."""
        return (
            self._journal.read()
            .filter("verdict = 'enriched'")
            .drop("reason", "verdict")
        )

    def unresolved(self) -> DataFrame:
        """Return postings still at level 0 with a ``reason``, otherwise unchanged for replay."""
        return (
            self._journal.read()
            .filter("verdict = 'unresolved'")
            .drop("outcome", "verdict")
        )
