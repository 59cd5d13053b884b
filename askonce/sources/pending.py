"""Buffer pending rows, with no timeout, until their keys are cleared."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askonce.operators.narrow import prefilter_by_keys
from askonce.operators.skew import join_with_skew_handling
from askonce.sources.journal import COMMIT_COLUMN, Journal, KeyedTable


class PendingTable:
    """A buffer for a stream's pending rows, stored in files rather than in per-key state.

    This spreads a hot key's rows across many tasks. Each batch writes only its changes: newly
    pending rows and tombstones for cleared keys. Compaction drops cleared rows and tombstones.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, spread_by: str
    ):
        self._key = key
        self._spread_by = spread_by
        self._table = KeyedTable(
            Journal(spark, path, f"{schema}, cleared boolean"), self._merge
        )

    def read(
        self, before: str | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the pending rows, either now or before the update with the given label.

        Rows whose key is not in ``only`` may be filtered out.
        """
        keys_df = None if only is None else only.select(self._key)
        return self._table.read(before, keys_df).drop("cleared")

    def matching(self, filter_df: DataFrame, before: str | None = None) -> DataFrame:
        """Like :meth:`read`, but prefilter on arbitrary columns.

        Rows with no match on the columns of ``filter_df`` may be filtered out before any shuffle.
        """
        journal = self._table.journal
        df = journal.read_numbered(journal.pieces(before)).drop(COMMIT_COLUMN)
        candidates_df = prefilter_by_keys(
            df.filter("NOT cleared").drop("cleared"), filter_df
        )
        return self._without(candidates_df, df.filter("cleared").select(self._key))

    def update(self, label: str, new_df: DataFrame, cleared: DataFrame) -> None:
        """Add rows, and clear all existing or new rows matching the distinct ``cleared`` keys."""
        keys_df = cleared.select(self._key)
        pending_keys_df = self.read(label, keys_df).select(self._key).distinct()
        self.change(
            label,
            self._without(new_df, keys_df),
            keys_df.join(pending_keys_df, self._key, "left_semi"),
        )

    def change(self, label: str, staying: DataFrame, leaving: DataFrame) -> None:
        """Like :meth:`update`, with precomputed inserts (``staying``) and deletes (``leaving``)."""
        inserts_df = staying.withColumn("cleared", F.lit(False))
        tombstones_df = leaving.select(self._key, F.lit(True).alias("cleared"))
        self._table.upsert(
            label, inserts_df.unionByName(tombstones_df, allowMissingColumns=True)
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return self._without(
            df.filter("NOT cleared"), df.filter("cleared").select(self._key)
        )

    def _without(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return join_with_skew_handling(
            df, keys_df, [self._key], self._spread_by, how="left_anti"
        )
