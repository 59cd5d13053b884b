"""Persistent cache backed by a log of keyed records, where the latest record per key wins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from askonce.operators.reduce import last_per_key
from askonce.sources.journal import COMMIT_COLUMN, COMPACT_AFTER, Journal, KeyedTable

# Source value for records that hold service responses.
SERVICE = "service"
# Source value for cache evictions. Unlike other deletes, their tombstones are dropped on compaction.
EVICTION = "eviction"

_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class CacheStore:
    """Store service responses and external writes in one log shared by batch and streaming jobs.

    Each log row has ``seq``, ``written_at``, the key, the record (a struct, null for a delete) and
    its ``source``. A response stores the position of the row that triggered the call: in ``seq`` if
    it is an integer, otherwise as JSON in ``asked_by``. A failed call also stores its ``error``.

    Later writes take precedence. Within a write the higher ``seq`` wins, and on a tie an external
    record takes precedence over a service response.

    Any number of jobs may share an instance or path. Concurrent misses on the same key can cause
    duplicate service calls unless the jobs partition the keys, as
    :mod:`askonce.streaming.replicas` does.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: StructField,
        record_field: StructField,
        compact_after: int = COMPACT_AFTER,
    ):
        self.key = key.name
        self.record = record_field.name
        self.record_fields = record_field.dataType.names
        schema = StructType().add("seq", "long").add("written_at", "timestamp_ntz")
        schema = schema.add(key).add(record_field).add("source", "string")
        schema = schema.add("asked_by", "string").add("error", "string")
        self.log = Journal(spark, path, schema)
        self._table = KeyedTable(
            self.log, self._latest, compact_after, f"source = '{EVICTION}'"
        )
        feed_journal = Journal(
            spark, f"{path}/_feed", StructType([key]).add("seq", "long")
        )
        self._feed_positions = KeyedTable(
            feed_journal, self._last_by_seq, compact_after
        )

    def write(
        self, label: str, records_df: DataFrame, source: str | None = None
    ) -> DataFrame:
        """Append records idempotently by label and return the stored rows.

        Missing columns default to null, so key-only rows are deletes. Null keys are dropped.
        ``source`` is used when the input has no ``source`` column.
        """
        return self._table.upsert(label, self._complete(records_df, source))

    def replace(self, label: str, records_df: DataFrame, source: str) -> DataFrame:
        """Like :meth:`write`, but overwrite the entire cache with the given records."""
        return self.log.replace(label, self._complete(records_df, source))

    def follow_feed(self, label: str, records_df: DataFrame) -> None:
        """Upsert feed records that are newer than the last feed record applied for their key.

        This tolerates out-of-order and duplicate delivery: a stale record cannot undo a delete or
        overwrite a service response cached in the meantime.
        """
        positions_df = self._feed_positions.read(label, records_df.select(self.key))
        newer_df = (
            self._last_by_seq(records_df)
            .join(positions_df.withColumnRenamed("seq", "known_seq"), self.key, "left")
            .filter("known_seq IS NULL OR seq > known_seq")
        )
        self._feed_positions.upsert(label, self.write(label, newer_df, source="feed"))

    def answer_records(self, responses_df: DataFrame, order_col: str) -> DataFrame:
        """Convert lookup responses to log rows. The input must contain the record's fields."""
        if isinstance(responses_df.schema[order_col].dataType, IntegralType):
            position = F.col(order_col).alias("seq")
        else:
            position = F.to_json(F.struct(order_col), _EXACT_TIMES).alias("asked_by")
        return responses_df.select(
            position,
            _utc_now().alias("written_at"),
            self.key,
            F.struct(*self.record_fields).alias(self.record),
            F.lit(SERVICE).alias("source"),
            "error",
        )

    def askers(
        self, log_df: DataFrame, order_field: StructField, value_col: str
    ) -> DataFrame:
        """Return the key, order and value columns of the service responses in ``log_df``."""
        if isinstance(order_field.dataType, IntegralType):
            position = F.col("seq")
        else:
            position = F.from_json("asked_by", StructType([order_field]), _EXACT_TIMES)[
                order_field.name
            ]
        return log_df.filter(F.col("source") == SERVICE).select(
            self.key,
            position.alias(order_field.name),
            F.col(self.record)[value_col].alias(value_col),
        )

    def latest(
        self, *fields: str, before: str | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest log row per key, with a ``deleted`` flag and flattened record fields.

        Pass ``fields`` to avoid reading and shuffling the other fields. ``only`` is a DataFrame of
        the required keys; see :meth:`KeyedTable.read` for details on ``only`` and ``before``.
        """
        field_exprs = [
            f"`{self.record}`.`{name}`" for name in fields or self.record_fields
        ]
        deleted_expr = f"`{self.record}` IS NULL AS deleted"
        columns = [
            f"`{self.key}`",
            "seq",
            "written_at",
            "source",
            deleted_expr,
            *field_exprs,
        ]
        return self._table.read(
            before, None if only is None else only.select(self.key), columns
        )

    def entries(
        self, *fields: str, before: str | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the :meth:`latest` rows, excluding deleted keys."""
        return (
            self.latest(*fields, before=before, only=only)
            .filter("NOT deleted")
            .drop("deleted")
        )

    def compact(self) -> None:
        """Compact the log into a latest-value table that subsequent reads start from."""
        self._table.compact()

    def _complete(self, df: DataFrame, source: str | None) -> DataFrame:
        defaults = {"written_at": _utc_now(), "source": F.lit(source)}
        missing_cols = [
            name for name in self.log.schema.names if name not in df.columns
        ]
        filled_df = df.withColumns(
            {name: defaults.get(name, F.lit(None)) for name in missing_cols}
        )
        return filled_df.filter(F.col(self.key).isNotNull())

    def _last_by_seq(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, [self.key], "seq")

    def _latest(self, df: DataFrame) -> DataFrame:
        sort_key = F.struct(COMMIT_COLUMN, "seq", F.col("source") != SERVICE)
        return last_per_key(df, [self.key], sort_key)


def _utc_now() -> Column:
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
