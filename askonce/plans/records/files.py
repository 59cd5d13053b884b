"""Export date-partitioned JSON Lines files and audit the files in the input bucket."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from askonce.functions.clock import date_of
from askonce.functions.postings import is_known
from askonce.operators.skew import join_with_skew_handling
from askonce.schemas import POSTING_DDL, POSTING_FIELDS
from askonce.seniority import get_current_entries, decode_postings, label_from_cache
from askonce.sources.folders import list_names, make_folder
from askonce.sources.tables import read_table, read_tables
from askonce.sources.workspace import materialize, new_workspace_path

# The partition value Spark uses for a null date.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def build_daily_writer(labelled: DataFrame) -> DataFrameWriter:
    """A writer of keyed postings as JSON lines, in one ``export_date=...`` folder per day.

    In the mode ``overwrite`` it replaces the dates that it writes and leaves all others alone.
    """
    export_date = date_of("produced_at").alias("export_date")
    writer = labelled.select(
        export_date, "seq", "cache_key", *POSTING_FIELDS
    ).write.format("json")
    options = {"ignoreNullFields": "false", "partitionOverwriteMode": "dynamic"}
    return writer.partitionBy("export_date").options(**options)


class DailyExport:
    """A date-partitioned export of plain JSON Lines files that needs no special reader.

    Re-exporting a date overwrites its partition, but only if this instance wrote it. To overwrite
    partitions from an earlier run, use :func:`build_daily_writer` directly.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._own: set[str] = set()
        make_folder(spark, path)

    def write(self, labelled: DataFrame) -> None:
        """Export keyed postings, partitioned by the date they were produced."""
        if external_partitions := set(self.folders()) - self._own:
            days = labelled.select(date_of("produced_at")).distinct().collect()
            if conflicts := external_partitions & {
                f"export_date={day or _NULL_DATE_PARTITION}" for (day,) in days
            }:
                raise FileExistsError(
                    f"another run wrote {sorted(conflicts)} in {self._path}"
                )
        build_daily_writer(labelled).mode("overwrite").save(self._path)
        self._own = set(self.folders()) - external_partitions

    def folders(self) -> list[str]:
        """List the partition directory names of the exported dates."""
        names = list_names(self._spark, self._path)
        return [name for name in names if name.startswith("export_date=")]

    def read(self) -> DataFrame:
        """Read the exported postings with an explicit schema."""
        schema = f"export_date date, seq bigint, cache_key string, {POSTING_DDL}"
        exported = self._spark.read.schema(schema).json(self._path)
        return exported.select("export_date", "seq", "cache_key", *POSTING_FIELDS)


def build_manifest(bucket_files: DataFrame) -> DataFrame:
    """Return each file's size, total and valid line counts, and any earlier file it duplicates.

    File contents are compared by SHA-256 digest and never shuffled. A file listed more than once
    is parsed each time, and its valid line count is divided by the number of listings.
    """
    file_stats = bucket_files.selectExpr(
        "file_path",
        "landed_at",
        "bigint(octet_length(body)) AS body_bytes",
        r"""bigint(octet_length(body) - octet_length(replace(body, '\n')))
            + int(body != '' AND NOT endswith(body, '\n')) AS line_count""",
        "sha2(body, 256) AS digest",
    )
    files = materialize(
        file_stats.groupBy(file_stats.columns).agg(F.count("*").alias("listings"))
    )
    originals = files.groupBy("digest").agg(
        F.expr("min_by(file_path, struct(landed_at, file_path)) AS original")
    )
    lines = bucket_files.select(
        "file_path", F.explode(F.split("body", "\n")).alias("line")
    )
    decoded_by_file = decode_postings(lines, "line").groupBy("file_path")
    return (
        join_with_skew_handling(files, originals, ["digest"], spread_by="file_path")
        .join(
            decoded_by_file.agg(F.expr("count_if(reason IS NULL) AS valid")),
            "file_path",
        )
        .selectExpr(
            "file_path",
            "body_bytes",
            "line_count",
            "valid div listings AS valid_lines",
            "if(body_bytes > 0, nullif(original, file_path), NULL) AS copy_of",
        )
    )


def file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the postings with a cached or producer-supplied level, and read them back."""
    postings, cache_log = read_tables(spark, data_dir, "postings", "cache_log")
    export = DailyExport(spark, new_workspace_path(spark, "export"))
    export.write(
        label_from_cache(postings, get_current_entries(cache_log)).filter(is_known())
    )
    return export.read()


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the input bucket for file sizes, valid line counts and duplicate files."""
    return build_manifest(read_table(spark, data_dir, "bucket_files"))
