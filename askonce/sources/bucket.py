"""Watch a bucket for JSON Lines files of any size and stream them line by line."""

import codecs
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askonce.functions.clock import epoch_micros
from askonce.operators.reduce import first_per_key
from askonce.session import set_defaults
from askonce.sources.folders import make_folder, list_matching_paths, qualify_path
from askonce.sources.replay import delivery_number, count_required_deliveries
from askonce.sources.topics import UNBOUNDED_BATCH_OPTIONS, build_feed_options
from askonce.sources.workspace import new_workspace_path, persisted, store

LINE_SCHEMA = "file_path string, line_no int, line binary"

# Unless this is set, Spark launches a separate listing task for each new file.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# File names that Spark's readers ignore, except those that start with "_" and contain "=".
_HIDDEN_FILE_GLOB = "{_*,.*,*._COPYING_}"
_COMPRESSED_FILE_REGEX = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


@dataclass(frozen=True)
class Bucket:
    """A landing folder for incoming files.

    A file is identified by its relative path, and its arrival time is its modification time. An
    ``inventory`` of ``(object_name, file_path, landed_us)`` overrides both, for files that
    were restored from an archive under other names. ``pacing`` holds file source options that
    replace the default micro-batch size limit.
    """

    spark: SparkSession
    folder: str
    inventory: DataFrame | None = None
    pacing: dict[str, str] = field(default_factory=dict)

    def watch(self) -> DataFrame:
        """Return a stream of lines from new files. Pass its micro-batches to :meth:`numbered`."""
        make_folder(self.spark, self.folder)
        set_defaults(
            self.spark,
            {_LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)},
        )
        reader = self.spark.readStream.options(
            **build_feed_options(self.spark, "text", self.pacing)
        )
        return reader.text(self.folder, lineSep="\n").selectExpr(
            "binary(value) AS line",
            "_metadata.file_path AS uri",
            "_metadata.file_size AS file_bytes",
            "unix_micros(_metadata.file_modification_time) AS landed_us",
            "_metadata.file_block_start AS block",
        )

    def hidden_paths(self) -> list[str]:
        """List the files and folders that :meth:`watch` ignores because of their names."""
        paths = list_matching_paths(self.spark, self.folder, _HIDDEN_FILE_GLOB)
        return [
            path
            for path in paths
            if not re.search(r"(^|/)_([^/]*=[^/]*|SUCCESS)$", path)
        ]

    @contextmanager
    def numbered(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Yield the batch as ``file_path``, ``landed_us``, ``line_no`` (1-based) and ``line``.

        Spark reads a large file as several blocks in different tasks. A line's number is its
        position in its block plus the line count of the file's earlier blocks, so only one row per
        block has to be shuffled. Those rows are materialized first, so that Spark knows their size
        and, if they are small enough, broadcasts them instead of shuffling the lines.
        """
        lines = batch.withColumn("place", F.monotonically_increasing_id())
        bom_literal = f"X'{codecs.BOM_UTF8.hex()}'"
        with persisted(self._blocks(lines)) as blocks:
            blocks.count()
            lines_with_offset = lines.select("uri", "block", "place", "line").join(
                blocks, ["uri", "block"]
            )
            yield lines_with_offset.selectExpr(
                "file_path",
                "landed_us",
                "int(place + offset) AS line_no",
                f"if(marked AND place + offset = 1, {bom_literal} || line, line) AS line",
            )

    def _blocks(self, lines: DataFrame) -> DataFrame:
        blocks = lines.groupBy("uri", "file_bytes", "landed_us", "block").agg(
            F.expr("min(place) AS first_place"),
            F.expr("count(*) AS lines"),
            F.expr("sum(octet_length(line) + 1) AS bytes_read"),
        )
        file_window = Window.partitionBy("uri")
        lines_before = F.sum("lines").over(file_window.orderBy("block")) - F.col(
            "lines"
        )
        # The text reader strips the byte order mark (BOM). Detect it from the unaccounted bytes
        # (one fewer if the last line has no LF) so it can be restored to preserve the raw line.
        unread_bytes = F.col("file_bytes") - F.sum("bytes_read").over(file_window)
        has_bom = unread_bytes.isin(len(codecs.BOM_UTF8) - 1, len(codecs.BOM_UTF8))
        return self._identify(blocks).select(
            "uri",
            "block",
            "file_path",
            "landed_us",
            (lines_before + 1 - F.col("first_place")).alias("offset"),
            (has_bom & ~F.col("uri").rlike(_COMPRESSED_FILE_REGEX)).alias("marked"),
        )

    def _identify(self, files: DataFrame) -> DataFrame:
        root = urlsplit(
            qualify_path(self.spark, self.folder), allow_fragments=False
        ).path.rstrip("/")
        absolute_path_expr = "url_decode(replace(parse_url(uri, 'PATH'), '+', '%2B'))"
        relative_path = F.expr(f"substr({absolute_path_expr}, {len(root) + 2})")
        if self.inventory is None:
            return files.withColumn("file_path", relative_path)
        objects = files.drop("landed_us").withColumn("object_name", relative_path)
        return objects.join(self.inventory, "object_name", "left")


def restore_bucket(archive: DataFrame, deliveries: int = 1) -> Iterator[Bucket]:
    """Write an archive's ``(file_path, landed_at, body)`` rows as files, oldest first.

    The bucket is yielded after each delivery. Objects are named by a hash of their path, because
    a path taken from data might be hidden from Spark, be too long, or allow path traversal.
    """
    spark = archive.sparkSession
    files = archive.select(
        F.concat(F.sha2("file_path", 256), F.lit(".jsonl")).alias("object_name"),
        "file_path",
        epoch_micros("landed_at").alias("landed_us"),
        "body",
    )
    folder = new_workspace_path(spark, "bucket")
    make_folder(spark, folder)
    folder_uri = qualify_path(spark, folder)

    def upload(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(
            quote(folder_uri.replace("s3a://", "s3://", 1), safe=":/@")
        )
        for batch in batches:
            for name, body in zip(batch["object_name"], batch["body"]):
                with file_system.open_output_stream(
                    os.path.join(root, name.as_py())
                ) as output_stream:
                    output_stream.write(body.as_buffer())
            yield batch.select(["object_name"])

    delivery_dfs = [files]
    if (num_deliveries := count_required_deliveries(deliveries, archive)) > 1:
        files_with_delivery = files.withColumn(
            "delivery", delivery_number(files, "landed_us", num_deliveries)
        )
        staged = store(
            files_with_delivery, new_workspace_path(spark, "staged-files"), "delivery"
        )
        delivery_dfs = [
            staged.filter(f"delivery = {index}") for index in range(num_deliveries)
        ]
    for delivery_df in delivery_dfs:
        deduplicated_files = first_per_key(delivery_df, ["object_name"], "landed_us")
        deduplicated_files.mapInArrow(upload, "object_name string").write.mode(
            "append"
        ).format("noop").save()
        yield Bucket(
            spark, folder, files.drop("body").distinct(), UNBOUNDED_BATCH_OPTIONS
        )
