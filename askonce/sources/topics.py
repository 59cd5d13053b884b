"""Read and write topic records, each with a string ``record_key`` and a binary ``payload``."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askonce.functions.clock import from_epoch_micros
from askonce.sources.folders import make_folder

# Default maximum record size for a Kafka producer.
MAX_RECORD_BYTES = 1_048_576

REJECT_SCHEMA = "seq bigint, record_key string, payload binary, reason string"

# Default micro-batch size limits per cluster core.
BATCH_BYTES_PER_CORE = 16 << 20
BATCH_RECORDS_PER_CORE = 100_000

# File source options for bounded deliveries, whose unordered files cannot be split across batches.
UNBOUNDED_BATCH_OPTIONS = {"maxBytesPerTrigger": str(2**62)}

# Offsets are per partition. Scaling by this stride and adding the partition makes them topic-unique.
_MAX_PARTITIONS = 1 << 16


def record_bytes() -> Column:
    """Return the record size in bytes: UTF-8 key plus payload, with nulls counted as zero."""
    return F.expr(
        "bigint(coalesce(octet_length(record_key), 0)) + coalesce(octet_length(payload), 0)"
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to feed records. ``seq`` increases within each partition."""
    produced_at = from_epoch_micros(F.unix_micros("timestamp"))
    return kafka_df.withColumn("produced_at", produced_at).selectExpr(
        f"offset * {_MAX_PARTITIONS} + partition AS seq",
        "produced_at",
        "partition AS feed_partition",
        "string(key) AS record_key",
        "value AS payload",
    )


def to_kafka(df: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema.

    The sink may rewrite a batch after a crash, so ``seq`` is sent as a header that consumers can
    deduplicate on.
    """
    headers_expr = (
        "array(named_struct('key', 'seq', 'value', binary(string(seq)))) AS headers"
    )
    return df.selectExpr("record_key AS key", "payload AS value", headers_expr)


def get_default_batch_bytes(spark: SparkSession) -> int:
    """Return the default byte limit per micro-batch for file sources."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def build_feed_options(
    spark: SparkSession, source: str, options: dict[str, str]
) -> dict[str, str]:
    """Merge ``options`` over defaults that read a feed from the start in bounded micro-batches."""
    num_cores = spark.sparkContext.defaultParallelism
    provided_keys = {name.lower() for name in options}
    if source == "kafka":
        # Without minPartitions, each of a topic's few partitions is decoded by a single task.
        defaults = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": BATCH_RECORDS_PER_CORE * num_cores,
            "minPartitions": num_cores,
        }
    else:
        # Without maxFileAge, files more than a week older than the newest file are skipped.
        defaults = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
        if "maxfilespertrigger" not in provided_keys:
            defaults["maxBytesPerTrigger"] = get_default_batch_bytes(spark)
    fallbacks = {
        name: str(value)
        for name, value in defaults.items()
        if name.lower() not in provided_keys
    }
    return fallbacks | options


def read_feed(
    spark: SparkSession, source: str, options: dict[str, str], schema: str | StructType
) -> DataFrame:
    """Stream records from a Kafka topic, or from a directory of files with the given schema."""
    reader = spark.readStream.format(source).options(
        **build_feed_options(spark, source, options)
    )
    return (
        from_kafka(reader.load()) if source == "kafka" else reader.schema(schema).load()
    )


def publish(
    df: DataFrame, sink: str, options: dict[str, str], producer: str = ""
) -> None:
    """Append records to a Kafka or file-backed topic with at-least-once semantics.

    File-backed topics store records under a ``producer`` subdirectory. Keys must be distinct in
    that case, because all records in the write share one ``seq``: the topic's maximum plus one.
    """
    if sink == "kafka":
        to_kafka(df).write.format(sink).options(**options).save()
    elif not df.isEmpty():
        topic_df = read_published(df.sparkSession, options["path"], "seq bigint", sink)
        next_seq = F.lit((topic_df.agg(F.max("seq")).first()[0] or 0) + 1).cast("long")
        output_path = f"{options['path']}/{producer}/{uuid.uuid4().hex}"
        df.withColumn("seq", next_seq).write.save(
            format=sink, **options | {"path": output_path}
        )


def read_published(
    spark: SparkSession, folder: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all records from a file-backed topic, or from one producer's subdirectory."""
    make_folder(spark, folder)
    return spark.read.load(folder, file_format, schema, recursiveFileLookup=True)
