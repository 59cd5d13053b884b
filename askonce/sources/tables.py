"""Read Parquet tables from a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from askonce.schemas import TABLE_SCHEMAS


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def get_stream_path(data_dir: str, name: str) -> str:
    """Return a table's path as a glob, since file streams reject a plain path to a single file."""
    return f"{data_dir}/{{{name}.parquet}}"
