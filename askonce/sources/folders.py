"""Directory operations that DataFrame writers lack, for any Hadoop-compatible file system."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _get_apache_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.{class_name}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_apache_jvm_class(spark, "hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as used by executors and file metadata."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    children = _get_apache_jvm_class(spark, "hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Fetch the listing as one string, "{folder/a,folder/b}", to avoid three Py4J calls per entry.
    listing = _get_apache_jvm_class(spark, "commons.lang3.ArrayUtils").toString(
        children
    )
    return sorted(f",{listing[1:-1]}".split(f",{fs.makeQualified(hadoop_path)}/")[1:])


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def move_owned_folder(spark: SparkSession, path: str, target_path: str) -> None:
    """Atomically move a directory written by this run to its final location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target_path)[1]):
        raise OSError(f"cannot move {path} to {target_path}")


def remove_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for paths the caller named and created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def list_matching_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Recursively list relative paths under ``base_dir`` whose basename matches a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, base_dir)
    root, matches = fs.makeQualified(hadoop_path).toString(), []
    prefix = re.sub(r"([*?{}\[\]\\])", r"\\\1", root)

    def glob(path_pattern: str) -> Sequence:
        return fs.globStatus(_get_filesystem_and_path(spark, path_pattern)[1]) or ()

    while len(glob(f"{prefix}/*")):
        matches += [
            status.getPath().toString() for status in glob(f"{prefix}/{pattern}")
        ]
        prefix += "/*"
    return sorted({path.removeprefix(f"{root}/") for path in matches})
