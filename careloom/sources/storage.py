"""Read-only file utilities built on the Hadoop FileSystem API."""

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

# File and directory names that Spark creates in an output directory.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"_temporary|__magic.*|\..*\.crc|\.spark-.*|part-.*|\w+=.*"
)


def _glob(spark: SparkSession, pattern: str) -> list:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return list(file_system.globStatus(path) or [])


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List paths matching a glob pattern, including hidden files that Spark readers skip."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def total_bytes(spark: SparkSession, file_uris: Iterable[str]) -> int:
    """Return the total on-disk size of the given files in bytes."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = (jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)) for uri in file_uris)
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


def list_wildcard_values(spark: SparkSession, location: str, pattern: str) -> list[str]:
    """Return the sorted values matched by the single ``*`` in ``pattern`` under ``location``."""
    suffix_regex = re.compile(
        "/" + "([^/]*)".join(map(re.escape, pattern.split("*"))) + "$"
    )
    paths = list_matching_paths(spark, f"{location}/{pattern}")
    if not paths:
        raise FileNotFoundError(f"Nothing matches {location}/{pattern}.")
    return sorted(suffix_regex.search(path)[1] for path in paths)


def check_safe_to_overwrite(spark: SparkSession, location: str) -> None:
    """Raise unless the location is missing, empty or holds only complete or partial Spark output.

    Spark's overwrite mode deletes the target's contents, so a mistyped path must be caught first.
    """
    statuses = _glob(spark, location)
    if not statuses or list_matching_paths(
        spark, f"{location}/{{_SUCCESS,metadata/_*}}"
    ):
        return
    names = (
        path.rpartition("/")[2] for path in list_matching_paths(spark, f"{location}/*")
    )
    if statuses[0].isFile() or not all(map(_SPARK_OUTPUT_PATTERN.fullmatch, names)):
        raise FileExistsError(f"{location} holds something other than earlier output.")
