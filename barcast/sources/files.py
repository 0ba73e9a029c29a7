"""File listing helpers that use the Hadoop file systems configured in Spark."""

from functools import lru_cache

from pyspark.sql import SparkSession


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, including marker files that Spark's readers ignore."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


@lru_cache(maxsize=4096)
def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder. The result is cached, so the folder must be immutable."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def _get_filesystem_and_path(spark: SparkSession, name: str) -> tuple:
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(name)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
