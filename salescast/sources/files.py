"""File system utilities for local, HDFS and object store paths."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape characters that Spark readers would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find(spark: SparkSession, base_dir: str, pattern: str) -> Iterator[str]:
    """Return the paths under ``base_dir`` that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(base_dir)}/{pattern}"
    )
    return (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a directory. The path must exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def relative_path(spark: SparkSession, base_dir: str) -> Column:
    """Return each row's URL-decoded source file path, relative to ``base_dir``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, base_dir)
    depth = file_system.makeQualified(hadoop_path).depth()
    prefix_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/"
    encoded_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def listing(spark: SparkSession, base_dir: str, pattern: str = "*") -> DataFrame:
    """Recursively list matching files, one row per file, without opening them.

    The columns are ``file_name`` (the relative path), ``path``, ``length``, ``modificationTime``.
    """
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(escape_glob(base_dir), "binaryFile").select(
        relative_path(spark, base_dir).alias("file_name"),
        "path",
        "length",
        "modificationTime",
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)
