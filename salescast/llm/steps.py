"""Scratch space for operators that materialize a sequence of intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from salescast.sources.workspace import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch space in which each step's shuffle files are deleted once it is materialized.

    Spark would otherwise keep them until a later garbage collection, and the disks would have
    to hold the shuffle files of all steps rather than just those of the largest.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
