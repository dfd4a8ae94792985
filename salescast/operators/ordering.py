"""Global row ordering without moving all rows to a single partition."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.values import constant_array
from salescast.sources.workspace import materialize

# monotonically_increasing_id uses this many low bits for the row index; the partition ID is above.
_ROW_BITS = 33

_TASKS_PER_CORE = 3

# Number of narrow rows a task can sort or aggregate in a few hundred megabytes of memory.
TASK_ROWS = 1_000_000


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index in ascending order and return the result with its row count.

    Rows are range-partitioned, sorted and indexed within each partition, then offset by the size
    of the preceding partitions. Range boundaries are sampled, so the indexed rows are materialized
    to keep the index stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    local_index = F.col(index_col).bitwiseAND((1 << _ROW_BITS) - 1)
    global_index = F.get(constant_array(offsets, "bigint"), partition_id) + local_index
    return indexed.withColumn(index_col, global_index), offsets[-1]


def with_folds(df: DataFrame, order_by: Sequence[str], num_folds: int) -> DataFrame:
    """Add ``row_no`` and ``fold``, splitting the ordered rows into contiguous, equal-sized folds.

    If the rows do not divide evenly, the first folds each get one extra row.
    """
    indexed, row_count = with_row_index(df, order_by, "row_no")
    fold_size, remainder = divmod(row_count, num_folds)
    fold_starts = (
        fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)
    )
    start_reached = ((F.col("row_no") >= start).cast("bigint") for start in fold_starts)
    return indexed.withColumn("fold", sum(start_reached, F.lit(0).cast("bigint")))


def take_ordered_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` ordered rows, numbered from 1. Each task emits at most ``n`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")


def repartition_across_cores(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repartition to use all cores, ahead of work that costs far more than the shuffle."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _TASKS_PER_CORE * cores
    )
    return df.repartition(max(partitions, cores), *by)


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count: one per core, or more to stay within ``TASK_ROWS`` rows each.

    Spark sizes tasks by compressed bytes, but narrow rows take many times that in memory.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(row_count / TASK_ROWS))
