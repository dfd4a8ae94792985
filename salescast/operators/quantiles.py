"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
computes value counts first, then ranks the values with a cumulative sum. High-cardinality groups
are split into value ranges (slices), which are ranked in separate tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.values import as_number
from salescast.operators.joins import equi_join
from salescast.operators.ordering import estimate_num_partitions
from salescast.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Box-plot fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

# Approximate number of distinct values above which a group is split into slices.
VALUES_PER_SLICE = 100_000

_SAMPLES_PER_SLICE = 500
_MAX_SLICES = 10_000


def iqr_bounds(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds of a box plot."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    weight: str | None = None,
    slice_values: int = VALUES_PER_SLICE,
    counting_tasks: int | None = None,
) -> DataFrame:
    """Return each group's ``value_count`` and a linearly interpolated quantile per level.

    Missing values are ignored and null keys form their own groups. ``weight`` names a column of
    frequency weights.

    Value counts are partially aggregated map-side. If values rarely repeat within a group, each
    task holds nearly all of its input in memory; set ``counting_tasks`` to repartition into that
    many partitions first.
    """
    frequency = F.col(weight) if weight else F.lit(1)
    values = df.select(
        *keys, as_number(value_col).alias("value"), frequency.alias("copies")
    )
    counts = materialize(
        _count(values.filter(F.col("value").isNotNull()), keys, counting_tasks)
    )
    ranked = rank_values(counts, keys, slice_values)
    return ranked.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"),
        *(_interpolate_quantile(level).alias(name) for name, level in levels.items()),
    )


def rank_values(
    counts: DataFrame, keys: Sequence[str], slice_values: int = VALUES_PER_SLICE
) -> DataFrame:
    """Rank values within each group of a materialized frequency table (``value``, ``copies``).

    Adds ``below``, the count of smaller values in the group, and ``value_count``, the group total.
    """
    # A small sample picks the groups to slice and the split points. It only affects performance.
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_values)
    sample = counts.sample(fraction, seed=0).select(*keys, "value")
    partitions = estimate_num_partitions(counts.sparkSession, counts.count())
    if _find_large_groups(sample, keys, fraction * slice_values).isEmpty():
        return _rank_within_groups(
            counts.repartition(partitions, *keys) if keys else counts, keys, "value"
        )

    sliced = materialize(
        _with_slices(counts, keys, materialize(sample), fraction * slice_values)
    )
    slice_keys = [*keys, "slice"]
    by_slice = sliced.filter(F.isnotnull("slice")).groupBy(*slice_keys)
    slice_sizes = by_slice.agg(F.sum("copies").alias("copies"))
    offsets = _rank_within_groups(slice_sizes, keys, "slice").select(
        *slice_keys,
        F.col("below").alias("offset"),
        F.col("value_count").alias("group_count"),
    )
    ranked = _rank_within_groups(
        sliced.repartition(partitions, *slice_keys), slice_keys, "value"
    )
    return equi_join(ranked, materialize(offsets), slice_keys, nulls_match=True).select(
        *counts.columns,
        (F.col("below") + F.zeroifnull("offset")).alias("below"),
        F.coalesce("group_count", "value_count").alias("value_count"),
    )


def _count(values: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    frequency = F.sum("copies").alias("copies")
    if partitions is None:
        return values.groupBy(*keys, "value").agg(frequency)
    # Partition by an integer hash: partitioning by a double would make groupBy shuffle again.
    hashed = values.withColumn("_share", F.hash(*keys, "value")).repartition(
        partitions, "_share"
    )
    return hashed.groupBy("_share", *keys, "value").agg(frequency).drop("_share")


def _find_large_groups(
    sample: DataFrame, keys: Sequence[str], min_count: float
) -> DataFrame:
    return (
        sample.groupBy(*keys)
        .agg(F.count("*").alias("seen"))
        .filter(F.col("seen") >= min_count)
    )


def _with_slices(
    counts: DataFrame, keys: Sequence[str], sample: DataFrame, samples_per_slice: float
) -> DataFrame:
    """Add ``slice``, a bucket index ordered by value for large groups and null for the rest."""
    large_groups = materialize(_find_large_groups(sample, keys, samples_per_slice))
    large_group_sample = equi_join(
        sample, large_groups, keys, "left_semi", nulls_match=True
    )
    num_slices = min(
        _MAX_SLICES, int(large_group_sample.count() / samples_per_slice) + 2
    )
    probabilities = [i / num_slices for i in range(1, num_slices)]
    boundaries = large_group_sample.approxQuantile(
        "value", probabilities, 0.25 / num_slices
    )
    splits = sorted({float("-inf"), 0.0, *boundaries, float("inf")})
    sliced = Bucketizer(splits=splits, inputCol="value", outputCol="slice").transform(
        counts
    )
    joined = equi_join(sliced, large_groups, keys, nulls_match=True)
    return joined.withColumn("slice", F.when(F.isnotnull("seen"), F.col("slice"))).drop(
        "seen"
    )


def _rank_within_groups(
    counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "below": F.sum("copies").over(cumulative_window) - F.col("copies"),
            "value_count": F.sum("copies").over(full_window),
        }
    )


def _interpolate_quantile(level: float) -> Column:
    position = (F.col("value_count") - 1) * level
    lower = F.max(F.when(F.col("below") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col("value")))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)
