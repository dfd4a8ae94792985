"""Tests for exact quantiles, row indexing and fold assignment, using NumPy as a reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescast.operators.cleaning import value_counts
from salescast.operators.ordering import with_folds, with_row_index
from salescast.operators.quantiles import compute_exact_quantiles
from salescast.sources.workspace import create_local_df
from tests.support import NAN, get_final_plan, settings, to_sorted_tuples

QUANTILES = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}


@pytest.fixture(scope="module")
def groups():
    """Return values by key for two large groups (one with a null key) and many small groups."""
    rng = np.random.default_rng(0)
    large_groups = {0: rng.normal(size=3000), None: rng.lognormal(size=1001).round(2)}
    return large_groups | {
        i: rng.integers(0, 5, size=i).astype(float) for i in range(1, 40)
    }


@pytest.mark.parametrize("slice_values", [100, 100_000], ids=["sliced", "whole"])
def test_quantiles_are_exact_regardless_of_slice_size(spark, groups, slice_values):
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None, NAN]
    ]
    df = create_local_df(
        spark, rows + [(77, None)], "key bigint, price double"
    ).repartition(4)
    result = compute_exact_quantiles(
        df, ["key"], "price", QUANTILES, slice_values=slice_values
    )
    actual = {key: stats for key, *stats in to_sorted_tuples(result)}
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        quantiles = np.quantile(values, list(QUANTILES.values()))
        assert actual[key] == pytest.approx([len(values), *quantiles])
    assert ("slice#" in get_final_plan(result)) == (slice_values == 100)


def test_quantiles_treat_weights_as_frequencies(spark):
    df = create_local_df(
        spark, [(0, 1.0, 3), (0, 2.0, 1), (0, 9.0, 4)], "k int, v double, n bigint"
    )
    assert to_sorted_tuples(
        compute_exact_quantiles(df, ["k"], "v", {"median": 0.5}, weight="n")
    ) == [(0, 8, 5.5)]


def test_row_index_is_contiguous_across_partitions(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id") % 11)
    df = spark.range(5000).select(skewed_key.alias("a"), (-F.col("id")).alias("b"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df, total = with_row_index(df, ["a", "b"], "position")
    assert len(indexed_df.inputFiles()) == 8
    assert [index for *_, index in to_sorted_tuples(indexed_df)] == list(
        range(total)
    ) and total == 5000


@pytest.mark.parametrize("count", [0, 3, 13, 100])
def test_remainder_rows_are_assigned_to_first_folds(spark, count):
    folds = [
        fold for *_, fold in to_sorted_tuples(with_folds(spark.range(count), ["id"], 5))
    ]
    assert folds == [
        i for i, split in enumerate(np.array_split(range(count), 5)) for _ in split
    ]
