"""Check that approximate reports match the exact results within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.operators.sketches import PairFilter, estimate_quantiles
from salescast.plans import estimates
from salescast.plans.common_sql import FILTERED_SALES, KEYS_NOT_NULL, SALES
from salescast.plans.coverage_sql import REQUEST_COVERAGE
from tests.support import run_duckdb, to_pandas


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimate, values, probability, relative_error, slack=0):
    assert estimate in values
    assert (values < estimate).sum() <= (probability + relative_error) * len(
        values
    ) + slack
    assert (values > estimate).sum() <= (1 - probability + relative_error) * len(
        values
    ) + slack


def test_monthly_quartiles_are_within_rank_error(spark, folder):
    sales_pdf = run_duckdb(folder, SALES).to_pandas()
    unpivoted_pdf = sales_pdf.melt(
        "date_block_num", ["item_price", "item_cnt_day"]
    ).dropna()
    groups = unpivoted_pdf.groupby(["date_block_num", "variable"]).value
    actual_rows = estimates.approx_quartiles(spark, folder).collect()
    assert len(actual_rows) == groups.ngroups
    for month, column, count, min_value, *quantiles, max_value in actual_rows:
        values = groups.get_group((month, column)).to_numpy()
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert quantiles == sorted(quantiles)
        for estimate, probability in zip(
            quantiles, (0.25, 0.5, 0.75, 0.99), strict=True
        ):
            assert_within_rank_error(estimate, values, probability, 0.001, slack=1)


def test_item_medians_are_within_rank_error(spark, folder):
    prices = run_duckdb(
        folder, f"SELECT item_id, list(item_price) FROM ({FILTERED_SALES}) GROUP BY ALL"
    )
    prices_by_item = {
        item: np.array(values) for item, values in zip(*prices.to_pydict().values())
    }
    prices_by_item = {
        item: v[v > 0]
        for item, v in prices_by_item.items()
        if item is not None and (v > 0).any()
    }
    actual_rows = estimates.approx_item_median_price(spark, folder).collect()
    assert len(actual_rows) == len(prices_by_item)
    for item, count, min_price, median, max_price in actual_rows:
        assert (count, min_price, max_price) == (
            len(prices_by_item[item]),
            prices_by_item[item].min(),
            prices_by_item[item].max(),
        )
        assert_within_rank_error(median, prices_by_item[item], 0.5, 0.01)


def test_merged_partition_sketches_stay_within_rank_error(spark):
    df = spark.range(0, 600_000, 1, 60).select(
        F.lit(0).alias("k"), F.randn(1).alias("v")
    )
    estimate = estimate_quantiles(df, ["k"], "v", {"q3": 0.75}, 5000).first().q3
    assert_within_rank_error(estimate, to_pandas(df).v.to_numpy(), 0.75, 0.001)


def test_distinct_counts_are_within_tolerance(spark, folder):
    sales_pdf = run_duckdb(
        folder, f"FROM sales_train WHERE {KEYS_NOT_NULL}"
    ).to_pandas()
    actual_rows = estimates.approx_distinct_counts(spark, folder).collect()
    assert len(actual_rows) == sales_pdf.date_block_num.nunique()
    for month, row_count, *approx_counts in actual_rows:
        windows = (
            sales_pdf[sales_pdf.date_block_num == month],
            sales_pdf[sales_pdf.date_block_num <= month],
        )
        keys = ["item_id"], ["shop_id", "item_id"]
        assert row_count == len(windows[0])
        exact_counts = [
            len(window.drop_duplicates(key)) for window in windows for key in keys
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_pair_coverage_has_no_false_negatives(spark, folder):
    exact_pdf = run_duckdb(
        folder, f"SELECT id, has_pair_history FROM ({REQUEST_COVERAGE})"
    ).to_pandas()
    joined_pdf = to_pandas(estimates.approx_pair_coverage(spark, folder)).merge(
        exact_pdf, validate="1:1"
    )
    assert len(joined_pdf) == len(exact_pdf) and joined_pdf.maybe_sold.dtype == bool
    assert joined_pdf[joined_pdf.has_pair_history].maybe_sold.all()
    assert not joined_pdf[
        joined_pdf.shop_id.isna() | joined_pdf.item_id.isna()
    ].maybe_sold.any()
    unsold_pdf = joined_pdf[~joined_pdf.has_pair_history].drop_duplicates(
        ["shop_id", "item_id"]
    )
    assert unsold_pdf.maybe_sold.sum() <= 0.01 * len(unsold_pdf) + 5


@pytest.mark.parametrize("pairs", [0, 300_000])
def test_bloom_filter_size_scales_with_pair_count(spark, pairs):
    def make_pairs_df(start, end):
        return spark.range(start, end).selectExpr(
            "id % 700 AS shop_id", "id div 700 AS item_id"
        )

    bloom_filter = PairFilter.build(make_pairs_df(0, pairs))
    assert (
        bloom_filter.mark(make_pairs_df(0, pairs), "hit").where("hit").count() == pairs
    )
    assert (
        bloom_filter.mark(make_pairs_df(pairs, pairs + 100_000), "hit")
        .where("hit")
        .count()
        < 300
    )
    assert bloom_filter.block_count * 64 <= 64 + 2.5 * pairs
