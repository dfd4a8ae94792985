"""Approximate reports for when exact statistics are too expensive to compute."""

from pyspark.sql import DataFrame, SparkSession

from salescast.months import MONTH
from salescast.operators import sketches
from salescast.operators.cleaning import (
    drop_outliers,
    is_complete,
    filter_positive_prices,
)
from salescast.operators.quantiles import QUARTILES
from salescast.plans.rules import DEFAULT_RULES, Rules
from salescast.sources.folders import Inputs, Outputs


def approx_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quartiles and p99 of price and quantity per month, within 0.1% rank error."""
    sales = Inputs(spark, input_dir).sales.dropna(subset=[MONTH])
    values = sales.unpivot(
        MONTH, ["item_price", "item_cnt_day"], "column_name", "value"
    )
    levels = {**QUARTILES, "p99": 0.99}
    return sketches.estimate_quantiles(
        values, [MONTH, "column_name"], "value", levels, 5000
    )


def approx_item_median_price(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each item's median price across all shops and months, within 1% rank error."""
    filtered_sales = drop_outliers(Inputs(spark, input_dir).sales, rules.limits)
    sales = filter_positive_prices(filtered_sales).dropna(subset=["item_id"])
    medians = sketches.estimate_quantiles(
        sales, ["item_id"], "item_price", {"median": 0.5}, 1000
    )
    return medians.toDF(
        "item_id", "price_rows", "min_price", "median_price", "max_price"
    )


def approx_distinct_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate monthly and cumulative distinct item and pair counts."""
    monthly = sketches.monthly_sketches(Inputs(spark, input_dir).sales)
    return sketches.estimate_cumulative_distinct(
        Outputs(spark, output_dir).write("monthly_sketches", monthly)
    )


def approx_pair_coverage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a Bloom filter of sold pairs and flag matching requests, with no false negatives."""
    inputs = Inputs(spark, input_dir)
    filter_path = Outputs(spark, output_dir).path("sold_pairs")
    valid_sales = drop_outliers(inputs.sales, rules.limits).filter(is_complete())
    sketches.PairFilter.build(valid_sales).save(filter_path)
    return sketches.PairFilter.load(spark, filter_path).mark(
        inputs.requests, "maybe_sold"
    )
