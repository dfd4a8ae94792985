"""Standalone audit and cleaning steps for ad hoc analysis without running a full job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.values import replace_nans_with_null
from salescast.operators import cleaning, profiling
from salescast.operators.activity import item_counts
from salescast.operators.coverage import coverage_count_exprs, with_coverage
from salescast.operators.joins import (
    hint_hash_join,
    equi_join,
    join_lookup,
    with_match_flag,
)
from salescast.operators.monthly import SHOP_ITEM_KEY
from salescast.operators.quantiles import compute_exact_quantiles
from salescast.plans.audit import table_profile
from salescast.plans.reports import sales_with_category
from salescast.plans.rules import DEFAULT_RULES, Rules
from salescast.sources import schemas
from salescast.sources.csv_files import read_csv
from salescast.sources.folders import Inputs, Outputs

_DIMENSIONS = ("shops", "item_catalog", "item_categories")


def exported_sales(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the daily sales as CSV files usable as input to any job, then read them back."""
    sales = replace_nans_with_null(Inputs(spark, input_dir).sales)
    path = Outputs(spark, output_dir).write_csv("sales_train.csv", sales)
    return read_csv(spark, path, schemas.SALES)


def table_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the row and column counts of each forecast input table."""
    inputs, shapes = Inputs(spark, input_dir), []
    for name in ("sales_train", *_DIMENSIONS, "forecast_requests", "sample_submission"):
        table = inputs.stored(name)
        column_count = F.lit(len(table.columns)).cast("bigint").alias("column_count")
        row_count = F.count("*").alias("row_count")
        shapes.append(
            table.agg(F.lit(name).alias("table_name"), row_count, column_count)
        )
    return profiling.stack(shapes)


def dimension_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the column types and missing values of the shop, item and category tables."""
    return table_profile(spark, input_dir, _DIMENSIONS)


def missing_sales_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the missing values in each sales column."""
    profile = profiling.profile_columns(Inputs(spark, input_dir).sales)
    return profile.select("column_name", "missing_count")


def distinct_item_counts(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct sold and requested items, and the inactive items in each set."""
    inputs = Inputs(spark, input_dir)
    return item_counts(inputs.sales, inputs.requests, rules.inactive_since)


def sales_within_limits(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sales after outlier removal and before price imputation."""
    return cleaning.drop_outliers(Inputs(spark, input_dir).sales, rules.limits)


def complete_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return sales with no missing values."""
    return Inputs(spark, input_dir).sales.filter(cleaning.is_complete())


def sales_to_repair(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return negative-price sales within the outlier limits."""
    return cleaning.negative_prices(sales_within_limits(spark, input_dir, rules))


def price_donors(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the positive-price sales used to impute negative prices."""
    _, donors = cleaning.get_negative_prices_and_donors(
        sales_within_limits(spark, input_dir, rules)
    )
    return donors


def repaired_sales(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the sales that had a negative price, with their imputed prices."""
    return cleaning.impute_negative_prices(sales_within_limits(spark, input_dir, rules))


def item_median_prices(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exact median of each item's positive prices across all shops and months."""
    filtered_sales = sales_within_limits(spark, input_dir, rules)
    sales = cleaning.filter_positive_prices(filtered_sales).dropna(subset=["item_id"])
    medians = compute_exact_quantiles(
        sales, ["item_id"], "item_price", {"median_price": 0.5}
    )
    return medians.withColumnRenamed("value_count", "price_rows")


def sales_with_category_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the item's category ID and category name to each raw daily sale."""
    categories = Inputs(spark, input_dir).categories
    return equi_join(
        sales_with_category(spark, input_dir),
        hint_hash_join(categories),
        ["item_category_id"],
    )


def requests_beside_sales(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Left join requests to sales on shop and item, including sales with missing values."""
    requests = Inputs(spark, input_dir).requests
    return equi_join(
        requests, sales_within_limits(spark, input_dir, rules), SHOP_ITEM_KEY
    )


def _filter_requests_by_item_history(
    spark: SparkSession, input_dir: str, rules: Rules, how: str
) -> DataFrame:
    sold_items = (
        sales_within_limits(spark, input_dir, rules).select("item_id").distinct()
    )
    return join_lookup(
        Inputs(spark, input_dir).requests,
        sold_items,
        ["item_id"],
        how,
        nulls_match=True,
    )


def requests_with_history(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return requests whose item has sales history in at least one shop."""
    return _filter_requests_by_item_history(spark, input_dir, rules, "left_semi")


def requests_without_history(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return requests whose item has no sales history in any shop."""
    return _filter_requests_by_item_history(spark, input_dir, rules, "left_anti")


def request_history_flags(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag whether each request's shop, item and shop-item pair have a complete sales record."""
    sales = sales_within_limits(spark, input_dir, rules).filter(cleaning.is_complete())
    requests = Inputs(spark, input_dir).requests
    keys_by_flag = {
        "shop_sold": ["shop_id"],
        "item_sold": ["item_id"],
        "pair_sold": SHOP_ITEM_KEY,
    }
    for flag, join_keys in keys_by_flag.items():
        requests = with_match_flag(requests, sales, join_keys, flag)
    return requests


def coverage_totals(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count requests with shop-item history, item history only, and no history."""
    sales = sales_within_limits(spark, input_dir, rules)
    return with_coverage(Inputs(spark, input_dir).requests, sales).agg(
        *coverage_count_exprs()
    )
