"""Daily sales cleaning and the price reports that support imputation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.values import replace_nans_with_null
from salescast.operators import cleaning
from salescast.operators.correlation import weighted_correlation
from salescast.operators.joins import equi_join
from salescast.operators.ordering import estimate_num_partitions
from salescast.operators.quantiles import QUARTILES, compute_exact_quantiles
from salescast.plans.rules import DEFAULT_RULES, Rules
from salescast.session import run_concurrently
from salescast.sources.folders import Inputs, Outputs
from salescast.sources.workspace import materialize

log = logging.getLogger(__name__)

# Default (month, shop, item) group whose median price is used to impute all negative prices.
DONOR_GROUP = (4, 32, 2973)


def _load_filtered_sales(
    spark: SparkSession, input_dir: str, rules: Rules
) -> DataFrame:
    return cleaning.drop_outliers(Inputs(spark, input_dir).sales, rules.limits)


def clean_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the daily sales with outliers removed and negative prices imputed.

    Every input row is written to ``clean_sales`` or, with its rejection reason, to ``quarantine``.
    """
    sales = Inputs(spark, input_dir).sales
    outputs = Outputs(spark, output_dir)
    filtered_sales = cleaning.drop_outliers(sales, rules.limits)
    cleaned_sales, _ = run_concurrently(
        spark,
        lambda: outputs.write("clean_sales", cleaning.repair_prices(filtered_sales)),
        lambda: outputs.write(
            "quarantine", cleaning.rejected_sales(sales, rules.limits)
        ),
    )
    return cleaned_sales


def negative_price_rows(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return negative-price sales with the number of valid prices available to impute each."""
    return cleaning.with_donor_counts(_load_filtered_sales(spark, input_dir, rules))


def median_price_by_group(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exact median price per month, shop and item."""
    sales = Inputs(spark, input_dir).sales
    filtered_sales = cleaning.drop_outliers(sales, rules.limits)
    return cleaning.median_prices(
        filtered_sales, counting_tasks=estimate_num_partitions(spark, sales.count())
    )


def repair_price_single_donor(
    spark: SparkSession,
    input_dir: str,
    donor: tuple[int, int, int] = DONOR_GROUP,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replace all negative prices with the median price of one (month, shop, item) group.

    Intended for a single known error. If negative prices span several groups, use ``clean_sales``.
    """
    sales = _load_filtered_sales(spark, input_dir, rules)
    median_row = cleaning.median_prices(
        cleaning.get_sales_for_group(sales, *donor)
    ).first()
    price = median_row.median_price if median_row else None
    log.info("Median price of month %d, shop %d, item %d: %s", *donor, price)
    return cleaning.replace_negative_prices(sales, price)


def item_price_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return sales whose price is an outlier for the item, which a global limit cannot detect."""
    return replace_nans_with_null(
        cleaning.find_price_outliers(Inputs(spark, input_dir).sales)
    )


def category_price_profile(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact price quartiles, units sold and price-quantity correlation per category."""
    inputs = Inputs(spark, input_dir)
    group_keys = ["item_category_id"]
    price_col = "item_price"
    quantity_col = "item_cnt_day"
    # Pre-aggregate by item, price and quantity to reduce join skew from best-selling items.
    sales = cleaning.filter_positive_prices(
        cleaning.drop_outliers(inputs.sales, rules.limits)
    )
    counts = materialize(
        sales.groupBy("item_id", price_col, quantity_col)
        .count()
        .join(inputs.items, "item_id", "left")
        .groupBy(*group_keys, price_col, quantity_col)
        .agg(F.sum("count").alias("sales"))
    )
    probabilities = {
        f"price_{name}": probability for name, probability in QUARTILES.items()
    }
    quartiles = compute_exact_quantiles(
        counts, group_keys, price_col, probabilities, weight="sales"
    )
    correlation = weighted_correlation(
        counts, group_keys, price_col, quantity_col, weight="sales"
    )
    profile = counts.groupBy(*group_keys).agg(
        F.sum("sales").alias("sale_rows"),
        F.sum(F.col(quantity_col) * F.col("sales")).alias("units"),
    )
    profile = equi_join(
        profile, quartiles.drop("value_count"), group_keys, nulls_match=True
    )
    profile = equi_join(profile, correlation, group_keys, nulls_match=True)
    return profile.withColumnRenamed("correlation", "price_qty_corr")
