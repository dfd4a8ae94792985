"""Reports on sales history coverage of next month's forecast requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import coverage
from salescast.operators.activity import get_inactive_items
from salescast.operators.cleaning import drop_outliers
from salescast.operators.joins import join_lookup
from salescast.plans.rules import DEFAULT_RULES, Rules
from salescast.sources.folders import Inputs


def request_coverage(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each request by available sales history: shop-item pair, item only, or none."""
    inputs = Inputs(spark, input_dir)
    return coverage.with_coverage(
        inputs.requests, drop_outliers(inputs.sales, rules.limits)
    )


def coverage_by_shop(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each shop's requests by coverage class."""
    by_shop = request_coverage(spark, input_dir, rules).groupBy("shop_id")
    counts = by_shop.agg(
        F.count("*").alias("requests"),
        F.count_distinct("item_id").alias("requested_items"),
        *coverage.coverage_count_exprs(),
    )
    return counts.withColumn(
        "pair_share", F.col(coverage.PAIR_HISTORY) / F.col("requests")
    )


def pair_history(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily sales for each request's shop and item, without outliers or incomplete rows."""
    inputs = Inputs(spark, input_dir)
    return coverage.get_request_history(
        inputs.requests, drop_outliers(inputs.sales, rules.limits)
    )


def inactive_item_requests(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the requests for items that have stopped selling."""
    inputs = Inputs(spark, input_dir)
    inactive_items = get_inactive_items(inputs.sales, rules.inactive_since).select(
        "item_id"
    )
    return join_lookup(inputs.requests, inactive_items, ["item_id"], "left_semi")


def never_sold_items(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return requested items with no valid sales, enriched with catalog attributes."""
    inputs = Inputs(spark, input_dir)
    unsold = coverage.find_unsold_items(
        inputs.requests, drop_outliers(inputs.sales, rules.limits)
    )
    catalog = inputs.items.select(
        "item_id", F.lit(True).alias("in_catalog"), "item_category_id"
    )
    return unsold.join(catalog, "item_id", "left").fillna({"in_catalog": False})
