"""Sales reports by item, shop and city."""

from pyspark.sql import DataFrame, SparkSession

from salescast.functions.values import replace_nans_with_null
from salescast.operators import activity, monthly
from salescast.operators.joins import hint_hash_join, equi_join
from salescast.operators.ordering import estimate_num_partitions
from salescast.plans.preparation import with_dimension_names
from salescast.plans.rules import DEFAULT_RULES, Rules
from salescast.sources.folders import Inputs


def sales_with_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the item's category ID to each raw daily sale."""
    inputs = Inputs(spark, input_dir)
    categories = inputs.items.select("item_id", "item_category_id")
    return equi_join(
        replace_nans_with_null(inputs.sales), hint_hash_join(categories), ["item_id"]
    )


def pivot_item_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot raw units sold per item into one column per month."""
    return monthly.item_month_matrix(Inputs(spark, input_dir).sales)


def inactive_items(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return items with sales history whose recent sales and returns net to zero."""
    return activity.get_inactive_items(
        Inputs(spark, input_dir).sales, rules.inactive_since
    )


def shop_activity(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Identify new, inactive and duplicate shops, and count the forecast requests per shop."""
    inputs = Inputs(spark, input_dir)
    return activity.shop_status(
        inputs.shops, inputs.sales, inputs.requests, rules.inactive_since
    )


def city_type_month_totals(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate monthly units by city and product type, with city, type and month subtotals."""
    inputs = Inputs(spark, input_dir)
    # Repartition first: the key is nearly unique, so map-side aggregation would exhaust task memory.
    sales = inputs.sales.repartition(
        estimate_num_partitions(spark, inputs.sales.count()), *monthly.MONTHLY_KEY
    )
    units = monthly.build_monthly_labels(sales, rules.limits)
    return monthly.aggregate_city_type_totals(
        with_dimension_names(units, inputs, rules)
    )
