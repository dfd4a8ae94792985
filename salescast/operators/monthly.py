"""Monthly aggregations of daily sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions.values import sum_or_zero
from salescast.months import HISTORY_MONTHS, MONTH
from salescast.operators.cleaning import OUTLIER_LIMITS, OutlierLimits, drop_outliers
from salescast.operators.ordering import estimate_num_partitions
from salescast.sources.workspace import materialize

SHOP_ITEM_KEY = ["shop_id", "item_id"]
MONTHLY_KEY = [MONTH, *SHOP_ITEM_KEY]
LABEL = "item_cnt_month"


def filter_valid_sales(
    sales: DataFrame, limits: OutlierLimits = OUTLIER_LIMITS
) -> DataFrame:
    """Return the sales used in monthly totals, excluding outliers and null month, shop or item."""
    return drop_outliers(sales, limits).dropna(subset=MONTHLY_KEY)


def aggregate_monthly_totals(
    sales: DataFrame, limits: OutlierLimits = OUTLIER_LIMITS
) -> DataFrame:
    """Aggregate net units and sale counts per month, shop and item. Supports streaming input."""
    groups = filter_valid_sales(sales, limits).groupBy(*MONTHLY_KEY)
    return groups.agg(
        F.sum("item_cnt_day").alias(LABEL), F.count("*").alias("sale_rows")
    )


def build_monthly_labels(
    sales: DataFrame, limits: OutlierLimits = OUTLIER_LIMITS
) -> DataFrame:
    """Return the monthly unit totals used as training labels. Months without sales have no row."""
    return aggregate_monthly_totals(sales, limits).drop("sale_rows")


def item_month_matrix(
    sales: DataFrame, months: Sequence[int] = HISTORY_MONTHS
) -> DataFrame:
    """Pivot each item's net units into columns ``m0``, ``m1``, etc., with 0 for no sales."""
    by_item = sales.dropna(subset=["item_id", MONTH]).groupBy("item_id")
    pivoted_df = by_item.pivot(MONTH, list(months)).agg(
        sum_or_zero(F.col("item_cnt_day"))
    )
    month_cols = (
        F.coalesce(str(month), F.lit(0.0)).alias(f"m{month}") for month in months
    )
    return pivoted_df.select("item_id", *month_cols)


def aggregate_city_type_totals(monthly_df: DataFrame) -> DataFrame:
    """Cube monthly units and distinct shop and item counts over ``shop_city`` and ``type_name``.

    ``total_level`` distinguishes a rolled-up column from one whose value is unknown.
    """
    city_col, type_col = "shop_city", "type_name"
    monthly_df = materialize(monthly_df.select(*MONTHLY_KEY, city_col, type_col, LABEL))
    num_partitions = estimate_num_partitions(
        monthly_df.sparkSession, 2 * monthly_df.count()
    )

    def aggregate_by_entity(id_col: str, entity_dim: str, rollup_dim: str) -> DataFrame:
        """Sum each shop's or item's monthly units per ``rollup_dim`` value and across all values."""
        df = monthly_df.select(
            MONTH, id_col, entity_dim, rollup_dim, LABEL
        ).repartition(num_partitions, MONTH, id_col)
        subtotals = df.groupBy(MONTH, id_col, entity_dim, rollup_dim).agg(
            F.sum(LABEL).alias("units")
        )
        exploded_df = subtotals.withColumn(
            f"any_{rollup_dim}", F.explode(F.lit([False, True]))
        )
        rollup_df = exploded_df.withColumn(
            rollup_dim, F.when(~F.col(f"any_{rollup_dim}"), F.col(rollup_dim))
        )
        rollup_groups = rollup_df.groupBy(
            MONTH, id_col, entity_dim, rollup_dim, f"any_{rollup_dim}"
        )
        return rollup_groups.agg(
            F.sum("units").alias("units"), F.lit(False).alias(f"any_{entity_dim}")
        )

    shop_totals = aggregate_by_entity("shop_id", city_col, type_col)
    item_totals = aggregate_by_entity("item_id", type_col, city_col)
    entity_totals = shop_totals.unionByName(
        item_totals.drop("units"), allowMissingColumns=True
    )
    # Each shop has one city and each item one type, so rolling those up cannot double-count.
    entity_totals = entity_totals.withColumn("wider", F.explode(F.lit([False, True])))
    is_shop = F.col("shop_id").isNotNull()
    any_city = F.col(f"any_{city_col}") | (F.col("wider") & is_shop)
    any_type = F.col(f"any_{type_col}") | (F.col("wider") & ~is_shop)
    level = (
        F.when(any_city & any_type, "month")
        .when(any_city, "type")
        .when(any_type, "city")
    )
    groups = entity_totals.groupBy(
        MONTH,
        level.otherwise("city_type").alias("total_level"),
        F.when(~any_city, F.col(city_col)).alias(city_col),
        F.when(~any_type, F.col(type_col)).alias(type_col),
    )
    return groups.agg(
        F.sum(F.when(is_shop, F.col("units"))).alias("units"),
        F.count("shop_id").alias("shop_count"),
        F.count("item_id").alias("item_count"),
    )
