"""Outlier filtering and negative price imputation for daily sales."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.values import all_of, as_number
from salescast.months import MONTH
from salescast.operators.joins import hint_hash_join, equi_join, join_lookup
from salescast.operators.quantiles import compute_exact_quantiles, iqr_bounds
from salescast.sources import schemas
from salescast.sources.workspace import materialize

PRICE_GROUP = [MONTH, "shop_id", "item_id"]


@dataclass(frozen=True)
class OutlierLimits:
    """Exclusive upper limits. A sale is kept only if quantity and price are present and below them."""

    quantity: float = 1001
    price: float = 300_000

    @property
    def name(self) -> str:
        """The directory name for data written with these limits."""
        return f"below-{float(self.quantity)}-{float(self.price)}"

    def by_column(self) -> dict[str, float]:
        """Return the limits keyed by sales column name."""
        return {"item_cnt_day": self.quantity, "item_price": self.price}


OUTLIER_LIMITS = OutlierLimits()


def is_within_limits(limits: OutlierLimits = OUTLIER_LIMITS) -> Column:
    """Return true for sales within the limits, otherwise false or null. NaN exceeds every limit."""
    return all_of(F.col(name) < limit for name, limit in limits.by_column().items())


def is_complete() -> Column:
    """Return a predicate that is true when none of a sale's six values is missing."""
    return all_of(
        (as_number(name) if dtype == "double" else F.col(name)).isNotNull()
        for name, dtype in schemas.SALES.items()
    )


def drop_outliers(
    sales: DataFrame, limits: OutlierLimits = OUTLIER_LIMITS
) -> DataFrame:
    """Keep sales within the limits, including returns and zero or negative prices."""
    return sales.filter(is_within_limits(limits))


def rejected_sales(
    sales: DataFrame, limits: OutlierLimits = OUTLIER_LIMITS
) -> DataFrame:
    """Return the sales removed by ``drop_outliers``, with every check they failed."""
    failure_reasons = [
        F.when(as_number(name).isNull(), f"{name} missing").when(
            F.col(name) >= limit, f"{name} >= {limit}"
        )
        for name, limit in limits.by_column().items()
    ]
    rejected_df = sales.filter(~is_within_limits(limits).eqNullSafe(True))
    return rejected_df.withColumn("failed_test", F.concat_ws("; ", *failure_reasons))


def value_counts(sales: DataFrame, limits: OutlierLimits = OUTLIER_LIMITS) -> DataFrame:
    """Count each quantity and price value, split by whether the sale is ``kept`` under the limits."""
    flagged_df = sales.withColumn("kept", is_within_limits(limits))
    unpivoted_df = flagged_df.unpivot(
        "kept", list(limits.by_column()), "column_name", "value"
    )
    return unpivoted_df.dropna(subset=["value"]).groupBy(*unpivoted_df.columns).count()


def find_outlier_values(
    counts: DataFrame, limits: OutlierLimits = OUTLIER_LIMITS
) -> DataFrame:
    """Aggregate ``value_counts`` output for values strictly above their column's limit."""
    limit = F.when(F.col("column_name") == "item_price", limits.price).otherwise(
        limits.quantity
    )
    outliers = counts.filter(F.col("value") > limit).withColumnRenamed(
        "value", "outlier_value"
    )
    return outliers.groupBy("column_name", "outlier_value").agg(
        F.sum("count").alias("row_count")
    )


def outlier_values(
    sales: DataFrame, limits: OutlierLimits = OUTLIER_LIMITS
) -> DataFrame:
    """Count the occurrences of each value strictly above its column's limit."""
    exceeds_limit = (F.col("item_cnt_day") > limits.quantity) | (
        F.col("item_price") > limits.price
    )
    return find_outlier_values(
        value_counts(sales.filter(exceeds_limit), limits), limits
    )


def filter_positive_prices(sales: DataFrame) -> DataFrame:
    """Return the sales with a positive price."""
    return sales.filter((F.col("item_price") > 0) & ~F.isnan("item_price"))


def negative_prices(sales: DataFrame) -> DataFrame:
    """Return the sales with a negative price. Zero prices are treated as valid."""
    return sales.filter(F.col("item_price") < 0)


def median_prices(
    sales: DataFrame, weight: str | None = None, counting_tasks: int | None = None
) -> DataFrame:
    """Compute the exact median of the positive prices per month, shop and item."""
    donors = filter_positive_prices(sales).dropna(subset=PRICE_GROUP)
    quantiles = {"median_price": 0.5}
    medians = compute_exact_quantiles(
        donors,
        PRICE_GROUP,
        "item_price",
        quantiles,
        weight,
        counting_tasks=counting_tasks,
    )
    return medians.withColumnRenamed("value_count", "price_rows")


def get_negative_prices_and_donors(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return negative-price sales and their imputation donors (same group, positive price).

    The negative-price sales are materialized so that, if there are few, the donors can be selected
    without a shuffle.
    """
    negative_price_df = materialize(negative_prices(sales))
    group_keys = negative_price_df.select(*PRICE_GROUP).distinct()
    return negative_price_df, join_lookup(
        filter_positive_prices(sales), group_keys, PRICE_GROUP, "left_semi"
    )


def with_donor_counts(sales: DataFrame) -> DataFrame:
    """Return negative-price sales with the number of donor rows available for imputation."""
    negative_price_df, donors = get_negative_prices_and_donors(sales)
    donor_counts = donors.groupBy(*PRICE_GROUP).agg(F.count("*").alias("donor_rows"))
    return join_lookup(negative_price_df, donor_counts, PRICE_GROUP).fillna(
        {"donor_rows": 0}
    )


def impute_negative_prices(sales: DataFrame) -> DataFrame:
    """Return negative-price sales with the price set to the group median, or null if there is none."""
    negative_price_df, donors = get_negative_prices_and_donors(sales)
    price_counts = materialize(donors.groupBy(*PRICE_GROUP, "item_price").count())
    joined_df = join_lookup(
        negative_price_df, median_prices(price_counts, weight="count"), PRICE_GROUP
    )
    return joined_df.withColumn("item_price", F.col("median_price")).select(
        *sales.columns
    )


def repair_prices(sales: DataFrame) -> DataFrame:
    """Return all sales, with negative prices imputed and flagged in ``price_was_negative``.

    Only the negative-price rows and their donors are shuffled.
    """
    unchanged_df = sales.filter(
        (F.col("item_price") >= 0) | F.col("item_price").isNull()
    )
    return unchanged_df.withColumn("price_was_negative", F.lit(False)).unionByName(
        impute_negative_prices(sales).withColumn("price_was_negative", F.lit(True))
    )


def get_sales_for_group(
    sales: DataFrame, month: int, shop_id: int, item_id: int
) -> DataFrame:
    """Return the sales for the given month, shop and item."""
    key_values = zip(PRICE_GROUP, (month, shop_id, item_id))
    return sales.filter(all_of(F.col(key) == value for key, value in key_values))


def replace_negative_prices(sales: DataFrame, price: float | None) -> DataFrame:
    """Replace every negative price with ``price`` and flag the affected rows."""
    is_negative = F.col("item_price") < 0
    return sales.withColumns(
        {
            "item_price": F.when(is_negative, price).otherwise(F.col("item_price")),
            "price_was_negative": is_negative.eqNullSafe(True),
        }
    )


def find_price_outliers(sales: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return sales priced outside the interquartile range (IQR) fences for their item."""
    positive_price_df = filter_positive_prices(sales).dropna(subset=["item_id"])
    quartiles = compute_exact_quantiles(
        positive_price_df, ["item_id"], "item_price", {"q1": 0.25, "q3": 0.75}
    )
    lower, upper = iqr_bounds(F.col("q1"), F.col("q3"))
    price = F.col("item_price")
    side = F.when(price < lower - tolerance, "low").when(
        price > upper + tolerance, "high"
    )
    quartile_lookup = materialize(quartiles.drop("value_count"))
    joined_df = equi_join(
        positive_price_df, hint_hash_join(quartile_lookup), ["item_id"], "inner"
    )
    return joined_df.withColumn("side", side).filter(F.col("side").isNotNull())
