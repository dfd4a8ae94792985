"""Detection of inactive items and shops, based on raw sales before any cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions.values import sum_or_zero
from salescast.months import FIRST_RECENT_MONTH, MONTH
from salescast.operators.dimensions import encode_shops
from salescast.operators.joins import join_lookup


def item_activity(sales: DataFrame, since_month: int = FIRST_RECENT_MONTH) -> DataFrame:
    """Summarise each sold item, setting ``is_inactive`` if recent sales and returns net to zero."""
    is_recent = F.col(MONTH) >= since_month
    units = F.col("item_cnt_day")
    by_item = sales.dropna(subset=["item_id", MONTH]).groupBy("item_id")
    return by_item.agg(
        F.max(MONTH).alias("last_month"),
        F.count_if(is_recent).alias("recent_rows"),
        sum_or_zero(units).alias("total_units"),
        (sum_or_zero(F.when(is_recent, units)) == 0).alias("is_inactive"),
    )


def get_inactive_items(
    sales: DataFrame, since_month: int = FIRST_RECENT_MONTH
) -> DataFrame:
    """Return the inactive items. Items that have never sold are not considered inactive."""
    return item_activity(sales, since_month).filter("is_inactive").drop("is_inactive")


def item_counts(
    sales: DataFrame, requests: DataFrame, since_month: int = FIRST_RECENT_MONTH
) -> DataFrame:
    """Return one row counting distinct sold and requested items, and the inactive ones in each."""
    requested_items = (
        requests.select("item_id", F.lit(True).alias("is_requested"))
        .dropna()
        .distinct()
    )
    items = item_activity(sales, since_month).join(requested_items, "item_id", "full")
    return items.agg(
        F.count("is_inactive").alias("sold_items"),
        F.count_if("is_inactive").alias("inactive_items"),
        F.count_if("is_requested").alias("requested_items"),
        F.count_if(F.col("is_requested") & F.col("is_inactive")).alias(
            "requested_inactive_items"
        ),
    )


def canonical_shops(shops: DataFrame) -> DataFrame:
    """Map each shop to the lowest id with the same cleaned name. Unnamed shops map to themselves."""
    parsed_df = encode_shops(shops)
    by_name = parsed_df.filter(F.col("clean_name") != "").groupBy("clean_name")
    joined_df = join_lookup(
        parsed_df, by_name.agg(F.min("shop_id").alias("least_id")), ["clean_name"]
    )
    return joined_df.select(
        "shop_id", F.coalesce("least_id", "shop_id").alias("canonical_shop_id")
    )


def shop_status(
    shops: DataFrame,
    sales: DataFrame,
    requests: DataFrame,
    since_month: int = FIRST_RECENT_MONTH,
) -> DataFrame:
    """Classify each shop as new, inactive or active, with its active months and request count."""
    by_shop_month = sales.dropna(subset=["shop_id", MONTH]).groupBy("shop_id", MONTH)
    history = (
        by_shop_month.agg(sum_or_zero(F.col("item_cnt_day")).alias("units"))
        .groupBy("shop_id")
        .agg(
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            F.count("*").alias("active_months"),
            F.sum(F.when(F.col(MONTH) >= since_month, F.col("units"))).alias(
                "recent_units"
            ),
        )
    )
    request_counts = requests.groupBy("shop_id").agg(F.count("*").alias("requests"))
    shop_metrics = (
        canonical_shops(shops)
        .join(history, "shop_id", "left")
        .join(request_counts, "shop_id", "left")
        .fillna(0, ["active_months", "recent_units", "requests"])
    )
    status = (
        F.when(F.col("active_months") == 0, "new")
        .when(F.col("recent_units") == 0, "inactive")
        .otherwise("active")
    )
    return shop_metrics.select(
        "shop_id",
        "canonical_shop_id",
        status.alias("status"),
        *history.columns[1:],
        "requests"
    )
