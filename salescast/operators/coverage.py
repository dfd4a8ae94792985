"""Sales history coverage of forecast requests.

A sale counts towards shop-item history only if it has no missing values. Any sale counts towards
item-level history. All functions expect sales with outliers already removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.operators.cleaning import is_complete
from salescast.operators.joins import with_match_flag
from salescast.operators.monthly import SHOP_ITEM_KEY

PAIR_HISTORY = "pair_history"
ITEM_ONLY = "item_only"
NO_HISTORY = "no_history"


def classify_coverage(has_pair_history: Column, has_item_history: Column) -> Column:
    """Return the most specific level of history available for a request."""
    return (
        F.when(has_pair_history, PAIR_HISTORY)
        .when(has_item_history, ITEM_ONLY)
        .otherwise(NO_HISTORY)
    )


def coverage_count_exprs() -> list[Column]:
    """Return aggregate expressions that count the requests in each coverage class."""
    classes = (PAIR_HISTORY, ITEM_ONLY, NO_HISTORY)
    return [F.count_if(F.col("coverage") == name).alias(name) for name in classes]


def with_coverage(
    requests: DataFrame, sales: DataFrame, sold_items: DataFrame | None = None
) -> DataFrame:
    """Add ``has_pair_history`` and ``coverage``, joining only the distinct sales keys.

    Pass ``sold_items`` if it is already available to avoid scanning the sales twice.
    """
    sold_items = sales if sold_items is None else sold_items
    flagged_df = with_match_flag(
        requests, sales.filter(is_complete()), SHOP_ITEM_KEY, "has_pair_history"
    )
    flagged_df = with_match_flag(
        flagged_df, sold_items, ["item_id"], "item_sold", nulls_match=True
    )
    coverage = classify_coverage(F.col("has_pair_history"), F.col("item_sold"))
    return flagged_df.withColumn("coverage", coverage).drop("item_sold")


def get_request_history(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Return all complete sales matching each request's shop and item, with the request id."""
    return (
        sales.filter(is_complete())
        .join(requests, SHOP_ITEM_KEY)
        .select("id", *sales.columns)
    )


def find_unsold_items(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Return requested items that have no sales, with their request and distinct shop counts."""
    by_item = requests.dropna(subset=["item_id"]).groupBy("item_id")
    request_counts = by_item.agg(
        F.count("*").alias("requests"),
        F.count_distinct("shop_id").alias("requesting_shops"),
    )
    return request_counts.join(
        sales.select("item_id").distinct(), "item_id", "left_anti"
    )
