"""Micro-batch updates to the tables that store streaming state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.months import MONTH
from salescast.operators.cleaning import OUTLIER_LIMITS, OutlierLimits, is_complete
from salescast.operators.corrections import (
    get_latest_records,
    filter_new_or_updated_records,
)
from salescast.operators.coverage import NO_HISTORY, classify_coverage
from salescast.operators.joins import with_match_flag
from salescast.operators.monthly import SHOP_ITEM_KEY, filter_valid_sales
from salescast.sources.tables import KeyedTable
from salescast.sources.workspace import Scratch

COVERAGE_SCHEMA = {
    "id": "bigint",
    "shop_id": "bigint",
    "item_id": "bigint",
    "coverage": "string",
    "pair_rows": "bigint",
    "last_sale_date": "date",
}

ITEM_MONTH_KEY = [MONTH, "item_id"]
ITEM_MONTH_TOTALS_SCHEMA = {
    MONTH: "bigint",
    "item_id": "bigint",
    "record_count": "bigint",
    "units": "double",
}


def initialize_coverage(table: KeyedTable, requests_df: DataFrame) -> None:
    """Insert every request as having no history, unless the table is already initialized."""
    defaults = {
        "coverage": F.lit(NO_HISTORY),
        "pair_rows": F.lit(0).cast("bigint"),
        "last_sale_date": F.lit(None).cast("date"),
    }
    table.upsert(requests_df.withColumns(defaults), version=0)


def advance_coverage(table: KeyedTable, sales: DataFrame, version: int) -> None:
    """Upsert coverage for the requests that gain history from a batch of sales.

    The table itself is the state, so state size scales with requests rather than sales.
    """
    batch_stats_df = sales.groupBy(*SHOP_ITEM_KEY).agg(
        F.count_if(is_complete()).alias("new_rows"),
        F.max(F.when(is_complete(), F.col("sale_date"))).alias("new_date"),
    )
    with Scratch(sales.sparkSession) as scratch:
        batch_stats_df = scratch.hold(batch_stats_df)
        affected_df = table.fetch(batch_stats_df, version - 1, by=["item_id"])
        table.upsert(_compute_coverage_updates(affected_df, batch_stats_df), version)


def _compute_coverage_updates(
    requests_df: DataFrame, batch_stats_df: DataFrame
) -> DataFrame:
    requests_df = requests_df.join(
        batch_stats_df.filter("new_rows > 0"), SHOP_ITEM_KEY, "left"
    )
    requests_df = with_match_flag(
        requests_df, batch_stats_df, ["item_id"], "item_sold", nulls_match=True
    )
    is_first_item_sale = F.col("item_sold") & (F.col("coverage") == NO_HISTORY)
    pair_rows = F.col("pair_rows") + F.zeroifnull("new_rows")
    return requests_df.filter(
        F.col("new_rows").isNotNull() | is_first_item_sale
    ).withColumns(
        {
            "coverage": classify_coverage(pair_rows > 0, F.col("item_sold")),
            "pair_rows": pair_rows,
            "last_sale_date": F.greatest("last_sale_date", "new_date"),
        }
    )


def correct_totals(
    records: KeyedTable,
    totals: KeyedTable,
    load: DataFrame,
    version: int,
    limits: OutlierLimits = OUTLIER_LIMITS,
) -> None:
    """Upsert new or updated records, add them to the totals and retract superseded versions.

    Records are read once at a fixed version, so replaying the batch recovers from a failure between
    the two writes. Only integer quantities can be retracted without floating-point error, so a
    group with any other retraction is recomputed from its records.
    """
    with Scratch(load.sparkSession) as scratch:
        latest_df = scratch.hold(get_latest_records(load))
        updates_df = scratch.hold(
            filter_new_or_updated_records(records, latest_df, as_of=version - 1)
        )
        records.upsert(updates_df, version)

        deltas_df = _to_signed_deltas(updates_df, 1, limits).unionByName(
            _to_signed_deltas(updates_df.select("stored.*"), -1, limits)
        )
        old_totals_df = totals.fetch(deltas_df, as_of=version - 1).withColumn(
            "inexact", F.lit(False)
        )
        new_totals_df = scratch.hold(
            _aggregate_deltas(deltas_df.unionByName(old_totals_df))
        )
        if not (
            inexact_df := new_totals_df.filter("inexact AND record_count > 0")
        ).isEmpty():
            affected_records_df = records.read(version).join(
                inexact_df, ITEM_MONTH_KEY, "left_semi"
            )
            exact_df = new_totals_df.filter("NOT inexact OR record_count = 0")
            new_totals_df = exact_df.unionByName(
                _aggregate_deltas(_to_signed_deltas(affected_records_df, 1, limits))
            )
        totals.upsert(new_totals_df, version, delete_if=F.col("record_count") == 0)


def _to_signed_deltas(sales: DataFrame, sign: int, limits: OutlierLimits) -> DataFrame:
    units = F.col("item_cnt_day")
    is_integer = units.eqNullSafe(units.try_cast("int"))
    return filter_valid_sales(sales, limits).select(
        *ITEM_MONTH_KEY,
        F.lit(sign).alias("record_count"),
        (units * sign).alias("units"),
        (~is_integer & F.lit(sign < 0)).alias("inexact"),
    )


def _aggregate_deltas(deltas_df: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("record_count", "units"))
    return deltas_df.groupBy(*ITEM_MONTH_KEY).agg(
        *sum_exprs, F.bool_or("inexact").alias("inexact")
    )
