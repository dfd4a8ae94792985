"""Handling of late-arriving sales, which may be duplicated, corrected or delivered out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.values import replace_nans_with_null
from salescast.months import MONTH
from salescast.operators.cleaning import OUTLIER_LIMITS, OutlierLimits
from salescast.operators.monthly import LABEL, MONTHLY_KEY, build_monthly_labels
from salescast.sources import schemas
from salescast.sources.tables import KeyedTable
from salescast.sources.workspace import Scratch, materialize

# The version with the latest sent_at is current. The other columns are tie-breakers, nulls lowest.
VERSION_ORDER_COLUMNS = [
    "sent_at",
    MONTH,
    "shop_id",
    "item_id",
    "item_price",
    "item_cnt_day",
    "sale_date",
]

# Historical and late counts are stored separately so that the late count can be overwritten.
MERGED_TOTALS_SCHEMA = {
    **schemas.MONTHLY,
    "late_cnt": "double",
    "merge_action": "string",
    "history_cnt": "double",
}


def _version_struct() -> Column:
    return F.struct(*VERSION_ORDER_COLUMNS)


def get_latest_records(late_sales: DataFrame) -> DataFrame:
    """Return the entire latest row for each record, deduplicating map-side before the shuffle."""
    latest_df = (
        replace_nans_with_null(late_sales)
        .groupBy("record_id")
        .agg(F.max(_version_struct()).alias("newest"))
    )
    return latest_df.select("record_id", "newest.*").select(*schemas.LATE_SALES)


def filter_new_or_updated_records(
    records: KeyedTable, incoming_df: DataFrame, as_of: int | None = None
) -> DataFrame:
    """Return incoming records that are new or newer than the existing version, added as ``stored``."""
    existing_df = records.fetch(incoming_df, as_of).select(
        "record_id", _version_struct().alias("stored")
    )
    is_newer = F.isnull("stored") | (_version_struct() > F.col("stored"))
    return incoming_df.join(existing_df, "record_id", "left").filter(is_newer)


def upsert_batch(records: KeyedTable, batch_df: DataFrame) -> None:
    """Upsert the batch's new and updated records. The table is unchanged if there are none."""
    with Scratch(batch_df.sparkSession) as scratch:
        updates = scratch.hold(
            filter_new_or_updated_records(
                records, scratch.hold(get_latest_records(batch_df))
            )
        )
        if not updates.isEmpty():
            records.upsert(updates)


def initialize_monthly_totals(
    totals: KeyedTable, sales: DataFrame, limits: OutlierLimits = OUTLIER_LIMITS
) -> None:
    """Initialize the merged totals table from historical sales. An existing table is unchanged."""
    history = build_monthly_labels(sales, limits).withColumnRenamed(
        LABEL, "history_cnt"
    )
    totals.upsert(
        _merged(history.withColumn("late", F.lit(None).cast("double"))), version=0
    )


def merge_late_totals(
    totals: KeyedTable, records: KeyedTable, limits: OutlierLimits = OUTLIER_LIMITS
) -> None:
    """Recompute the late counts from the records of all batches and merge them into the totals.

    Late counts are overwritten rather than incremented, so the merge is idempotent. Only changed
    totals are written, and history is read only for the affected months.
    """
    late_totals = build_monthly_labels(records.read(), limits).withColumnRenamed(
        LABEL, "late"
    )
    previous_totals = totals.read().filter(F.col("merge_action") != "unchanged")
    comparison_df = late_totals.join(
        previous_totals.select(*MONTHLY_KEY, "late_cnt"), MONTHLY_KEY, "full"
    )
    changed_df = comparison_df.filter(~F.col("late").eqNullSafe(F.col("late_cnt")))
    updates = materialize(changed_df.drop("late_cnt"))

    affected_months = [month for (month,) in updates.select(MONTH).distinct().collect()]
    if affected_months:
        history = totals.fetch(updates).filter(F.col(MONTH).isin(affected_months))
        joined_df = updates.join(
            history.select(*MONTHLY_KEY, "history_cnt"), MONTHLY_KEY, "left"
        )
        totals.upsert(
            _merged(joined_df), delete_if=F.isnull("late") & F.isnull("history_cnt")
        )


def _merged(counts: DataFrame) -> DataFrame:
    history_cnt, late_cnt = (
        F.coalesce(name, F.lit(0.0)) for name in ("history_cnt", "late")
    )
    action = (
        F.when(F.isnull("late"), "unchanged")
        .when(F.isnull("history_cnt"), "inserted")
        .otherwise("updated")
    )
    return counts.withColumns(
        {LABEL: history_cnt + late_cnt, "late_cnt": late_cnt, "merge_action": action}
    )
