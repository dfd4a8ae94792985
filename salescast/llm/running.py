"""Running totals over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _exclusive_running_sum(value_col: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value_col).over(preceding_rows), F.lit(0))


def band_totals(df: DataFrame, group_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Sum columns per group and ``band``, which must be non-decreasing in the group's order."""
    return df.groupBy(group_col, "band").agg(
        *(F.sum(col).alias(col) for col in value_cols)
    )


def with_exclusive_running_totals(
    df: DataFrame,
    bands_df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add sums over each group's preceding rows. ``totals`` maps output names to value columns.

    ``bands_df`` holds the ``band_totals`` of ``df``; its extra columns are passed through. Each
    window partition contains at most one band of rows, or one row per band.
    """
    band_window = Window.partitionBy(group_col).orderBy("band")
    row_window = Window.partitionBy(group_col, "band").orderBy(*order_by)
    offsets_df = bands_df.withColumns(
        {name: _exclusive_running_sum(col, band_window) for name, col in totals.items()}
    )
    return df.join(offsets_df.drop(*totals.values()), [group_col, "band"]).withColumns(
        {
            name: F.col(name) + _exclusive_running_sum(col, row_window)
            for name, col in totals.items()
        }
    )
