"""Expressions for null handling, clipping and error metrics."""

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, avoiding the JVM call per element that ``lit`` would make."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def nan_as_null(value: Column) -> Column:
    """Convert NaN to null. Spark sorts NaN above every number, but here it means missing."""
    return F.when(~F.isnan(value), value)


def as_number(name: str) -> Column:
    """Cast a numeric column to double, converting NaN to null."""
    return nan_as_null(column(name).cast("double"))


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can contain NaN."""
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Convert NaN to null in every floating-point column."""
    return df.withColumns(
        {name: nan_as_null(column(name)) for name in floating_columns(df)}
    )


def sum_or_zero(value: Column) -> Column:
    """Sum a column, treating null and NaN as 0."""
    return F.coalesce(F.sum(nan_as_null(value)), F.lit(0.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, return null for null or NaN."""
    number = nan_as_null(value)
    return (
        F.when(number < low, float(low))
        .when(number > high, float(high))
        .otherwise(number)
    )


def rmse(actual: Column, forecast: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = actual - forecast
    return F.sqrt(F.avg(error * error))


def blend(first: Column, second: Column, first_weight: Column | float) -> Column:
    """Return the weighted mean of two forecasts."""
    return first * first_weight + second * (1 - first_weight)
