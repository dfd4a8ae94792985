"""Training examples stored as sufficient statistics that can be aggregated.

Under squared error, rows with identical features can be replaced by their count, label sum and sum
of squared labels without changing any fitted model or its error. With low-cardinality features
such as the four categorical codes, this reduces billions of rows to thousands.
"""

from collections.abc import Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.values import as_number, column
from salescast.operators.joins import equi_join
from salescast.operators.ordering import repartition_across_cores
from salescast.sources.workspace import materialize

ROWS, TOTAL, SQUARES = SUMS = ("_rows", "_total", "_squares")

# Each row is hashed into one of LOTS buckets, which are the sampling unit after aggregation.
LOT, LOTS = "_lot", 16


class Model(Protocol):
    """Common interface for fitted models."""

    features: tuple[str, ...]

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column to a batch or streaming DataFrame."""

    def describe(self) -> dict:
        """Return the state needed to restore the model as a JSON-serializable dict."""


def as_examples(df: DataFrame, label: str) -> DataFrame:
    """Drop unlabeled rows and add per-row sufficient statistics and a sampling bucket."""
    y = as_number(label)
    bucket = F.pmod(F.xxhash64(*map(column, df.columns)), F.lit(LOTS))
    labeled_df = df.filter(y.isNotNull())
    return labeled_df.withColumns(
        {ROWS: F.lit(1), TOTAL: y, SQUARES: y * y, LOT: bucket}
    )


def aggregate_examples(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum example statistics by ``keys``. Include ``LOT`` in the keys to allow sampling later."""
    return df.groupBy(*map(column, keys)).agg(
        *(F.sum(name).alias(name) for name in SUMS)
    )


def squared_error(prediction, row_count, label_sum, squared_label_sum):
    """Return an example's sum of squared errors. Accepts Spark columns or NumPy arrays."""
    return squared_label_sum - prediction * (2 * label_sum - prediction * row_count)


def pooled_mse(prediction: Column) -> Column:
    """Return an aggregate expression for the MSE over the examples' underlying rows."""
    return F.abs(F.sum(squared_error(prediction, *map(F.col, SUMS)))) / F.sum(ROWS)


def training_error(model: Model, examples_df: DataFrame) -> tuple[int, float]:
    """Return the examples' underlying row count and the model's RMSE on those rows."""
    rmse = F.sqrt(pooled_mse(F.col("prediction")))
    return tuple(model.transform(examples_df).agg(F.sum(ROWS), rmse).first())


def score_distinct(
    model: Model, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Score each distinct feature combination once and join the predictions back to ``df``."""
    distinct_df = repartition_across_cores(df.select(*model.features).distinct())
    scored_df = materialize(model.transform(distinct_df, output_col))
    return equi_join(df, scored_df, model.features, nulls_match=True)


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup a partition's record batches into tables of ``batch_size`` rows.

    The last table includes the remainder and has fewer than ``2 * batch_size`` rows.
    """
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= 2 * batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer:
        yield buffer
