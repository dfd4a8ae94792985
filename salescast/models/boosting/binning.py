"""Feature binning and aggregation of examples into cells."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.values import as_number
from salescast.models.examples import LOT, LOTS, ROWS, SQUARES, TOTAL
from salescast.operators.quantiles import rank_values
from salescast.sources.workspace import materialize

_INFINITY = float("inf")


@dataclass(frozen=True)
class Binning:
    """Bin edges for each feature. Bin 0 holds missing values, and each edge starts a new bin."""

    features: tuple[str, ...]
    edges: tuple[tuple[float, ...], ...]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], max_bins: int
    ) -> "Binning":
        """Fit one bin per distinct value, or exact quantile bins if that exceeds ``max_bins``."""
        values_df = examples.select(
            F.posexplode(F.array(*map(as_number, features))).alias("feature", "value"),
            ROWS,
        )
        counts_df = (
            values_df.dropna()
            .groupBy("feature", "value")
            .agg(F.sum(ROWS).alias("copies"))
        )
        counts_df = materialize(counts_df)
        # Binning by midrank gives a very frequent value its own bin.
        quantile = (F.col("below") + F.col("copies") / 2) / F.col("value_count")
        ranked_df = rank_values(counts_df, ["feature"])
        quantile_bins = ranked_df.groupBy("feature", F.floor(quantile * max_bins))

        bin_starts = defaultdict(set)
        cardinality = defaultdict(int)
        for feature, _, start, size in quantile_bins.agg(
            F.min("value"), F.count("*")
        ).collect():
            bin_starts[feature].add(start)
            cardinality[feature] += size
        low_cardinality = [
            i for i, n in cardinality.items() if len(bin_starts[i]) < n <= max_bins
        ]
        for feature, value, _ in counts_df.filter(
            F.col("feature").isin(low_cardinality)
        ).collect():
            bin_starts[feature].add(value)
        edges = (sorted(bin_starts[i] - {_INFINITY})[1:] for i in range(len(features)))
        return cls(tuple(features), tuple(map(tuple, edges)))

    @property
    def widths(self) -> list[int]:
        """The number of bins per feature, including the missing value bin."""
        return [len(edges) + 2 for edges in self.edges]

    def with_bins(self, df: DataFrame) -> DataFrame:
        """Add a ``_bins`` array column with the bin index of each feature."""
        value_cols = {
            f"_value_{i}": as_number(name) for i, name in enumerate(self.features)
        }
        edges_by_col = {
            name: edges for name, edges in zip(value_cols, self.edges) if edges
        }
        df = df.withColumns(value_cols)
        if edges_by_col:
            df = Bucketizer(
                splitsArray=[
                    [-_INFINITY, *edges, _INFINITY] for edges in edges_by_col.values()
                ],
                inputCols=list(edges_by_col),
                outputCols=[f"{name}_bucket" for name in edges_by_col],
            ).transform(df)
        buckets = (
            F.col(f"{c}_bucket") if c in edges_by_col else F.lit(0) for c in value_cols
        )
        bins = (
            F.when(F.isnull(c), 0).otherwise(b + 1) for c, b in zip(value_cols, buckets)
        )
        return df.withColumn("_bins", F.array(*(col.cast("int") for col in bins)))


def build_cell_table(
    binned_df: DataFrame, held_out: Column, sample_rows: bool, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row (cell) per combination of ``bins``, with training and held-out sums.

    With row sampling, each cell also stores circular prefix sums over its sampling buckets
    (``LOT``). They cover the buckets twice, so even a range that wraps takes one subtraction.
    """
    sum_cols = {"rows": ROWS, "total": TOTAL, "squares": SQUARES}

    def sum_where(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(sum_cols[name])).otherwise(0.0))

    agg_exprs = [sum_where(name, ~held_out).alias(name) for name in sum_cols]
    agg_exprs += [sum_where(name, held_out).alias(f"held_{name}") for name in sum_cols]
    if sample_rows:
        for name in ("rows", "total"):
            prefix_sums = [
                sum_where(name, ~held_out & (F.col(LOT) <= i)) for i in range(LOTS)
            ]
            circular = F.array(
                F.lit(0.0), *prefix_sums, *(prefix_sums[-1] + s for s in prefix_sums)
            )
            agg_exprs.append(circular.alias(f"ring_{name}"))
    cells_df = binned_df.groupBy(*by, F.col("_bins").alias("bins")).agg(*agg_exprs)
    return cells_df.withColumn("hash", F.xxhash64("bins"))
