"""Scoring, feature importance and serialization for fitted gradient-boosted trees."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.values import as_number
from salescast.models.boosting.nodes import BinnedRows, LeafFinder
from salescast.models.boosting.trees import Tree
from salescast.sources.workspace import create_local_df


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble that predicts the mean label plus one leaf value from each tree."""

    features: tuple[str, ...]
    edges: tuple[tuple[float, ...], ...]
    mean: float
    trees: tuple[Tree, ...]

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column. Missing feature values are supported."""
        edges = self.edges
        mean = self.mean
        widths = [len(e) + 2 for e in self.edges]
        finders = [LeafFinder(tree, widths) for tree in self.trees]

        @F.arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            values = (column.to_numpy(zero_copy_only=False) for column in columns)
            bins = np.array(
                list(map(_assign_bins, values, edges)),
                np.min_scalar_type(max(widths) - 1),
            )
            binned = BinnedRows(bins)
            base_score = np.full(bins.shape[1], mean)
            return pa.array(
                sum((finder.predict(binned) for finder in finders), base_score)
            )

        return df.withColumn(output_col, predict(*map(as_number, self.features)))

    def importance(self, spark: SparkSession) -> DataFrame:
        """Rank features by their share of the total split gain (reduction in squared error)."""
        split_features = np.concatenate(
            [tree.feature[tree.gain > 0] for tree in self.trees]
        )
        split_gains = np.concatenate([tree.gain[tree.gain > 0] for tree in self.trees])
        split_counts = np.bincount(split_features, minlength=len(self.features))
        gains = np.bincount(
            split_features, split_gains, minlength=len(self.features)
        ).astype(float)
        shares = gains / (gains.sum() or 1.0)
        ranked = enumerate(np.argsort(-gains, kind="stable"), start=1)
        return create_local_df(
            spark,
            (
                (self.features[i], rank, split_counts[i], gains[i], shares[i])
                for rank, i in ranked
            ),
            "column_name string, rank_no bigint, splits bigint, gain double, gain_share double",
        )

    def describe(self) -> dict:
        """Return the model as a JSON-serializable dict."""
        trees = [tree.to_record() for tree in self.trees]
        return {
            "features": self.features,
            "edges": self.edges,
            "mean": self.mean,
            "trees": trees,
        }

    @classmethod
    def restore(cls, state: dict) -> "BoostedTrees":
        """Deserialize a model from the output of ``describe``."""
        edges = map(tuple, state["edges"])
        trees = map(Tree.from_record, state["trees"])
        return cls(tuple(state["features"]), tuple(edges), state["mean"], tuple(trees))


def _assign_bins(values: np.ndarray, edges: tuple[float, ...]) -> np.ndarray:
    return np.where(
        np.isnan(values), 0, np.searchsorted(edges, values, side="right") + 1
    )
