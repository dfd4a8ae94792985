"""Bundle a fitted model with the encoding tables it was trained with, for saving and loading."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salescast.models.boosting.model import BoostedTrees
from salescast.models.ensemble import Ensemble, Vote
from salescast.models.examples import Model, score_distinct
from salescast.models.linear import LinearModel
from salescast.models.sequence.network import SequenceModel
from salescast.operators.dimensions import CodeTables
from salescast.sources.schemas import to_ddl
from salescast.sources.tables import AppendTable
from salescast.sources.workspace import create_local_df

MODEL_TYPES = {
    "linear": LinearModel,
    "boosted_trees": BoostedTrees,
    "vote": Vote,
    "ensemble": Ensemble,
    "sequence": SequenceModel,
}

_MODEL_SCHEMA = {"kind": "string", "description": "string"}


def _get_model_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, f"{path}/model", _MODEL_SCHEMA)


@dataclass(frozen=True)
class Forecaster:
    """Generates forecasts for any DataFrame with ``shop_id`` and ``item_id`` columns."""

    codes: CodeTables
    model: Model

    def forecast(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add forecasts to a batch or streaming DataFrame. Handles unseen shops and items."""
        encoded_df = self.codes.features(df)
        if df.isStreaming or isinstance(self.model, LinearModel):
            scored_df = self.model.transform(encoded_df, output_col)
        else:
            scored_df = score_distinct(self.model, encoded_df, output_col)
        return scored_df.select(*df.columns, output_col)

    def save(self, path: str) -> None:
        """Save a new version. The model is written last so that a partial save is never loaded."""
        spark = self.codes.shops.sparkSession
        model_table = _get_model_table(spark, path)
        version = max(model_table.versions(), default=-1) + 1
        self.codes.save(f"{path}/codes/{version}")
        model_type = next(
            name for name, cls in MODEL_TYPES.items() if isinstance(self.model, cls)
        )
        record = (model_type, json.dumps(self.model.describe()))
        model_table.append(
            create_local_df(spark, [record], to_ddl(_MODEL_SCHEMA)), version
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully saved forecaster exists at ``path``."""
        return bool(_get_model_table(spark, path).versions())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        """Load the latest complete version."""
        model_table = _get_model_table(spark, path)
        latest = model_table.read_versions(model_table.versions()[-1:]).first()
        if latest is None:
            raise FileNotFoundError(f"{path} holds no saved forecaster")
        model = MODEL_TYPES[latest.kind].restore(json.loads(latest.description))
        return cls(CodeTables.load(spark, f"{path}/codes/{latest.version}"), model)
