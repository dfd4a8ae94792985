"""Voting and stacking ensembles over five base models, and a weighted blend of the two."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions.values import blend
from salescast.models.boosting import settings
from salescast.models.boosting.model import BoostedTrees
from salescast.models.boosting.training import fit_boosted
from salescast.models.examples import LOT, Model, as_examples, aggregate_examples
from salescast.models.linear import CrossValidation, LinearModel
from salescast.operators.ordering import repartition_across_cores
from salescast.session import run_concurrently
from salescast.sources.workspace import materialize

LINEAR_MEMBERS = {
    "ridge": CrossValidation.ridge,
    "lasso": CrossValidation.lasso,
    "elasticnet": CrossValidation.elastic_net,
}
BOOSTED_MEMBERS = {"gbt_bagged": settings.BAGGED, "gbt_depthwise": settings.DEPTHWISE}
FORECASTS = (*LINEAR_MEMBERS, *BOOSTED_MEMBERS, "voting", "stacking", "blending")

# Blend weight of the voting prediction; the stacking prediction gets the remainder.
VOTE_SHARE = 0.94


def _pooled(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    return materialize(
        aggregate_examples(
            as_examples(df.drop("row_no", "fold"), label), [*features, LOT]
        )
    )


@dataclass(frozen=True)
class Vote:
    """A voting ensemble that averages the predictions of its base models."""

    features: tuple[str, ...]
    members: Mapping[str, Model]

    @classmethod
    def fit(
        cls, df: DataFrame, agg_df: DataFrame, features: Sequence[str], label: str
    ) -> "Vote":
        """Fit linear models on ``df`` (needs a ``fold`` column) and boosted trees on ``agg_df``."""
        cv, *boosted = run_concurrently(
            df.sparkSession,
            partial(CrossValidation, df, features, label),
            *(
                partial(fit_boosted, agg_df, features, cfg)
                for cfg in BOOSTED_MEMBERS.values()
            ),
        )
        linear = {name: tune(cv).best.model for name, tune in LINEAR_MEMBERS.items()}
        return cls(tuple(features), linear | dict(zip(BOOSTED_MEMBERS, boosted)))

    def transform(self, df: DataFrame, output_col: str = "voting") -> DataFrame:
        """Add a prediction column per base model, and their mean as ``output_col``."""
        for name, model in self.members.items():
            df = model.transform(df, name)
        return df.withColumn(
            output_col, sum(map(F.col, self.members)) / len(self.members)
        )

    def describe(self) -> dict:
        """Return the model as a JSON-serializable dict."""
        members = {name: model.describe() for name, model in self.members.items()}
        return {"features": self.features, "members": members}

    @classmethod
    def restore(cls, state: dict) -> "Vote":
        """Rebuild the model from the output of ``describe``."""
        members = {
            name: (LinearModel if name in LINEAR_MEMBERS else BoostedTrees).restore(
                model_state
            )
            for name, model_state in state["members"].items()
        }
        return cls(tuple(state["features"]), members)


@dataclass(frozen=True)
class Ensemble:
    """Blends a voting ensemble with a meta-model trained on the features and base predictions."""

    vote: Vote
    stack: BoostedTrees
    vote_share: float = VOTE_SHARE

    @property
    def features(self) -> tuple[str, ...]:
        """The input columns of the base models."""
        return self.vote.features

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        vote_share: float = VOTE_SHARE,
    ) -> "Ensemble":
        """Fit each base model once, then the meta-model, on ``df`` (needs a ``fold`` column)."""
        agg_df = _pooled(df, features, label)
        voting_model = Vote.fit(df, agg_df, features, label)
        scored_df = materialize(
            voting_model.transform(
                repartition_across_cores(aggregate_examples(agg_df, features))
            )
        )
        meta_model = fit_boosted(
            scored_df, [*features, *voting_model.members], settings.STACKED
        )
        return cls(voting_model, meta_model, vote_share)

    def transform(self, df: DataFrame, output_col: str = "blending") -> DataFrame:
        """Add base model predictions, ``voting``, ``stacking``, and the blend as ``output_col``."""
        scored_df = self.stack.transform(self.vote.transform(df), "stacking")
        blended = blend(F.col("voting"), F.col("stacking"), self.vote_share)
        return scored_df.withColumn(output_col, blended)

    def describe(self) -> dict:
        """Return the model as a JSON-serializable dict."""
        blend_state = {"stack": self.stack.describe(), "vote_share": self.vote_share}
        return self.vote.describe() | blend_state

    @classmethod
    def restore(cls, state: dict) -> "Ensemble":
        """Rebuild the model from the output of ``describe``."""
        return cls(
            Vote.restore(state),
            BoostedTrees.restore(state["stack"]),
            state["vote_share"],
        )


def validate_forecast_name(name: str) -> None:
    """Raise ``ValueError`` if ``name`` is not in ``FORECASTS``."""
    if name not in FORECASTS:
        raise ValueError(
            f"There is no model {name}; choose one of: {', '.join(FORECASTS)}"
        )


def fit_by_name(name: str, df: DataFrame, features: Sequence[str], label: str) -> Model:
    """Fit only the named model and the models it depends on."""
    validate_forecast_name(name)
    if name in LINEAR_MEMBERS:
        return LINEAR_MEMBERS[name](CrossValidation(df, features, label)).best.model
    if name in BOOSTED_MEMBERS:
        return fit_boosted(
            _pooled(df, features, label), features, BOOSTED_MEMBERS[name]
        )
    if name == "voting":
        return Vote.fit(df, _pooled(df, features, label), features, label)
    return Ensemble.fit(df, features, label, VOTE_SHARE if name == "blending" else 0.0)
