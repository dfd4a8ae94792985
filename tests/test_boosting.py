"""Test boosting against exhaustive split search, plus aggregation, sampling and tuning."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescast.models.boosting import search, training
from salescast.models.boosting.binning import Binning
from salescast.models.boosting.cells import KEY_RANGE, RowSample
from salescast.models.boosting.settings import BAGGED, Boosting
from salescast.models.boosting.training import TrainingSet, fit_boosted
from salescast.models.boosting.trees import Tree
from salescast.models.examples import LOT, LOTS, as_examples, aggregate_examples
from tests.support import NAN, to_pandas, root_mean_square

FEATURES = ["a", "b", "c", "flat"]
SUBSAMPLED_BOOSTING = Boosting(
    trees=4,
    learning_rate=0.5,
    max_leaves=5,
    feature_fraction=0.5,
    row_fraction=0.6,
    resample_every=2,
)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, [12, 5, 20], (900, 3))
    pdf = pd.DataFrame(codes, columns=FEATURES[:3], dtype=float)
    pdf.loc[::3, FEATURES[:3]] = 4.0
    pdf["y"] = np.sin(pdf.a) * pdf.b + (pdf.c > 13) * 3 + rng.normal(size=900)
    pdf.loc[1::10, "c"] = NAN
    return pdf.assign(flat=1.0, no=range(900), fold=np.arange(900) // 300)


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(table).repartition(3).cache()


def predictions(model, df):
    return to_pandas(model.transform(df)).sort_values("no").prediction.to_numpy()


def exhaustive_boosting(table, settings):
    """Return reference predictions by evaluating every feature and threshold at each leaf."""
    x = table[FEATURES].fillna(-np.inf).to_numpy()
    y = table.y.to_numpy()
    y_pred = np.full(len(y), y.mean())

    def regularized_residual_sum(leaf):
        residual_sum = (y - y_pred)[leaf].sum()
        return np.sign(residual_sum) * max(abs(residual_sum) - settings.l1, 0)

    def score_leaf(leaf):
        return regularized_residual_sum(leaf) ** 2 / (leaf.sum() + settings.l2)

    def find_best_split(leaf):
        splits = [
            (leaf & (v <= threshold), leaf & (v > threshold))
            for v in x.T
            for threshold in np.unique(v)
        ]
        splits = [
            children
            for children in splits
            if min(map(np.sum, children)) >= settings.min_leaf_rows
        ]
        scored_splits = [
            (sum(map(score_leaf, children)) - score_leaf(leaf), children, leaf)
            for children in splits
        ]
        return max(scored_splits, key=lambda split: split[0], default=(0, (), leaf))

    for _ in range(settings.trees):
        final_leaves, frontier = [], [np.ones(len(y), bool)]
        for _ in range(settings.max_depth or 50):
            remaining_splits = (
                (settings.max_leaves or 999) - len(final_leaves) - len(frontier)
            )
            ranked_splits, frontier = (
                sorted(map(find_best_split, frontier), key=lambda split: -split[0]),
                [],
            )
            for rank, (gain, children, leaf) in enumerate(ranked_splits):
                if gain > 1e-9 and rank < remaining_splits:
                    frontier += children
                else:
                    final_leaves.append(leaf)
        updates = [
            leaf * regularized_residual_sum(leaf) / (leaf.sum() + settings.l2)
            for leaf in final_leaves + frontier
        ]
        y_pred = y_pred + settings.learning_rate * sum(updates)
    return y_pred


@pytest.mark.parametrize(
    "settings",
    [
        Boosting(trees=12, learning_rate=0.3),
        Boosting(
            trees=12, learning_rate=0.3, max_leaves=5, min_leaf_rows=40, l1=4.0, l2=9.0
        ),
        Boosting(
            trees=5, learning_rate=1.0, max_depth=None, max_leaves=14, min_leaf_rows=20
        ),
    ],
    ids=["plain", "penalised", "limited by leaves"],
)
def test_predictions_match_exhaustive_search(table, rows, settings):
    model = fit_boosted(as_examples(rows, "y"), FEATURES, settings)
    np.testing.assert_allclose(
        predictions(model, rows), exhaustive_boosting(table, settings)
    )


def test_pre_aggregation_preserves_predictions(rows):
    examples_df = as_examples(rows, "y")
    raw_model = fit_boosted(examples_df, FEATURES, SUBSAMPLED_BOOSTING)
    aggregated_model = fit_boosted(
        aggregate_examples(examples_df, [*FEATURES, LOT]), FEATURES, SUBSAMPLED_BOOSTING
    )
    np.testing.assert_allclose(
        predictions(aggregated_model, rows), predictions(raw_model, rows)
    )


def test_summary_size_is_constant_when_input_grows_tenfold(spark):
    def build_training_set(scale):
        sales_df = spark.range(100_000 * scale).selectExpr(
            f"pmod(hash(id), {900 * scale}) AS shop",
            f"pmod(hash(-id), {500 * scale}) AS item",
        )
        encoded_df = sales_df.selectExpr(
            "shop div 3 AS city",
            "shop % 3 AS mall",
            "item % 4 AS kind",
            "item % 20 AS sub",
            "1 y",
        )
        return TrainingSet(
            as_examples(encoded_df, "y"), encoded_df.columns[:4], BAGGED, F.lit(False)
        )

    assert (
        build_training_set(1).cell_count
        == build_training_set(10).cell_count
        == BAGGED.max_bins * 3 * 20
    )


def test_raises_when_summary_exceeds_cell_limit(rows, monkeypatch):
    monkeypatch.setattr(training, "MAX_SUMMARY_CELLS", 100)
    with pytest.raises(ValueError, match="at most 100"):
        fit_boosted(as_examples(rows, "y"), FEATURES, SUBSAMPLED_BOOSTING)
    with pytest.raises(ValueError, match="at most 100"):
        search.random_search(
            as_examples(rows, "y"), FEATURES, 3, Boosting(), SEARCH_SPACE
        )


def test_feature_fraction_limits_features_per_tree(rows):
    model = fit_boosted(
        as_examples(rows, "y"), FEATURES, Boosting(trees=30, feature_fraction=0.2)
    )
    features_per_tree = [set(tree.feature[tree.gain > 0]) for tree in model.trees]
    assert max(map(len, features_per_tree)) == 1 and set().union(
        *features_per_tree
    ) == {0, 1, 2}


@pytest.mark.parametrize("fraction", [0.1, 0.8, 0.99])
def test_row_buckets_are_sampled_uniformly(fraction):
    keys = np.random.default_rng(0).integers(0, KEY_RANGE, 50_000)
    start, end = RowSample(48271, 11, [fraction]).stretch(keys)
    sampling_rates = [
        np.mean((bucket - start) % LOTS < end - start) for bucket in range(LOTS)
    ]
    assert sampling_rates == pytest.approx([fraction] * LOTS, abs=0.01)


def test_equal_frequency_binning_isolates_frequent_values(spark):
    skewed_expr = "if(id % 3 = 0, 500.5, id) AS x"
    examples_df = as_examples(
        spark.range(3000).selectExpr(skewed_expr, "id % 7 AS few", "1 AS y"), "y"
    )
    high_cardinality_edges, low_cardinality_edges = Binning.fit(
        examples_df, ["x", "few"], 10
    ).edges
    assert low_cardinality_edges == (1, 2, 3, 4, 5, 6)
    assert 5 < len(high_cardinality_edges) < 10 and {500.5, 502} <= set(
        high_cardinality_edges
    )


@pytest.mark.parametrize("space", [search.BAGGED_SPACE, search.SHORT_SPACE])
def test_hyperparameters_are_sampled_without_replacement(space):
    samples = search.sample_hyperparameters(space, 500)
    assert len({tuple(params.values()) for params in samples}) == 500
    assert {name: {params[name] for params in samples} for name in samples[0]} == {
        name: set(values) for name, values in space.items()
    }


SEARCH_SPACE = {
    "learning_rate": (0.1, 0.6),
    "row_fraction": (0.4, 0.9),
    "min_leaf_rows": (5, 60),
    "trees": (10, 30),
}


def test_random_search_scores_match_independent_fits(table, rows):
    examples_df = as_examples(rows, "y")
    base_settings = Boosting(l2=1.0)
    space = {
        **SEARCH_SPACE,
        "feature_fraction": (0.3, 0.55, 0.6, 0.8),
        "max_depth": (2, 3),
    }
    trials_pdf = to_pandas(
        search.random_search(examples_df, FEATURES, 3, base_settings, space, trials=60)
    )
    assert list(trials_pdf.trial_no) == list(range(1, 61))
    assert list(trials_pdf.index[trials_pdf.is_best]) == [trials_pdf.cv_rmse.idxmin()]
    baseline_errors = [
        table.y[table.fold == fold] - table.y[table.fold != fold].mean()
        for fold in range(3)
    ]
    assert trials_pdf.baseline_rmse[0] == pytest.approx(
        np.mean([root_mean_square(e) for e in baseline_errors])
    )

    for trial in trials_pdf.drop_duplicates("feature_fraction").to_dict("records"):
        settings = replace(base_settings, **{name: trial[name] for name in space})
        fold_rmses = []
        for fold in range(3):
            model = fit_boosted(
                examples_df.where(F.col("fold") != fold), FEATURES, settings
            )
            fold_rmses.append(
                root_mean_square(
                    (table.y - predictions(model, rows))[table.fold == fold]
                )
            )
        assert trial["cv_rmse"] == pytest.approx(np.mean(fold_rmses))


def test_scoring_avoids_per_row_tree_traversal(table, rows, monkeypatch):
    settings = Boosting(trees=3, learning_rate=0.3, max_depth=8, min_leaf_rows=20)
    model = fit_boosted(as_examples(rows, "y"), FEATURES, settings)
    monkeypatch.setattr(Tree, "descend", None)
    np.testing.assert_allclose(
        predictions(model, rows), exhaustive_boosting(table, settings)
    )
