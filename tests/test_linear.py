"""Tests for the linear models against NumPy reference solutions fitted on the raw rows."""

from itertools import product

import numpy as np
import pytest

from salescast.models.linear import CrossValidation, moments_by
from salescast.operators.dimensions import CODES
from salescast.operators.ordering import with_folds
from salescast.plans import fitting
from tests.support import to_pandas, load_request_pdf, load_training_pdf

COEFFICIENTS = ["intercept", "w_shop_city", "w_shop_type", "w_type", "w_subtype"]


def solve_elastic_net(pdf, l1, l2):
    """Return the optimal intercept and weights by brute-force search over the weight signs."""
    x = pdf[CODES].to_numpy(float)
    y = pdf.item_cnt_month.to_numpy()
    norms = np.linalg.norm(x - x.mean(0), axis=0)
    norms[norms == 0] = 1
    x_scaled = (x - x.mean(0)) / norms
    y_centered = y - y.mean()
    gram = x_scaled.T @ x_scaled + l2 * np.eye(4)
    xty = x_scaled.T @ y_centered
    solutions = []
    for signs in map(np.array, product((0, -1, 1), repeat=4) if l1 else [(1, 1, 1, 1)]):
        active, weights = signs != 0, np.zeros(4)
        weights[active] = (
            np.linalg.pinv(gram[active][:, active]) @ (xty - l1 * signs)[active]
        )
        solutions.append(weights)
    losses = [w @ gram @ w / 2 - w @ xty + l1 * np.abs(w).sum() for w in solutions]
    best_weights = solutions[np.argmin(losses)] / norms
    return np.array([y.mean() - x.mean(0) @ best_weights, *best_weights])


def ridge(pdf, alpha):
    return solve_elastic_net(pdf, 0, alpha)


def elastic_net(pdf, alpha, l1_ratio):
    return solve_elastic_net(
        pdf, len(pdf) * alpha * l1_ratio, len(pdf) * alpha * (1 - l1_ratio)
    )


def predict(pdf, coefficients):
    return coefficients[0] + pdf[CODES].to_numpy(float) @ coefficients[1:]


def mse(pdf, coefficients):
    return np.mean((pdf.item_cnt_month - predict(pdf, coefficients)) ** 2)


def make_cv_splits(pdf):
    return [
        (pdf.drop(fold), pdf.loc[fold])
        for fold in np.array_split(np.arange(len(pdf)), 5)
    ]


@pytest.fixture(params=["small", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_ridge_matches_reference(spark, folder):
    pdf = load_training_pdf(folder)
    report = to_pandas(fitting.ridge_cv(spark, folder))
    assert list(report.alpha) == [0.0001, 0.001, 0.01, 0.1, 1, 10, 100]
    for _, row in report.iterrows():
        scores = [
            1 - mse(val, ridge(train, row.alpha)) / val.item_cnt_month.var(ddof=0)
            for train, val in make_cv_splits(pdf)
        ]
        assert row.cv_r2 == pytest.approx(np.mean(scores), rel=1e-8)
        assert list(row[COEFFICIENTS]) == pytest.approx(ridge(pdf, row.alpha), rel=1e-8)
    assert list(report.index[report.chosen]) == [report.cv_r2.idxmax()]


def test_elastic_net_and_lasso_match_reference(spark, folder):
    pdf = load_training_pdf(folder)
    report = to_pandas(fitting.elasticnet_cv(spark, folder))
    assert len(report) == 42
    for _, row in report.iterrows():
        penalty = row.alpha, row.l1_ratio
        errors = [
            mse(val, elastic_net(train, *penalty)) for train, val in make_cv_splits(pdf)
        ]
        assert row.cv_mse == pytest.approx(np.mean(errors), rel=1e-9)
        assert list(row[COEFFICIENTS]) == pytest.approx(
            elastic_net(pdf, *penalty), 1e-7, 0
        )
    assert report[report.chosen].cv_mse.item() == pytest.approx(
        report.cv_mse.min(), rel=1e-9
    )

    columns = ["alpha", "cv_mse", *COEFFICIENTS]
    lasso = to_pandas(fitting.lasso_cv(spark, folder))
    np.testing.assert_allclose(
        lasso[columns], report[report.l1_ratio == 1][columns], rtol=1e-9
    )


def test_cv_tie_breaking_with_constant_labels(spark):
    df = spark.range(0, 23, 1, 7).selectExpr("id", "id % 4 AS x", "0.1D AS y")
    cv = CrossValidation(with_folds(df, ["id"], 5), ["x"], "y")
    assert (cv.ridge().best.alpha, cv.ridge().best.score) == (0.0001, 0)
    assert (cv.elastic_net().best.alpha, cv.elastic_net().best.l1_ratio) == (100, 0.1)
    assert cv.lasso().best.model.weights == (0,)


def test_handles_constant_and_duplicate_features(spark):
    columns = ["0 AS fold", "0.7D AS flat", "id AS x", "id AS twin", "3 * id + 1 AS y"]
    df = spark.range(0, 50, 1, 7).selectExpr(*columns)
    moments = moments_by(df, "fold", ["flat", "x", "twin"], "y")[0]
    for model in (moments.ridge(1e-9), moments.elastic_net(1e-9, 1.0)):
        assert model.weights[0] == 0 and sum(model.weights) == pytest.approx(3)


def test_cv_rejects_too_few_rows(spark):
    df = with_folds(spark.range(4).selectExpr("id", "id AS y"), ["id"], 5)
    with pytest.raises(ValueError, match="at least 5"):
        CrossValidation(df, ["id"], "y")


def test_batch_score_uses_best_ridge_model(spark, folder):
    report = to_pandas(fitting.ridge_cv(spark, folder))
    coefficients = report[report.chosen][COEFFICIENTS].to_numpy()[0]
    scores = fitting.batch_score(spark, folder)
    train_df = scores.where("row_kind = 'train'").orderBy(
        "date_block_num", "shop_id", "item_id"
    )
    requests_df = scores.where("row_kind = 'request' AND date_block_num = 34").orderBy(
        "id"
    )
    requests_pdf = load_request_pdf(folder).sort_values("id")
    for scored_df, pdf in (
        (train_df, load_training_pdf(folder)),
        (requests_df, requests_pdf),
    ):
        np.testing.assert_allclose(
            to_pandas(scored_df).prediction, predict(pdf, coefficients)
        )
