"""Test the accuracy and saved output of the model jobs with their full training settings."""

import numpy as np
import pytest

from salescast.models.boosting.settings import DEFAULT
from salescast.models.boosting.training import fit_boosted
from salescast.models.ensemble import FORECASTS
from salescast.models.examples import as_examples
from salescast.models.forecaster import Forecaster
from salescast.operators.dimensions import CODES
from salescast.plans import fitting
from salescast.plans.common_sql import SALES
from salescast.plans.preparation import fit_codes
from salescast.sources.folders import Inputs
from salescast.streaming.jobs import stream_score_requests
from tests.support import (
    to_pandas,
    root_mean_square,
    load_training_pdf,
    to_sorted_tuples,
)

ENSEMBLE_MEMBERS = list(FORECASTS[:5])


def assert_saved_model_reproduces_predictions(
    spark, input_dir, output_dir, result_df, prediction_col
):
    [model_dir] = output_dir.glob("forecasters/*")
    scores_df = fitting.batch_score(spark, input_dir, model_dir=str(model_dir))
    joined_pdf = to_pandas(result_df.join(scores_df.select("id", "prediction"), "id"))
    assert len(joined_pdf) > 300
    np.testing.assert_allclose(joined_pdf.prediction, joined_pdf[prediction_col])


@pytest.mark.parametrize(
    "job", [fitting.gbt_bagged, fitting.gbt_depthwise, fitting.gbt_default]
)
def test_gbt_outperforms_per_type_mean_baseline(spark, small, job):
    training_pdf = load_training_pdf(small)
    scored_pdf = training_pdf.merge(to_pandas(job(spark, small)), validate="1:1")
    type_means = scored_pdf.groupby("type_code").item_cnt_month.transform("mean")
    assert (
        len(scored_pdf) == len(training_pdf)
        and scored_pdf.groupby(CODES).prediction.nunique().max() == 1
    )
    errors = (
        scored_pdf.item_cnt_month - prediction
        for prediction in (scored_pdf.prediction, type_means)
    )
    assert root_mean_square(next(errors)) < root_mean_square(next(errors))


def test_stacking_has_lower_training_rmse_than_voting(spark, small):
    training_pdf = load_training_pdf(small)
    ensemble_pdf = to_pandas(fitting.stacking_ensemble(spark, small))
    scored_pdf = training_pdf.merge(ensemble_pdf, validate="m:1")
    assert len(scored_pdf) == len(training_pdf) == ensemble_pdf.train_rows.sum()
    label_means = scored_pdf.groupby(CODES).item_cnt_month.transform("mean")
    np.testing.assert_allclose(scored_pdf.label_mean, label_means)
    labels = scored_pdf.item_cnt_month
    assert root_mean_square(labels - scored_pdf.stacking) < root_mean_square(
        labels - scored_pdf.voting
    )


@pytest.mark.parametrize(
    "job",
    [
        fitting.random_search_bagged,
        fitting.random_search_depthwise,
        fitting.random_search_default,
    ],
)
def test_best_trial_outperforms_mean_baseline(spark, medium, job):
    trials_pdf = to_pandas(job(spark, medium, trials=8))
    assert (
        len(trials_pdf) == 8
        and trials_pdf[trials_pdf.is_best].cv_rmse.item() < trials_pdf.baseline_rmse[0]
    )


def test_load_ignores_partially_saved_forecaster(spark, awkward, tmp_path):
    inputs = Inputs(spark, awkward)
    model_dir = str(tmp_path)
    codes = fit_codes(inputs)
    examples_df = as_examples(
        fitting.build_training_data(inputs, codes), "item_cnt_month"
    )
    fitted = Forecaster(codes, fit_boosted(examples_df, CODES, DEFAULT))
    with pytest.raises(FileNotFoundError):
        Forecaster.load(spark, model_dir)
    fitted.save(model_dir)
    codes._replace(shops=codes.shops.limit(0)).save(f"{model_dir}/codes/1")
    loaded = Forecaster.load(spark, model_dir)
    assert to_sorted_tuples(loaded.forecast(inputs.requests)) == to_sorted_tuples(
        fitted.forecast(inputs.requests)
    )
