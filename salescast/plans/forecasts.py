"""End-to-end forecasting jobs that read an input directory and write next month's submissions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.values import clip, rmse
from salescast.models.boosting import settings
from salescast.models.boosting.training import fit_boosted
from salescast.models.ensemble import (
    FORECASTS,
    Ensemble,
    validate_forecast_name,
    fit_by_name,
)
from salescast.models.examples import (
    Model,
    as_examples,
    aggregate_examples,
    score_distinct,
    training_error,
)
from salescast.models.forecaster import Forecaster
from salescast.models.linear import CrossValidation
from salescast.models.sequence.training import fit_sequence
from salescast.months import FORECAST_MONTH, LAST_KNOWN_MONTH, MONTH
from salescast.operators.corrections import merge_late_totals
from salescast.operators.correlation import most_correlated
from salescast.operators.dimensions import CODES, UNKNOWN_CODE, CodeTables
from salescast.operators.joins import join_lookup
from salescast.operators.monthly import (
    LABEL,
    MONTHLY_KEY,
    SHOP_ITEM_KEY,
    build_monthly_labels,
)
from salescast.operators.ordering import repartition_across_cores
from salescast.plans.audit import table_profile
from salescast.plans.features import rebuild_engineered_features
from salescast.plans.fitting import (
    fit_feature_table_model,
    assign_time_folds,
    build_training_data,
)
from salescast.plans.loading import late_records, get_or_create_monthly_totals
from salescast.plans.preparation import fit_codes
from salescast.plans.rules import DEFAULT_RULES, Rules
from salescast.session import run_concurrently
from salescast.sources import submissions
from salescast.sources.folders import Inputs, Outputs
from salescast.sources.submissions import UNITS_RANGE, write_submission
from salescast.sources.workspace import materialize


def forecast_ensemble(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write eight submissions: five base models plus the voting, stacking and blending ensembles.

    The fitted ensemble is also saved for ``batch_score`` and ``stream_score_requests``.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    inputs.require("sales_train", "forecast_requests", "sample_submission")
    code_tables = fit_codes(inputs, rules)
    ensemble = Ensemble.fit(
        assign_time_folds(build_training_data(inputs, code_tables, rules)), CODES, LABEL
    )
    scored = score_distinct(ensemble, code_tables.features(inputs.requests), "blending")
    forecasts = materialize(scored.select("id", *FORECASTS))
    submissions.check_complete(inputs.requests, forecasts, FORECASTS)

    result = outputs.write(
        "forecasts", submissions.fill_template(inputs.template, forecasts)
    )
    write_tasks = [
        partial(write_submission, outputs, name, result, single_file, name)
        for name in FORECASTS
    ]
    save_task = partial(
        Forecaster(code_tables, ensemble).save, outputs.path("forecasters/ensemble")
    )
    run_concurrently(spark, *write_tasks, save_task)
    return result


def forecast_chosen_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    model: str = "ridge",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a submission for the given ``model``, fitting only the components it needs.

    Options are ridge, lasso, elasticnet, gbt_bagged, gbt_depthwise, voting, stacking and blending.
    """
    validate_forecast_name(model)
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    inputs.require("sales_train", "forecast_requests", "sample_submission")
    monthly_sales = build_monthly_labels(inputs.sales, rules.limits)
    forecaster = _fit_forecaster(model, fit_codes(inputs, rules), monthly_sales)
    forecaster.save(outputs.path(f"forecasters/{model}"))
    forecasts = materialize(forecaster.forecast(inputs.requests, LABEL))
    submissions.check_complete(inputs.requests, forecasts, [LABEL])
    result = materialize(submissions.fill_template(inputs.template, forecasts))
    write_submission(outputs, model, result, single_file)
    return result.select("id", F.lit(model).alias("model_name"), LABEL)


def _fit_forecaster(
    name: str, code_tables: CodeTables, monthly_sales: DataFrame
) -> Forecaster:
    return Forecaster(
        code_tables,
        fit_by_name(
            name, assign_time_folds(code_tables.features(monthly_sales)), CODES, LABEL
        ),
    )


def refresh_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge late-arriving sales, retrain the ridge model and write a refreshed submission.

    The result includes both the initial and refreshed forecasts. The first run persists the
    historical totals and the model trained without late sales. Later runs need only the new
    delivery and never read the daily history.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    inputs.require("late_sales", "forecast_requests", "sample_submission")
    totals = get_or_create_monthly_totals(inputs, outputs, rules)
    code_tables = fit_codes(inputs, rules)
    initial_model_dir = outputs.path(f"forecasters/first-{rules.name}")
    if not Forecaster.is_saved(spark, initial_model_dir):
        history = totals.read(as_of=0).select(*MONTHLY_KEY, LABEL)
        _fit_forecaster("ridge", code_tables, history).save(initial_model_dir)

    merge_late_totals(totals, late_records(inputs, outputs), rules.limits)
    train_df = assign_time_folds(
        code_tables.features(totals.read().select(*MONTHLY_KEY, LABEL))
    )
    best = CrossValidation(train_df, CODES, LABEL).ridge().best
    refreshed_forecaster = Forecaster(code_tables, best.model)
    refreshed_forecaster.save(outputs.path("forecasters/refreshed"))

    initial_forecasts = Forecaster.load(spark, initial_model_dir).forecast(
        inputs.requests, "first_forecast"
    )
    forecasts = refreshed_forecaster.forecast(initial_forecasts, LABEL).drop(
        *SHOP_ITEM_KEY
    )
    result = materialize(submissions.fill_template(inputs.template, forecasts))
    write_submission(outputs, "refreshed", result, single_file)
    row_count, total_units = train_df.agg(F.count("*"), F.sum(LABEL)).first()
    return _with_metrics(
        result, alpha=best.alpha, train_rows=row_count, train_units=total_units
    )


def forecast_sequence(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a submission from a small RNN that treats the four encoded features as a sequence."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    inputs.require("sales_train", "forecast_requests")
    code_tables = fit_codes(inputs, rules)
    train_df = materialize(build_training_data(inputs, code_tables, rules))
    network, _ = fit_sequence(train_df, CODES, LABEL, outputs.path("sequence_state"))
    forecaster = Forecaster(code_tables, network)
    forecaster.save(outputs.path("forecasters/sequence"))

    forecasts = materialize(
        forecaster.forecast(inputs.requests, LABEL).select("id", LABEL)
    )
    submissions.check_complete(inputs.requests, forecasts, [LABEL])
    write_submission(outputs, "sequence", forecasts, single_file)
    return _with_training_error(
        forecasts, network, aggregate_examples(as_examples(train_df, LABEL), CODES)
    )


def forecast_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    month: int = FORECAST_MONTH,
    features_dir: str | None = None,
    trees_per_pass: int = settings.TREES_PER_PASS,
) -> DataFrame:
    """Write a clipped submission from boosted trees trained on a prebuilt feature table.

    Early stopping validates on the previous month. Predictions are averaged per shop-item pair.
    The table is read from ``features_dir``, which defaults to the input directory. Interrupted
    runs resume from the last checkpoint.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    inputs.require("forecast_requests", "sample_submission")
    features_df = Inputs(spark, features_dir or input_dir).features
    fit_result = fit_feature_table_model(
        features_df, output_dir, month - 1, trees_per_pass
    )
    result = _predict_clipped(
        inputs, fit_result.model, features_df.filter(F.col(MONTH) == month)
    )
    write_submission(outputs, "feature_table", result, single_file)
    return _with_metrics(
        result, best_round=fit_result.best_round, valid_rmse=min(fit_result.valid_rmse)
    )


def forecast_from_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build features from each shop-item pair's sales history and write a clipped submission.

    No prebuilt feature table is needed. The result also includes RMSE on the last known month for
    the model, the mean baseline and the previous-month baseline.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    inputs.require("forecast_requests", "sample_submission")
    features_df = rebuild_engineered_features(spark, input_dir, outputs.folder, rules)
    fit_result = fit_feature_table_model(features_df, output_dir)
    result = _predict_clipped(
        inputs, fit_result.model, features_df.filter(F.col(MONTH) == FORECAST_MONTH)
    )
    write_submission(outputs, "from_history", result, single_file)
    validation_df = features_df.filter(F.col(MONTH) == LAST_KNOWN_MONTH)
    return _with_metrics(
        result.drop("scored_rows"),
        train_rows=fit_result.train_rows,
        valid_rows=fit_result.valid_rows,
        best_round=fit_result.best_round,
        valid_rmse=min(fit_result.valid_rmse),
        baseline_rmse=fit_result.baseline_rmse,
        last_month_rmse=validation_df.agg(
            rmse(F.col(LABEL), F.col("cnt_lag_1"))
        ).first()[0],
    )


def _predict_clipped(inputs: Inputs, model: Model, month: DataFrame) -> DataFrame:
    """Return the mean clipped prediction and row count for each template ID's shop-item pair."""
    pair_forecasts = (
        model.transform(repartition_across_cores(month))
        .groupBy(*SHOP_ITEM_KEY)
        .agg(
            F.avg(clip(F.col("prediction"), *UNITS_RANGE)).alias(LABEL),
            F.count("*").alias("scored_rows"),
        )
    )
    forecasts = join_lookup(inputs.requests, pair_forecasts, SHOP_ITEM_KEY).drop(
        *SHOP_ITEM_KEY
    )
    submission = submissions.fill_template(inputs.template, forecasts)
    return materialize(submission.fillna(0, "scored_rows"))


def forecast_daily_baseline(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write a baseline submission from untuned trees trained on raw IDs and uncleaned daily sales.

    The model predicts daily rather than monthly quantities and is a baseline for other forecasts.
    Also writes a profile of both inputs and the columns most correlated with quantity.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    id_cols = ["item_id", "shop_id"]
    label_col = "item_cnt_day"
    examples = as_examples(inputs.sales.fillna(UNKNOWN_CODE, id_cols), label_col)
    profile = table_profile(spark, input_dir, ("sales_train", "forecast_requests"))
    aggregated, *_ = run_concurrently(
        spark,
        lambda: materialize(aggregate_examples(examples, id_cols)),
        lambda: outputs.write("input_profile", profile),
        lambda: outputs.write(
            "most_correlated", most_correlated(inputs.sales, label_col, 10)
        ),
    )
    model = fit_boosted(aggregated, id_cols, settings.DEFAULT)

    scored = model.transform(inputs.requests.fillna(UNKNOWN_CODE, id_cols), LABEL)
    forecasts = materialize(scored.select("id", LABEL))
    submissions.check_complete(inputs.requests, forecasts, [LABEL])
    write_submission(outputs, "daily_baseline", forecasts, single_file)
    return _with_training_error(forecasts, model, aggregated)


def predict_last_month_baseline(
    inputs: Inputs, month: int = FORECAST_MONTH, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Use the previous month's clipped unit sales as each request's forecast, defaulting to 0."""
    previous_sales = build_monthly_labels(
        inputs.sales.filter(F.col(MONTH) == month - 1), rules.limits
    )
    units = clip(F.coalesce(LABEL, F.lit(0.0)), *UNITS_RANGE)
    return inputs.requests.join(previous_sales, SHOP_ITEM_KEY, "left").select(
        "id", units.alias(LABEL)
    )


def last_month_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    month: int = FORECAST_MONTH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the previous-month baseline as a submission and read it back."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    baseline = predict_last_month_baseline(inputs, month, rules)
    forecasts = submissions.fill_template(inputs.template, baseline)
    path = write_submission(outputs, "last_month", forecasts, single_file)
    return submissions.read_submission(spark, path)


def _with_training_error(
    forecasts: DataFrame, model: Model, examples: DataFrame
) -> DataFrame:
    train_rows, train_rmse = training_error(model, examples)
    return _with_metrics(forecasts, train_rows=train_rows, train_rmse=train_rmse)


def _with_metrics(forecasts: DataFrame, **metrics: float) -> DataFrame:
    """Add each metric as a literal column."""
    spark_types = {int: "bigint", float: "double"}
    return forecasts.withColumns(
        {
            name: F.lit(value).cast(spark_types[type(value)])
            for name, value in metrics.items()
        }
    )
