"""Training, hyperparameter tuning and diagnostic reports for the individual models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.models import linear
from salescast.models.boosting import search, settings
from salescast.models.boosting.early_stopping import EarlyStopped, fit_early_stopped
from salescast.models.boosting.training import fit_boosted
from salescast.models.ensemble import FORECASTS, Ensemble
from salescast.models.examples import (
    LOT,
    ROWS,
    TOTAL,
    as_examples,
    aggregate_examples,
    score_distinct,
)
from salescast.models.forecaster import Forecaster
from salescast.models.sequence.training import fit_sequence
from salescast.months import LAST_KNOWN_MONTH, MONTH
from salescast.operators.dimensions import CODES, CodeTables
from salescast.operators.features import feature_columns, history_and_requests
from salescast.operators.monthly import LABEL, MONTHLY_KEY, build_monthly_labels
from salescast.operators.ordering import repartition_across_cores, with_folds
from salescast.plans.preparation import fit_codes
from salescast.plans.rules import DEFAULT_RULES, Rules
from salescast.sources.folders import Inputs, Outputs
from salescast.sources.schemas import to_ddl
from salescast.sources.workspace import materialize, create_local_df


def build_training_data(
    inputs: Inputs, code_tables: CodeTables | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly unit sales with the four label-encoded features."""
    return (code_tables or fit_codes(inputs, rules)).features(
        build_monthly_labels(inputs.sales, rules.limits)
    )


def assign_time_folds(rows: DataFrame, num_folds: int = linear.FOLDS) -> DataFrame:
    """Assign monthly rows to chronological folds and materialize the result."""
    return with_folds(rows, MONTHLY_KEY, num_folds)


def fit_ridge_forecaster(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> Forecaster:
    """Fit a cross-validated ridge model on the full history and bundle it with its code tables."""
    code_tables = fit_codes(inputs, rules)
    return Forecaster(
        code_tables, _build_linear_cv(inputs, rules, code_tables).ridge().best.model
    )


def fit_feature_table_model(
    table: DataFrame,
    output_dir: str | None = None,
    valid_month: int = LAST_KNOWN_MONTH,
    trees_per_pass: int = settings.TREES_PER_PASS,
) -> EarlyStopped:
    """Fit boosted trees on all feature columns, with early stopping on the validation month.

    Trees are checkpointed to the output directory during training. Any job using that directory
    resumes an interrupted fit or reuses a completed one.
    """
    return fit_early_stopped(
        as_examples(table.filter(F.col(MONTH) <= valid_month), LABEL),
        feature_columns(table),
        settings.EARLY_STOPPED,
        is_validation=F.col(MONTH) == valid_month,
        trees_per_pass=trees_per_pass,
        state_dir=output_dir
        and Outputs(table.sparkSession, output_dir).path("boosting_state"),
    )


def _build_linear_cv(
    inputs: Inputs, rules: Rules, code_tables: CodeTables | None = None
) -> linear.CrossValidation:
    return linear.CrossValidation(
        assign_time_folds(build_training_data(inputs, code_tables, rules)), CODES, LABEL
    )


def _build_penalty_report(
    spark: SparkSession, selection: linear.Selection, score: str
) -> DataFrame:
    columns = ["alpha", "l1_ratio", score, "intercept"]
    columns += [f"w_{code.removesuffix('_code')}" for code in CODES]
    rows = (
        (
            c.alpha,
            c.l1_ratio,
            c.score,
            c.model.intercept,
            *c.model.weights,
            c is selection.best,
        )
        for c in selection.candidates
    )
    return create_local_df(
        spark, rows, to_ddl(dict.fromkeys(columns, "double") | {"chosen": "boolean"})
    )


def ridge_cv(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report ridge cross-validation R-squared and coefficients per alpha, flagging the best."""
    selection = _build_linear_cv(Inputs(spark, input_dir), rules).ridge()
    return _build_penalty_report(spark, selection, "cv_r2").drop("l1_ratio")


def lasso_cv(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report lasso cross-validation MSE and coefficients per alpha, flagging the best."""
    selection = _build_linear_cv(Inputs(spark, input_dir), rules).lasso()
    return _build_penalty_report(spark, selection, "cv_mse").drop("l1_ratio")


def elasticnet_cv(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report elastic net CV MSE and coefficients per alpha and L1 ratio, flagging the best."""
    selection = _build_linear_cv(Inputs(spark, input_dir), rules).elastic_net()
    return _build_penalty_report(spark, selection, "cv_mse")


def _predict_with_boosting(
    inputs: Inputs, params: settings.Boosting, rules: Rules
) -> DataFrame:
    train_df = materialize(build_training_data(inputs, rules=rules))
    aggregated = materialize(
        aggregate_examples(as_examples(train_df, LABEL), [*CODES, LOT])
    )
    scored = score_distinct(fit_boosted(aggregated, CODES, params), train_df)
    return scored.select(*MONTHLY_KEY, LABEL, "prediction")


def gbt_bagged(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score the training data with many small boosted trees, using row and feature subsampling."""
    return _predict_with_boosting(Inputs(spark, input_dir), settings.BAGGED, rules)


def gbt_depthwise(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score the training data with depth-3 boosted trees (low learning rate, no row sampling)."""
    return _predict_with_boosting(Inputs(spark, input_dir), settings.DEPTHWISE, rules)


def gbt_default(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score the training data with untuned boosted trees, as a baseline for the tuned models."""
    return _predict_with_boosting(Inputs(spark, input_dir), settings.DEFAULT, rules)


def stacking_ensemble(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the mean label and base, voting and stacking predictions per feature combination."""
    train_df = assign_time_folds(
        build_training_data(Inputs(spark, input_dir), rules=rules)
    )
    combinations = repartition_across_cores(
        aggregate_examples(as_examples(train_df, LABEL), CODES)
    )
    return (
        Ensemble.fit(train_df, CODES, LABEL)
        .transform(combinations)
        .select(
            *CODES,
            F.col(ROWS).alias("train_rows"),
            (F.col(TOTAL) / F.col(ROWS)).alias("label_mean"),
            *(name for name in FORECASTS if name != "blending"),
        )
    )


def early_stop_curve(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return training and validation RMSE per boosting round for the feature table model."""
    fit_result = fit_feature_table_model(Inputs(spark, input_dir).features, output_dir)
    rows = (
        (
            i,
            train,
            valid,
            i == fit_result.best_round,
            fit_result.train_rows,
            fit_result.valid_rows,
            fit_result.baseline_rmse,
        )
        for i, (train, valid) in enumerate(
            zip(fit_result.train_rmse, fit_result.valid_rmse), start=1
        )
    )
    return create_local_df(
        spark,
        rows,
        "round_no bigint, train_rmse double, valid_rmse double, is_best boolean, "
        "train_rows bigint, valid_rows bigint, baseline_rmse double",
    )


def feature_importance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the feature table's columns by their share of the early-stopped model's split gain."""
    return fit_feature_table_model(
        Inputs(spark, input_dir).features, output_dir
    ).model.importance(spark)


def sequence_training_curve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the RNN's error per epoch. Interrupted runs resume from the last checkpoint."""
    train_df = materialize(build_training_data(Inputs(spark, input_dir), rules=rules))
    _, curve = fit_sequence(
        train_df, CODES, LABEL, Outputs(spark, output_dir).path("sequence_state")
    )
    return curve


def _run_random_search(
    rows: DataFrame,
    num_folds: int,
    base_params: settings.Boosting,
    space: search.SearchSpace,
    trials: int,
) -> DataFrame:
    examples = as_examples(assign_time_folds(rows, num_folds), LABEL)
    aggregated = materialize(aggregate_examples(examples, [*CODES, "fold", LOT]))
    return search.random_search(
        aggregated, CODES, num_folds, base_params, space, trials
    )


def random_search_bagged(
    spark: SparkSession,
    input_dir: str,
    trials: int = search.TRIALS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run a 3-fold random search for the bagged model, limiting tree size by depth only."""
    base_params = replace(settings.BAGGED, max_leaves=None)
    train_df = build_training_data(Inputs(spark, input_dir), rules=rules)
    return _run_random_search(train_df, 3, base_params, search.BAGGED_SPACE, trials)


def random_search_depthwise(
    spark: SparkSession,
    input_dir: str,
    trials: int = search.TRIALS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run a 5-fold random search for the depthwise model."""
    train_df = build_training_data(Inputs(spark, input_dir), rules=rules)
    return _run_random_search(
        train_df, 5, settings.DEPTHWISE, search.DEPTHWISE_SPACE, trials
    )


def random_search_default(
    spark: SparkSession,
    input_dir: str,
    trials: int = search.TRIALS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run a 3-fold random search around the default parameters, with up to 300 trees per trial."""
    train_df = build_training_data(Inputs(spark, input_dir), rules=rules)
    return _run_random_search(train_df, 3, settings.DEFAULT, search.SHORT_SPACE, trials)


def batch_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score historical rows and forecast requests with any forecaster saved in ``model_dir``.

    If ``model_dir`` is omitted, first fit a ridge model and save it to the output directory.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    if model_dir is None:
        model_dir = outputs.path("forecasters/ridge")
        fit_ridge_forecaster(inputs, rules).save(model_dir)
    scoring_df = history_and_requests(
        build_monthly_labels(inputs.sales, rules.limits), inputs.requests
    )
    row_kind = (
        F.when(F.col("id").isNull(), "train").otherwise("request").alias("row_kind")
    )
    scored = Forecaster.load(spark, model_dir).forecast(scoring_df)
    return outputs.write(
        "scores", scored.select(row_kind, "id", *MONTHLY_KEY, LABEL, "prediction")
    )
