"""Intermediate model inputs and simple baseline forecasts that can be verified by hand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.values import blend, clip, column, rmse, replace_nans_with_null
from salescast.models.ensemble import VOTE_SHARE, fit_by_name
from salescast.models.examples import score_distinct
from salescast.months import FORECAST_MONTH, MONTH
from salescast.operators.dimensions import CODES
from salescast.operators.encoding import as_sequence
from salescast.operators.features import feature_columns, history_and_requests
from salescast.operators.joins import join_lookup
from salescast.operators.monthly import LABEL, MONTHLY_KEY, build_monthly_labels
from salescast.plans.evaluation import last_month_outcomes
from salescast.plans.fitting import assign_time_folds, build_training_data
from salescast.plans.forecasts import predict_last_month_baseline
from salescast.plans.preparation import fit_codes
from salescast.plans.rules import DEFAULT_RULES, Rules
from salescast.sources import submissions
from salescast.sources.folders import Inputs, Outputs


def monthly_units(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate daily quantities into the monthly label, ``item_cnt_month``."""
    return build_monthly_labels(Inputs(spark, input_dir).sales, rules.limits)


def coded_rows(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return history and requests with the four encoded features, using -1 for unknown values."""
    inputs = Inputs(spark, input_dir)
    combined_df = history_and_requests(
        build_monthly_labels(inputs.sales, rules.limits), inputs.requests
    )
    return fit_codes(inputs, rules).features(combined_df)


def training_matrix(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return only the feature and label columns used to train the ensemble."""
    return build_training_data(Inputs(spark, input_dir), rules=rules).select(
        *CODES, LABEL
    )


def training_sequences(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the training data as input sequences for the RNN."""
    train_df = build_training_data(Inputs(spark, input_dir), rules=rules)
    return train_df.select(*MONTHLY_KEY, as_sequence(CODES).alias("steps"), LABEL)


def feature_table_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the prebuilt feature table with NaNs replaced by nulls."""
    return replace_nans_with_null(Inputs(spark, input_dir).features)


def features_without_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the feature columns available to the early-stopped model."""
    features_df = feature_table_rows(spark, input_dir)
    return features_df.select(*map(column, feature_columns(features_df)))


def _predict_item_means(inputs: Inputs, rules: Rules) -> DataFrame:
    history = build_monthly_labels(
        inputs.sales.filter(F.col(MONTH) < FORECAST_MONTH), rules.limits
    )
    item_means = history.groupBy("item_id").agg(F.avg(LABEL).alias(LABEL))
    return (
        join_lookup(inputs.requests, item_means, ["item_id"])
        .select("id", LABEL)
        .fillna(0.0)
    )


def item_mean_forecast(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fill the template with each item's mean monthly units in the shops where it sold."""
    inputs = Inputs(spark, input_dir)
    return submissions.fill_template(
        inputs.template, _predict_item_means(inputs, rules)
    )


def clipped_item_mean_forecast(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the item-mean forecast before and after clipping to the allowed range."""
    clipped = clip(F.col(LABEL), *submissions.UNITS_RANGE)
    return item_mean_forecast(spark, input_dir, rules).withColumn("clipped", clipped)


def item_mean_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the clipped item-mean forecast as a submission and read it back."""
    outputs = Outputs(spark, output_dir)
    forecasts = clipped_item_mean_forecast(spark, input_dir, rules)
    path = submissions.write_submission(
        outputs, "item_mean", forecasts, single_file, "clipped"
    )
    return submissions.read_submission(spark, path)


def blended_naive_forecast(
    spark: SparkSession,
    input_dir: str,
    last_month_share: float = VOTE_SHARE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return a weighted average of the previous-month and item-mean forecasts for each request."""
    inputs = Inputs(spark, input_dir)
    last_month = predict_last_month_baseline(inputs, rules=rules).withColumnRenamed(
        LABEL, "last_month"
    )
    item_mean = _predict_item_means(inputs, rules).withColumnRenamed(LABEL, "item_mean")
    joined = last_month.join(item_mean, "id")
    return joined.withColumn(
        LABEL, blend(F.col("last_month"), F.col("item_mean"), last_month_share)
    )


def last_month_error(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute RMSE of the previous-month and all-zero baselines on the last known month."""
    return last_month_outcomes(Inputs(spark, input_dir).sales, rules=rules).agg(
        F.count("*").alias("pair_count"),
        rmse(F.col("actual"), F.col("forecast")).alias("rmse"),
        rmse(F.col("actual"), F.lit(0)).alias("zero_forecast_rmse"),
    )


def ensemble_votes(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each request's five base model predictions, their range and the voting prediction."""
    inputs = Inputs(spark, input_dir)
    code_tables = fit_codes(inputs, rules)
    ensemble = fit_by_name(
        "voting",
        assign_time_folds(build_training_data(inputs, code_tables, rules)),
        CODES,
        LABEL,
    )
    scored = score_distinct(ensemble, code_tables.features(inputs.requests), "voting")
    disagreement = F.greatest(*ensemble.members) - F.least(*ensemble.members)
    return scored.select(
        "id", *ensemble.members, "voting", disagreement.alias("disagreement")
    )
