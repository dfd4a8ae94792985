"""Streaming job entry points.

Each job streams its input table from a landing directory, processes all available files and returns
its output table. A rerun with the same output directory resumes from the checkpoint. If ``every``
is set to a trigger interval, the job keeps running instead. An output directory is pinned to the
outlier limits and patches of its first run; a run with different ``rules`` raises an error.

No job sets a watermark, because sales must be counted no matter how late they arrive.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salescast.models.forecaster import Forecaster
from salescast.operators.cleaning import drop_outliers, rejected_sales
from salescast.operators.monthly import (
    LABEL,
    MONTHLY_KEY,
    SHOP_ITEM_KEY,
    aggregate_monthly_totals,
)
from salescast.operators.profiling import daily_quality
from salescast.plans.fitting import fit_ridge_forecaster
from salescast.plans.preparation import load_or_fit_codes
from salescast.plans.rules import DEFAULT_RULES, Rules
from salescast.sources import schemas
from salescast.streaming import updates
from salescast.streaming.runner import StreamRunner


def stream_monthly_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update monthly unit totals per shop and item as sales arrive."""
    runner = StreamRunner(spark, input_dir, output_dir, every, rules)
    totals_df = aggregate_monthly_totals(runner.arriving("sales_train"), rules.limits)
    return runner.maintain("running_monthly_sales", totals_df, MONTHLY_KEY)


def stream_daily_quality(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count missing values, outliers, negative prices and returns per day as sales arrive."""
    runner = StreamRunner(spark, input_dir, output_dir, every, rules)
    counts_df = daily_quality(runner.arriving("sales_train"), rules.limits)
    return runner.maintain("daily_quality", counts_df, ["sale_date"])


def stream_enrich_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append incoming sales enriched with four categorical codes, and quarantine outliers.

    The first run persists the codes so that shop and item encodings are stable across restarts.
    """
    runner = StreamRunner(spark, input_dir, output_dir, every, rules)
    codes = load_or_fit_codes(runner.inputs, runner.outputs.path("codes"), rules)
    sales_df = runner.arriving("sales_train")
    enriched_df, _ = runner.append(
        enriched_sales=codes.attach(drop_outliers(sales_df, rules.limits)),
        rejected_sales=rejected_sales(sales_df, rules.limits),
    )
    return enriched_df


def stream_request_coverage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update each request's coverage (no history, item history or pair history) as sales arrive."""
    runner = StreamRunner(spark, input_dir, output_dir, every, rules)
    table = runner.table("running_coverage", updates.COVERAGE_SCHEMA, ["id"])
    updates.initialize_coverage(table, runner.inputs.requests)
    sales_df = drop_outliers(runner.arriving("sales_train"), rules.limits)
    runner.update(
        "running_coverage", sales_df, partial(updates.advance_coverage, table)
    )
    return table.read().drop(*SHOP_ITEM_KEY)


def stream_corrected_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate late-arriving sales by month and item, using only each record's latest version."""
    runner = StreamRunner(spark, input_dir, output_dir, every, rules)
    records = runner.table("current_records", schemas.LATE_SALES, ["record_id"])
    totals = runner.table(
        "corrected_totals", updates.ITEM_MONTH_TOTALS_SCHEMA, updates.ITEM_MONTH_KEY
    )
    apply_corrections = partial(
        updates.correct_totals, records, totals, limits=rules.limits
    )
    runner.update("corrected_totals", runner.arriving("late_sales"), apply_corrections)
    return totals.read()


def stream_score_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score incoming requests with the forecaster saved in ``model_dir``.

    If ``model_dir`` is not set, a ridge model is fitted. The first run saves a copy with its output
    and later runs use only that copy, so forecasts stay the same even if ``model_dir`` is updated.
    """
    runner = StreamRunner(spark, input_dir, output_dir, every, rules)
    pinned_model_dir = runner.outputs.path("forecasters/streamed")
    if not Forecaster.is_saved(spark, pinned_model_dir):
        if model_dir:
            Forecaster.load(spark, model_dir).save(pinned_model_dir)
        else:
            fit_ridge_forecaster(runner.inputs, rules).save(pinned_model_dir)
    forecaster = Forecaster.load(spark, pinned_model_dir)
    requests_df = runner.arriving("forecast_requests")
    [predictions_df] = runner.append(
        answered_requests=forecaster.forecast(requests_df, LABEL)
    )
    return predictions_df
