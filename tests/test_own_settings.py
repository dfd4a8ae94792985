"""Tests for a retail chain's custom rules, model selection and late sales corrections."""

import shutil
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from salescast.cli import discover_jobs
from salescast.plans import forecasts, preparation
from salescast.plans.fitting import batch_score
from salescast.plans.loading_sql import MERGE_MONTHLY_SALES, UPSERT_LATE_SALES
from salescast.plans.rules import Rules
from salescast.plans.sales_steps import distinct_item_counts
from salescast.session import run_concurrently
from salescast.streaming import jobs
from tests.support import to_sorted_tuples, write_table

CUSTOM_RULES = Rules(
    quantity_limit=1500, price_limit=5000, inactive_since=22, rule_set="intended"
)


@pytest.fixture(scope="module")
def chain(tmp_path_factory):
    folder = tmp_path_factory.mktemp("chain")
    sales = [
        (21, 1, 10.0, 1200.0),
        (33, 2, 5000.0, 1.0),
        (33, 2, 10.0, 2.0),
        (32, 9, 10.0, 1.0),
    ]
    sales += [(month, 3, 10.0, 1.0) for month in range(25, 30)]
    write_table(
        folder, "sales_train", [(date(2023, 1, 1), m, 1, *rest) for m, *rest in sales]
    )
    write_table(folder, "shops", [(1, "Омск ТЦ")])
    write_table(
        folder, "item_catalog", [(1, "a", 1), (2, "b", 1), (3, "c", 1), (4, "d", 26)]
    )
    write_table(folder, "item_categories", [(1, "Игры - A"), (26, "Игры B")])
    write_table(folder, "forecast_requests", [(0, 1, 2)])
    write_table(folder, "sample_submission", [(0,), (5,)])
    return str(folder)


@pytest.fixture(scope="module")
def bulk_orders(chain, tmp_path_factory):
    """Return two input folders: item 2 has only bulk sales in the first and none in the second."""
    regular = [(month, 4, 10.0, 1.0) for month in range(28, 34)]
    bulk = [(33, 2, 10.0, 50.0), (33, 2, -1.0, 50.0)]
    folders = [tmp_path_factory.mktemp(name) for name in ("with_bulk", "without_bulk")]
    for folder, sales in zip(folders, (regular + bulk, regular)):
        shutil.copytree(chain, folder, dirs_exist_ok=True)
        write_table(
            folder,
            "sales_train",
            [(date(2023, 1, 1), m, 1, *rest) for m, *rest in sales],
        )
    return list(map(str, folders))


def test_reports_custom_rules_impact_per_item(spark, chain):
    assert to_sorted_tuples(
        preparation.settings_impact(spark, chain, rules=CUSTOM_RULES)
    ) == [
        (1, 0, 1, 0, 1200, False, True, 0, 0, 0, 0, True),
        (2, 1, 1, 3, 2, False, False, 0, 0, 0, 0, True),
        (3, 5, 5, 5, 5, False, False, 0, 0, 0, 0, False),
        (4, 0, 0, 0, 0, False, False, 1, 0, 1, 1, True),
        (9, 1, 1, 1, 1, False, False, None, None, None, None, False),
    ]


@pytest.mark.parametrize(
    "name",
    """
    city_type_month_totals approx_item_median_price approx_pair_coverage kfold_assign
    code_combination_stats sales_to_repair price_donors repaired_sales item_median_prices
    requests_beside_sales requests_with_history requests_without_history request_history_flags
    coverage_totals monthly_units coded_rows training_matrix training_sequences
    item_mean_submission blended_naive_forecast last_month_error ensemble_votes
    """.split(),
)
def test_stricter_quantity_limit_matches_prefiltered_input(spark, bulk_orders, name):
    def run_job(folder, **kwargs):
        return to_sorted_tuples(discover_jobs()[name](spark, folder, **kwargs))

    strict, with_bulk, without_bulk = run_concurrently(
        spark,
        partial(run_job, bulk_orders[0], rules=Rules(quantity_limit=10)),
        *(partial(run_job, folder) for folder in bulk_orders),
    )
    assert strict == without_bulk != with_bulk


@pytest.mark.parametrize(
    "name, column, expected",
    [
        ("city_type_month_totals", "type_name", ["Игры", None]),
        ("items_per_subtype", "subtype_name", ["A", "B"]),
        ("patched_category_names", "patched_name", ["Игры - A", "Игры - B"]),
        ("category_name_pieces", "piece", [" A", " B", "Игры "]),
        ("coded_rows", "type_code", [0]),
    ],
)
def test_jobs_apply_custom_category_patches(spark, bulk_orders, name, column, expected):
    actual = (
        discover_jobs()[name](spark, bulk_orders[0], rules=CUSTOM_RULES)
        .select(column)
        .distinct()
    )
    assert [value for (value,) in to_sorted_tuples(actual)] == expected


def test_streams_apply_custom_rules_and_reject_rule_changes_on_restart(
    spark, chain, tmp_path
):
    def run_job(job, *columns):
        return to_sorted_tuples(
            job(spark, chain, tmp_path, rules=CUSTOM_RULES).select(*columns)
        )

    assert run_job(jobs.stream_monthly_sales, "item_id", "item_cnt_month")[:2] == [
        (1, 1200),
        (2, 2),
    ]
    assert run_job(jobs.stream_enrich_sales, "item_id", "item_cnt_day")[:2] == [
        (1, 1200),
        (2, 2),
    ]
    assert spark.read.parquet(f"{tmp_path}/rejected_sales").first().item_price == 5000
    assert run_job(jobs.stream_request_coverage, "pair_rows") == [(1,)]
    assert (
        jobs.stream_daily_quality(spark, chain, rules=Rules(1500)).first().outlier_rows
        == 0
    )
    with pytest.raises(ValueError, match="began with the rules intended-below-1500"):
        jobs.stream_monthly_sales(spark, chain, tmp_path)


def test_correction_retracts_previous_version_using_custom_limits(spark, tmp_path):
    for day, units in ((1, 1200.0), (2, 1300.0)):
        record = (1, datetime(2023, 11, day), None, 33, 1, 1, 10.0, units)
        write_table(tmp_path, "late_sales", [record], file_name=f"{day}.parquet")
        totals = jobs.stream_corrected_totals(
            spark, tmp_path, tmp_path / "out", rules=CUSTOM_RULES
        )
        assert to_sorted_tuples(totals) == [(33, 1, 1, units)]


def test_rejects_unknown_rule_set_and_model(spark, chain):
    with pytest.raises(ValueError, match="effective, intended"):
        Rules(rule_set="other")
    with pytest.raises(ValueError, match="no model forest"):
        forecasts.forecast_chosen_model(spark, chain, model="forest")
