"""Test reports against hand-calculated results for a small retail dataset."""

from datetime import date
from math import sqrt

import pytest
from pytest import approx

from salescast.plans import audit, coverage, prices, reports
from salescast.streaming.jobs import stream_daily_quality
from tests.support import to_sorted_tuples, write_table

SPRING = date(2021, 4, 1)
SEPTEMBER = date(2023, 9, 1)
OCTOBER = date(2023, 10, 1)

TABLES = {
    "shops": [(1, "Омск ТЦ"), (2, "Тула ТК"), (3, "ОМСК ТЦ!"), (4, "Уфа")],
    "item_categories": [(1, "Игры - PC"), (2, "Кино - DVD")],
    "item_catalog": [
        (10, "game", 1),
        (20, "film", 2),
        (30, "unreleased", 2),
        (40, "odd", 7),
    ],
    "sales_train": [
        (SEPTEMBER, 32, 1, 10, 10.0, 30.0),
        (OCTOBER, 33, 1, 10, 10.0, 20.0),
        (OCTOBER, 33, 1, 10, 10.0, 3.0),
        (OCTOBER, 33, 2, 10, 10.0, 2.0),
        (OCTOBER, 33, 2, 10, 60.0, 2.0),
        (SEPTEMBER, 32, 2, 20, 4.0, 2.0),
        (SPRING, 3, 4, 20, 8.0, -1.0),
        (OCTOBER, 33, 9, 20, -1.0, 2000.0),
        (None, 33, None, 30, None, 1.0),
    ],
    "forecast_requests": [(0, 1, 10), (1, 1, 20), (2, 1, 30), (3, 2, 30), (4, 2, 99)],
    "sample_submission": [(0,), (1,), (2,), (3,), (8,)],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        write_table(input_dir, name, rows)
    return lambda job: to_sorted_tuples(job(spark, str(input_dir)))


def test_reports_referential_integrity_violations(run):
    assert run(audit.validate_references) == [
        ("forecast_requests", "id", 5, 0, 1, 1, False),
        ("forecast_requests", "item_id", 5, 0, 1, 1, False),
        ("forecast_requests", "shop_id", 5, 0, 0, 0, True),
        ("item_catalog", "item_category_id", 4, 0, 1, 1, False),
        ("sales_train", "item_id", 9, 0, 0, 0, True),
        ("sales_train", "shop_id", 9, 1, 1, 1, False),
        ("sample_submission", "id", 5, 0, 1, 1, False),
    ]


def test_pivots_item_sales_by_month(run):
    pivot_rows = run(reports.pivot_item_month)
    nonzero_sales = {
        item_id: {month: units for month, units in enumerate(row) if units != 0}
        for item_id, *row in pivot_rows
    }
    assert nonzero_sales == {
        10: {32: 30, 33: 27},
        20: {3: -1, 32: 2, 33: 2000},
        30: {33: 1},
    }


def test_aggregates_sales_by_city_and_type(run):
    assert [row[1:] for row in run(reports.city_type_month_totals) if row[0] == 33] == [
        ("city", "омск", None, 23, 1, 1),
        ("city", "тула", None, 4, 1, 1),
        ("city_type", "омск", "Игры", 23, 1, 1),
        ("city_type", "тула", "Игры", 4, 1, 1),
        ("month", None, None, 27, 2, 1),
        ("type", None, "Игры", 27, 2, 1),
    ]


def test_identifies_new_inactive_and_duplicate_shops(run):
    assert run(reports.shop_activity) == [
        (1, 1, "active", 32, 33, 2, 53, 3),
        (2, 2, "active", 32, 33, 2, 6, 2),
        (3, 1, "new", None, None, 0, 0, 0),
        (4, 4, "inactive", 3, 3, 1, 0, 0),
    ]


def test_profiles_prices_by_category(run):
    # Games: centered sums of squares are 2000 (price) and 667.2 (quantity); cross-products sum to -470.
    assert run(prices.category_price_profile) == [
        (1, 5, 57, 10, 10, 10, approx(-470 / sqrt(2000 * 667.2))),
        (2, 2, 1, 5, 6, 7, approx(-1)),
    ]


def test_detects_item_price_outliers(run):
    assert run(prices.item_price_outliers) == [
        (OCTOBER, 33, 2, 10, 60, 2, 10, 10, "high")
    ]


def test_finds_items_without_valid_sales(run):
    assert run(coverage.never_sold_items) == [
        (30, 2, 2, True, 2),
        (99, 1, 1, False, None),
    ]


def test_reports_sales_history_coverage_by_shop(run):
    assert run(coverage.coverage_by_shop) == [
        (1, 3, 3, 1, 1, 1, 1 / 3),
        (2, 2, 2, 0, 0, 2, 0),
    ]


def test_computes_daily_data_quality_metrics(run):
    assert run(stream_daily_quality) == [
        (SPRING, 1, 0, 1, 0, 0, 1),
        (SEPTEMBER, 2, 0, 2, 0, 0, 0),
        (OCTOBER, 5, 0, 4, 1, 1, 0),
        (None, 1, 1, 0, 0, 0, 0),
    ]
