from datetime import date

from pyspark.sql import functions as F

from salescast.functions.values import blend, clip
from salescast.operators import cleaning
from salescast.operators.activity import get_inactive_items
from salescast.operators.coverage import with_coverage
from salescast.plans.audit import sales_audit_report
from salescast.plans.prices import clean_sales, repair_price_single_donor
from salescast.sources import schemas
from salescast.sources.folders import Inputs
from salescast.sources.workspace import create_local_df
from tests.support import NAN, make_sales_df, to_sorted_tuples

DAY = date(2023, 1, 1)


def make_sale(price=10.0, quantity=1.0, month=0, shop=1, item=1, day=DAY):
    return day, month, shop, item, price, quantity


def test_value_at_outlier_threshold_is_dropped_but_not_reported(spark):
    quantities = [-1.0, 1000.0, 1001.0, 1002.0, None, NAN]
    sales_df = make_sales_df(
        spark, [make_sale(quantity=quantity) for quantity in quantities]
    )
    assert to_sorted_tuples(
        cleaning.drop_outliers(sales_df).select("item_cnt_day")
    ) == [(-1,), (1000,)]
    assert to_sorted_tuples(cleaning.outlier_values(sales_df)) == [
        ("item_cnt_day", 1002, 1)
    ]


def test_rejected_sales_list_every_failed_check(spark):
    sales_df = make_sales_df(
        spark,
        [
            make_sale(),
            make_sale(NAN, 1001.0),
            make_sale(300_000.0),
            make_sale(quantity=None),
        ],
    )
    assert to_sorted_tuples(
        cleaning.rejected_sales(sales_df).select("failed_test")
    ) == [
        ("item_cnt_day >= 1001; item_price missing",),
        ("item_cnt_day missing",),
        ("item_price >= 300000",),
    ]


def test_negative_prices_are_imputed_with_group_median(spark):
    rows = [make_sale(price) for price in (-1.0, 0.0, 10.0, 30.0)]
    rows += [
        make_sale(-1.0, item=2),
        make_sale(-1.0, item=None),
        make_sale(5.0, item=None),
    ]
    repaired_df = cleaning.repair_prices(make_sales_df(spark, rows))
    assert to_sorted_tuples(
        repaired_df.select("item_id", "item_price", "price_was_negative")
    ) == [
        (1, 0, False),
        (1, 10, False),
        (1, 20, True),
        (1, 30, False),
        (2, None, True),
        (None, 5, False),
        (None, None, True),
    ]


def test_cleaning_reconciles_row_counts_and_overwrites_partial_output(
    spark, awkward, tmp_path
):
    clean_sales(spark, awkward, str(tmp_path))
    # Simulate a partially written file from an interrupted run.
    (partial_file := tmp_path / "clean_sales" / "part-unfinished.parquet").write_text(
        "PAR1"
    )
    (unrelated_file := tmp_path / "notes.txt").write_text("not ours")

    valid_df = clean_sales(spark, awkward, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert (
        valid_df.count() + rejected_df.count() == Inputs(spark, awkward).sales.count()
    )
    assert unrelated_file.exists() and not partial_file.exists()


def test_single_donor_median_is_logged(spark, awkward, caplog):
    with caplog.at_level("INFO", "salescast"):
        repaired_df = repair_price_single_donor(spark, awkward).filter(
            "price_was_negative"
        )
    [(price,)] = to_sorted_tuples(repaired_df.select("item_price").distinct())
    assert f"item 2973: {price}" in caplog.text


def test_items_are_inactive_when_recent_sales_net_to_zero(spark):
    rows = [
        make_sale(month=20, item=1),
        make_sale(month=21, item=2),
        make_sale(quantity=-1.0, month=30, item=4),
    ]
    rows += [make_sale(month=25, item=3), make_sale(quantity=-1.0, month=26, item=3)]
    assert to_sorted_tuples(get_inactive_items(make_sales_df(spark, rows))) == [
        (1, 20, 0, 1),
        (3, 26, 2, 0),
    ]


def test_incomplete_sale_counts_as_item_history_only(spark):
    sales_df = make_sales_df(
        spark, [make_sale(), make_sale(item=3, day=None), make_sale(item=None)]
    )
    pairs = [(1, 1), (2, 1), (1, 2), (1, 3), (1, None)]
    rows = [(request_id, *pair) for request_id, pair in enumerate(pairs)]
    coverage_df = with_coverage(
        create_local_df(spark, rows, schemas.to_ddl(schemas.REQUESTS)), sales_df
    )
    expected_classes = [
        "pair_history",
        "item_only",
        "no_history",
        "item_only",
        "item_only",
    ]
    assert [row[-1] for row in to_sorted_tuples(coverage_df)] == expected_classes


def test_audit_writes_detailed_reports(spark, awkward, tmp_path):
    summary = sales_audit_report(spark, awkward, str(tmp_path)).first()
    row_counts = {
        path.name: spark.read.parquet(str(path)).count() for path in tmp_path.glob("*/")
    }
    assert row_counts == {
        "summary": 1,
        "columns": 6,
        "item_month_matrix": summary.sold_items,
        "outlier_values": 2,
        "box_stats": 4,
        "negative_prices": summary.negative_prices,
    }


def test_clip_returns_null_for_null_and_nan(spark):
    values_df = create_local_df(
        spark, enumerate([-1.0, 7.5, 25.0, None, NAN]), "no int, value double"
    )
    clipped_df = values_df.select("no", clip(F.col("value"), 0, 20))
    assert [value for _, value in to_sorted_tuples(clipped_df)] == [
        0,
        7.5,
        20,
        None,
        None,
    ]


def test_blend_returns_weighted_average(spark):
    assert (
        round(spark.range(1).select(blend(F.lit(10), F.lit(20), 0.94)).first()[0], 9)
        == 10.6
    )
