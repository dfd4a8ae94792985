"""Tests for the physical plan properties that let jobs scale with data volume."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from salescast.operators.cleaning import median_prices
from salescast.operators.joins import join_lookup
from salescast.operators.monthly import build_monthly_labels
from salescast.plans import audit, coverage, preparation, prices, reports
from salescast.plans.forecasts import predict_last_month_baseline
from salescast.plans.sales_steps import sales_with_category_name
from salescast.sources.folders import Inputs
from tests.support import assert_same_rows, get_final_plan, make_sales_df, settings

# Makes a few thousand rows behave like a table that is too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "50",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_training_data_uses_one_pruned_scan_and_one_shuffle(spark, small):
    inputs = Inputs(spark, small)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            preparation.fit_codes(inputs).attach(build_monthly_labels(inputs.sales))
        )
    assert plan.count("sales_train") == plan.count("Exchange hashpartitioning") == 1
    assert (
        "LessThan(item_cnt_day,1001.0)" in plan
        and "LessThan(item_price,300000.0)" in plan
    )
    assert "sale_date" not in plan and "item_name" not in plan
    assert plan.count("Join ") == 2


def test_last_month_filter_is_pushed_down(spark, small):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(predict_last_month_baseline(Inputs(spark, small)))
    assert "EqualTo(date_block_num,33)" in plan


@pytest.mark.parametrize(
    "job",
    [
        preparation.item_features,
        preparation.item_name_codes,
        prices.median_price_by_group,
        prices.item_price_outliers,
        prices.category_price_profile,
        coverage.request_coverage,
        coverage.pair_history,
        reports.shop_activity,
        reports.city_type_month_totals,
    ],
)
def test_plan_has_no_single_partition_cross_join_broadcast_or_python_udf(
    spark, awkward, job
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(job(spark, awkward))
    assert re.findall("SinglePartition|Cartesian|Broadcast[A-Z]|EvalPython", plan) == []


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_join_to_aggregate_splits_skewed_partition(spark, how):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 60_000, 1, 8).withColumn("key", skewed_key)
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(
            join_lookup(df, df.groupBy("key").count(), ["key"], how)
        )


def test_corr_matrix_uses_one_scan_and_one_codegen_aggregate(spark, small):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(audit.corr_matrix(spark, small))
    before_shuffle = plan.split("Exchange ")[1]
    assert plan.count("FileScan") == plan.count("Exchange ") == 1
    assert "partial_" in before_shuffle and "Generate" not in before_shuffle
    assert "*(1) HashAggregate" in before_shuffle
    assert re.findall("Cartesian|Broadcast[A-Z]|EvalPython", plan) == []


@pytest.mark.parametrize(
    "job, scans",
    [
        (prices.median_price_by_group, 1),
        (audit.box_stats, 1),
        (audit.sales_audit_report, 5),
    ],
)
def test_no_redundant_sales_scans(spark, small, monkeypatch, job, scans):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans.append(get_final_plan(job(spark, small)))
    assert "".join(plans).count("sales_train") == scans


def written_plans(monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


def test_catalog_join_avoids_shuffle_when_small_and_sort_when_large(spark, awkward):
    assert "hashpartitioning" not in get_final_plan(
        reports.sales_with_category(spark, awkward)
    )
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(reports.sales_with_category(spark, awkward))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_category_name_lookup_uses_shuffled_hash_joins(spark, awkward):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(sales_with_category_name(spark, awkward))
    assert plan.count("ShuffledHashJoin") == 2 and "Sort" not in plan


def test_monthly_totals_use_bounded_partitions_without_sorting(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr("salescast.operators.ordering.TASK_ROWS", 2)
    num_rows = build_monthly_labels(Inputs(spark, awkward).sales).count()
    plans = written_plans(monkeypatch)
    with settings(spark, LARGE_DATA_CONF):
        totals = reports.city_type_month_totals(spark, awkward)
        plan = totals._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count(f", {num_rows}), REPARTITION_BY_NUM") == 2
        and plan.count("Exchange ") == 3
    )
    assert "Sort" not in plans[-1] + plan


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_ranking_parallelism_scales_with_input_size(spark, monkeypatch, tasks_per_core):
    monkeypatch.setattr("salescast.operators.ordering.TASK_ROWS", 100)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    sales = make_sales_df(
        spark, [(None, 0, 0, item, 9.0, 1.0) for item in range(100 * num_tasks)]
    )
    by_partition = (
        median_prices(sales).filter("median_price = 9").groupBy(F.spark_partition_id())
    )
    sizes = [size for _, size in by_partition.count().collect()]
    assert sum(sizes) == 100 * num_tasks and max(sizes) < 150


def test_item_quartile_lookup_uses_shuffled_hash_join(spark, awkward):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(prices.item_price_outliers(spark, awkward))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def assert_sales_repartitioned_before_aggregation(spark, folder, monkeypatch, job):
    monkeypatch.setattr("salescast.operators.ordering.TASK_ROWS", 1)
    num_tasks = max(
        Inputs(spark, folder).sales.count(), spark.sparkContext.defaultParallelism
    )
    plans = written_plans(monkeypatch)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        job(spark, folder)
    [sales_plan] = [plan for plan in plans if "sales_train" in plan]
    after_shuffle, shuffle_and_scan = sales_plan.split("Exchange hashpartitioning")
    assert f", {num_tasks}), REPARTITION_BY_NUM" in shuffle_and_scan
    assert "Aggregate" in after_shuffle and "Aggregate" not in shuffle_and_scan


def test_sales_aggregation_parallelism_scales_with_input_size(
    spark, awkward, monkeypatch
):
    job = reports.city_type_month_totals
    assert_sales_repartitioned_before_aggregation(spark, awkward, monkeypatch, job)


def test_price_count_parallelism_scales_with_input_size(spark, awkward, monkeypatch):
    sales = Inputs(spark, awkward).sales
    job = prices.median_price_by_group
    assert_same_rows(median_prices(sales, counting_tasks=5), median_prices(sales))
    assert_sales_repartitioned_before_aggregation(spark, awkward, monkeypatch, job)
