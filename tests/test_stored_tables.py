"""Tests for versioned tables and incremental merges of late-arriving sales."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salescast.operators.corrections import upsert_batch
from salescast.plans.loading import merge_monthly_sales, upsert_late_sales
from salescast.plans.loading_sql import MERGE_MONTHLY_SALES, UPSERT_LATE_SALES
from salescast.sources import schemas
from salescast.sources.folders import Inputs
from salescast.sources.tables import KeyedTable
from salescast.sources.workspace import create_local_df
from tests.support import assert_same_rows, run_duckdb, to_sorted_tuples, write_table

SCHEMA = {"key": "bigint", "value": "bigint"}


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_keyed_table_versions_match_reference_dict(spark, tmp_path, partition_by):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], partition_by, compact_after=3
    )
    rng, history = random.Random(0), [{}]
    assert to_sorted_tuples(table.read()) == []
    for step in range(8):
        keys = rng.sample([None, *range(6)], k=0 if step == 5 else 4)
        changes = {key: rng.choice([None, step, step]) for key in keys}
        changes_df = create_local_df(spark, changes.items(), schemas.to_ddl(SCHEMA))
        table.upsert(changes_df, delete_if=F.isnull("value"))
        history.append(
            {k: v for k, v in (history[-1] | changes).items() if v is not None}
        )
    for version, expected in enumerate(history[1:]):
        actual = to_sorted_tuples(table.read(as_of=version))
        assert dict(actual) == expected and len(actual) == len(expected)
    snapshots = sorted(path.name for path in tmp_path.glob("snapshots/*/"))
    assert snapshots == ["version=0", "version=3", "version=6"]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    df = spark.range(0, 4, 1, 1).withColumnRenamed("id", "key")
    table.upsert(df.withColumn("value", F.col("key")))
    with pytest.raises(PySparkException):
        table.upsert(
            df.selectExpr("key", "if(key < 3, -key, raise_error('stop')) AS value")
        )
    # Simulate a load interrupted after its files were moved into place but before it committed.
    write_table(tmp_path / "changes" / "version=1", "part-0", [(9, 9)], SCHEMA)
    assert to_sorted_tuples(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3)]

    for value in (7, 8):
        table.upsert(
            create_local_df(spark, [(0, value)], schemas.to_ddl(SCHEMA)), version=1
        )
    assert to_sorted_tuples(table.read()) == [(0, 7), (1, 1), (2, 2), (3, 3)]


def test_upsert_batch_is_idempotent_and_order_independent(spark, awkward, tmp_path):
    batches = Inputs(spark, awkward).late_sales.randomSplit([1.0] * 4, seed=1)
    table = KeyedTable(spark, str(tmp_path), schemas.LATE_SALES, ["record_id"])
    for i in (3, 1, 3, 0, 2, 1):
        upsert_batch(table, batches[i])
    assert_same_rows(table.read(), run_duckdb(awkward, UPSERT_LATE_SALES))


def test_each_run_upserts_current_input_file(spark, awkward, tmp_path):
    late_sales = pq.read_table(f"{awkward}/late_sales.parquet")
    for batch in (late_sales[300:], late_sales[:300]):
        pq.write_table(batch, tmp_path / "late_sales.parquet")
        actual = upsert_late_sales(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(actual, run_duckdb(awkward, UPSERT_LATE_SALES))


def test_incremental_merge_writes_only_affected_partitions(spark, tmp_path):
    sale_date = date(2023, 1, 1)
    folder = str(tmp_path)
    output = tmp_path / "out"

    def make_sale(record_id, sent_day, month, item_id, units):
        return (
            record_id,
            datetime(2023, 11, sent_day),
            sale_date,
            month,
            1,
            item_id,
            10.0,
            units,
        )

    def list_files():
        return {(path, path.stat().st_mtime_ns) for path in output.rglob("*.parquet")}

    def merge_and_compare():
        merged = merge_monthly_sales(spark, folder, str(output))
        assert_same_rows(merged, run_duckdb(folder, MERGE_MONTHLY_SALES))

    write_table(
        folder,
        "sales_train",
        [(sale_date, month, 1, 1, 10.0, 2.0) for month in range(30, 34)],
    )
    first_batch = [
        make_sale(1, 1, 33, 1, 5.0),
        make_sale(2, 1, 33, 2, 1.0),
        make_sale(3, 1, 31, 1, 0.0),
    ]
    write_table(folder, "late_sales", first_batch, file_name="first.parquet")
    merge_and_compare()
    old_files = list_files()
    merge_and_compare()
    assert list_files() == old_files

    corrections = [make_sale(1, 2, 32, 1, 4.0), make_sale(2, 2, 33, 2, None)]
    write_table(folder, "late_sales", corrections, file_name="second.parquet")
    merge_and_compare()
    assert list_files() > old_files
    new_files = [
        path for path, _ in list_files() - old_files if "late_records" not in path.parts
    ]
    written_partitions = {path.parent.name for path in new_files}
    assert written_partitions == {"date_block_num=32", "date_block_num=33"}


def test_merge_retains_earlier_batches_after_input_is_overwritten(spark, tmp_path):
    sale_date = date(2023, 1, 1)
    output = tmp_path / "out"

    def merge_batch(*records, compact=False):
        rows = [
            (
                record_id,
                datetime(2023, 11, sent_day),
                sale_date,
                month,
                1,
                1,
                10.0,
                units,
            )
            for record_id, sent_day, month, units in records
        ]
        write_table(tmp_path, "late_sales", rows)
        old_files = set(output.glob("merged_totals/**/*.parquet"))
        merged = merge_monthly_sales(spark, str(tmp_path), str(output), compact=compact)
        new_files = set(output.glob("merged_totals/**/*.parquet")) - old_files
        months = {int(path.parent.name.split("=")[1]) for path in new_files}
        return (
            dict(to_sorted_tuples(merged.select("date_block_num", "item_cnt_month"))),
            months,
        )

    write_table(
        tmp_path,
        "sales_train",
        [(sale_date, month, 1, 1, 10.0, 5.0) for month in (30, 31)],
    )
    assert merge_batch((1, 5, 30, 2.0), (3, 5, 32, 4.0)) == (
        {30: 7, 31: 5, 32: 4},
        {30, 31, 32},
    )
    assert merge_batch((2, 6, 31, 1.0)) == ({30: 7, 31: 6, 32: 4}, {31})
    assert merge_batch((3, 7, 31, 3.0)) == ({30: 7, 31: 9}, {31, 32})
    assert merge_batch((3, 1, 30, 50.0)) == ({30: 7, 31: 9}, set())
    assert merge_batch(compact=True) == ({30: 7, 31: 9}, {30, 31})
    assert merge_batch((1, 8, 30, 1.0)) == ({30: 6, 31: 9}, {30})
