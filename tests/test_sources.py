"""Tests for input folders, CSV I/O, submissions and scratch storage."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from salescast.plans.forecasts import last_month_submission
from salescast.plans.preparation import training_table
from salescast.sources import schemas
from salescast.sources.csv_files import read_csv, read_csv_inferred, write_csv
from salescast.sources.folders import Inputs, Outputs
from salescast.sources.workspace import (
    Scratch,
    materialize,
    shared_folder,
    create_local_df,
)
from tests.support import assert_same_rows, settings, to_sorted_tuples

EDGE_CASE_STRINGS = st.one_of(st.none(), st.text(), st.text('",\\\r\n\t #\0\ufeffa'))


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            EDGE_CASE_STRINGS, st.integers(-(2**63), 2**63 - 1), EDGE_CASE_STRINGS
        ),
        min_size=30,
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, rows):
    schema = {"first": "string", "id": "bigint", "last": "string"}
    df = create_local_df(spark, rows, schemas.to_ddl(schema))
    path = f"{Scratch(spark).path}/rows.csv"
    write_csv(df, path)
    assert_same_rows(read_csv(spark, path, schema), df)


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "test.csv").write_text("\ufeffitem_id,ID,note,shop_id\r\n7,1,x,NA\r\n")
    (tmp_path / "sales_train.csv").write_text(
        "item_cnt_day,date,date_block_num,shop_id,item_id,item_price\n-1.0,02.01.2021,0,5,7,NaN\n"
    )
    inputs = Inputs(spark, str(tmp_path))
    assert to_sorted_tuples(inputs.requests) == [(1, None, 7)]
    assert to_sorted_tuples(inputs.sales) == [(date(2021, 1, 2), 0, 5, 7, None, -1.0)]
    inferred = read_csv_inferred(spark, str(tmp_path / "sales_train.csv"))
    assert [dtype for _, dtype in inferred.dtypes[:3]] == ["double", "string", "int"]


def test_missing_or_malformed_input_raises(spark, tmp_path):
    (tmp_path / "shops.csv").write_text("shop_id\n1\n")
    (tmp_path / "sample_submission.csv").write_text("ID\nseven\n")
    inputs = Inputs(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="sales_train"):
        inputs.declared("sales_train")
    with pytest.raises(ValueError, match="shop_name"):
        inputs.declared("shops")
    with pytest.raises(PySparkException, match="id is not a bigint: seven"):
        inputs.template.collect()


def test_multi_file_csv_requires_matching_headers(spark, tmp_path):
    (folder := tmp_path / "forecast_requests").mkdir()
    (folder / "a.csv").write_text("id,shop_id,item_id\n1,2,3\n")
    (folder / "b.csv").write_text("id,shop_id,item_id\n4,5,6\n")
    assert to_sorted_tuples(Inputs(spark, str(tmp_path)).requests) == [
        (1, 2, 3),
        (4, 5, 6),
    ]
    (folder / "c.csv").write_text("id,item_id,shop_id\n7,9,8\n")
    with pytest.raises(Exception, match="header does not conform"):
        Inputs(spark, str(tmp_path)).requests.collect()


def test_csv_and_parquet_inputs_produce_same_results(spark, awkward, tmp_path):
    parquet_inputs = Inputs(spark, awkward)
    csv_inputs = Inputs(spark, str(tmp_path))
    for name in (
        "sales_train",
        "shops",
        "item_catalog",
        "item_categories",
        "late_sales",
    ):
        write_csv(parquet_inputs.stored(name), str(tmp_path / f"{name}.csv"))
    assert_same_rows(
        training_table(spark, str(tmp_path)), training_table(spark, awkward)
    )
    assert_same_rows(csv_inputs.late_sales.dropna(), parquet_inputs.late_sales.dropna())


@pytest.mark.parametrize("single_file", [False, True])
def test_submission_has_header_and_is_sorted_by_id(
    spark, awkward, tmp_path, single_file
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = to_sorted_tuples(
            last_month_submission(spark, awkward, str(tmp_path), single_file)
        )
    part_files = sorted((tmp_path / "submissions" / "last_month").glob("*.csv"))
    written_rows = []
    for part_file in part_files:
        header, *rows = csv.reader(part_file.read_text().splitlines())
        assert header == ["ID", "item_cnt_month"] and '"' not in part_file.read_text()
        written_rows += [
            (int(key), float(units) if units else None) for key, units in rows
        ]
    assert written_rows == result and (410, None) in written_rows
    assert (len(part_files) == 1) == single_file


def test_does_not_overwrite_paths_not_written_by_a_job(spark, tmp_path):
    (tmp_path / "shops.csv").write_text("shop_id,shop_name\n")
    with pytest.raises(FileExistsError):
        Outputs(spark, str(tmp_path)).write_csv("shops.csv", spark.range(1))
    assert (tmp_path / "shops.csv").is_file()


def test_materialize_writes_to_shared_folder(spark):
    folder = Path(shared_folder(spark).removeprefix("file:"))
    for uri in materialize(spark.range(3)).inputFiles():
        assert Path(uri.removeprefix("file://")).is_relative_to(folder)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
