"""Test that streaming jobs neither lose nor duplicate rows across restarts and new input files."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from salescast.models.forecaster import Forecaster
from salescast.models.linear import LinearModel
from salescast.operators.dimensions import CODES
from salescast.plans.fitting import batch_score
from salescast.plans.preparation import fit_codes
from salescast.sources import landing, schemas, workspace
from salescast.sources.folders import Inputs
from salescast.sources.tables import KeyedTable
from salescast.streaming import jobs, jobs_sql, updates
from tests.support import assert_same_rows, run_duckdb, to_sorted_tuples, write_table

UPSERT_STREAMS = {
    "stream_monthly_sales": "sales_train",
    "stream_daily_quality": "sales_train",
    "stream_request_coverage": "sales_train",
    "stream_corrected_totals": "late_sales",
}
STREAMS = {**UPSERT_STREAMS, "stream_enrich_sales": "sales_train"}


class IncrementalInput:
    """A copy of an input directory with one table delivered incrementally as six files."""

    def __init__(self, source_dir, base_dir, table):
        self.folder = str(base_dir / "in")
        self.output = str(base_dir / "out")
        self.landing = base_dir / "in" / f"{table}.parquet"
        self.landing.mkdir(parents=True)
        self.rows = pq.read_table(Path(source_dir) / self.landing.name)
        for path in Path(source_dir).iterdir():
            if path.name != self.landing.name:
                (base_dir / "in" / path.name).write_bytes(path.read_bytes())

    def deliver(self, *file_indices):
        for index in file_indices:
            pq.write_table(
                self.rows[index::6], staging_path := self.landing / ".in-transit"
            )
            staging_path.rename(self.landing / f"piece-{index}.parquet")


@pytest.mark.parametrize("name", STREAMS)
def test_restart_processes_only_new_files(spark, awkward, tmp_path, name):
    source = IncrementalInput(awkward, tmp_path, STREAMS[name])
    for file_indices in [(), (5, 2, 3), (), (0, 4, 1)]:
        source.deliver(*file_indices)
        result_df = getattr(jobs, name)(spark, source.folder, source.output)
        assert_same_rows(
            result_df, run_duckdb(source.folder, getattr(jobs_sql, name.upper()))
        )


@pytest.mark.parametrize(
    "written", [False, True], ids=["before the write", "after the write"]
)
@pytest.mark.parametrize("name", UPSERT_STREAMS)
def test_recovers_from_mid_batch_failure(
    spark, awkward, tmp_path, monkeypatch, name, written
):
    job = getattr(jobs, name)
    original_upsert = KeyedTable.upsert

    def fail_on_second_batch(table, df, version=None, delete_if=None):
        if version != 2 or written:
            original_upsert(table, df, version, delete_if)
        if version == 2:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_on_second_batch)
        job(spark, awkward, str(tmp_path))
    expected = run_duckdb(awkward, getattr(jobs_sql, name.upper()))
    assert_same_rows(job(spark, awkward, str(tmp_path)), expected)


def test_running_stream_processes_new_files_and_cleans_up_scratch_dir(
    spark, awkward, tmp_path
):
    source = IncrementalInput(awkward, tmp_path, "late_sales")
    first_commit = Path(
        source.output, "checkpoints", "corrected_totals", "commits", "0"
    )
    job_args = spark, source.folder, source.output
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor() as pool:
        patch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "scratch"))
        future = pool.submit(jobs.stream_corrected_totals, *job_args, every="1 second")
        source.deliver(0)
        deadline = time.monotonic() + 120
        while not (
            first_commit.exists() or future.done() or time.monotonic() > deadline
        ):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert_same_rows(
        future.result(), run_duckdb(source.folder, jobs_sql.STREAM_CORRECTED_TOTALS)
    )
    assert list((tmp_path / "scratch").iterdir()) == []


@pytest.mark.parametrize(
    "file_name", [None, "day.parquet"], ids=["single file", "in a folder"]
)
def test_rejects_modified_input_file_with_same_size(spark, tmp_path, file_name):
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    path = tmp_path / "sales_train.parquet" / (file_name or "")
    write_table(
        input_dir, "sales_train", [(None, 0, 1, 1, 9.5, 3.0)], file_name=file_name
    )
    original_size = path.stat().st_size
    jobs.stream_monthly_sales(spark, input_dir, output_dir)
    write_table(
        input_dir, "sales_train", [(None, 0, 1, 1, 9.5, 5.0)], file_name=file_name
    )
    assert path.stat().st_size == original_size
    with pytest.raises(ValueError, match="has changed"):
        jobs.stream_monthly_sales(spark, input_dir, output_dir)


def test_streams_partitioned_input_in_place_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "BACKLOG_BATCHES", 1)
    monkeypatch.setattr(landing, "BATCH_BYTES", 100)
    file_schema = {
        name: dtype for name, dtype in schemas.SALES.items() if name != "shop_id"
    }
    output_dir = tmp_path / "out"

    def write_partition(day, shop_id, units):
        partition_dir = tmp_path / "sales_train" / f"day={day}" / f"shop_id={shop_id}"
        write_table(partition_dir, "part", [(None, 0, 1, 9.5, units)], file_schema)
        return partition_dir / "part.parquet"

    def run_stream():
        return to_sorted_tuples(
            jobs.stream_monthly_sales(spark, str(tmp_path), str(output_dir))
        )

    write_partition(1, 7, 2.0)
    write_partition(1, 8, 1.0)
    assert run_stream() == [(0, 7, 1, 2, 1), (0, 8, 1, 1, 1)]
    one_year_ago = time.time() - 365 * 86_400
    os.utime(write_partition(2, 7, 3.0), (one_year_ago, one_year_ago))
    assert run_stream() == [(0, 7, 1, 5, 2), (0, 8, 1, 1, 1)]
    assert len(list(output_dir.glob("checkpoints/*/commits/[0-9]*"))) == 3
    assert not (output_dir / "sales_train_pieces").exists()


def test_corrections_read_records_once_unless_sum_would_lose_precision(spark, tmp_path):
    records = KeyedTable(
        spark, str(tmp_path / "records"), schemas.LATE_SALES, ["record_id"]
    )
    totals = KeyedTable(
        spark,
        str(tmp_path / "sum"),
        updates.ITEM_MONTH_TOTALS_SCHEMA,
        updates.ITEM_MONTH_KEY,
    )
    original_merged, read_calls = records._merged, []
    records._merged = lambda *args: read_calls.append(1) or original_merged(*args)

    def apply_corrections(version, *corrections):
        sent_at = datetime(2023, 11, version)
        rows = [
            (record_id, sent_at, None, 33, 1, 1, 9.5, units)
            for record_id, units in corrections
        ]
        batch_df = workspace.create_local_df(
            spark, rows, schemas.to_ddl(schemas.LATE_SALES)
        )
        read_calls.clear()
        updates.correct_totals(records, totals, batch_df, version)
        return to_sorted_tuples(totals.read())[0][2:], len(read_calls)

    assert apply_corrections(1, (1, 3.0), (2, 1.0)) == ((2, 4), 1)
    assert apply_corrections(2, (2, -1e30)) == ((2, -1e30), 1)
    assert apply_corrections(3, (2, 2.0)) == ((2, 5), 2)


def test_existing_stream_ignores_newly_saved_model(spark, awkward, tmp_path):
    constant_model = LinearModel(tuple(CODES), 1.0, (0.0,) * 4)
    encodings = fit_codes(Inputs(spark, awkward))
    model_dir = str(tmp_path / "models")
    for run_id in (1, 2):
        Forecaster(encodings, replace(constant_model, intercept=float(run_id))).save(
            model_dir
        )
        write_table(
            tmp_path,
            "forecast_requests",
            [(run_id, 1, 1)],
            file_name=f"{run_id}.parquet",
        )
        predictions_df = jobs.stream_score_requests(
            spark, tmp_path, tmp_path / "out", model_dir=model_dir
        )
    assert to_sorted_tuples(predictions_df) == [(1, 1, 1, 1.0), (2, 1, 1, 1.0)]


def test_each_sale_is_either_enriched_or_rejected(spark, awkward, tmp_path):
    enriched_df = jobs.stream_enrich_sales(spark, awkward, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_sales"))
    assert enriched_df.count() + rejected_df.count() == len(
        run_duckdb(awkward, "FROM sales_train")
    )
    assert len(list(tmp_path.glob("checkpoints/enriched_sales/commits/[0-9]*"))) in (
        3,
        4,
    )


def test_scoring_reuses_model_and_encodings_across_restarts(spark, awkward, tmp_path):
    source = IncrementalInput(awkward, tmp_path, "forecast_requests")
    source.deliver(0, 1, 2)
    jobs.stream_score_requests(spark, source.folder, source.output)

    write_table(source.folder, "shops", [(0, "Аксай ТК")])
    source.deliver(3, 4, 5)
    predictions_df = jobs.stream_score_requests(spark, source.folder, source.output)
    batch_scores_df = batch_score(spark, awkward).filter("row_kind = 'request'")
    expected_df = batch_scores_df.selectExpr(
        "id", "shop_id", "item_id", "prediction AS item_cnt_month"
    )
    assert_same_rows(predictions_df, expected_df)
    assert to_sorted_tuples(predictions_df.filter("item_cnt_month IS NULL")) == []
