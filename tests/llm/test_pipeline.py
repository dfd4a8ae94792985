from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from salescast.llm.queries import read_table
from salescast.llm.queries_sql import EXACT_DUPLICATES_SQL, NEAR_DUPLICATES_SQL
from salescast.llm.rows import with_stored_order
from salescast.sources.workspace import materialize
from tests.llm.support import query_documents, stored
from tests.support import get_final_plan, to_sorted_tuples


def ids(table):
    return table["doc_id"].to_pylist()


def get_kept_doc_ids(sql, table):
    return {
        row["doc_id"] for row in query_documents(table, sql).to_pylist() if row["kept"]
    }


def test_each_stage_processes_previous_stage_output(spark, small, tmp_path):
    rows = stored(small).to_pylist()
    longest_doc = max(rows, key=lambda row: row["n_chars"])
    injected_texts = [
        None,
        "",
        "12 34",
        longest_doc["text"] + " one more",
        longest_doc["text"] * 3,
    ]
    rows += [
        dict(longest_doc, doc_id=900 + i, text=text)
        for i, text in enumerate(injected_texts)
    ]
    rows += [rows[0], {}]
    colliding_columns = dict.fromkeys(
        ["score", "rejected", "kept", "size", "document"], "own"
    )
    table = pa.Table.from_pylist([row | colliding_columns for row in rows])
    pq.write_table(table, tmp_path / "documents.parquet")

    docs = read_table(spark, str(tmp_path))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.toArrow())
    lang_filtered, exact_deduped, near_deduped, mixed, encoded = stage_outputs

    assert all(
        output.column_names == table.column_names for output in stage_outputs[:-1]
    )
    assert not {None, 900, 901, 902} & set(ids(lang_filtered)) and len(
        lang_filtered
    ) > 0.95 * len(table)
    assert sorted(ids(exact_deduped)) == sorted(
        get_kept_doc_ids(EXACT_DUPLICATES_SQL, lang_filtered)
    )
    assert sorted(ids(near_deduped)) == sorted(
        get_kept_doc_ids(NEAR_DUPLICATES_SQL, exact_deduped)
    )
    assert {903, 904} <= set(ids(exact_deduped)) - set(ids(near_deduped))
    assert set(Counter(ids(mixed)).values()) == {1, 2} and set(ids(mixed)) < set(
        ids(near_deduped)
    )
    assert sorted(ids(encoded)) == sorted(ids(mixed)) and all(
        encoded["round_trip"].to_pylist()
    )
    assert sorted(encoded["sequence_no"].to_pylist()) == list(range(len(mixed)))
    curriculum_df = corpus_pipeline.mix_by_curriculum(
        spark, spark.createDataFrame(near_deduped), ""
    )
    assert ids(encoded.sort_by("sequence_no")) == ids(curriculum_df.toArrow())


def test_write_order_is_restored_without_a_shuffle(spark, tmp_path):
    # Later files hold more rows, so Spark reads them first.
    df = spark.range(0, 4000, 1, 4).filter("id % 4 <= id div 1000")
    df = df.selectExpr("id", "'own' AS _metadata", "'own' AS count", "'own' AS place")
    df.write.option("maxRecordsPerFile", 600).parquet(str(tmp_path / "sorted"))
    indexed_df = with_stored_order(
        spark.read.parquet(str(tmp_path / "sorted")), "place"
    )
    assert (
        indexed_df.columns == df.columns
        and "hashpartitioning" not in get_final_plan(indexed_df)
    )
    assert to_sorted_tuples(indexed_df.select("place", "id")) == list(
        enumerate(r.id for r in df.collect())
    )
    assert to_sorted_tuples(
        with_stored_order(df, "place").select("place").distinct()
    ) == [(None,)]


def test_failed_build_resumes_from_checkpoint_and_changed_input_triggers_rebuild(
    spark, tmp_path, monkeypatch
):
    def run_build():
        return to_sorted_tuples(
            corpus_pipeline.build(spark, str(tmp_path), str(tmp_path / "out"))
        )

    def write_input(*doc_ids):
        pq.write_table(pa.table({"doc_id": doc_ids}), tmp_path / "documents.parquet")

    odd_id_stage = Mock(wraps=lambda spark, docs, folder: docs.filter("doc_id % 2 = 1"))
    large_id_stage = Mock(
        wraps=lambda spark, docs, folder: docs.filter("doc_id > 1"), side_effect=OSError
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("odd", odd_id_stage), ("large", large_id_stage)]
    )
    write_input(1, 2, 3)
    with pytest.raises(OSError):
        run_build()

    large_id_stage.side_effect = None
    assert run_build() == [(3,)] and odd_id_stage.call_count == 1
    write_input(1, 2, 5)
    assert run_build() == [(5,)] and odd_id_stage.call_count == 2


def test_empty_input_returns_empty_result(spark, small, tmp_path):
    pq.write_table(stored(small).slice(0, 0), tmp_path / "documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "piece_ids" in result_df.columns and result_df.count() == 0
