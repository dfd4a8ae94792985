import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salescast.llm.language import MAX_LANGUAGES, identify_language, learn_dictionaries
from salescast.llm.queries import document_languages
from tests.llm.support import documents, documents_from_texts, stored
from tests.support import to_pandas, to_sorted_tuples

ENGLISH = (
    "the weather was fine and the children played in the garden until the evening came"
)
GERMAN = "das wetter war schön und die kinder spielten im garten bis der abend kam"
DICTIONARIES = {"de": f" {GERMAN} ".encode(), "en": f" {ENGLISH} ".encode()}


def predict_languages(docs, dictionaries):
    predictions_df = identify_language(docs, dictionaries)
    return [
        row[1:]
        for row in to_sorted_tuples(
            predictions_df.select("doc_id", "lang_pred", "rejected", "score")
        )
    ]


def test_classifies_held_out_documents_without_label_leakage(spark, medium, tmp_path):
    docs_pdf = stored(medium).to_pandas()
    held_out = docs_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    mislabelled_pdf = docs_pdf.assign(lang=docs_pdf.lang.mask(held_out, "xx"))
    pq.write_table(
        pa.Table.from_pandas(mislabelled_pdf), tmp_path / "documents.parquet"
    )

    result_pdf = docs_pdf.merge(
        to_pandas(document_languages(spark, str(tmp_path))), on="doc_id"
    )
    assert result_pdf.held_out.equals(held_out) and set(result_pdf.lang_pred) == set(
        docs_pdf.lang
    )
    assert (result_pdf.lang == result_pdf.lang_pred)[held_out].mean() > 0.97
    assert result_pdf.score.between(0, 1).all() and result_pdf.rejected.mean() < 0.02


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = [
        None,
        "",
        "12 + 3 — €",
        "THE CHILDREN PLAYED!",
        GERMAN + " " + ENGLISH * 20_000,
        "qqq",
    ]
    docs = documents_from_texts(spark, texts).withColumn("Score", F.lit("own"))
    predictions = predict_languages(docs.union(docs), DICTIONARIES)
    assert (
        predictions[::2] == predictions[1::2]
        and predictions[:6] == [("und", True, 0)] * 6
    )
    assert [row[:2] for row in predictions[6::2]] == [
        ("en", False),
        ("en", False),
        ("de", True),
    ]


def test_single_language_must_outperform_no_dictionary_baseline(spark):
    predictions = predict_languages(
        documents_from_texts(spark, [ENGLISH, "zzz qqq"]), {"en": DICTIONARIES["en"]}
    )
    assert [row[:2] for row in predictions] == [("en", False), ("en", True)]


def test_training_uses_only_labelled_texts_with_letters(spark):
    rows = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (2, GERMAN.title(), "de"),
        (3, "other", None),
    ]
    rows += [(4, None, "fr"), (5, "1", "es")]
    assert learn_dictionaries(documents(spark, rows)) == DICTIONARIES


def test_learns_dictionary_when_all_texts_are_duplicates(spark):
    docs = spark.range(100_000).select(
        F.lit("en").alias("lang"), F.lit(ENGLISH).alias("text")
    )
    assert learn_dictionaries(docs, texts_per_language=5) == {"en": DICTIONARIES["en"]}


def test_training_and_prediction_handle_empty_input(spark):
    assert learn_dictionaries(documents(spark, [])) == {}
    assert predict_languages(documents_from_texts(spark, [ENGLISH]), {}) == [
        ("und", True, 0)
    ]
    assert predict_languages(documents(spark, []), DICTIONARIES) == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="different values"):
        learn_dictionaries(
            documents(spark, [(1, "a", str(i)) for i in range(MAX_LANGUAGES + 1)])
        )
