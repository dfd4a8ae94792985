import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.llm.quality.label_model import LabelModel
from salescast.llm.quality.labellers import LABELLERS, with_votes
from salescast.llm.quality.scorer import QualityScorer
from salescast.llm.queries import quality_scores, read_table
from salescast.sources.workspace import create_local_df
from tests.llm.support import documents, documents_from_texts, stored
from tests.support import to_pandas, to_sorted_tuples

CLEAN_TEXT = (
    "We sat by the old mill, and a dog ran up to us. It had no name, so we gave it one."
)


def test_label_model_estimates_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.8, 0.7, 0.9, 0.55])
    accuracy_on_bad = np.array([0.9, 0.6, 0.85, 0.75, 0.5])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = LabelModel.from_counts(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose(model.accuracy_on_good, accuracy_on_good, atol=0.02)
    np.testing.assert_allclose(model.accuracy_on_bad, accuracy_on_bad, atol=0.02)

    single_vote_df = create_local_df(spark, [([-1, 0, 0, 0, 0],)], "votes array<int>")
    posterior = single_vote_df.select(model.posterior(F.col("votes"))).first()[0]
    assert posterior == pytest.approx(0.7 * 0.05 / (0.7 * 0.05 + 0.3 * 0.9), abs=0.02)


def test_labellers_flag_their_target_defects(spark):
    # Synthetic test data, deliberately low quality.
    clean_text = f"{CLEAN_TEXT} {CLEAN_TEXT}"
    texts = [
        clean_text,
        clean_text.upper(),
        clean_text.replace(" ", " | "),
        "again " * 50,
        "Too short.",
    ]
    votes = dict(
        to_sorted_tuples(with_votes(documents_from_texts(spark, texts), LABELLERS))
    )
    assert [votes[text] for text in texts] == [
        [1, 1, 1, 1, 1, 1],
        [1, -1, 1, 1, -1, -1],
        [-1, 1, 1, -1, -1, 1],
        [1, 1, -1, -1, -1, -1],
        [0, 0, 0, 0, 0, 0],
    ]


def test_scorer_agrees_with_held_out_manual_labels(spark, medium):
    scored_pdf = to_pandas(quality_scores(spark, medium)).merge(
        stored(medium, "labels").to_pandas()
    )
    assert scored_pdf.kept[scored_pdf.quality == 1].mean() > 0.98
    assert scored_pdf.kept[scored_pdf.quality == 0].mean() < 0.1


def test_handles_edge_case_rows_and_column_name_collisions(spark, small):
    # Synthetic test data, deliberately low quality.
    edge_case_docs = documents_from_texts(
        spark, [None, "", " \n", "BUY!! NOW!! " * 100_000]
    ).select("doc_id", "text")
    scorer = QualityScorer.fit(
        read_table(spark, small).select("doc_id", "text").union(edge_case_docs)
    )
    scored_df = scorer.score(
        edge_case_docs.union(edge_case_docs).withColumn("kept", F.lit("own"))
    )
    rows = to_sorted_tuples(scored_df.select("doc_id", "kept", "quality_score"))
    assert rows[::2] == rows[1::2] and rows[::2][:3] == [
        (doc_id, False, 0) for doc_id in range(3)
    ]
    assert rows[-1][1] is False


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents_from_texts(
        spark, [CLEAN_TEXT + " So it goes." * (i % 3) + f" Day {i}." for i in range(30)]
    )
    assert QualityScorer.fit(docs).score(docs).filter("kept").count() == 30


def test_fit_and_score_handle_empty_input(spark):
    scorer = QualityScorer.fit(documents(spark, []))
    assert scorer.score(documents(spark, [])).collect() == []
    assert (
        scorer.score(documents_from_texts(spark, ["any text"])).first().quality_score
        == 0.5
    )
