import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.llm.mixing import OUTPUT_COLUMNS, mix_sources, build_round_robin_schedule
from salescast.llm.queries import curriculum_mix
from salescast.sources.workspace import create_local_df
from tests.llm.support import documents, stored
from tests.support import to_pandas, settings, to_sorted_tuples


def schedule(spark, *knots):
    return create_local_df(
        spark, knots, "source string, progress double, weight double"
    )


def make_equal_length_documents(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark,
        [(doc_id, "two words", None, source) for doc_id, source in enumerate(sources)],
    )


def test_positions_follow_inverse_cdf_of_source_weights(spark):
    ramp_knots = [("up", 0, 0), ("up", 1, 2)]
    constant_knots = [("level", 0.3, 1)]
    delayed_knots = [("late", 0.5, 0), ("late", 1, 4)]
    docs = make_equal_length_documents(spark, up=50, level=50, late=50)
    mix = to_pandas(
        mix_sources(
            docs,
            schedule(spark, *ramp_knots, *constant_knots, *delayed_knots),
            budget_share=1,
        )
    )
    quantiles = (np.arange(50) + 0.5) / 50
    expected = {
        "up": np.sqrt(quantiles),
        "level": quantiles,
        "late": (1 + np.sqrt(quantiles)) / 2,
    }
    for source, positions in expected.items():
        np.testing.assert_allclose(mix.position[mix.source == source], positions)
    assert mix.position.is_monotonic_increasing and mix.doc_id.is_unique


def test_excess_budget_of_capped_sources_is_redistributed_regardless_of_partitioning(
    spark,
):
    # Of the 180-word budget, a is allocated 90 but capped at 20; b then gets 107 but is capped at 80.
    docs = make_equal_length_documents(spark, a=5, b=20, c=35)
    schedule_df = schedule(spark, ("a", 0, 3), ("b", 0, 2), ("c", 0, 1))
    mix = to_pandas(mix_sources(docs, schedule_df))
    by_source = mix.groupby("source")
    assert (
        by_source.target.first().tolist()
        == by_source["size"].sum().tolist()
        == [20, 80, 80]
    )
    assert mix.groupby("doc_id").size().max() == 2
    assert all(group.epoch.is_monotonic_increasing for _, group in by_source)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert to_pandas(mix_sources(docs.repartition(5), schedule_df)).equals(mix)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None, None, "a"),
        (2, " \n", None, "a"),
        (3, "x " * 100_000, None, "unlisted"),
    ]
    rows += [
        (4, "a b", None, None),
        (4, "a b", None, None),
        (None, "a\xa0b c", None, None),
    ]
    extra_columns = {name: F.lit("own") for name in ("Position", "key", "row", "a.b")}
    docs = documents(spark, rows).withColumns(extra_columns)
    mix = to_pandas(
        mix_sources(docs, schedule(spark, ("a", 0, 1), (None, 0, 1)), keep_unused=True)
    )
    assert list(mix.columns) == [
        "doc_id",
        "text",
        "lang",
        "source",
        "key",
        "row",
        "a.b",
        *OUTPUT_COLUMNS,
    ]
    assert mix["size"].tolist() == [2] * 6 + [0, 0, 100_000]
    assert mix.copies.tolist() == [2] * 6 + [0] * 3 and set(mix.key) == {"own"}
    assert mix.position.isna().tolist() == [False] * 6 + [True] * 3


def test_weight_ramps_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "x", None, source) for source in ("b", None, "B", "é")]
    )
    initial_weights_df = (
        build_round_robin_schedule(docs)
        .filter("progress = 0")
        .select("source", "weight")
    )
    assert dict(to_sorted_tuples(initial_weights_df)) == {
        "B": 4,
        "b": 0.5,
        "é": 1.5,
        None: 4,
    }


def test_empty_input_returns_empty_result(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, build_round_robin_schedule(docs)).count() == 0


@pytest.mark.parametrize("knot", [(2, 1), (0, -1), (0, float("nan")), (None, 1)])
def test_rejects_invalid_schedule(spark, knot):
    with pytest.raises(ValueError, match="schedule"):
        mix_sources(
            make_equal_length_documents(spark, a=1), schedule(spark, ("a", *knot))
        )


def test_curriculum_mix_meets_per_source_targets(spark, medium):
    mix = to_pandas(curriculum_mix(spark, medium)).set_index("doc_id").sort_index()
    texts = stored(medium).to_pandas().set_index("doc_id").sort_index().text
    assert mix["size"].tolist() == [len(text.encode().split()) for text in texts]
    by_source = mix.groupby("source")
    targets = by_source.target.first()
    assert targets.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
    assert (mix.taken <= 2 * mix["size"]).all()
    target_per_weight = (targets / np.resize([3, 1, 2], len(targets)))[
        targets < 2 * by_source["size"].sum()
    ]
    assert target_per_weight.min() == pytest.approx(target_per_weight.max())
