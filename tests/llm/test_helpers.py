from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from salescast.llm.components import connected_components
from salescast.llm.rows import select_rows_by_key, row_key, sample_texts
from salescast.llm.texts import Words, iter_slices
from salescast.llm.tiles import replicate_to_tiles, map_tiles
from salescast.sources.workspace import Scratch, materialize, create_local_df
from tests.llm.support import (
    documents,
    documents_from_texts,
    reference_connected_components,
)
from tests.support import get_final_plan, settings, to_sorted_tuples

SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


def test_finds_connected_components_across_partitions(spark):
    nodes = Random(1).sample(range(1000), 120)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], leaf) for leaf in nodes[61:]),
        (5000, 5000),
    ]
    edges_df = create_local_df(spark, edges, "a bigint, b bigint").repartition(8)
    with settings(spark, SMALL_BATCH_CONF), Scratch(spark) as scratch:
        actual = to_sorted_tuples(connected_components(edges_df, scratch))
    expected = reference_connected_components([*nodes, 5000], edges)
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_each_probe_member_pair_occurs_in_exactly_one_bounded_tile(spark):
    rows = [(1, node, node % 3 == 0) for node in range(90)] + [
        (2, 0, True),
        (3, 0, False),
    ]
    entries_df = create_local_df(
        spark, rows, "bucket bigint, node bigint, probes boolean"
    )

    def enumerate_pairs(tile):
        pairs = list(
            product(tile["node"][tile["is_probe"]], tile["node"][tile["is_member"]])
        )
        return *np.array(pairs, np.int64).reshape(-1, 2).T, np.full(
            len(pairs), len(tile["node"])
        )

    with settings(spark, SMALL_BATCH_CONF):
        tiles_df = replicate_to_tiles(entries_df, F.lit(1), 10)
        pair_rows = to_sorted_tuples(
            map_tiles(
                tiles_df, enumerate_pairs, "probe bigint, member bigint, rows bigint"
            )
        )
    assert Counter(row[:2] for row in pair_rows) == Counter(
        product(range(0, 90, 3), range(90))
    )
    assert max(row[2] for row in pair_rows) < 40


def test_select_rows_by_key_distinguishes_texts_with_same_id_and_matches_null_id(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None), (2, "a")]
    )
    keys_df = documents(spark, [(1, "a"), (None, None)]).select(
        row_key().alias("row_key")
    )
    assert [row[:2] for row in to_sorted_tuples(select_rows_by_key(docs, keys_df))] == [
        (1, "a"),
        (None, None),
    ]


def test_select_rows_by_key_shuffles_documents_once(spark):
    docs = materialize(documents_from_texts(spark, "abc"))
    keys_df = materialize(docs.select(row_key().alias("row_key")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_final_plan(select_rows_by_key(docs, keys_df)).count(
                "Exchange hashpartitioning"
            )
            == 2
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents_from_texts(
        spark, [f"text {i % 300}" for i in range(400)] + [None, ""]
    )
    sample = to_sorted_tuples(sample_texts(docs, 20))
    assert len(set(sample)) == 20 and sample == to_sorted_tuples(
        sample_texts(docs.repartition(5), 20)
    )


def test_sample_is_unaffected_by_duplicates(spark):
    def make_corpus(num_rows):
        return spark.range(num_rows).selectExpr("concat('text ', id % 30) AS text")

    sample = to_sorted_tuples(sample_texts(make_corpus(100_000), 20))
    assert len(sample) == 20 and sample == to_sorted_tuples(
        sample_texts(make_corpus(30), 20)
    )


def test_words_are_split_on_ascii_whitespace_only():
    words = Words.of(pa.array(["skipped", " a\tb\x0ba ", None, "", "x\xa0y\x1fz"])[1:])
    assert words.vocabulary.take(words.entry).to_pylist() == [
        "a",
        "b",
        "a",
        "x\xa0y\x1fz",
    ]
    assert words.counts.tolist() == [3, 0, 0, 1] and words.text_no.tolist() == [
        0,
        0,
        0,
        3,
    ]


def test_iter_slices_preserves_order_without_splitting_texts():
    texts = ["a" * 7, None, "b" * 30, "c", "d" * 9]
    batches = [batch.to_pylist() for batch in iter_slices(pa.array(texts), 10)]
    assert sum(batches, []) == texts and len(batches) == 3
