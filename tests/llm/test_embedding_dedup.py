import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salescast.llm import embedding_dedup
from salescast.llm.embedding_dedup import StableHashing, near_duplicate_vectors
from salescast.llm.queries import embedding_duplicates
from salescast.llm.tiles import map_tiles
from salescast.sources.workspace import create_local_df
from tests.llm.support import reference_connected_components, stored
from tests.support import to_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors, labels):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    root_by_node = reference_connected_components(
        range(len(vectors)), list(zip(*adjacency.nonzero()))
    )
    return [
        (node, adjacency[node].sum() - 1, root, node == root)
        for node, root in root_by_node.items()
    ]


def test_neighbor_counts_and_clusters_match_brute_force_with_skewed_bucket(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((40, 32))
    cluster_ids = np.concatenate([np.zeros(100, int), rng.integers(40, size=200)])
    vectors = centroids[cluster_ids] + rng.standard_normal((300, 32)) * rng.uniform(
        0, 0.2, (300, 1)
    )
    vectors = np.concatenate([vectors, vectors[:20], vectors[:5] * 3])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    vectors_df = create_local_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTORS_SCHEMA,
    )
    result_df = near_duplicate_vectors(
        vectors_df, StableHashing(recall=0.999999), block_size=16
    )
    assert to_sorted_tuples(result_df) == brute_force_dedup(vectors, labels)


def test_near_identical_vectors_are_clustered_without_all_pairs_comparison(
    spark, monkeypatch
):
    comparison_counts = []

    def spy_map_tiles(tiles_df, *args):
        tiles = tiles_df.toPandas().groupby(["bucket", "member_block", "probe_block"])
        comparison_counts.extend(tiles.is_member.sum() * tiles.is_probe.sum())
        return map_tiles(tiles_df, *args)

    # Besides the duplicates, add two vectors that match them and one that matches only the second.
    angles = np.array([0.0] * 1000 + [0.12, 0.15, 0.33])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    vectors += np.random.default_rng(3).standard_normal(vectors.shape) * 1e-7
    vectors = np.concatenate([vectors, vectors[:10], vectors[-2:]])
    vectors_df = create_local_df(
        spark,
        ((i, vector, 0) for i, vector in enumerate(vectors.tolist())),
        VECTORS_SCHEMA,
    )
    monkeypatch.setattr(embedding_dedup, "map_tiles", spy_map_tiles)
    result_df = near_duplicate_vectors(
        vectors_df, StableHashing(tables_per_pass=100), block_size=64
    )
    assert to_sorted_tuples(result_df) == brute_force_dedup(
        vectors, np.zeros(len(vectors))
    )
    assert 0 < sum(comparison_counts) < 20 * len(vectors)


def test_embedding_duplicates_query_matches_brute_force(spark, medium):
    embeddings_pdf = stored(medium, "embeddings").sort_by("vec_id").to_pandas()
    expected = brute_force_dedup(
        np.stack(embeddings_pdf.embedding).astype(float),
        embeddings_pdf.label.to_numpy(),
    )
    assert to_sorted_tuples(embedding_duplicates(spark, medium)) == expected


def test_lsh_meets_target_recall_at_threshold_and_orthogonal_pairs_rarely_collide():
    rng = np.random.default_rng(1)
    anchors = l2_normalize(rng.standard_normal((3000, 64)))
    noise = rng.standard_normal((3000, 64))
    orthogonal = l2_normalize(
        noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
    )

    def compute_collision_rate(hashing, probes):
        a, b = (
            hashing.codes(pa.array(list(vectors))).to_pylist()
            for vectors in (anchors, probes)
        )
        return np.equal(a, b).any(axis=1).mean()

    at_threshold = 0.98 * anchors + math.sqrt(1 - 0.98**2) * orthogonal
    assert compute_collision_rate(StableHashing(), at_threshold) > 0.995
    assert 0.85 < compute_collision_rate(StableHashing(recall=0.9), at_threshold) < 0.95
    assert compute_collision_rate(StableHashing(), orthogonal) < 0.001


@pytest.mark.parametrize("tables_per_pass", [1, 7, 20, 1000])
def test_multi_pass_hashing_covers_each_table_once_and_matches_single_pass(
    tables_per_pass,
):
    hashing = StableHashing(tables_per_pass=tables_per_pass)
    vectors = pa.array(list(np.random.default_rng(2).standard_normal((50, 16))))
    single_pass_codes = np.array(hashing.codes(vectors).to_pylist())
    assert sorted(i for tables in hashing.passes for i in tables) == list(
        range(hashing.tables)
    )
    for tables in hashing.passes:
        assert len(tables) <= tables_per_pass
        assert (
            hashing.codes(vectors, tables).to_pylist()
            == single_pass_codes[:, tables].tolist()
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None), (14, [1.0, 0.0, 0.0], 1)]
    rows += [
        (20, [1.0, 0.0], 1),
        (20, [1.0, 0.0], 1),
        (21, [1e300, 0.0], 1),
        (None, [2.0, 0.1], 1),
    ]
    vectors_df = create_local_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"node": F.lit(0), "kept": F.lit(0)}
    )
    assert to_sorted_tuples(near_duplicate_vectors(vectors_df)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(15)),
        *[
            (20, 3, 20, True),
            (20, 3, 20, True),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ],
    ]


def test_empty_input_returns_empty_result(spark):
    assert (
        near_duplicate_vectors(create_local_df(spark, [], VECTORS_SCHEMA)).count() == 0
    )
