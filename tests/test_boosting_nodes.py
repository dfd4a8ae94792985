"""Compare bitset-based node lookup with per-row tree traversal."""

import numpy as np
import pytest

from salescast.models.boosting.nodes import BinnedRows, LeafFinder, NodeFinder
from salescast.models.boosting.trees import Tree


def random_tree(rng, bin_counts, depth):
    """Build a random tree, leaving about 20% of the nodes at each level unsplit."""
    tree = Tree.of_leaves(0, 1)
    frontier = np.zeros(1, int)
    for _ in range(depth):
        nodes = np.union1d(frontier[:1], frontier[rng.random(len(frontier)) < 0.8])
        features = rng.integers(0, len(bin_counts), len(nodes))
        frontier = len(tree.left) + np.arange(2 * len(nodes))
        tree = tree.split(
            nodes, features, rng.integers(0, np.take(bin_counts, features)), 1.0
        )
    return tree._replace(value=rng.normal(size=len(tree.left)))


@pytest.mark.parametrize("count", [0, 1, 1003])
@pytest.mark.parametrize("depth", [0, 1, 5, 8, 10])
def test_leaf_finder_matches_traversal_across_bin_counts(depth, count):
    rng = np.random.default_rng(depth)
    bin_counts = [1, 2, 5, 64, 65, 256, 257, 65_536]
    bins = rng.integers(0, bin_counts, (count, 8)).T.copy()
    tree = random_tree(rng, bin_counts, depth)
    np.testing.assert_array_equal(
        LeafFinder(tree, bin_counts).predict(bins), tree.predict(bins)
    )


@pytest.mark.parametrize("depth", [1, 4, 8, 9])
def test_node_finder_returns_exactly_the_rows_in_target_nodes(depth):
    rng = np.random.default_rng(depth)
    bin_counts = [7, 90, 256, 700]
    bins = rng.integers(0, bin_counts, (5001, 4)).T.copy()
    tree = random_tree(rng, bin_counts, depth)
    frontier = np.zeros(1, int)
    for _ in range(depth):
        left_children = np.sort(tree.left[frontier][tree.left[frontier] != frontier])
        frontier = np.concatenate([left_children, left_children + 1])
    target_nodes = left_children + rng.integers(0, 2, len(left_children))
    node_by_row = tree.descend(np.zeros(5001, int), bins, depth)
    row_indices, labels = NodeFinder(
        tree, target_nodes, target_nodes - target_nodes[0]
    ).find(BinnedRows(bins))
    np.testing.assert_array_equal(
        row_indices, np.flatnonzero(np.isin(node_by_row, target_nodes))
    )
    np.testing.assert_array_equal(labels, node_by_row[row_indices] - target_nodes[0])


def test_bit_planes_are_packed_once_regardless_of_split_count(monkeypatch):
    rng = np.random.default_rng(0)
    bin_counts = [256] * 3
    original_packbits = np.packbits
    calls = []
    bins = rng.integers(0, 256, (3, 1000), np.uint8)
    monkeypatch.setattr(
        np, "packbits", lambda flags: calls.append(flags) or original_packbits(flags)
    )
    binned_rows = BinnedRows(bins)
    for tree in (random_tree(rng, bin_counts, 8) for _ in range(10)):
        np.testing.assert_array_equal(
            LeafFinder(tree, bin_counts).predict(binned_rows), tree.predict(bins)
        )
    assert len(calls) == 3 * 8
