"""An R-tree over count vectors (Zhang, Wu, Wang and Xing, 2020).

In each hash bin, the overlap of two sets is at most the smaller of their counts, so the sum of the
element-wise minima bounds their total overlap. The upper corner of a node's bounding box gives the
same bound for every set in its subtree, letting a search prune nodes whose bound is too low.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import product

import numpy as np

from salescast.llm.tiles import Tile

_FAN_OUT = 8

# Number of coordinates compared per batch; limits a search's working memory.
_STEP_CELLS = 1 << 22

_MIXED = -1


@dataclass(frozen=True)
class Boxes:
    """One R-tree level: points at the leaf level, or bounding boxes of child nodes above it.

    Each box stores its upper ``corner``, its ``smallest`` and ``largest`` set size, and the
    component ``root`` shared by all of its sets (``_MIXED`` if their roots differ).
    """

    corner: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    root: np.ndarray

    def parents(self) -> "Boxes":
        """Build the parent level."""
        starts = np.arange(0, len(self.root), _FAN_OUT)
        min_root = np.minimum.reduceat(self.root, starts)
        max_root = np.maximum.reduceat(self.root, starts)
        return Boxes(
            np.maximum.reduceat(self.corner, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.where(min_root == max_root, min_root, _MIXED),
        )


class CountTree:
    """An R-tree bulk-loaded bottom-up from points presorted so likely neighbors are adjacent."""

    def __init__(self, points: Boxes):
        self.levels = [points]
        while len(self.levels[0].root) > _FAN_OUT:
            self.levels.insert(0, self.levels[0].parents())

    def search(
        self, probes: Boxes, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (probe, point) index pairs in different components that may meet the threshold."""
        num = threshold.numerator
        denom = threshold.denominator
        count_overflow = probes.largest - probes.corner.sum(axis=1, dtype=np.int64)
        probe_idx = np.arange(len(probes.root))
        box_idx = np.zeros_like(probe_idx)
        for level in self.levels:
            children = (box_idx[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            exists = children < len(level.root)
            probe_idx = probe_idx.repeat(_FAN_OUT)[exists]
            box_idx = children[exists]
            size = probes.largest[probe_idx]
            min_overlap = -(-num * (size + level.smallest[box_idx]) // (num + denom))
            may_match = probes.root[probe_idx] != level.root[box_idx]
            may_match &= np.minimum(size, level.largest[box_idx]) >= min_overlap
            probe_idx = probe_idx[may_match]
            box_idx = box_idx[may_match]
            min_overlap = min_overlap[may_match]

            bound = count_overflow[probe_idx]
            batch_size = max(_STEP_CELLS // level.corner.shape[1], 1)
            for start in range(0, len(probe_idx), batch_size):
                batch = slice(start, start + batch_size)
                minima = np.minimum(
                    probes.corner[probe_idx[batch]], level.corner[box_idx[batch]]
                )
                bound[batch] += minima.sum(axis=1, dtype=np.uint32)
            probe_idx = probe_idx[bound >= min_overlap]
            box_idx = box_idx[bound >= min_overlap]
        return probe_idx, box_idx


def _fold_count_vectors(tile: Tile, rows: np.ndarray, num_bins: int) -> Boxes:
    """Fold equal-length count vectors down to ``num_bins`` dimensions."""
    counts = np.frombuffer(b"".join(tile["point"][rows]), np.uint8).reshape(
        len(rows), -1, num_bins
    )
    folded = np.minimum(counts.sum(axis=1, dtype=np.uint32), 255).astype(np.uint8)
    return Boxes(folded, tile["size"][rows], tile["size"][rows], tile["root"][rows])


def candidates(threshold: Fraction, tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Index a tile's members, query with its probes, and return each pair's min and max node id."""
    order = np.lexsort([tile["size"], tile["root"]])
    lengths = np.array([len(point) for point in tile["point"][order]])
    is_member = tile["is_member"][order]
    is_probe = tile["is_probe"][order]
    pairs = [np.empty((2, 0), np.int64)]
    for member_length, probe_length in product(
        set(lengths[is_member]), set(lengths[is_probe])
    ):
        members = order[is_member & (lengths == member_length)]
        probes = order[is_probe & (lengths == probe_length)]
        num_bins = min(member_length, probe_length)
        tree = CountTree(_fold_count_vectors(tile, members, num_bins))
        probe_idx, member_idx = tree.search(
            _fold_count_vectors(tile, probes, num_bins), threshold
        )
        pairs.append(np.stack([probes[probe_idx], members[member_idx]]))
    nodes = tile["node"][np.concatenate(pairs, axis=1)]
    return nodes.min(axis=0), nodes.max(axis=0)
