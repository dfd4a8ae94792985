"""Find near-duplicate embeddings with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, high cosine similarity is equivalent to small Euclidean distance. Each hash table
projects the vectors onto a few Gaussian directions and quantizes each projection into cells;
vectors that match in every cell share a bucket. Exact cosine similarity is only computed within a
bucket.

Identical vectors are deduplicated before comparison. Vectors that differ only by noise form a core,
a clique that takes just one similarity check per vector to verify. The remaining vectors that share
a bucket are compared in tiles, which emit one count and one edge per vector rather than all pairs.
Hash tables are processed in passes, so only a few tables' shuffle files are on disk at a time,
regardless of how many tables the target recall requires.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.components import (
    connected_components,
    find_component_roots,
    with_roots,
)
from salescast.llm.steps import stored_steps
from salescast.llm.texts import as_lists
from salescast.llm.tiles import (
    Tile,
    replicate_to_tiles,
    map_tiles,
    membership_fingerprint,
)
from salescast.operators.joins import join_lookup
from salescast.sources.workspace import Scratch, materialize

# Cell width, as a multiple of the distance between two vectors at the similarity threshold.
_CELL_WIDTH = 5.0

_VECTORS_AT_ONCE = 1024

# Upper bound on the rounding error of a double-precision cosine similarity.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class StableHashing:
    """LSH with enough tables to find a pair at exactly ``threshold`` with probability ``recall``.

    More similar pairs have higher recall. Each additional projection reduces collisions between
    unrelated vectors to about a quarter and requires about 20% more tables. Lowering
    ``tables_per_pass`` uses less disk at the cost of more scans and does not affect the result.
    """

    threshold: float = 0.98
    recall: float = 0.999
    projections: int = 12
    seed: int = 0
    tables_per_pass: int = 20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.recall < 1 and self.projections > 0
        ):
            raise ValueError(
                "Threshold and recall lie between 0 and 1; projections are positive."
            )
        if self.tables_per_pass < 1:
            raise ValueError("A pass needs at least one table.")

    @property
    def tables(self) -> int:
        """Number of tables, based on the per-projection collision probability at the threshold."""
        tail = (
            (1 - math.exp(-(_CELL_WIDTH**2) / 2)) * math.sqrt(2 / math.pi) / _CELL_WIDTH
        )
        p_collision = math.erf(_CELL_WIDTH / math.sqrt(2)) - tail
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(p_collision**self.projections))
        )

    @property
    def passes(self) -> list[range]:
        """Tables for each pass, assigned round-robin because early tables keep the most buckets."""
        num_passes = math.ceil(self.tables / self.tables_per_pass)
        return [range(start, self.tables, num_passes) for start in range(num_passes)]

    def codes(self, vectors: pa.Array, tables: range | None = None) -> pa.Array:
        """Compute each vector's bucket code in the given hash tables (all tables by default)."""
        tables = tables or range(self.tables)
        shape = (self.tables, self.projections)
        rows = vectors.to_numpy(zero_copy_only=False)
        dims = vectors.value_lengths().to_numpy()
        width = _CELL_WIDTH * math.sqrt(2 - 2 * self.threshold)
        codes = np.empty((len(rows), len(tables)), np.int64)
        for dim in np.unique(dims):
            rng = np.random.default_rng([self.seed, dim])
            directions = rng.standard_normal((dim, *shape)).take(tables, axis=1) / width
            offsets = rng.random(shape).take(tables, axis=0)
            hash_coefficients = rng.integers(1 << 62, size=self.projections)
            indices = np.flatnonzero(dims == dim)
            for batch in np.array_split(
                indices, math.ceil(len(indices) / _VECTORS_AT_ONCE)
            ):
                cells = np.floor(
                    np.tensordot(_l2_normalize(rows[batch]), directions, 1) + offsets
                )
                codes[batch] = cells.astype(np.int64) @ hash_coefficients
        return as_lists(np.full(len(rows), len(tables)), codes.ravel())


def _l2_normalize(vectors: Sequence[np.ndarray]) -> np.ndarray:
    """L2-normalize vectors in double precision, rescaling first to avoid overflow when squaring."""
    matrix = np.stack(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_tile_vectors(threshold: float, tile: Tile) -> tuple[np.ndarray, ...]:
    """Return the node id, tile-local root and match count of each matched vector in the tile."""
    members = np.flatnonzero(tile["is_member"])
    probes = np.flatnonzero(tile["is_probe"])
    vectors = _l2_normalize(tile["embedding"])
    is_match = vectors[members] @ vectors[probes].T >= threshold
    is_match &= tile["core"][members, None] != tile["core"][probes]
    if tile["probes_meet_twice"][0]:
        is_ordered = tile["node"][members, None] < tile["node"][probes]
        is_match &= is_ordered | ~tile["probes"][members, None]
    # Count each pair only in the first hash table where it collides.
    for buckets in np.stack(tile["earlier_buckets"]).T:
        is_match &= buckets[members, None] != buckets[probes]

    match_counts = np.zeros(len(vectors), np.int64)
    match_counts[members] += is_match @ tile["copies"][probes]
    match_counts[probes] += tile["copies"][members] @ is_match
    src, dst = is_match.nonzero()
    roots = tile["node"][find_component_roots(members[src], probes[dst], len(vectors))]
    return tuple(
        values[match_counts > 0] for values in (tile["node"], roots, match_counts)
    )


def _fingerprint() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if either is invalid."""
    vector = F.col("embedding")
    low = F.array_min(vector)
    high = F.array_max(vector)
    has_no_nulls = F.col("label").isNotNull() & (
        F.size(F.array_compact(vector)) == F.size(vector)
    )
    is_finite = (low > -math.inf) & (high < math.inf)
    hashes = (F.xxhash64(F.lit(seed), "label", vector) for seed in range(2))
    return F.when(
        has_no_nulls & is_finite & ((low != 0) | (high != 0)), F.array(*hashes)
    )


def _get_colliding_entries(
    points: DataFrame, lsh: StableHashing, tables: range, scratch: Scratch
) -> DataFrame:
    """Return ``bucket``, ``table_no`` and ``node`` for entries in buckets with multiple vectors.

    Most buckets are singletons, so they are filtered out first by shuffling only counts. Hash codes
    are computed twice rather than stored because they can take more space than the vectors.
    """

    @F.arrow_udf("array<bigint>")
    def hash_udf(embeddings: pa.Array) -> pa.Array:
        return lsh.codes(embeddings, tables)

    blocking_key = F.xxhash64("label", F.size("embedding")).alias("kind")
    hashed = points.select(
        "node", blocking_key, hash_udf.asNondeterministic()("embedding").alias("codes")
    )
    table_no = F.col("pos") * tables.step + tables.start
    entries = hashed.select("node", "kind", F.posexplode("codes")).select(
        F.xxhash64("kind", table_no, "col").alias("bucket"),
        table_no.alias("table_no"),
        "node",
    )
    bucket_sizes = entries.groupBy("bucket").count()
    collision_buckets = scratch.hold(
        bucket_sizes.filter(F.col("count") > 1).select("bucket")
    )
    return scratch.hold(entries.join(collision_buckets, "bucket", "semi"))


def _build_candidate_buckets(
    points: DataFrame, lsh: StableHashing, scratch: Scratch
) -> DataFrame:
    """Return the entries of buckets with multiple vectors, with the bucket size as ``count``.

    Buckets with identical members are deduplicated, keeping the one from the earliest table.
    """
    with Scratch(points.sparkSession) as temp_scratch:
        pass_dfs = (
            _get_colliding_entries(points, lsh, tables, temp_scratch)
            for tables in lsh.passes
        )
        collisions = reduce(DataFrame.union, pass_dfs)
        unique_buckets = (
            collisions.groupBy("bucket", "table_no")
            .agg(membership_fingerprint().alias("members"), F.count("*").alias("count"))
            .groupBy("members", "count")
            .agg(F.min_by("bucket", "table_no").alias("bucket"))
        )
        return scratch.hold(
            join_lookup(collisions, unique_buckets, ["bucket"], "inner")
        )


def _assign_cores(
    points: DataFrame, large_buckets: DataFrame, threshold: float
) -> DataFrame:
    """Return each ``node`` near the pivot of its largest bucket, with that pivot as its ``core``.

    A vector must be within half the threshold angle of the pivot, which guarantees that any two
    vectors in the same core match.
    """

    @F.arrow_udf("double")
    def cosine(embeddings: pa.Array, pivots: pa.Array) -> pa.Array:
        pairs = zip(
            *(array.to_numpy(zero_copy_only=False) for array in (embeddings, pivots))
        )
        return pa.array([np.dot(*_l2_normalize(pair)) for pair in pairs], pa.float64())

    largest_bucket = F.max_by("bucket", F.struct("count", "bucket")).alias("bucket")
    members = points.join(large_buckets.groupBy("node").agg(largest_bucket), "node")
    pivot = F.min_by(F.struct("node", "embedding"), F.xxhash64("embedding")).alias(
        "pivot"
    )
    return (
        join_lookup(members, members.groupBy("bucket").agg(pivot), ["bucket"])
        .filter(
            cosine("embedding", "pivot.embedding")
            > math.sqrt((1 + threshold) / 2) + _ROUNDING
        )
        .select("node", F.col("pivot.node").alias("core"), "copies")
    )


def _with_probe_flags(
    entries: DataFrame, large_buckets: DataFrame, cores: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add each bucket's majority core, if any, as ``main`` and flag other entries as ``probes``.

    A vector without a core is assigned its own singleton core.
    """
    core_groups = large_buckets.join(cores, "node").groupBy("bucket", "count", "core")
    majority_cores = core_groups.agg(F.count("*").alias("inside")).filter(
        "2 * inside > count"
    )
    main_cores = scratch.hold(
        majority_cores.select("bucket", F.col("core").alias("main"))
    )
    return (
        entries.join(cores.drop("copies"), "node", "left")
        .join(main_cores, "bucket", "left")
        .withColumn("core", F.coalesce("core", "node"))
        .withColumn("probes", ~F.col("core").eqNullSafe(F.col("main")))
    )


def _build_core_edges(cores: DataFrame) -> DataFrame:
    """Build an edge from each core vector to its pivot, counting all other members as matches."""
    totals = cores.groupBy("core").agg(F.sum("copies").alias("total"))
    match_count = (F.col("total") - F.col("copies")).alias("links")
    return join_lookup(cores, totals, ["core"]).select(
        "node", F.col("core").alias("other"), match_count
    )


def _build_similarity_edges(
    points: DataFrame, lsh: StableHashing, block_size: int, scratch: Scratch
) -> DataFrame:
    """Build (``node``, ``other``) edges per tile and core, with new match counts in ``links``."""
    collisions = _build_candidate_buckets(points, lsh, scratch)
    bucket_by_table = F.map_from_entries(F.collect_list(F.struct("table_no", "bucket")))
    node_buckets = collisions.groupBy("node").agg(bucket_by_table.alias("buckets"))
    candidates = scratch.hold(
        points.select("node", "embedding", "copies").join(node_buckets, "node")
    )
    large_buckets = collisions.filter(F.col("count") > block_size)
    cores = scratch.hold(_assign_cores(candidates, large_buckets, lsh.threshold))
    entries = _with_probe_flags(collisions.drop("count"), large_buckets, cores, scratch)

    # For tables where a vector had no collision, use its node id as a unique placeholder bucket.
    earlier_tables = F.slice(F.sequence(F.lit(0), "table_no"), 1, F.col("table_no"))
    earlier_buckets = F.transform(
        earlier_tables, lambda i: F.coalesce(F.col("buckets")[i], "node")
    )
    # If every entry in a bucket is a probe, tiles below the diagonal duplicate those above it.
    probes_repeat = F.col("main").isNotNull() | (
        F.col("member_block") == F.col("probe_block")
    )

    def run_pass(tables: range) -> DataFrame:
        tiles = (
            replicate_to_tiles(
                entries.filter(F.col("table_no").isin(*tables)), F.lit(1), block_size
            )
            .filter(probes_repeat | (F.col("member_block") < F.col("probe_block")))
            .join(candidates, "node")
            .withColumns(
                {"earlier_buckets": earlier_buckets, "probes_meet_twice": probes_repeat}
            )
            .drop("buckets", "main")
        )
        compare = partial(_compare_tile_vectors, lsh.threshold)
        return scratch.hold(
            map_tiles(tiles, compare, "node bigint, other bigint, links bigint")
        )

    return reduce(DataFrame.union, map(run_pass, lsh.passes), _build_core_edges(cores))


def near_duplicate_vectors(
    vectors: DataFrame, lsh: StableHashing = StableHashing(), block_size: int = 1024
) -> DataFrame:
    """Match rows (``vec_id``, ``embedding``, ``label``) by equal label and high cosine similarity.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it directly
    matches), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    that id is its own). Pairs below the threshold never match.

    A row has no matches if its label is null or its vector is null, empty, all zeros, or contains a
    null or non-finite value. Vectors of different dimensions never match. Duplicate rows match each
    other and get the same result. ``component_id`` is null only if every id in the component is
    null. Other columns are ignored, and empty input produces an empty result. Buckets are compared
    in blocks of about ``block_size`` vectors, which bounds memory without affecting the result.
    """
    df = vectors.select(
        "vec_id", "label", "embedding", _fingerprint().alias("fingerprint")
    )
    with stored_steps(vectors.sparkSession) as scratch:
        points = scratch.hold(
            df.dropna(subset="fingerprint")
            .groupBy("fingerprint", "label", "embedding")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        edges = _build_similarity_edges(points, lsh, block_size, scratch)
        components = connected_components(edges.select("node", "other"), scratch)
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = with_roots(points.withColumn("root", F.col("node")), components)
        min_ids = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
        assignments = join_lookup(
            nodes.join(degrees, "node", "left"), min_ids, ["root"]
        ).select(
            "fingerprint",
            "component_id",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n"),
        )
        result = df.join(assignments, "fingerprint", "left").select(
            "vec_id",
            F.zeroifnull("n").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id"))
        return materialize(result.withColumn("kept", is_canonical))
