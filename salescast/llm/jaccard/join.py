"""Find similar document pairs and group them into connected components.

Each document is represented by its set of ``width``-word shingles after ASCII lowercasing. A
shorter document forms a single shingle, and one with no words has an empty set and matches nothing.
Two documents are linked if their Jaccard similarity is at least ``threshold``. Documents with
identical sets form an equivalence class, which enters the join once regardless of its size.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.components import connected_components, with_roots
from salescast.llm.jaccard.buckets import (
    build_bucket_entries,
    filter_candidate_sets,
    meets_threshold,
)
from salescast.llm.jaccard.rtree import candidates
from salescast.llm.jaccard.shingles import indexable_set, set_profile
from salescast.llm.rows import select_rows_by_key, row_key, with_fields
from salescast.llm.steps import stored_steps
from salescast.llm.tiles import replicate_to_tiles, map_tiles
from salescast.operators.joins import join_lookup
from salescast.sources.workspace import Scratch, materialize

WIDTH = 5
THRESHOLD = 0.75
BLOCK_SIZE = 1024

# A set takes one extra block slot per this many shingles, so blocks of large sets stay bounded.
_SHINGLES_PER_PLACE = 4096


def _min_row_key() -> Column:
    """Aggregate to the ``row_key`` with the smallest id, ordering null ids last."""
    return F.min(F.struct(F.col("row_key.doc_id").isNull(), "row_key"))["row_key"]


class _SimilarityIndex:
    """Index that groups identical shingle sets into classes and buckets those that may match."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        block_size: int,
        scratch: Scratch,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word and a threshold above 0, up to 1."
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.block_size = block_size

        texts = docs.select("doc_id", "text")
        keyed = texts.select(row_key().alias("row_key"), "text")
        profiles = scratch.hold(with_fields(keyed, set_profile(width)).drop("text"))
        self.documents = profiles.drop("witnesses")
        self.classes = scratch.hold(
            profiles.dropna(subset="fingerprint")
            .groupBy("fingerprint", "size")
            .agg(_min_row_key().alias("row_key"), F.count("*").alias("copies"))
        )
        candidate_sets = scratch.hold(
            filter_candidate_sets(self.classes, profiles, self.threshold)
        )
        self.sets = scratch.hold(
            with_fields(select_rows_by_key(texts, candidate_sets), indexable_set(width))
            .drop("text")
            .withColumn("node", F.monotonically_increasing_id())
        )
        self.entries = build_bucket_entries(self.sets, self.threshold, scratch)

    def links(self, entries: DataFrame) -> DataFrame:
        """Query each bucket's R-trees with entries flagged ``probes`` and verify the candidates.

        Entries with the same ``root`` are not compared. Pairs have ``left`` and ``right`` structs.
        """
        load = 1 + F.col("size") / _SHINGLES_PER_PLACE
        tiles = replicate_to_tiles(entries, load, self.block_size)
        with_points = tiles.join(self.sets.select("node", "point"), "node")
        search = partial(candidates, self.threshold)
        pairs = map_tiles(
            with_points, search, "left_node bigint, right_node bigint"
        ).distinct()
        for side in ("left", "right"):
            set_struct = F.struct("doc_id", "fingerprint", "size", "shingles").alias(
                side
            )
            join_key = f"{side}_node"
            pairs = pairs.join(
                self.sets.select(F.col("node").alias(join_key), set_struct), join_key
            )
        overlap = F.size(F.array_intersect("left.shingles", "right.shingles"))
        size_sum = F.col("left.size") + F.col("right.size")
        matches = pairs.filter(
            meets_threshold(overlap, size_sum, self.threshold / (1 + self.threshold))
        )
        return matches.withColumn("similarity", overlap / (size_sum - overlap))


def _mark_probe_entries(entries: DataFrame) -> DataFrame:
    """Flag entries outside their bucket's largest component as probes."""
    sizes = entries.groupBy("bucket", "root").count()
    largest = sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("main")
    )
    joined = join_lookup(entries, largest, ["bucket"])
    return joined.withColumn("probes", F.col("root") != F.col("main")).drop("main")


def _find_component_roots(index: _SimilarityIndex, scratch: Scratch) -> DataFrame:
    """Find the component ``root`` of each indexed ``fingerprint`` without computing every edge.

    The first pass probes each bucket with its leader, connecting a near-duplicate cluster in about
    one comparison per member. The second pass probes with the members still outside the bucket's
    largest component. Any skipped pair is already in the same component.
    """

    def find_components(entries: DataFrame) -> DataFrame:
        return connected_components(
            index.links(entries).select("left_node", "right_node"), scratch
        )

    entries = index.entries.withColumn("root", F.col("node"))
    leader_components = find_components(entries.withColumnRenamed("leads", "probes"))
    non_leaders = scratch.hold(
        with_roots(entries.filter(~F.col("leads")), leader_components)
    )
    cross_edges = index.links(scratch.hold(_mark_probe_entries(non_leaders))).select(
        "left_node", "right_node"
    )
    components = connected_components(
        leader_components.union(scratch.hold(cross_edges)), scratch
    )
    return with_roots(
        index.sets.select("fingerprint", F.col("node").alias("root")), components
    )


def find_near_duplicates(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group near-duplicate documents into connected components of the similarity graph.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its component), ``kept`` (whether it is that document) and ``row_key``. Null and blank texts are
    kept as singletons. Duplicate rows get the same result, and ``component_id`` is null only if all
    ids in the component are. Other columns are ignored, and empty input returns an empty result.
    ``block_size`` limits the number of sets per R-tree and does not affect the result.
    """
    with stored_steps(docs.sparkSession) as scratch:
        index = _SimilarityIndex(docs, width, threshold, block_size, scratch)
        class_roots = _find_component_roots(index, scratch).join(
            index.classes, "fingerprint"
        )
        representatives = class_roots.groupBy("root").agg(
            _min_row_key().alias("keeper")
        )
        remapped = join_lookup(class_roots, representatives, ["root"]).select(
            "fingerprint", "keeper"
        )
        canonical_lookup = index.classes.join(remapped, "fingerprint", "left").select(
            "fingerprint", F.coalesce("keeper", "row_key").alias("keeper")
        )
        canonical_key = F.coalesce("keeper", "row_key")
        return materialize(
            join_lookup(index.documents, canonical_lookup, ["fingerprint"]).select(
                "row_key.doc_id",
                F.col("size").alias("n_shingles"),
                canonical_key["doc_id"].alias("component_id"),
                (canonical_key == F.col("row_key")).alias("kept"),
                "row_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one document per ``find_near_duplicates`` group, with all original columns."""
    return select_rows_by_key(
        docs, find_near_duplicates(docs, width, threshold).filter("kept")
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes, and each document's class membership.

    Pairs have ``left_id``, ``right_id`` and ``similarity``; a class is identified by its smallest
    id. Membership has ``doc_id``, ``class_id`` and ``n_links``, the number of other documents
    matched directly. A cluster of n distinct near-duplicates yields about n * n / 2 pairs, so
    ``find_near_duplicates`` is much cheaper when only the groups are needed. Edge cases such as
    nulls and duplicate rows are handled as in that function.
    """
    with stored_steps(docs.sparkSession) as scratch:
        index = _SimilarityIndex(docs, width, threshold, block_size, scratch)
        all_probes = index.entries.withColumns(
            {"root": F.col("node"), "probes": F.lit(True)}
        )
        side_cols = (
            F.col(side).dropFields("shingles").alias(side) for side in ("left", "right")
        )
        edges = scratch.hold(index.links(all_probes).select(*side_cols, "similarity"))
        ids = F.sort_array(F.array("left.doc_id", "right.doc_id"))
        pairs = edges.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )

        endpoints = edges.select("left.fingerprint", "right.fingerprint").toDF(
            "own", "fingerprint"
        )
        neighbor_counts = (
            endpoints.union(endpoints.select("fingerprint", "own"))
            .join(index.classes, "fingerprint")
            .groupBy(F.col("own").alias("fingerprint"))
            .agg(F.sum("copies").alias("partners"))
        )
        classes = index.classes.join(neighbor_counts, "fingerprint", "left").select(
            "fingerprint",
            F.col("row_key.doc_id").alias("class_id"),
            (F.zeroifnull("partners") + F.col("copies") - 1).alias("n_links"),
        )
        members = join_lookup(index.documents, classes, ["fingerprint"]).select(
            "row_key.doc_id",
            F.coalesce("class_id", "row_key.doc_id").alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )
        return materialize(pairs), materialize(members)
