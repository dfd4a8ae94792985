from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescast.llm.jaccard.join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from salescast.llm.jaccard.rtree import candidates
from salescast.llm.jaccard.shingles import count_vector, shingle_sets
from salescast.llm.queries import near_copies
from salescast.llm.queries_sql import NEAR_DUPLICATES_SQL
from tests.llm.support import (
    documents,
    query_documents,
    documents_from_texts,
    random_words,
    reference_connected_components,
    stored,
)
from tests.support import assert_same_rows, to_sorted_tuples


def reference_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    scored_pairs = (
        (i, j, Fraction(len(a & b), len(a | b))) for (i, a), (j, b) in pairs if a and b
    )
    return {
        (i, j): float(similarity)
        for i, j, similarity in scored_pairs
        if similarity >= threshold
    }


def make_near_duplicate_texts(seed):
    """Generate chains of edited near-duplicates, texts with a shared prefix, and unrelated texts."""
    rng, texts = Random(seed), []
    for length in (12, 40, 66, 130, 260):
        variants = [random_words(rng, length)]
        for _ in range(40):
            variant = list(rng.choice(variants))
            offset = rng.randrange(length)
            variant[offset : offset + rng.randint(0, 3)] = random_words(
                rng, rng.randint(0, 3)
            )
            variants.append(variant)
        texts += variants
    shared_prefix = random_words(rng, 60)
    texts += [shared_prefix + random_words(rng, rng.randint(6, 30)) for _ in range(40)]
    texts += [random_words(rng, 50) for _ in range(40)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@search_settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \n\xa0", max_size=40), min_size=2),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed_sets = [
        set(shingles) for shingles in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    reference_sets = [reference_shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


def search(sets, roots=None):
    nodes = np.arange(len(sets))
    all_true = np.ones(len(sets), bool)
    tile = {
        "node": nodes,
        "root": nodes if roots is None else np.array(roots),
        "size": np.array([len(shingles) for shingles in sets]),
        "point": np.array([count_vector(shingles) for shingles in sets], object),
        "is_member": all_true,
        "is_probe": all_true,
    }
    return set(zip(*candidates(Fraction(3, 4), tile)))


def test_rtree_has_no_false_negatives_and_prunes_most_dissimilar_pairs():
    sets = [
        shingles
        for shingles in shingle_sets(pa.array(make_near_duplicate_texts(0)), 5)
        if len(shingles)
    ]
    similar_pairs = set(
        reference_similar_pairs([set(shingles) for shingles in sets], 0.75)
    )
    candidate_pairs = search(sets)
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 2 * len(
        similar_pairs
    )
    assert search(sets, roots=[7] * len(sets)) == set()


def test_pruning_bound_holds_when_counts_saturate():
    large_set = np.arange(1000, dtype=np.int64)
    assert search([large_set, large_set[:900]]) == {(0, 1)}


@pytest.mark.parametrize("width, threshold, block_size", [(5, 0.75, 8), (2, 0.9, 1024)])
def test_clusters_match_brute_force(spark, width, threshold, block_size):
    texts = make_near_duplicate_texts(width)
    sets = [reference_shingles(text, width) for text in texts]
    root_by_node = reference_connected_components(
        range(len(sets)), reference_similar_pairs(sets, Fraction(str(threshold)))
    )
    result_df = find_near_duplicates(
        documents_from_texts(spark, texts), width, threshold, block_size
    ).drop("row_key")
    assert to_sorted_tuples(result_df) == [
        (node, len(sets[node]), root, node == root)
        for node, root in root_by_node.items()
    ]


def test_similarity_join_matches_brute_force(spark):
    texts = [*make_near_duplicate_texts(3), None, None]
    sets = [reference_shingles(text) for text in texts]
    similar_pairs = reference_similar_pairs(sets, 0.75)
    class_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        documents_from_texts(spark, texts), block_size=16
    )
    expected_pairs = [
        (*ids, similarity)
        for ids, similarity in similar_pairs.items()
        if set(ids) <= set(class_ids)
    ]
    assert to_sorted_tuples(pairs_df) == expected_pairs
    degrees = [
        sum(doc_id in pair for pair in similar_pairs) for doc_id in range(len(texts))
    ]
    assert to_sorted_tuples(members_df) == list(
        zip(range(len(texts)), class_ids, degrees)
    )


def test_near_copies_query_matches_reference_sql(spark, medium):
    assert_same_rows(
        near_copies(spark, medium), query_documents(stored(medium), NEAR_DUPLICATES_SQL)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = " ".join(random_words(Random(0), 100_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "Too short")]
    rows += [(5, "too  SHORT"), (None, "too short")]
    rows += [
        (6, "a b c d e f g"),
        (7, "a b c d e f g h"),
        (8, "k l m n o p"),
        (9, "k l m n o p q"),
    ]
    rows += [
        (10, long_text),
        (11, "new opening " + long_text),
        (12, "twice"),
        (12, "twice"),
        (7, "same id"),
    ]
    docs = documents(spark, rows).withColumns(
        {"size": F.lit(0), "row_key": F.lit("own")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        (row[0], (row[1] or "")[:7]) for row in to_sorted_tuples(deduplicated_df)
    ] == [
        *[(1, ""), (2, ""), (3, " \n"), (4, "Too sho"), (6, "a b c d"), (7, "same id")],
        *[(8, "k l m n"), (9, "k l m n"), (10, long_text[:7]), (12, "twice")],
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
