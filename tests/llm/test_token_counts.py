import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescast.llm.queries import token_length_histogram
from salescast.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from salescast.llm.vocabularies import BytePairs
from tests.llm.support import documents, documents_from_texts, stored
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def independent():
    """Return a reference encoder that loads the same vocabulary with the ``tokenizers`` package."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_histogram(lengths):
    def build_row(n):
        tail_lengths = lengths[lengths >= n]
        retained_tokens = np.minimum(lengths, n).sum()
        cumulative_fraction = (lengths <= n).mean()
        return (
            n,
            (lengths == n).sum(),
            len(tail_lengths),
            tail_lengths.sum(),
            retained_tokens,
            cumulative_fraction,
        )

    return [(*build_row(n), len(lengths), lengths.sum()) for n in np.unique(lengths)]


def test_histogram_statistics_match_raw_lengths(spark, small, independent):
    lengths = np.array(
        [len(independent(text)) for text in stored(small)["text"].to_pylist()]
    )
    histogram_df = token_length_histogram(spark, small)
    assert to_sorted_tuples(histogram_df) == reference_histogram(lengths)

    sorted_lengths = np.sort(lengths)
    count = len(lengths)
    quantile_indices = {
        0: 0,
        0.07: -(-7 * count // 100) - 1,
        0.5: (count - 1) // 2,
        1: -1,
    }
    assert to_sorted_tuples(length_quantiles(histogram_df, list(quantile_indices))) == [
        (quantile, sorted_lengths[index])
        for quantile, index in quantile_indices.items()
    ]
    limits = [0, int(sorted_lengths[50]), 2048, 10**9]
    assert to_sorted_tuples(truncated_totals(histogram_df, limits)) == [
        (
            n,
            np.minimum(lengths, n).sum(),
            np.maximum(lengths - n, 0).sum(),
            (lengths > n).sum(),
        )
        for n in limits
    ]


def test_histogram_handles_edge_case_texts_and_column_name_collisions(
    spark, independent
):
    texts = [
        None,
        "",
        "same",
        "same",
        "<|endoftext|>",
        "long text " * 30_000,
        "é " * 5000,
    ]
    docs_df = documents_from_texts(spark, texts).withColumn("n_tokens", F.lit("own"))
    lengths = np.array([len(independent(text)) for text in texts])
    assert to_sorted_tuples(
        length_histogram(docs_df, BytePairs.load())
    ) == reference_histogram(lengths)


def test_long_whitespace_runs_match_reference_encoding(independent):
    tokenizer = BytePairs.load()
    text = "a" + "\n" * 60_001 + "b" + " \n" * 30_000 + " c" + "\n" * 2001
    assert tokenizer.encode(text) == independent(text)
    assert len(tokenizer.encode(" " * 1_200_000 + "x" * 1_200_000)) > 1_200_000


def test_empty_input_yields_empty_histogram_and_zero_totals(spark):
    histogram_df = length_histogram(documents(spark, []), BytePairs.load())
    assert histogram_df.count() == 0
    assert to_sorted_tuples(length_quantiles(histogram_df, [0.5])) == [(0.5, None)]
    assert to_sorted_tuples(truncated_totals(histogram_df, [8])) == [(8, 0, 0, 0)]
