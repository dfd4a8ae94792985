"""Corpus token statistics computed from an exact histogram of document token lengths.

The corpus is tokenized once and all statistics are derived from the histogram. It has one row per
distinct length, so a corpus of T tokens produces at most about sqrt(2 T) rows.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.running import band_totals, with_exclusive_running_totals
from salescast.llm.texts import as_strings, map_text_slices
from salescast.llm.vocabularies import BytePairs
from salescast.sources.workspace import materialize

_BAND_BITS = 12


def token_count(tokenizer: BytePairs) -> Column:
    """Count the tokens in each full ``text``, returning 0 for null or empty text."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(tokenizer.encode(text)) for text in as_strings(texts)], pa.int64()
        )

    return map_text_slices(count_tokens, "bigint")


def length_histogram(docs: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """Return one row per token length ``n_tokens``, with its ``n_docs`` and suffix sums.

    ``docs_at_least`` and ``tokens_at_least`` cover the documents of this length or more.
    ``truncated_tokens`` is how many of ``total_tokens`` remain after truncating to this length, and
    ``share_at_most`` is the fraction of ``total_docs`` that fit without truncation.

    Null and empty texts have length 0, duplicate rows are all counted, and columns other than
    ``text`` are ignored. An empty table gives an empty histogram.
    """
    length = F.col("n_tokens")
    counts_df = (
        docs.select(token_count(tokenizer).alias("n_tokens"))
        .groupBy("n_tokens")
        .count()
    )
    bins_df = materialize(counts_df).select(
        "n_tokens",
        F.col("count").alias("n_docs"),
        (length * F.col("count")).alias("tokens"),
        F.lit("all").alias("corpus"),
        (-F.shiftright(length, _BAND_BITS)).alias("band"),
    )
    window = Window.partitionBy("corpus")
    bands_df = band_totals(bins_df, "corpus", ["n_docs", "tokens"]).withColumns(
        {
            "total_docs": F.sum("n_docs").over(window),
            "total_tokens": F.sum("tokens").over(window),
        }
    )
    totals = {"longer_docs": "n_docs", "longer_tokens": "tokens"}
    lost_tokens = F.col("longer_tokens") - length * F.col("longer_docs")
    return with_exclusive_running_totals(
        bins_df, bands_df, "corpus", [length.desc()], totals
    ).select(
        "n_tokens",
        "n_docs",
        (F.col("longer_docs") + F.col("n_docs")).alias("docs_at_least"),
        (F.col("longer_tokens") + F.col("tokens")).alias("tokens_at_least"),
        (F.col("total_tokens") - lost_tokens).alias("truncated_tokens"),
        ((F.col("total_docs") - F.col("longer_docs")) / F.col("total_docs")).alias(
            "share_at_most"
        ),
        "total_docs",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each ``share`` of documents, or null if none."""
    cumulative_docs = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")

    def quantile(probability: float) -> Column:
        is_covered = cumulative_docs >= F.col("total_docs") * F.lit(
            Decimal(str(probability))
        )
        min_length = F.min(F.when(is_covered, F.col("n_tokens")))
        return F.struct(
            F.lit(float(probability)).alias("share"), min_length.alias("n_tokens")
        )

    return histogram.agg(F.array(*map(quantile, probabilities)).alias("all")).select(
        F.inline("all")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``kept_tokens``, ``lost_tokens`` and ``cut_docs`` for each ``context_limit``."""

    def compute_stats(limit: int) -> Column:
        def total_over_limit(suffix_sum_col: str) -> Column:
            return F.zeroifnull(
                F.max(F.when(F.col("n_tokens") > limit, F.col(suffix_sum_col)))
            )

        lost_tokens = (
            total_over_limit("tokens_at_least")
            - total_over_limit("docs_at_least") * limit
        )
        return F.struct(
            F.lit(limit).cast("bigint").alias("context_limit"),
            (F.zeroifnull(F.max("total_tokens")) - lost_tokens).alias("kept_tokens"),
            lost_tokens.alias("lost_tokens"),
            total_over_limit("docs_at_least").alias("cut_docs"),
        )

    return histogram.agg(F.array(*map(compute_stats, limits)).alias("all")).select(
        F.inline("all")
    )
