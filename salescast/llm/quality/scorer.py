"""A linear scorer over hashed words and word shapes, trained on the label model's posteriors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.quality.label_model import LabelModel
from salescast.llm.quality.labellers import (
    LABELLERS,
    Labeller,
    repeats_previous,
    with_votes,
)
from salescast.llm.rows import sample_texts, with_fields
from salescast.llm.texts import (
    HASH_MULTIPLIER,
    Words,
    as_lists,
    as_struct,
    hash_strings,
    map_text_slices,
)
from salescast.operators.ordering import repartition_across_cores
from salescast.sources.workspace import Scratch

FEATURE_BITS = 16

# Word shapes: collapse runs of uppercase letters to "A", other letters to "a" and digits to "0".
_SHAPES = ((r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0"))

_REG_PARAM = 1e-4


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature index and value of every non-zero feature.

    Each word emits three features: its lowercase form, its shape bigram with a repeated-word flag,
    and its text's log2 length bucket. Values are ``sqrt(feature count / word count)``.
    """
    words = Words.of(texts)
    shapes = words.vocabulary
    for pattern, replacement in _SHAPES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][words.entry]
    prev_shape = np.roll(shape, 1) * (np.diff(words.text_no, prepend=-1) == 0)
    shape_bigram = (
        prev_shape * HASH_MULTIPLIER + shape + repeats_previous(words)
    ) * HASH_MULTIPLIER
    unigram = hash_strings(pc.utf8_lower(words.vocabulary))[words.entry]
    length_bucket = (
        np.frexp(words.counts)[1].astype(np.uint64)[words.text_no] * HASH_MULTIPLIER
    )

    hashes = (
        np.stack([unigram, shape_bigram, length_bucket]) >> (64 - FEATURE_BITS)
    ).view(np.int64)
    packed_keys, counts = np.unique(
        words.text_no << FEATURE_BITS | hashes, return_counts=True
    )
    text_idx = packed_keys >> FEATURE_BITS
    feature_idx = packed_keys & ((1 << FEATURE_BITS) - 1)
    return text_idx, feature_idx, np.sqrt(counts / words.counts[text_idx])


def _sparse_vectors(texts: pa.Array) -> pa.Array:
    text_idx, feature_idx, values = hashed_features(texts)
    counts = np.bincount(text_idx, minlength=len(texts))
    return as_struct(
        type=np.zeros(len(texts), np.int8),
        size=np.full(len(texts), 1 << FEATURE_BITS, np.int32),
        indices=as_lists(counts, feature_idx.astype(np.int32)),
        values=as_lists(counts, values),
    )


@dataclass(frozen=True)
class QualityScorer:
    """A logistic regression model of text quality, and the label model used to train it."""

    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[Labeller] = LABELLERS,
        sample_size: int = 10_000,
    ) -> "QualityScorer":
        """Fit the label model on all documents, and the weights on at most ``sample_size`` texts.

        Each sampled text is both a positive and a negative example, weighted by its posterior.
        With no training data, every text with at least one word scores 0.5.
        """
        label_model = LabelModel.fit(with_votes(docs, labellers), len(labellers))
        sample_df = with_votes(
            repartition_across_cores(sample_texts(docs, sample_size)), labellers
        ).select(
            F.round(label_model.posterior(F.col("votes")), 4).alias("good"),
            map_text_slices(_sparse_vectors, VectorUDT()).alias("features"),
        )
        with Scratch(docs.sparkSession) as scratch:
            soft_labels = F.posexplode(F.array(1 - F.col("good"), "good")).alias(
                "label", "weight"
            )
            train_df = (
                scratch.hold(sample_df)
                .select("features", soft_labels)
                .filter("weight > 0")
            )
            if train_df.isEmpty():
                return cls(label_model, np.zeros(1 << FEATURE_BITS), 0.0)
            model = LogisticRegression(
                weightCol="weight", regParam=_REG_PARAM, standardization=False, tol=1e-4
            ).fit(train_df)
        return cls(label_model, model.coefficients.toArray(), model.intercept)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality_score`` in [0, 1] and a ``kept`` flag for scores that meet the threshold.

        Texts are scored in full; null or blank texts score 0. Rows are scored independently, so
        duplicates get the same score and empty input gives empty output.
        """
        weights, intercept = self.weights, self.intercept

        def score_batch(texts: pa.Array) -> pa.Array:
            text_idx, feature_idx, values = hashed_features(texts)
            log_odds = intercept + np.bincount(
                text_idx, weights[feature_idx] * values, len(texts)
            )
            has_words = np.bincount(text_idx, minlength=len(texts)) > 0
            score = has_words * (1 + np.tanh(log_odds / 2)) / 2
            return as_struct(quality_score=score, kept=score >= threshold)

        return with_fields(
            docs, map_text_slices(score_batch, "quality_score double, kept boolean")
        )
