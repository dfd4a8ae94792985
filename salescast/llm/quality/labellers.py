"""Overlapping heuristic labelling functions that label a text good or bad, or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.texts import Words, as_struct, map_text_slices

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fractions of a text's words. Plain words are ordinary words that differ from the previous word.
SIGNALS = ("with_symbols", "shouted", "stuttered", "commonest", "plain", "short_plain")

_SYMBOL_PATTERN = r"""[^\p{L}\p{M}\p{N}.,;:!?'’"“”«»()¿¡。，、-]|[!?]{2}"""
_ALL_CAPS_PATTERN = r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"
_PLAIN_WORD_PATTERN = (
    r"""^["“«(¿¡]?\p{L}[\p{Ll}\p{Lo}\p{M}'’。，、-]*[.,;:!?]?["”»)]?$"""
)
_SHORT_WORD_LENGTH = 3


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes when a signal is at or beyond ``good`` or ``bad``.

    It abstains between the thresholds, and on texts under ``min_words``, whose signals are noisy.
    """

    signal: str
    good: float
    bad: float
    min_words: int = 20

    def vote(self, signals: Column) -> Column:
        """Return GOOD, BAD or ABSTAIN for a text with the given signals."""
        scaled = (signals[self.signal] - self.good) / (self.bad - self.good)
        label = F.when(scaled <= 0, GOOD).when(scaled >= 1, BAD).otherwise(ABSTAIN)
        return F.when(signals["words"] >= self.min_words, label).otherwise(ABSTAIN)


LABELLERS = (
    Labeller("with_symbols", good=0.03, bad=0.15),
    Labeller("shouted", good=0.05, bad=0.3),
    Labeller("stuttered", good=0.05, bad=0.2),
    Labeller("commonest", good=0.12, bad=0.25, min_words=40),
    Labeller("plain", good=0.85, bad=0.7),
    Labeller("short_plain", good=0.2, bad=0.1),
)


def repeats_previous(words: Words) -> np.ndarray:
    """Return a mask of the words that equal the previous word in the same text."""
    return (np.diff(words.entry, prepend=-1) == 0) & (
        np.diff(words.text_no, prepend=-1) == 0
    )


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)

    def match_words(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(words.vocabulary, pattern)
        return matches.to_numpy(zero_copy_only=False)[words.entry]

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_no[mask], minlength=len(texts))

    text_word_keys, term_counts = np.unique(
        words.text_no << 32 | words.entry, return_counts=True
    )
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, text_word_keys >> 32, term_counts)
    is_repeat = repeats_previous(words)
    is_plain = match_words(_PLAIN_WORD_PATTERN) & ~is_repeat
    is_short = (pc.utf8_length(words.vocabulary).to_numpy() <= _SHORT_WORD_LENGTH)[
        words.entry
    ]
    counts = {
        "with_symbols": count_per_text(match_words(_SYMBOL_PATTERN)),
        "shouted": count_per_text(match_words(_ALL_CAPS_PATTERN)),
        "stuttered": count_per_text(is_repeat),
        "commonest": max_term_counts,
        "plain": count_per_text(is_plain),
        "short_plain": count_per_text(is_plain & is_short),
    }
    total = np.maximum(words.counts, 1)
    return as_struct(
        words=words.counts, **{name: counts[name] / total for name in SIGNALS}
    )


def with_votes(texts: DataFrame, labellers: Sequence[Labeller]) -> DataFrame:
    """Return each ``text`` with an array of the labellers' ``votes``."""
    schema = ", ".join(["words bigint", *(f"{name} double" for name in SIGNALS)])
    votes = F.array(*(labeller.vote(F.col("signals")) for labeller in labellers))
    signals_df = texts.select(
        "text", map_text_slices(_compute_signals, schema).alias("signals")
    )
    return signals_df.select("text", votes.alias("votes"))
