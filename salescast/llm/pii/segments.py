"""Candidate entity spans and their span-level features.

An entity is at most ``MAX_TOKENS`` long and contains an anchor: a digit, at-sign or honorific. Text
far from any anchor can only be labelled as outside, so only the passages around anchors are scored.
"""

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from salescast.llm.pii.patterns import LUHN_DOUBLED, extract_digits
from salescast.llm.texts import HASH_MULTIPLIER, counts_to_offsets

MAX_TOKENS = 15
FEATURE_BITS = 17

ANCHOR = r"[0-9@]|[(\[]at[)\]]|\b(?:Mrs?\.|Ms\.|Dr\.|Prof\.|Herr |Frau |Mme |Sra?\.)"

# Characters of context included in a passage on either side of an anchor.
_ANCHOR_RADIUS = 64

_ANCHORS = re.compile(ANCHOR, re.ASCII)
_TOKEN = re.compile(r"[^\W_]+|\S")

# Number of padding tokens around each passage, matching the features' context window.
_MARGIN = 3

_SMALL_WORD, _BYTE, _NUMBER, _OTHER = range(4)

Passage = tuple[str, int, int]


def extract_passages(text: str) -> Iterator[Passage]:
    """Yield ``(text, start, end)`` for the context windows around anchors, merging overlaps."""
    start = end = 0
    for anchor in _ANCHORS.finditer(text):
        if anchor.start() - _ANCHOR_RADIUS > end:
            if end:
                yield text, start, end
            start = anchor.start() - _ANCHOR_RADIUS
        end = anchor.end() + _ANCHOR_RADIUS
    if end:
        yield text, start, end


def _extract_token_features(token: str) -> tuple[int, int, int, int, int]:
    """Return a token's word, outline (coarse shape) and shape hashes, its class and digit count."""
    n_digits = len(extract_digits(token))
    if token and n_digits == len(token):
        outline, shape = "0", f"0{min(n_digits, 20)}"
        token, kind = shape, _BYTE if n_digits <= 3 and int(token) <= 255 else _NUMBER
    elif token.isalpha():
        outline = shape = (
            "A" if token.isupper() else "Aa" if token[0].isupper() else "a"
        )
        kind = _SMALL_WORD if shape == "a" else _OTHER
    elif token.isalnum():
        outline = (
            "hex"
            if re.fullmatch("[0-9a-f]+", token)
            else "A0" if token.isupper() else "a0"
        )
        token = shape = f"{outline}{len(token).bit_length()}"
        kind = _OTHER
    else:
        outline, shape, kind = token, token, _OTHER
    return (
        *(zlib.crc32(form.encode()) for form in (token.lower(), outline, shape)),
        kind,
        n_digits,
    )


class _SequenceHash:
    """A polynomial rolling hash that uses prefix sums to hash any range of a sequence."""

    def __init__(self, values: np.ndarray):
        self.sums = np.cumsum(
            values.view(np.uint64) * np.cumprod(np.full(len(values), HASH_MULTIPLIER))
        )
        inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
        self.shifts = np.cumprod(np.full(len(values), inverse))

    def after(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash the range from ``first`` (exclusive) to ``last`` (inclusive)."""
        return ((self.sums[last] - self.sums[first]) * self.shifts[first]).view(
            np.int64
        )


class Segments:
    """Concatenated passage tokens. Passage i has ``lengths[i]`` tokens at offset ``firsts[i]``."""

    def __init__(self, passages: Sequence[Passage]):
        tokens, char_spans, anchor_indices, firsts, lengths = [], [], [], [], []
        for text, start, end in [*passages, ("", 0, 0)]:
            spans = [match.span() for match in _TOKEN.finditer(text, start, end)]
            anchors = [match.start() for match in _ANCHORS.finditer(text, start, end)]
            firsts.append(len(tokens) + _MARGIN)
            lengths.append(len(spans))
            anchor_indices.append(
                firsts[-1] + np.searchsorted([hi for _, hi in spans], anchors, "right")
            )
            tokens += [""] * _MARGIN + [text[lo:hi] for lo, hi in spans]
            char_spans += [(-2, -1)] * _MARGIN + spans
        self.firsts = np.array(firsts[:-1])
        self.lengths = np.array(lengths[:-1])
        self.start, self.end = np.array(char_spans).T

        token_features = {
            token: _extract_token_features(token) for token in set(tokens)
        }
        self._word, self._outline, self._shape, kind, digit_counts = np.array(
            [token_features[token] for token in tokens]
        ).T
        self._spaced = (self.start != np.roll(self.end, 1)).astype(np.int64)
        self._outlines = _SequenceHash(self._outline * 2 + self._spaced)
        self._shapes = _SequenceHash(self._shape * 2 + self._spaced)
        self._counts = {
            "anchors": counts_to_offsets(
                np.bincount(np.concatenate(anchor_indices), minlength=len(tokens))
            ),
            "margins": counts_to_offsets(self.start < 0),
            "digits": counts_to_offsets(digit_counts),
            "spaces": counts_to_offsets(self._spaced),
            "at_signs": counts_to_offsets(self._word == zlib.crc32(b"@")),
            "loose_words": counts_to_offsets(
                (kind == _SMALL_WORD) & (self._spaced == 1)
            ),
            "bytes": counts_to_offsets(kind == _BYTE),
        }
        digits = np.frombuffer(
            extract_digits("".join(tokens)).encode(), np.uint8
        ) - ord("0")
        doubled = np.array(LUHN_DOUBLED)[digits]
        parity = np.arange(len(digits)) % 2
        self._luhn = np.stack(
            [counts_to_offsets(np.where(parity == p, doubled, digits)) for p in (0, 1)]
        )

    def _count(self, name: str, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self._counts[name][last + 1] - self._counts[name][first]

    def may_be_entity(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Check whether tokens ``first`` to ``last`` lie in one passage and contain an anchor."""
        first = np.maximum(first, 0)
        within_passage = self._count("margins", first, last) == 0
        return within_passage & (self._count("anchors", first, last) > 0)

    def features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the hashed feature indices of the spans, one row per feature template."""
        word = self._word
        shape = self._shape
        spaced = self._spaced
        n_tokens = last - first + 1
        n_chars = self.end[last] - self.start[first]
        n_digits = self._count("digits", first, last)
        n_spaces = self._count("spaces", first + 1, last)
        digits_end = self._counts["digits"][last + 1]
        parity = digits_end % 2
        checksum = (
            self._luhn[parity, digits_end] - self._luhn[parity, digits_end - n_digits]
        )
        passes_luhn = (checksum % 10 == 0) & (n_digits >= 13)
        outline = (self._outline[first], self._outlines.after(first, last))
        exact_shape = (shape[first], self._shapes.after(first, last))
        before = (shape[first - 1], spaced[first])
        after = (shape[last + 1], spaced[last + 1])
        templates = [
            (np.zeros_like(first),),
            outline,
            (*exact_shape, passes_luhn),
            (*outline, self._count("bytes", first, last)),
            (n_digits, passes_luhn, 4 * n_digits // n_chars),
            (n_tokens, n_spaces),
            (np.minimum(n_chars // 4, 20), n_spaces > 0),
            (self._count("at_signs", first, last), n_spaces > 0),
            (self._count("loose_words", first + 1, last),),
            (word[first],),
            (word[last],),
            (shape[first], *before),
            (shape[last], *after),
            (*before, shape[first - 2], spaced[first - 1]),
            (*after, shape[last + 2], spaced[last + 2]),
            *(
                (word[first - distance], n_spaces > 0)
                for distance in range(1, _MARGIN + 1)
            ),
        ]
        feature_indices = np.empty((len(templates), len(first)), np.int64)
        for template_idx, parts in enumerate(templates):
            hashes = np.full(len(first), template_idx + 1, np.uint64)
            for part in parts:
                hashes = (
                    hashes * HASH_MULTIPLIER ^ part.astype(np.uint64)
                ) * HASH_MULTIPLIER
            feature_indices[template_idx] = hashes >> (64 - FEATURE_BITS)
        return feature_indices
