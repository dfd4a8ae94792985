"""Compute word shingle sets and the count vectors that represent them in the index.

Shingles are stored as 64-bit hashes. The probability of a hash collision within a pair of documents
is below one in ten billion, even at 20,000 words each.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from salescast.llm.texts import (
    HASH_MULTIPLIER,
    Words,
    as_lists,
    as_struct,
    hash_strings,
    counts_to_offsets,
    map_text_slices,
)

# Sample the lowest 3/8 of the hash range as witnesses. On average, this is enough to prove that
# more than a quarter of a set's shingles occur in no other set.
_WITNESS_HASH_THRESHOLD = -(1 << 61)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    padded = np.zeros(len(words.entry) + width * (len(texts) + 1), np.uint64)
    positions = np.arange(len(words.entry)) + width * words.text_no
    padded[positions] = hash_strings(words.vocabulary)[words.entry]
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes + padded[shift : shift - width]
        ) * HASH_MULTIPLIER

    sets = []
    for start, end in pairwise(counts_to_offsets(words.counts + width).tolist()):
        num_words = end - start - width
        num_shingles = max(num_words - width + 1, min(num_words, 1))
        hashes = np.sort(rolling_hashes[start : start + num_shingles].view(np.int64))
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def count_vector(shingles: np.ndarray) -> bytes:
    """Count a set's shingles per hash bin, capped at 255, using a power-of-two number of bins.

    With too few bins, all large sets would have nearly the same counts, so there are at least as
    many bins as shingles. Summing a vector's two halves gives the vector for half as many bins.
    """
    num_bins = 1 << (len(shingles) - 1).bit_length()
    counts = np.bincount((shingles >> 16) & (num_bins - 1), minlength=num_bins)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return as_lists(np.array([len(hashes) for hashes in sets]), np.concatenate(sets))


def _compute_set_profiles(width: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, width)
    fingerprints = [
        xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets
    ]
    return as_struct(
        size=[len(hashes) for hashes in sets],
        fingerprint=pa.array(fingerprints, pa.binary()),
        witnesses=_to_list_array(
            [hashes[: hashes.searchsorted(_WITNESS_HASH_THRESHOLD)] for hashes in sets]
        ),
    )


def _compute_indexable_sets(width: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, width)
    return as_struct(
        size=[len(hashes) for hashes in sets],
        fingerprint=[xxhash.xxh3_128_digest(hashes) for hashes in sets],
        shingles=_to_list_array(sets),
        point=[count_vector(hashes) for hashes in sets],
    )


def set_profile(width: int) -> Column:
    """Return each set's ``size``, 128-bit ``fingerprint`` (null if empty) and ``witnesses``."""
    schema = "size bigint, fingerprint binary, witnesses array<bigint>"
    return map_text_slices(partial(_compute_set_profiles, width), schema)


def indexable_set(width: int) -> Column:
    """Return each set's ``size``, ``fingerprint``, ``shingles`` and count vector (``point``)."""
    schema = "size bigint, fingerprint binary, shingles array<bigint>, point binary"
    return map_text_slices(partial(_compute_indexable_sets, width), schema)
