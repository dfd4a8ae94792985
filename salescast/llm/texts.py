"""Arrow helpers for processing a text column in slices of a few megabytes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20

# Fibonacci hashing: an odd number near 2^64 / golden ratio spreads values over the upper bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` bytes, never splitting a single text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_text_slices(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function to the ``text`` column in slices to bound its memory usage."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(part) for part in iter_slices(texts, slice_bytes)]
        )

    # Mark the UDF nondeterministic, or Spark evaluates it again for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(
        F.make_valid_utf8("text")
    )


def as_strings(texts: pa.Array) -> np.ndarray:
    """Convert texts to Python strings, replacing nulls with empty strings."""
    return texts.fill_null("").to_numpy(zero_copy_only=False)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def as_lists(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def as_struct(**fields) -> pa.StructArray:
    """Combine arrays of equal length into a struct array."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order, split on ASCII whitespace. Nulls have no words."""

    vocabulary: pa.Array
    entry: np.ndarray
    text_no: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words with a vocabulary index (``entry``) and text index (``text_no``)."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        non_empty = pc.not_equal(tokens, "")
        encoded = tokens.filter(non_empty).dictionary_encode()
        text_idx = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
        counts = np.bincount(text_idx, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_idx, counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
