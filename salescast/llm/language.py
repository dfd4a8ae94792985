"""Compression-based language identification.

Each language is modeled by a raw-content Zstandard dictionary: plain text that the compressor uses
for back-references. A text compresses best with the dictionary of its own language.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.rows import presample_filter, lot, with_fields
from salescast.llm.texts import as_strings, as_struct, map_text_slices
from salescast.sources.workspace import create_local_df

UNDETERMINED = "und"

# Limit the number of languages because every task holds all dictionaries in memory.
MAX_LANGUAGES = 500

# Compress texts in chunks of this size. Otherwise, back-references in a long text would mostly
# point to the text itself instead of the dictionary, and all languages would score about the same.
_CHUNK_BYTES = 4096

_COMPRESSION_LEVEL = 6

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def _normalize_text(text: str) -> bytes:
    """Lowercase, collapse runs of ASCII non-letters to one space, and pad both ends with a space."""
    return b" %b " % b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with minimal frame overhead and a minimum match length of four bytes."""
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        write_content_size=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass(frozen=True)
class _Classifier:
    dictionaries: Mapping[str, bytes]
    min_margin: float

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per language, padded to at least two with empty-dictionary baselines."""
        contents = list(self.dictionaries.values())
        return [
            _build_compressor(content)
            for content in contents + [b""] * (2 - len(contents))
        ]

    def _sizes(self, text: str) -> list[int]:
        normalized = memoryview(_normalize_text(text))
        chunks = [
            normalized[i : i + _CHUNK_BYTES]
            for i in range(0, len(normalized), _CHUNK_BYTES)
        ]
        return [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self._compressors
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        sizes = np.array([self._sizes(text) for text in as_strings(texts)])
        best_size, second_best_size = np.sort(sizes, axis=1).T[:2]
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(
            self.dictionaries
        )
        languages = np.array(list(self.dictionaries) or [UNDETERMINED], dtype=object)
        best_language = languages[sizes[:, : len(languages)].argmin(axis=1)]
        margin = np.where(is_classifiable, 1 - best_size / second_best_size, 0.0)
        return as_struct(
            lang_pred=np.where(is_classifiable, best_language, UNDETERMINED),
            score=margin,
            rejected=~is_classifiable | (margin < self.min_margin),
        )


def learn_dictionaries(
    docs: DataFrame,
    texts_per_language: int = 1000,
    dictionary_bytes: int = 1 << 17,
    excerpt_chars: int = 512,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` value from sampled text excerpts.

    Up to ``texts_per_language`` distinct texts are sampled by hash, regardless of how often each
    occurs. Each contributes ``excerpt_chars`` characters from a pseudorandom offset, and the result
    is truncated to ``dictionary_bytes``. Rows with a null language or no letters are ignored, and
    empty input returns no dictionaries.
    """
    labelled = (
        docs.select("lang", "text").dropna().filter(F.col("text").rlike(r"\p{L}"))
    )
    distinct_counts = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts = distinct_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds more than {MAX_LANGUAGES} different values."
        )
    totals = F.broadcast(
        create_local_df(docs.sparkSession, counts, "lang string, total bigint")
    )

    max_start = F.greatest(F.length("text") - excerpt_chars, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod(F.hash("text"), max_start) + 1, F.lit(excerpt_chars)
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot", "excerpt"))
    sample = (
        labelled.join(totals, "lang")
        .filter(presample_filter(texts_per_language, F.col("total")))
        .select("lang", lot("text").alias("lot"), excerpt.alias("excerpt"))
        .distinct()
        .select("lang", rank.alias("rank"), "excerpt")
        .filter(F.col("rank") <= texts_per_language)
    )
    excerpts: dict[str, list[str]] = {}
    for lang, _, text in sorted(sample.collect()):
        excerpts.setdefault(lang, []).append(text)
    return {
        lang: _normalize_text(" ".join(texts))[:dictionary_bytes]
        for lang, texts in excerpts.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns based only on each row's full text.

    ``score`` is the margin: the best language's relative reduction in compressed size over the
    second best. Texts scoring below ``min_margin`` are rejected, but ``lang_pred`` still holds the
    top prediction; ties go to the first dictionary. If a text is null or has no letters, or there
    are no dictionaries, it is labelled ``und``, scores 0 and is rejected. Rows are classified
    independently, so duplicates get the same result and empty input returns an empty result.
    """
    classifier = _Classifier(dict(dictionaries), min_margin)
    prediction = map_text_slices(
        classifier, "lang_pred string, score double, rejected boolean"
    )
    return with_fields(docs, prediction)
