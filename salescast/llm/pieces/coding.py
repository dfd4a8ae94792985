"""Encode text to SentencePiece ids and decode ids back to text."""

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salescast.llm.pieces.viterbi import segment
from salescast.llm.pieces.vocabulary import NO_PIECE, Vocabulary
from salescast.llm.rows import with_fields
from salescast.llm.texts import (
    as_lists,
    as_strings,
    as_struct,
    counts_to_offsets,
    map_text_slices,
)
from salescast.llm.vocabularies import read_tokenizer_file

MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARK = "▁"

# Each distinct word is segmented once per slice, so larger slices reduce repeated work.
_SLICE_BYTES = 4 << 20


class PieceCoder:
    """SentencePiece tokenizer that uses the library's normalisation and its own segmentation."""

    def __init__(self, model_file: bytes):
        self.model_file = model_file
        self.vocabulary = Vocabulary(model_file)
        model = SentencePieceProcessor(model_proto=model_file)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.byte_ids = (
            np.array(byte_ids, np.int32) if model.is_byte(byte_ids[0]) else None
        )

        def decode_piece(piece_id: int, is_first: bool) -> bytes:
            if model.is_byte(piece_id):
                return bytes([byte_ids.index(piece_id)])
            if is_first or model.is_control(piece_id) or model.is_unknown(piece_id):
                return model.decode([piece_id]).encode()
            return model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()

        # Decoding table: every piece's mid-text form, then every piece's start-of-text form,
        # which drops any dummy prefix space added during encoding.
        piece_ids = range(model.get_piece_size())
        self.spellings = pa.array(
            [decode_piece(i, is_first) for is_first in (False, True) for i in piece_ids]
        )

    @classmethod
    def load(cls, path: str | None = None) -> "PieceCoder":
        """Load a tokenizer from a ``.model`` file."""
        return cls(read_tokenizer_file(path, MODEL_FILE))

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model_file)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids, segmenting each distinct word in the batch only once."""
        normalized = [self._normalizer.normalize(text) for text in as_strings(texts)]
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
        text_starts = counts_to_offsets(np.array([len(text) for text in normalized]))
        is_start = self.vocabulary.word_starts(code_points)
        is_start[text_starts] = True
        word_starts = np.flatnonzero(is_start)

        buffers = [
            None,
            pa.py_buffer(word_starts * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_starts) - 1, buffers)
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        text_offsets = ids.offsets.take(np.searchsorted(word_starts, text_starts))
        encoded = pa.ListArray.from_arrays(text_offsets, ids.values)
        return self._one_unknown_per_run(encoded) if self.byte_ids is None else encoded

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode UTF-32 words, using byte fallback for unknown characters if the model has it."""
        offsets = counts_to_offsets(pc.binary_length(words).to_numpy() // 4)
        code_points = np.frombuffer(words.buffers()[2] or b"", np.uint32, offsets[-1])
        pieces = segment(self.vocabulary, code_points, offsets)
        repeats = (pieces != NO_PIECE).astype(np.int64)
        fallback_mask = (pieces == self.vocabulary.unknown) & (
            self.byte_ids is not None
        )
        unknown_chars = code_points[fallback_mask]
        repeats[fallback_mask] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = pieces.repeat(repeats)
        if len(unknown_chars):
            utf8_bytes = np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[fallback_mask.repeat(repeats)] = self.byte_ids[utf8_bytes]
        return as_lists(np.diff(counts_to_offsets(repeats)[offsets]), ids)

    def _one_unknown_per_run(self, encoded: pa.ListArray) -> pa.ListArray:
        ids = encoded.flatten().to_numpy()
        text_idx = encoded.value_parent_indices().to_numpy()
        is_repeat = (np.diff(ids, prepend=NO_PIECE) == 0) & (
            np.diff(text_idx, prepend=-1) == 0
        )
        keep_mask = ~is_repeat | (ids != self.vocabulary.unknown)
        return as_lists(
            np.bincount(text_idx[keep_mask], minlength=len(encoded)), ids[keep_mask]
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to a string."""
        vocab_size = len(self.spellings) // 2
        unk_id = self.vocabulary.unknown
        counts = encoded.value_lengths().fill_null(0).to_numpy()
        ids = encoded.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unk_id)

        offsets = counts_to_offsets(counts)
        is_nonempty = (pc.binary_length(self.spellings).to_numpy() > 0)[ids]
        nonempty_idx = np.append(np.flatnonzero(is_nonempty), len(ids))
        first_nonempty = nonempty_idx[np.searchsorted(nonempty_idx, offsets[:-1])]
        ids[first_nonempty[first_nonempty < offsets[1:]]] += vocab_size
        joined = pc.binary_join(as_lists(counts, self.spellings.take(ids)), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _encode_batch(coder: PieceCoder, verify: bool, texts: pa.Array) -> pa.Array:
    ids = coder.encode(texts)
    checks = (
        {"round_trip": pc.equal(coder.decode(ids), texts.fill_null(""))}
        if verify
        else {}
    )
    return as_struct(
        piece_ids=ids, n_pieces=ids.value_lengths().cast(pa.int64()), **checks
    )


def encode_pieces(
    docs: DataFrame, coder: PieceCoder, verify: bool = False
) -> DataFrame:
    """Tokenize each full text and add ``piece_ids`` and ``n_pieces``, without BOS or EOS tokens.

    If ``verify`` is set, also add ``round_trip``, which is true when decoding reproduces the input.
    The round trip fails only if normalisation changes the text, a character is out of vocabulary
    and the model has no byte fallback, or the text contains the whitespace marker U+2581.

    Null or empty text produces no pieces. Rows are encoded independently, so duplicate rows get
    identical results and empty input produces an empty DataFrame.
    """
    schema = "piece_ids array<int>, n_pieces bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return with_fields(
        docs,
        map_text_slices(partial(_encode_batch, coder, verify), schema, _SLICE_BYTES),
    )


def decode_pieces(df: DataFrame, coder: PieceCoder) -> DataFrame:
    """Decode each row's ``piece_ids`` into a ``decoded`` column.

    Null lists and control tokens decode to an empty string. Null or out-of-range ids are treated
    as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(encoded: pa.Array) -> pa.Array:
        return coder.decode(encoded)

    return df.withColumn("decoded", F.arrow_udf(decode, "string")("piece_ids"))
