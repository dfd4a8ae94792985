"""Array-backed SentencePiece vocabulary and transition scorers for unigram and BPE models."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from salescast.llm.texts import HASH_MULTIPLIER

NO_PIECE = -1

_PAIR_BITS = 22

# Protobuf field numbers for trainer_spec and its model_type, and the supported model type values.
_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2

# Protobuf field numbers for pieces and their type, and the USER_DEFINED and UNUSED type values,
# which follow different segmentation rules.
_PIECES, _PIECE_TYPE, _UNSUPPORTED_TYPES = 1, 3, (4, 5)

# A unigram model scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


def _fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse protobuf (field number, value) pairs, which ``sentencepiece`` does not expose."""
    fields, pos = [], 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields.append((field, read_varint()))
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields.append((field, message[pos : pos + length]))
            pos += length
    return fields


def extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend each polynomial string hash by one character. The empty string hashes to 0."""
    return (hashes + code_points + 1) * HASH_MULTIPLIER


def _hash_strings(strings: Iterable[str]) -> np.ndarray:
    multiplier, hashes = int(HASH_MULTIPLIER), []
    for string in strings:
        hash_value = 0
        for character in string:
            hash_value = (hash_value + ord(character) + 1) * multiplier % (1 << 64)
        hashes.append(hash_value)
    return np.array(hashes, np.uint64)


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    multiplier = np.uint32(HASH_MULTIPLIER >> 32)
    return (first * multiplier + second) * multiplier >> (32 - _PAIR_BITS)


class SortedKeyIndex:
    """Lookup table that maps 64-bit keys to piece ids using binary search."""

    def __init__(self, keys: np.ndarray, ids: Iterable[int]):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64((1 << 64) - 1))
        self.ids = np.append(np.fromiter(ids, np.int32)[order], np.int32(NO_PIECE))
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("Two entries of the vocabulary have the same hash.")
        # Most lookups miss, so prefilter on the high bits to skip the binary search.
        self.occupied = np.zeros(1 << 20, bool)
        self.occupied[keys >> 44] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the piece id for each key, or ``NO_PIECE`` if the key is missing."""
        piece_ids = np.full(keys.shape, NO_PIECE, np.int32)
        is_candidate = self.occupied[(keys >> 44).view(np.int64)]
        candidates = keys[is_candidate]
        idx = np.searchsorted(self.keys, candidates)
        piece_ids[is_candidate] = np.where(
            self.keys[idx] == candidates, self.ids[idx], NO_PIECE
        )
        return piece_ids


@dataclass(frozen=True)
class UnigramScorer:
    """Score each transition as the piece's log probability, ignoring the previous piece."""

    scores: np.ndarray

    def __call__(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return self.scores[piece_ids]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.uint64) << 32 | right.astype(np.uint64)) * HASH_MULTIPLIER


class BpeScorer:
    """Score a transition as 0 if BPE would preserve both pieces, and -inf otherwise.

    BPE scores are merge ranks, so maximising their sum does not reproduce BPE. However, a piece
    sequence is the BPE encoding if and only if every adjacent pair is the BPE encoding of its own
    text. Scoring all other transitions as -inf therefore makes the Viterbi path match the BPE
    encoding.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        # For each piece and merge step, store the next merge's score and the first and last symbol.
        shape = (len(scores) + 1, max(map(len, ids)))
        self.scores = np.append(scores, -np.inf)
        self.next_merge = np.full(shape, -np.inf)
        self.first = np.zeros(shape, np.int32)
        self.last = np.zeros(shape, np.int32)
        self.reachable = np.ones(shape[0], bool)
        score_by_piece = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        for piece, piece_id in ids.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self.first[piece_id, step] = ids[symbols[0]]
                self.last[piece_id, step] = ids[symbols[-1]]
                merge_scores = [
                    score_by_piece.get(a + b, -np.inf) for a, b in pairwise(symbols)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                self.next_merge[piece_id, step], pos = best_score, merge_scores.index(
                    best_score
                )
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self.reachable[piece_id] = len(symbols) == 1

        splits = (
            (piece[:pos], piece[pos:]) for piece in ids for pos in range(1, len(piece))
        )
        merges = [
            (ids[a], ids[b], ids[a + b]) for a, b in splits if a in ids and b in ids
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self.merges = SortedKeyIndex(_pair_keys(left, right), merged)

    def __call__(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        pairs, inverse = np.unique(
            prev_ids.astype(np.int64) << 32 | piece_ids, return_inverse=True
        )
        return np.where(
            self._stay_apart(pairs >> 32, pairs & 0xFFFFFFFF), 0.0, -np.inf
        )[inverse]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return True where no cross-boundary merge has priority."""
        is_valid = self.reachable[right]
        pair_idx = np.flatnonzero(is_valid & (left != NO_PIECE))
        left_step = np.zeros_like(pair_idx)
        right_step = np.zeros_like(pair_idx)
        while len(pair_idx):
            left_idx = (left[pair_idx], left_step)
            right_idx = (right[pair_idx], right_step)
            boundary_keys = _pair_keys(self.last[left_idx], self.first[right_idx])
            boundary_score = self.scores[self.merges.find(boundary_keys)]
            left_score = self.next_merge[left_idx]
            right_score = self.next_merge[right_idx]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_valid[pair_idx[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            left_first = (left_score >= right_score)[is_active]
            pair_idx = pair_idx[is_active]
            left_step = left_step[is_active] + left_first
            right_step = right_step[is_active] + ~left_first
        return is_valid


class Vocabulary:
    """Lookup tables and transition scorer for segmenting with a unigram or BPE model."""

    def __init__(self, model_file: bytes):
        fields = _fields(model_file)
        model_type = dict(_fields(dict(fields).get(_TRAINER_SPEC, b""))).get(
            _MODEL_TYPE, _UNIGRAM
        )
        piece_types = {
            dict(_fields(value)).get(_PIECE_TYPE)
            for field, value in fields
            if field == _PIECES
        }
        if model_type not in (_UNIGRAM, _BPE) or piece_types.intersection(
            _UNSUPPORTED_TYPES
        ):
            raise ValueError(
                "Only unigram and BPE models without user-defined pieces are known."
            )

        model = SentencePieceProcessor(model_proto=model_file)
        all_ids = range(model.get_piece_size())
        piece_to_id = {
            model.id_to_piece(piece_id): piece_id
            for piece_id in all_ids
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        scores = np.array(model.get_score(list(all_ids)))
        self.unknown = model.unk_id()
        scores[self.unknown] = (
            scores[list(piece_to_id.values())].min() - _UNKNOWN_PENALTY
        )
        self.step_scores = (
            BpeScorer(piece_to_id, scores)
            if model_type == _BPE
            else UnigramScorer(scores)
        )
        self.pieces = SortedKeyIndex(_hash_strings(piece_to_id), piece_to_id.values())
        self.longest = max(map(len, piece_to_id))

        bigrams = [
            (ord(a), ord(b)) for piece in piece_to_id for a, b in pairwise(piece)
        ]
        self._spanned = np.zeros(1 << _PAIR_BITS, bool)
        self._spanned[_pair_slots(*np.array(bigrams, np.uint32).reshape(-1, 2).T)] = (
            True
        )

    def word_starts(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of boundaries no piece spans (e.g. before a space), including both ends."""
        is_start = np.ones(len(code_points) + 1, bool)
        is_start[1:-1] = ~self._spanned[_pair_slots(code_points[:-1], code_points[1:])]
        return is_start
