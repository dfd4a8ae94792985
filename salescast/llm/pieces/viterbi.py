"""Batched Viterbi segmentation of words into pieces."""

import numpy as np

from salescast.llm.pieces.vocabulary import NO_PIECE, Vocabulary, extend_hashes

_WORDS_AT_ONCE = 1 << 15
_CHARACTERS_AT_ONCE = 1 << 14

# A vectorised step costs about the same for one word as for a hundred. To keep a few stragglers
# (long runs of dashes or spaces) from slowing a batch, up to _LONERS words longer than _LONG_WORD
# are processed individually.
_LONERS, _LONG_WORD = 128, 256


def segment(
    vocabulary: Vocabulary, code_points: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Segment words and return the id of the piece ending at each character, or ``NO_PIECE``.

    Words are batched by length so that equal-length words start and finish on the same step.
    Out-of-vocabulary characters map to the unknown piece.
    """
    lattice = _Lattice(vocabulary, code_points)
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    num_unbatched = min(np.count_nonzero(lengths > _LONG_WORD), _LONERS)
    for word_idx in longest_first[:num_unbatched]:
        lattice.advance_alone(offsets[word_idx], offsets[word_idx + 1])
    for batch_start in range(num_unbatched, len(lengths), _WORDS_AT_ONCE):
        batch = longest_first[batch_start : batch_start + _WORDS_AT_ONCE]
        lattice.advance(offsets[batch], lengths[batch])
    return lattice.trace_back(offsets)


def _find_pieces_by_end(vocabulary: Vocabulary, code_points: np.ndarray) -> np.ndarray:
    """Return a matrix where ``[n, k]`` is the id of the piece for ``code_points[n - k - 1:n]``."""
    pieces = np.full((len(code_points) + 1, vocabulary.longest), NO_PIECE, np.int32)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for column in range(vocabulary.longest):
        hashes = extend_hashes(hashes[:-1], code_points[column:])
        pieces[column + 1 :, column] = vocabulary.pieces.find(hashes)
    single_char_ids = pieces[1:, 0]
    single_char_ids[single_char_ids == NO_PIECE] = vocabulary.unknown
    return pieces


def _build_lattice_edges(
    vocabulary: Vocabulary, code_points: np.ndarray
) -> tuple[list, dict]:
    """Build all lattice edges for ``code_points`` using vectorised lookups.

    Returns the edges ending at each position as (negative length, piece id) tuples, and the
    transition score of every pair of pieces that can be adjacent.
    """
    pieces = _find_pieces_by_end(vocabulary, code_points)
    unique_rows, row_idx = np.unique(pieces, axis=0, return_inverse=True)
    position, column = np.nonzero(pieces != NO_PIECE)
    edge_keys = np.unique(
        row_idx[position - column - 1] << 32 | pieces[position, column]
    )
    prev_ids = unique_rows[edge_keys >> 32].ravel()
    next_ids = (edge_keys & 0xFFFFFFFF).repeat(vocabulary.longest)
    pairs = zip(prev_ids.tolist(), next_ids.tolist())
    transition_scores = dict(
        zip(pairs, vocabulary.step_scores(prev_ids, next_ids).tolist())
    )
    edges_by_row = [
        [
            (-length, piece)
            for length, piece in enumerate(row, start=1)
            if piece != NO_PIECE
        ]
        for row in unique_rows.tolist()
    ]
    return [edges_by_row[i] for i in row_idx.tolist()], transition_scores


class _Lattice:
    """Viterbi lattice with the best path score and backpointer at each character of each word."""

    def __init__(self, vocabulary: Vocabulary, characters: np.ndarray):
        self.vocabulary = vocabulary
        self.characters = characters
        self.score = np.zeros(len(characters))
        self.piece = np.full(len(characters), NO_PIECE, np.int32)
        self.length = np.zeros(len(characters), np.int32)

    def advance(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Run the forward pass in lockstep over a batch of words sorted by descending length."""
        vocabulary = self.vocabulary
        # Column k holds the hash of the last k + 1 characters of each active word.
        hashes = np.zeros((len(starts), 0), np.uint64)
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            positions = starts[:num_active] + step
            empty_hashes = np.zeros((num_active, 1), np.uint64)
            hashes = np.hstack(
                [empty_hashes, hashes[:num_active, : vocabulary.longest - 1]]
            )
            hashes = extend_hashes(hashes, self.characters[positions, None])
            pieces = vocabulary.pieces.find(hashes)
            pieces[pieces[:, 0] == NO_PIECE, 0] = vocabulary.unknown

            word_idx, column = np.nonzero(pieces != NO_PIECE)
            is_first = column == step
            prev_pos = positions[word_idx] - column - 1
            prev_ids = np.where(is_first, NO_PIECE, self.piece[prev_pos])
            transition_scores = vocabulary.step_scores(
                prev_ids, pieces[word_idx, column]
            )
            path_scores = np.full(pieces.shape, -np.inf)
            path_scores[word_idx, column] = (
                np.where(is_first, 0.0, self.score[prev_pos]) + transition_scores
            )

            best_idx = np.arange(num_active), path_scores.argmax(axis=1)
            self.score[positions], self.piece[positions] = (
                path_scores[best_idx],
                pieces[best_idx],
            )
            self.length[positions] = best_idx[1] + 1

    def advance_alone(self, start: int, end: int) -> None:
        """Run the forward pass for one long word, batching lookups across its characters."""
        max_piece_len = self.vocabulary.longest
        # Best path to each recent position, as (score, backpointer, last piece id).
        paths = [(0.0, 0, NO_PIECE)]
        for chunk_start in range(start, end, _CHARACTERS_AT_ONCE):
            chunk_end = min(chunk_start + _CHARACTERS_AT_ONCE, end)
            window = self.characters[
                max(chunk_start - 2 * max_piece_len, start) : chunk_end
            ]
            edges_by_end, transition_scores = _build_lattice_edges(
                self.vocabulary, window
            )
            del paths[:-max_piece_len]
            for edges in edges_by_end[chunk_start - chunk_end :]:
                candidates = [
                    (
                        paths[backptr][0] + transition_scores[paths[backptr][2], piece],
                        backptr,
                        piece,
                    )
                    for backptr, piece in edges
                ]
                paths.append(max(candidates))
            (
                self.score[chunk_start:chunk_end],
                backptrs,
                self.piece[chunk_start:chunk_end],
            ) = zip(*paths[chunk_start - chunk_end :])
            self.length[chunk_start:chunk_end] = np.negative(backptrs)

    def trace_back(self, offsets: np.ndarray) -> np.ndarray:
        """Recover each word's best path by following backpointers from its last character."""
        best_pieces = np.full(len(self.characters), NO_PIECE, np.int32)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            best_pieces[positions] = self.piece[positions]
            positions = positions - self.length[positions]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return best_pieces
