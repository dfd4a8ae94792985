"""Tokenizer file loading and a byte-level BPE tokenizer built from a rank file."""

import base64
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import tiktoken

BYTE_PAIR_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern applied before BPE merges. It must match what the rank file expects.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches the piece that SPLIT_PATTERN produces for a long whitespace run. That pattern's lookahead
# overflows the stack of tiktoken's regex engine on such runs, so they are split out beforehand.
_SPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RUN = re.compile(rf"(?<!{_SPACE})({_SPACE}{{1000,}})(?={_SPACE}|\Z)")
_SAFE_LENGTH = 100_000


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in the TOKENIZER_DIR directory.

    The file is read on the driver and shipped with the tasks, so executors need no local copy.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


@dataclass(frozen=True)
class BytePairs:
    """A byte-level BPE tokenizer. Each line of the ``rank_file`` is a Base64 token and its id."""

    rank_file: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairs":
        """Load a tokenizer from a ``.tiktoken`` file."""
        return cls(read_tokenizer_file(path, BYTE_PAIR_FILE))

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        lines = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _one_piece(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    @property
    def size(self) -> int:
        """The vocabulary size, which is also the first id available for a special token."""
        return self._splitting.n_vocab

    def encode(self, text: str) -> list[int]:
        """Encode a full text as token ids, treating special-token strings as ordinary text."""
        ids = []
        parts = (
            [text] if len(text) <= _SAFE_LENGTH else _LONG_WHITESPACE_RUN.split(text)
        )
        for i, part in enumerate(parts):
            ids += (self._one_piece if i % 2 else self._splitting).encode_ordinary(part)
        return ids
