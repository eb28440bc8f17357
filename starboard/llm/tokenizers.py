"""Byte-level BPE vocabularies read from rank files.

The folder of vocabulary files is an argument; it defaults to the environment
variable ``TOKENIZER_DIR``.  Ranks are read once on the driver and broadcast:
a vocabulary has some fifty thousand entries whatever the data's size.
"""

from __future__ import annotations

import base64
import os

import tiktoken

END_OF_TEXT = 50256

# Pre-tokens of the byte-level vocabularies: contractions, words, numbers, marks, blanks.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

_ENCODINGS: list[tuple[dict[bytes, int], tiktoken.Encoding]] = []


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ids from the rank file ``name`` in ``folder``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """An encoder without special tokens, built once per Python worker and vocabulary.

    A worker serves several jobs in turn, so vocabularies are told apart by all their entries.
    """
    for known, encoder in _ENCODINGS:
        if known is ranks or known == ranks:
            return encoder
    encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    _ENCODINGS.append((ranks, encoder))
    return encoder
