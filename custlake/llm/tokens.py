"""Token ids of whole texts from a file of byte-level BPE ranks."""

from __future__ import annotations

import base64
from functools import lru_cache

import tiktoken

# How texts are split before each part is encoded alone; it belongs to the vocabulary.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def read_ranks(path: str) -> dict[bytes, int]:
    """Each token's bytes with its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoder for a file of ranks, built once in each Python process."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=read_ranks(path),
                             special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token, by id."""
    ranks = read_ranks(path)
    return sorted(ranks, key=ranks.__getitem__)
