"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a text part one token, and only one, can come last in its
encoding: the one whose left neighbour, the last token of the prefix before it,
does not merge with it.  Storing that token for each prefix gives the encoding by
walking back from the end, lets a text grow without encoding it anew, and after an
edit keeps all prefixes before the change.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.common import small_batches
from custlake.llm.tokens import SPLIT, encoding, read_ranks

# Entries that a worker keeps of each kind; then it starts afresh.
REMEMBERED = 600_000
LONG_SPACE = 100_000


class PrefixEncoder:
    """Encodes parts of texts, each on its own, by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        self.longest = max(map(len, ranks))
        self._sizes = list(map(len, self.tokens))
        self._halves: dict[int, tuple[int, int]] = {}
        self._apart: dict[int, bool] = {}
        self._finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._finder.add_word(token.decode("latin-1"), rank)
        self._finder.make_automaton()

    def last_tokens(self, part: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``part``, from one byte to all of it.

        ``known`` holds those of an earlier part with which ``part`` begins.
        """
        last, apart, sizes = list(known or ()), self._apart, self._sizes
        done = len(last)
        skipped = max(0, done + 1 - self.longest)
        # Tokens are found wherever they end; of those that end at one place, one holds.
        for end, token in self._finder.iter(part[skipped:].decode("latin-1")):
            if end + skipped == done:
                start = done + 1 - sizes[token]
                if start > 0:
                    pair = last[start - 1] << 32 | token
                    if (holds := apart.get(pair)) is None:
                        holds = self._stays_apart(pair)
                    if not holds:
                        continue
                elif start:
                    continue
                last.append(token)
                done += 1
        return last

    def encode(self, part: bytes) -> list[int]:
        """The ids of one part."""
        whole = self.ranks.get(part)
        return [whole] if whole is not None else self.walk_back(self.last_tokens(part))

    def walk_back(self, last: list[int]) -> list[int]:
        """The ids that the last tokens of all prefixes stand for."""
        ids, at = [], len(last)
        while at:
            ids.append(last[at - 1])
            at -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def edit(self, part: bytes, last: list[int], start: int, stop: int,
             new: bytes) -> tuple[bytes, list[int]]:
        """``part`` with ``new`` in place of its bytes from start to stop, and its last tokens."""
        changed = part[:start] + new + part[stop:]
        return changed, self.last_tokens(changed, last[:start])

    def _stays_apart(self, pair: int) -> bool:
        """Whether two tokens side by side are encoded as just these two."""
        if len(self._apart) >= REMEMBERED:
            self._apart.clear()
        holds = self._apart[pair] = self._border_holds(pair >> 32, pair & 0xFFFFFFFF)
        return holds

    def _border_holds(self, left: int, right: int, whole: int | None = None) -> bool:
        """Whether no merge crosses the border of two tokens while they are built.

        This goes back in time from the finished tokens: the one of higher rank was
        built last.  What touches the border merges across it if that merge ranks
        before those that build the next larger token on either side; of equal ranks
        the one further left comes first.  The merge into ``whole`` does not count.
        """
        built_left = built_right = len(self.tokens)
        while True:
            merged = self.ranks.get(self.tokens[left] + self.tokens[right])
            if merged is not None and merged != whole \
                    and merged < built_left and merged <= built_right:
                return False
            if self._sizes[left] == self._sizes[right] == 1:
                return True
            if self._sizes[right] == 1 or self._sizes[left] > 1 and left > right:
                built_left, left = left, self._split_token(left)[1]
            else:
                built_right, right = right, self._split_token(right)[0]

    def _split_token(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one."""
        if token not in self._halves:
            data = self.tokens[token]
            for cut in range(1, len(data)):
                left, right = self.ranks.get(data[:cut]), self.ranks.get(data[cut:])
                if left is not None and right is not None and max(left, right) < token \
                        and self._border_holds(left, right, token):
                    self._halves[token] = left, right
                    break
        return self._halves[token]


class BesideSpace(Exception):
    """White space next to a space, where a text can't be cut at the space."""


class TextEncoder(dict):
    """Encodes whole texts; remembers the ids of a space with what follows it.

    A space between two characters that are not white space always starts a new
    part, so what lies between two such spaces can be encoded on its own.
    """

    def __init__(self, path: str):
        super().__init__()
        self.encoder = PrefixEncoder(read_ranks(path))
        self._names = [str(k) for k in range(len(self.encoder.tokens))]
        self._split = regex.compile(SPLIT).findall
        self._cuts = re.compile(r"(?<=\S)(?= \S)").split

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise BesideSpace
        if piece.isalpha():
            ids = tuple(self.encoder.encode(f" {piece}".encode()))
        elif piece[-1] in ",." and piece[:-1].isalpha():
            ids = *self[piece[:-1]], self.encoder.ranks[piece[-1].encode()]
        else:
            ids = tuple(self._encode_parts(" " + piece))
        if len(piece) < 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def _encode_parts(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self._split(text):
            ids += self.encoder.encode(part.encode())
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        first, *rest = text.split(" ")
        try:
            return [*(first and self._encode_parts(first)),
                    *chain.from_iterable(map(self.__getitem__, rest))]
        except BesideSpace:
            return list(chain.from_iterable(map(self._encode_parts, self._cuts(text))))

    def digits(self, ids: list[int]) -> str:
        """The decimal ids, joined by one space."""
        return " ".join(map(self._names.__getitem__, ids))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.encoder.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for a file of ranks, built once in each Python process."""
    return TextEncoder(path)


def any_encoder(path: str) -> Callable[[str], list[int]]:
    """Encodes whole texts fast, also those whose white space is too long for tiktoken to split."""
    fast = encoding(path).encode_ordinary

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return text_encoder(path).encode(text)
        return fast(text)

    return encode


def encode_texts(docs: DataFrame, ranks: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key`` and the ``ids`` of every row's text; a null text is empty."""
    return _each(docs, ranks, key, text, "ids array<int>", lambda coder, ids: {"ids": ids})


def encoding_digests(docs: DataFrame, ranks: str, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """What it takes to compare encodings without moving them, for every row.

    ``key``, n_tokens, ids_sha256 of the decimal ids joined by one space, and
    decoded_sha256 of the bytes that the ids decode to.  A null text is empty.
    """
    def digest(coder: TextEncoder, ids: list[int]) -> dict:
        return {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(coder.digits(ids).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(coder.decode(ids)).hexdigest(),
        }

    return _each(docs, ranks, key, text,
                 "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _each(docs: DataFrame, ranks: str, key: str, text: str, columns: str, result) -> DataFrame:
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    types = {"ids array<int>": pa.schema([("ids", pa.list_(pa.int32()))])}.get(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = text_encoder(ranks)
        for batch in batches:
            found = [result(coder, coder.encode(x or "")) for x in batch["text"].to_pylist()]
            values = pa.RecordBatch.from_pylist(found, schema=types)
            yield pa.RecordBatch.from_arrays([batch["key"], *values.columns],
                                             ["key", *values.schema.names])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, {columns}").withColumnRenamed("key", key)
