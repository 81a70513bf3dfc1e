"""Prefix encoding against the tiktoken library."""

from __future__ import annotations

import hashlib
import random

from llm_rows import documents

from custlake.llm import bpe
from custlake.llm.common import tokenizer_file
from custlake.llm.tokens import encoding

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")
WORDS = ["the", "There", "naïve", "Übergrößenträger", "日本語", "😀", "1234567", "?!...", "'s", "I'll",
         "\n", "\r\n", "\t", " ", "  ", " ", "　", "aaaaaaa", "antidisestablishment", "\x00", "_", "\x1c", "\x85", "\u2028", "²", "Ⅷ", "e\u0301"]


def texts():
    rng = random.Random(6)
    mixed = ["".join(rng.choices(WORDS + [" "] * 12, k=rng.randint(1, 60))) for _ in range(500)]
    return [None, "", " ", "\n \n", "a\n b", "a \nb", "a" * 3000, " " * 3000, *mixed]


def test_ids_match_the_library_and_decode():
    coder, library = bpe.TextEncoder(RANKS), encoding(RANKS)
    for text in texts():
        ids = coder.encode(text or "")
        assert ids == library.encode_ordinary(text or "")
        assert coder.decode(ids) == (text or "").encode()


def test_appends_and_edits_keep_earlier_prefixes():
    coder, rng = bpe.text_encoder(RANKS).encoder, random.Random(7)
    for _ in range(200):
        part = "".join(rng.choices("thinkerstoa", k=20)).encode()
        last = coder.last_tokens(part)
        assert coder.last_tokens(part + b"ing", last) == coder.last_tokens(part + b"ing")
        start = rng.randrange(20)
        changed, again = coder.edit(part, last, start, start + 2, b"xy")
        assert changed == part[:start] + b"xy" + part[start + 2:]
        assert coder.walk_back(again) == coder.encode(changed)


def test_rows(spark):
    docs = documents(spark, texts())
    library = encoding(RANKS)
    digests = {r.doc_id: r for r in bpe.encoding_digests(docs, RANKS).collect()}
    for r in bpe.encode_texts(docs, RANKS).collect():
        text = texts()[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert r.ids == ids
        assert digests[r.doc_id].n_tokens == len(ids)
        assert digests[r.doc_id].ids_sha256 == hashlib.sha256(
            " ".join(map(str, ids)).encode()).hexdigest()
        assert digests[r.doc_id].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.encode_texts(docs.limit(0), RANKS).count() == 0
