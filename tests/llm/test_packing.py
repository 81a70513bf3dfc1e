"""Packed sequences against the tokenizer's own ids."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from llm_rows import documents
from tokenizers import Tokenizer

from custlake.llm import packing
from custlake.llm.common import tokenizer_file

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")


def test_first_fit_takes_the_first_bin_with_room():
    rng = random.Random(4)
    lengths = sorted((rng.randint(1, 50) for _ in range(400)), reverse=True)
    room, want = [], []
    for length in lengths:
        at = next((k for k, r in enumerate(room) if r >= length), len(room))
        if at == len(room):
            room.append(50)
        want.append((at, 50 - room[at]))
        room[at] -= length
    assert list(zip(*packing.first_fit(lengths, 50))) == want


def test_every_id_lies_in_one_piece(spark):
    own = Tokenizer.from_file(os.path.join(os.path.dirname(RANKS), "byte_bpe_50k.json"))
    own.encode_special_tokens = True
    rng = random.Random(1)
    texts = [None, "", "<|endoftext|> é😀", "a\n\n  b" * 900]
    texts += [" ".join(rng.choices(["the", "xyz", "Ünd", "12", "?!"], k=rng.randint(1, 700)))
              for _ in range(60)]
    packed = packing.pack_documents(documents(spark, texts), RANKS, group_documents=20, keep_ids=True)
    rows = packed.orderBy("doc_id", "start").collect()
    for k, text in enumerate(texts):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 0]
        mine = [r for r in rows if r.doc_id == k]
        assert b"".join(r.ids for r in mine) == np.array(ids, "<u4").tobytes()
        assert [r.start for r in mine] == np.cumsum([0, *[r.length for r in mine]])[:-1].tolist()
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(r.ids) for r in mine)
    held = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length, bytes(r.ids)))
    for parts in held.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *[p[1] for p in parts]])[:-1].tolist()
        assert sum(p[1] for p in parts) <= packing.CAPACITY
    full = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    for name, parts in held.items():
        want = b"".join(p[2] for p in parts)
        used = len(want) // 4
        assert full[name].ids == (want if used & (used - 1) == 0 else want.ljust(4 * packing.CAPACITY, b"\0"))
        assert full[name].used * 4 == len(want)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = spark.createDataFrame([(1, 0, 3, b"abcdabcdabcd"), (2, 0, 1, b"abcd"), (2, 1, 3, b"efghefghefgh")],
                                   "sequence_id long, offset long, length long, ids binary")
    found = {r.sequence_id: bytes(r.ids) for r in packing.sequences(pieces, capacity=6).collect()}
    assert found == {1: b"abcd" * 3 + b"\0" * 12, 2: b"abcd" + b"efgh" * 3}


def test_a_large_group_is_packed_in_parts(spark):
    pieces = spark.range(1000).selectExpr("id", "id % 10 + 1 AS length")
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "50")
    try:
        rows = packing.pack(pieces, 1, capacity=10, most=100).collect()
    finally:
        spark.conf.set(limit, before)
    held = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(r.id for r in rows) == list(range(1000))
    for parts in held.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *[p[1] for p in parts]])[:-1].tolist()
        assert sum(p[1] for p in parts) <= 10
    assert len(held) <= 5500 / 10 + 10 * 3  # each part may leave a few sequences unfilled


def test_no_rows_and_repeated_rows(spark):
    docs = documents(spark, ["one two"])
    assert packing.pack_documents(docs.limit(0), RANKS).count() == 0
    assert packing.pack_documents(docs.union(docs), RANKS).count() == 2


def test_white_space_of_any_length_is_encoded(spark):
    from custlake.llm import bpe, token_counts

    texts = [" " * 2_000_000 + "a", "b" + "\n " * 600_000, " " * 150_000]
    docs = documents(spark, texts)
    want = {r.doc_id: len(r.ids) for r in bpe.encode_texts(docs, RANKS).collect()}
    packed = packing.pack_documents(docs, RANKS).groupBy("doc_id").sum("length").collect()
    assert {k: n - 1 for k, n in packed} == want
    counted = token_counts.section_tokens(docs, RANKS).groupBy("doc_id").sum("tokens").collect()
    assert dict(counted) == want
