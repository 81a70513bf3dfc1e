"""Tokens of sections against the tokenizer's own character offsets."""

from __future__ import annotations

import os
import random
from functools import lru_cache

import pytest
from llm_rows import documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custlake.llm.common import tokenizer_file
from custlake.llm.token_counts import section_tokens

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")


def texts():
    rng = random.Random(8)
    words = ["the", "Über", "naïve", "\n", "\n\n", "  ", "1234", "?!", "xyzzy"]
    return [None, "", "\n", *[" ".join(rng.choices(words, k=40)) for _ in range(40)]]


@lru_cache(maxsize=None)
def offsets(text):
    own = Tokenizer.from_file(os.path.join(os.path.dirname(RANKS), "byte_bpe_50k.json"))
    return own.encode(text or "", add_special_tokens=False).offsets


def test_lines_add_up_and_match_offsets(spark):
    rows = section_tokens(documents(spark, texts()), RANKS).collect()
    for k, text in enumerate(texts()):
        mine = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.section)
        assert [(text or "")[r.start:r.stop] for r in mine] == [
            *[x + "\n" for x in (text or "").split("\n")[:-1]], (text or "").split("\n")[-1]]
        assert sum(r.tokens for r in mine) == len(offsets(text))
        for r in mine:
            assert r.tokens == sum(r.start <= a < r.stop for a, _ in offsets(text))
            assert r.boundary_tokens == sum(
                a < r.stop and b > r.start and not (r.start <= a and b <= r.stop)
                for a, b in offsets(text))


@pytest.mark.parametrize("rule", ["first", "last", "share"])
def test_given_sections(spark, rule):
    docs = documents(spark, ["The quick brown fox"]).withColumn("parts", F.expr(
        "cast(array(struct(0, 6), struct(6, 19), struct(3, 9), struct(2, 2),"
        " struct(15, cast(null as int)), struct(90, 99)) as array<struct<start:int,stop:int>>)"))
    rows = section_tokens(docs, RANKS, sections="parts", rule=rule).orderBy("section").collect()
    want = {"first": [2, 2, 1, 0, 1, 0], "last": [1, 3, 1, 0, 1, 0],
            "share": [1.5, 2.5, 1, 0, 1, 0]}[rule]
    assert [r.tokens for r in rows] == want
    assert [r.boundary_tokens for r in rows] == [1, 1, 0, 0, 0, 0]


def test_no_rows_no_sections_and_unknown_rule(spark):
    docs = documents(spark, ["a b"])
    assert section_tokens(docs.limit(0), RANKS).count() == 0
    none = docs.withColumn("parts", F.expr("cast(null as array<struct<start:int,stop:int>>)"))
    assert section_tokens(none, RANKS, sections="parts").count() == 0
    with pytest.raises(ValueError):
        section_tokens(docs, RANKS, rule="middle")
