"""Deletion of repeated line runs against a brute-force search for repeated runs."""

from __future__ import annotations

import random

import pytest
from llm_rows import documents
from pyspark.sql import functions as F

from custlake.llm import line_dedup
from custlake.llm.line_dedup import delete_repeated_lines


def brute_force(texts, min_words):
    """Delete each line that lies in a run of enough words which occurred before."""
    seen, out = {}, []
    cut = [[(p, line) for p, line in enumerate((t or "").split("\n")) if line.split()]
           for t in texts]

    def runs(lines):
        for a in range(len(lines)):
            words = 0
            for b in range(a, len(lines)):
                words += len(lines[b][1].split())
                if words >= min_words:
                    yield a, b, tuple(x for _, x in lines[a:b + 1])

    for d, lines in enumerate(cut):
        for a, b, content in runs(lines):
            seen.setdefault(content, (d, a, b))
            seen[content] = min(seen[content], (d, a, b))
    for d, (text, lines) in enumerate(zip(texts, cut)):
        gone = set()
        for a, b, content in runs(lines):
            where, _, end = seen[content]
            if (where, seen[content][1]) < (d, a):
                start = max(a, end + 1) if where == d else a
                gone |= {p for p, _ in lines[start:b + 1]}
        out.append(text and "\n".join(
            x for p, x in enumerate(text.split("\n")) if p not in gone))
    return out


@pytest.mark.parametrize("collide", [False, True])
def test_random_runs_match_brute_force(spark, monkeypatch, collide):
    if collide:  # most fingerprints are then shared by lines that differ
        monkeypatch.setattr(line_dedup, "fingerprint", lambda line: F.pmod(F.xxhash64(line), F.lit(3)))
    rng = random.Random(5)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(25)]
    texts = [None, "", "\n\n", "one line"]
    for _ in range(60):
        passage = rng.randrange(20)
        texts.append("\n".join(rng.choices(lines, k=rng.randint(0, 5)) + lines[passage:passage + 4]
                               + rng.choices(lines, k=rng.randint(0, 5))))
    got = delete_repeated_lines(documents(spark, texts), min_words=10).orderBy("doc_id").collect()
    assert [r.text for r in got] == brute_force(texts, 10)


def test_first_occurrence_and_other_columns_stay(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    docs = documents(spark, [f"head\n{passage}\ntail", f"other\n{passage}", passage, "head\ntail"])
    rows = delete_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [f"head\n{passage}\ntail", "other", "", "head\ntail"]
    assert [r.lines_deleted for r in rows] == [0, 1, 1, 0]
    assert rows[0].key == "mine"


def test_repeated_rows_null_keys_and_no_rows(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    docs = documents(spark, [passage])
    nameless = docs.selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars", "key")
    both = delete_repeated_lines(docs.union(docs).union(nameless))
    assert sorted((str(r.doc_id), r.text) for r in both.collect()) == [
        ("0", ""), ("0", ""), ("None", passage)]
    assert delete_repeated_lines(docs.limit(0)).count() == 0


def test_far_fewer_fingerprints_than_lines_are_kept(spark):
    rng = random.Random(6)
    text = "\n".join(" ".join(rng.choices("abcdefghij", k=5)) for _ in range(2000))
    docs = documents(spark, [text]).selectExpr("doc_id doc", "xxhash64(text) digest", "text")
    assert 200 < line_dedup.fingerprints(docs, 50).count() < 500
