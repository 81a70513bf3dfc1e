"""SimHash components against all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from llm_rows import documents

from custlake.llm import simhash


def brute_force(keys, prints, distance):
    """The smallest key of each row's component, from all pairs."""
    parent = list(range(len(keys)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if bin((a ^ prints[j]) & (2**64 - 1)).count("1") <= distance:
                parent[root(i)] = root(j)
    least = {}
    for k, key in enumerate(keys):
        least[root(k)] = min(least.get(root(k), key), key)
    return [least[root(k)] for k in range(len(keys))]


def test_fingerprint_is_the_majority_of_the_shingles():
    text = "One  two\tTHREE four five one two three four"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(6)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert simhash.text_fingerprint(text.encode()) == want
    assert simhash.text_fingerprint(b"A b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.text_fingerprint(b" \n") == 0


@pytest.mark.parametrize("bucket_rows", [100_000, 7])
def test_components_match_all_pairs(spark, bucket_rows):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \n ", "short"]
    for _ in range(30):
        base = rng.choices(words, k=120)
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(120)] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = simhash.near_duplicates(documents(spark, texts), bucket_rows=bucket_rows).collect()
    rows.sort(key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    want = brute_force([r.doc_id for r in rows], [r.fingerprint for r in rows], 4)
    assert [r.component_id for r in rows] == want
    assert len(set(want)) < len(want) - 20


@pytest.mark.parametrize("rows", [10, 200_000, 10**10])
def test_thresholds_leave_no_close_pair_out(rows):
    rng = np.random.default_rng(1)
    both = np.full((64, 64), rows / 4)
    np.fill_diagonal(both, rows / 2)
    groups = simhash.plan_groups(rows, both, 4)
    assert sum(t + 1 for _, t in groups) == 5
    for _ in range(200):
        apart = set(rng.choice(64, 4, replace=False).tolist())
        assert any(len(apart & set(g)) <= t for g, t in groups)


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e", "a b c d e", "x y z", None, ""], first=5)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [5, 7, 8]
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_one_row_stays_without_ids_or_with_shared_ones(spark):
    docs = documents(spark, ["a b c d e", "a b c d e", "A b c d e", "x y z", "x y z", "k l m"])
    for ids, want in (("null", ["a b c d e", "k l m", "x y z"]),
                      ("if(doc_id = 3, 3, null)", ["a b c d e", "k l m", "x y z"]),
                      ("if(doc_id in (4, 5), 4, doc_id)", ["a b c d e", "k l m", "x y z"])):
        kept = simhash.keep_one(docs.selectExpr(f"bigint({ids}) as doc_id", "text", "lang"))
        assert sorted(r.text.lower() for r in kept.collect()) == want
