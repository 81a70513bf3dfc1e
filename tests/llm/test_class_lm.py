"""The class language model against counts and likelihoods worked out word by word."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from llm_rows import documents

from custlake.llm import class_lm
from custlake.llm.class_lm import Exchange, fit, plogp, score

PLACES = {"north": ["lake", "hill", "wood"], "south": ["sea", "sand", "port"]}


def sentences(count, seed):
    """Made-up sentences in which a direction decides which places follow."""
    rng = random.Random(seed)
    for _ in range(count):
        yield " ".join(f"{side} {rng.choice(PLACES[side])}" for side in rng.choices(list(PLACES), k=8))


def words(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("common", [1 << 20, 4])
def test_base_scores_and_counts(spark, common):
    learned = ["A b  a\tc", "É é b", None, "", "a x\x1fy  ", "z " * 3000] + ["a b"] * 20
    asked = [*learned, "new words", "É", "a a z", " "]
    counts = Counter(w for t in learned for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    model = fit(documents(spark, learned), classes=3, clustered=3, common=common)
    got = score(documents(spark, asked), model).orderBy("doc_id").collect()
    assert len(got) == len(asked)
    for row, text in zip(got, asked):
        found = [counts[w] for w in words(text)]
        assert row.train_tokens == total and row.n_tokens == len(found)
        assert row.n_known == sum(c > 0 for c in found)
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in found))
        assert math.isfinite(row.score) and row.score <= 0
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(found)))


@pytest.mark.parametrize("common", [1 << 20, 6])
def test_probabilities_add_up_to_one(spark, common):
    learned = [*sentences(40, 1), "once lake", "sea twice twice"]
    model = fit(documents(spark, learned), classes=3, clustered=5, common=common)
    assert np.allclose((10 ** model.transitions).sum(axis=1), 1)
    in_class = np.bincount(model.classes, model.counts, 4)
    for row in model.rest.collect():
        in_class[row["class"]] += row.n
    in_class[3] += model.unseen
    assert np.allclose(in_class, 10 ** model.sizes)

    counts = Counter(w for t in learned for w in words(t))
    text, total = "north lake new sea", 0.0
    before = class_of(model, None)
    for word in words(text):
        now = class_of(model, word)
        total += model.transitions[before, now] + math.log10(counts[word] or model.unseen) - model.sizes[now]
        before = now
    assert score(documents(spark, [text]), model).first().score == pytest.approx(total)


def class_of(model, word):
    hashes = class_lm.word_hashes([word or b""])[0]
    at, found = class_lm.Lookup(model.words)(hashes[:1])
    rest = {r.word: r["class"] for r in model.rest.collect()}
    return model.classes[at[0]] if found[0] else rest.get(int(hashes[0]), len(model.sizes) - 1)


def test_classes_foretell_new_sentences(spark):
    model = fit(documents(spark, list(sentences(200, 1))), classes=4)
    got = score(documents(spark, list(sentences(50, 2))), model).collect()
    # Each second word is one of three, not of eight.
    assert all(r.score > r.base_score + 2 for r in got)


@pytest.mark.parametrize("common", [1 << 20, 2])
def test_rare_words_have_classes_of_their_own(spark, common):
    # Of the places only lake and sea are frequent; the others join them by what stands before them.
    learned = [*sentences(200, 1), *["north lake south sea"] * 200]
    model = fit(documents(spark, learned), classes=5, clustered=5, common=common)
    found = {side: {class_of(model, place) for place in map(str.encode, places)} for side, places in PLACES.items()}
    assert all(len(classes) == 1 for classes in found.values()) and found["north"] != found["south"]
    got = score(documents(spark, list(sentences(50, 2))), model).collect()
    assert all(r.score > r.base_score + 2 for r in got)


def test_class_pairs_of_all_words(spark):
    texts = [*sentences(30, 3), "", "once only words here", "lake lake once"]
    hashes = {w: int(class_lm.word_hashes([w or b""])[0][0]) for t in texts for w in words(t)}
    classes = {w: i % 3 for i, w in enumerate(hashes)}
    near = sorted((hashes[w], classes[w]) for w in (None, b"north", b"lake"))
    rest = spark.createDataFrame(
        [(h, 1, classes[w]) for w, h in hashes.items() if (h, classes[w]) not in near], "word long, n long, class long")
    expected = np.zeros((3, 3))
    for text in texts:
        for before, after in zip([None, *words(text)], words(text)):
            expected[classes[before], classes[after]] += 1
    got = class_lm.all_pairs(documents(spark, texts), *map(np.array, zip(*near)), rest, 3)
    assert np.array_equal(got, expected)


def test_exchange_finds_the_likeliest_class():
    rng = np.random.default_rng(2)
    size, count = 12, 4
    near = rng.integers(0, 5, (size + 1, size + 1))
    classes = np.append(rng.integers(0, count, size), count)

    def likelihood(of):
        pairs = np.zeros((count + 1, count + 1))
        np.add.at(pairs, (of[:, None].repeat(size + 1, 1), of[None].repeat(size + 1, 0)), near)
        return plogp(pairs).sum() - plogp(pairs.sum(0)).sum() - plogp(pairs.sum(1)).sum(), pairs

    for word in range(size):
        every = [likelihood(np.where(np.arange(size + 1) == word, c, classes))[0] for c in range(count)]
        table = Exchange(likelihood(classes)[1])
        table.move(word, (np.arange(size + 1), near[:, word]), (np.arange(size + 1), near[word]), classes)
        assert every[classes[word]] == pytest.approx(max(every))
        assert np.allclose(table.pairs, likelihood(classes)[1])


def test_nothing_to_learn_from(spark):
    none = documents(spark, [])
    got = score(documents(spark, ["a b", None]), fit(none)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in got] == [(0, 0, 0.0)] * 2
    assert all(r.score == pytest.approx(0) for r in got)
    assert score(none, fit(none)).count() == 0


def test_counts_in_parts(monkeypatch):
    monkeypatch.setattr(class_lm, "HELD", 3)
    parts = class_lm.counted(iter([np.array([1, 2, 1]), np.array([2]), np.array([2, 2])]), "word")
    assert [b.to_pydict() for b in parts] == [{"word": [1, 2], "n": [2, 1]}, {"word": [2], "n": [3]}]
