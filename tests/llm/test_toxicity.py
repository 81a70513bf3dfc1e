"""Restored words and held-out accuracy. All texts here are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np
import pytest
from llm_rows import documents
from pyspark.sql import functions as F

from custlake.llm import toxicity

PLAIN = "the river runs under an old stone bridge while small boats drift along its banks".split()
BAD = ["stupid", "idiot", "loser"]


def rows(spark, count, seed):
    rng = random.Random(seed)
    texts = []
    for k in range(count):
        words = rng.choices(PLAIN, k=30)
        if k % 3 == 0:
            words[5], words[20] = rng.sample(BAD, 2)
        texts.append(" ".join(words))
    return documents(spark, texts).selectExpr("*", "int(doc_id % 3 = 0) as toxic")


@pytest.fixture(scope="module")
def model(spark):
    docs = rows(spark, 300, 1)
    return toxicity.fit(docs, docs)


def test_disguised_words_are_restored(model):
    restorer = toxicity.Restorer(model.letters)
    for written in ("5tup1d", "$TUP!D", "stuuuupid", "s-t-u-p-i-d", "stupid,"):
        assert restorer.word(written) == "stupid"
    assert list(restorer.hidden_words("such an i d i o t he is, s.t.u.p.1.d")) == ["idiot", "stupid"]
    assert restorer.word("bridge") == "bridge"
    assert restorer.word("2024") == restorer.word("") == ""


def test_held_out_texts_are_told_apart(spark, model):
    docs = rows(spark, 200, 2)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((scores[r.doc_id] >= 0.5) == bool(r.toxic) for r in docs.collect())
    odd = documents(spark, [None, "", "an 1d10t and a l0$er by the river", "x " * 50_000, "ß" * 9999])
    got = [r.score >= 0.5 for r in toxicity.score(odd, model).orderBy("doc_id").collect()]
    assert got == [False, False, True, False, False]


def test_words_are_found_in_sentences_of_letters_apart(spark, model):
    restorer = toxicity.Restorer(model.letters, model.words)
    assert list(restorer.hidden_words("o l d s t u p i d b r i d g e")) == ["old", "stupid", "bridge"]
    clean = " ".join("".join(PLAIN * 3))
    texts = [clean, f"{clean} {' '.join('1d10tandaloooser')} {clean}"]
    got = toxicity.score(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r.score >= 0.5 for r in got] == [False, True]


def test_long_and_joined_words_are_restored(spark, model):
    restorer = toxicity.Restorer(model.letters, model.words)
    assert restorer.word("st" + "u" * 60 + "pid") == "stupid"
    assert restorer.word("the_river_runs_under_an_old_stup1d_stone_bridge").split()[6] == "stupid"
    assert restorer.word("s-t-u-p-i-d") == restorer.word("stu-pid") == "stupid"
    assert restorer.word("@$$") == "ass"
    for plain in ("2024", "$1,200.50", "50%", "2024-01-31", "--", "..."):
        assert restorer.word(plain) == ""
    assert "loser" in restorer.plain_words("stone!loser")
    clean = " ".join(PLAIN)
    texts = [f"{clean} {'_'.join(PLAIN)}", f"{clean} {'_'.join(PLAIN)}_idiot_loser",
             f"{clean} {'l' * 50}oser idio{'t' * 50}"]
    got = toxicity.score(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r.score >= 0.5 for r in got] == [False, True, True]


def test_toxic_rows_go_whatever_their_ids(spark, tmp_path):
    docs = rows(spark, 300, 1)
    docs.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    clean = " ".join(PLAIN)
    more = documents(spark, [f"{clean} stupid idiot", clean, f"{clean} loser idiot", f"{clean} again"], 900)
    more = more.withColumn("doc_id", F.expr("if(doc_id < 902, null, 902)"))
    kept = corpus_pipeline.drop_toxic(spark, docs.drop("toxic").unionByName(more), str(tmp_path))
    assert kept.columns == more.columns
    odd = kept.where("doc_id is null or doc_id = 902").collect()
    assert sorted(r.text for r in odd) == [clean, f"{clean} again"]


def test_corpus_learns_from_every_labelled_document(spark, tmp_path):
    # A made-up insult that only documents of one fifth hold, by the hash of their ids.
    docs = rows(spark, 300, 7).withColumn("toxic", F.expr("int(crc32(string(doc_id)) % 5 = 0)"))
    docs = docs.withColumn("text", F.expr(f"if(toxic = 1, 'nitwit ', '') || '{' '.join(PLAIN)} ' || doc_id"))
    docs.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs.drop("toxic"), str(tmp_path))
    assert kept.where("text like 'nitwit%'").count() == 0 < kept.count()


def test_one_label_or_no_rows(spark):
    docs = rows(spark, 9, 3)
    same = toxicity.fit(docs, docs.where("toxic = 0"))
    assert len({r.score for r in toxicity.score(docs, same).collect()}) == 1
    none = toxicity.fit(docs.limit(0), docs.limit(0))
    assert toxicity.score(docs.limit(0), none).count() == 0


def test_every_labelled_text_is_learned_from(spark):
    # A made-up insult that three of 12,000 texts hold, each in its own company.
    texts = [f"{PLAIN[k % 14]} {PLAIN[k % 11]} w{k}" for k in range(12_000)]
    for k in (5, 6005, 11_005):
        texts[k] += " nitwit"
    docs = documents(spark, texts).withColumn("toxic", F.col("text").contains("nitwit").cast("int"))
    learned = toxicity.fit(docs, docs)
    assert set(toxicity.word_features("nitwit")) <= set(learned.weights)
    assert learned.words["nitwit"] == 3


def test_words_are_counted_in_texts_without_a_label(spark):
    docs = rows(spark, 30, 4)
    more = documents(spark, ["lantern", "Lantern lantern", "a lantern", None], 900)
    assert toxicity.fit(docs.drop("toxic").unionByName(more), docs).words["lantern"] == 3


def test_equal_texts_count_once(spark):
    docs = rows(spark, 60, 5)
    copies = documents(spark, ["the heron waits"] * 50, 900).withColumn("toxic", F.lit(1))
    learned = toxicity.labelled_features(
        docs.drop("toxic").unionByName(copies.drop("toxic")).selectExpr("doc_id as key", "text"),
        docs.unionByName(copies).selectExpr("doc_id as key", "toxic as label"),
        toxicity.Restorer(toxicity.count_letters(docs)))
    assert learned.count() == 61


def test_only_labelled_texts_are_read_for_features(spark):
    class Reader(toxicity.Restorer):
        def plain_words(self, written):
            assert written != "unlabelled"
            return super().plain_words(written)

    docs = rows(spark, 60, 6)
    more = documents(spark, ["unlabelled"] * 20, 900)
    found = toxicity.labelled_features(
        docs.drop("toxic").unionByName(more).selectExpr("doc_id as key", "text"),
        docs.selectExpr("doc_id as key", "toxic as label"), Reader(toxicity.count_letters(docs)))
    assert found.count() == 60


def test_marked_keys_are_all_found(spark):
    place, bits = toxicity.marked_keys(spark.range(0, 9000, 3).withColumnRenamed("id", "key"))
    at = np.array(spark.range(9000).withColumnRenamed("id", "key").orderBy("key").select(place).toArrow()[0])
    found = (bits[at >> 3] >> (at & 7) & 1).astype(bool)
    assert found[::3].all() and found.mean() < 0.4
