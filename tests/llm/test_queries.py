"""What the jobs over a tables folder return, on small tables that the test builds."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import corpus_pipeline
import numpy as np
import pytest
from llm_rows import documents
from tokenizers import Tokenizer

from custlake.llm import queries
from custlake.llm.common import tokenizer_file

# Texts, insults and credentials are made up for the test.
PLAIN = "the river runs under an old stone bridge while small boats drift along its wide green banks".split()
SECRET = "api_key = Zx81kQ9f77"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    texts = [" ".join(rng.choices(PLAIN, k=60)) + f" {k}" for k in range(300)]
    for k in range(0, 300, 3):
        texts[k] = texts[k].replace(" bridge", " stupid idiot", 2)
    texts[1] = texts[4]
    texts[7] = f"start {SECRET} end {texts[7]}"
    texts[8] += "\n" + "\n".join(texts[10].split(" river "))
    return [None, "", *texts]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, texts):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = documents(spark, texts).drop("key")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "1 quality", "int(contains(text, 'stupid')) toxic").where(
        "toxic is not null").write.parquet(f"{folder}/labels.parquet")
    points = np.random.default_rng(1).normal(size=(120, 20)).tolist()
    spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<float>").write.parquet(
        f"{folder}/embeddings.parquet")
    return folder


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == 302
    return rows


def remainder(key, by):
    return zlib.crc32(str(key).encode()) % by


def test_secrets_are_digested(spark, tables, texts):
    rows = by_id(queries.document_secrets(spark, tables))
    start = re.search("api_key", texts[9]).start()
    span = f"assign:{start}:{start + len(SECRET)}"
    assert (rows[9].n_assign, rows[9].n_access, rows[9].n_hex, rows[9].spans) == (1, 0, 0, span)
    assert rows[9].base_sha256 == hashlib.sha256(span.encode()).hexdigest()
    assert rows[0].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_near_duplicates_have_hex_fingerprints(spark, tables):
    rows = by_id(queries.near_duplicate_documents(spark, tables))
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in rows.values())
    assert rows[0].fingerprint == rows[1].fingerprint == "0" * 16
    assert rows[3].component_id == rows[6].component_id <= 3 and rows[1].component_id == 0


def test_toxicity_learns_from_four_in_five(spark, tables, texts):
    rows = by_id(queries.toxicity_scores(spark, tables))
    for key, row in rows.items():
        assert row.held_out == (remainder(key, 5) == 0)
        assert row.predicted == (row.score >= 0.5) == ("stupid" in (texts[key] or ""))


def test_text_probabilities_learn_from_nine_in_ten(spark, tables, texts):
    rows = by_id(queries.text_probabilities(spark, tables))
    assert all(r.held_out == (remainder(k, 10) == 0) for k, r in rows.items())
    learned = sum(len((t or "").split()) + 1 for k, t in enumerate(texts) if remainder(k, 10))
    assert {r.train_tokens for r in rows.values()} == {learned}


def test_pieces_are_digested(spark, tables, texts):
    own = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = queries.packed_documents(spark, tables).collect()
    ids = {k: [*own.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4")
        assert (p.ids_crc32, p.doc_tokens) == (zlib.crc32(part.tobytes()), len(ids[p.doc_id]))


def test_vector_jobs_ask_for_every_fiftieth_row(spark, tables):
    for job in (queries.nearest_vectors, queries.largest_products):
        rows = job(spark, tables).collect()
        assert {(r.query_id, r["rank"]) for r in rows} == {(q, n) for q in (0, 50, 100) for n in range(1, 6)}
    white = queries.whitened_embeddings(spark, tables)
    assert dict(white.dtypes)["deviation"] == "bigint" and white.count() == 120 * 16


def test_every_filter_order_is_audited(spark, tables):
    rows = queries.filter_interactions(spark, tables).collect()
    assert len({(r.part, r.filter_order, r.step) for r in rows}) == len(rows) == 600
    assert {r.kept for r in rows if r.step == 5} == {0}  # all texts are short


def test_pipeline_keeps_clean_documents_and_packs_them(spark, tables, texts):
    packed = corpus_pipeline.run(spark, tables)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    clean = {k for k, t in enumerate(texts) if "stupid" not in (t or "")}
    # Of the empty texts and of the two equal ones, one each goes.
    assert kept <= clean and len(clean - kept) == 2 and len(kept & {3, 6}) == len(kept & {0, 1}) == 1
