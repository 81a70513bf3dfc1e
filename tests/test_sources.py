"""Readers and normalisation: JSON Lines documents, value normalisation, JDBC extracts.

Documents and rows here are made up for the tests.
"""

from __future__ import annotations

import json
import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from custlake.functions.normalize import normalize_values
from custlake.session import local_path, scratch_dir
from custlake.sources.documents import read_ticket_documents
from custlake.sources.jdbc import Extract, read_extract


def test_read_ticket_documents(spark):
    folder = local_path(scratch_dir(spark, "docs"))
    os.makedirs(folder)
    docs = [
        {"_id": "x1", "ticket_id": "T1", "customer_id": "c1", "status": "OPEN",
         "created_at": "2030-01-01T00:00:00Z", "related": {"order_id": 7},
         "events": [{"ts": "2030-01-01T00:00:00Z", "type": "created", "by": "customer", "text": "Olá"}],
         "channel": "chat"},
        {"ticket_id": "T2", "customer_id": None, "events": {"ts": "2030-01-02T00:00:00Z", "type": "reply"}},
        {"ticket_id": "T3"},
    ]
    with open(os.path.join(folder, "part.jsonl"), "w", encoding="utf-8") as f:
        for d in docs:
            f.write(json.dumps(d, ensure_ascii=False) + "\n")
    rows = {r.ticket_id: r for r in read_ticket_documents(spark, folder).collect()}
    assert rows["T1"].order_id == 7 and rows["T1"].status == "OPEN"
    assert json.loads(rows["T1"].events_json)[0]["text"] == "Olá"
    assert "_id" not in json.loads(rows["T1"].document_json)
    assert json.loads(rows["T1"].document_json)["channel"] == "chat"
    assert rows["T2"].customer_id is None
    assert json.loads(rows["T2"].events_json)["type"] == "reply"
    assert rows["T3"].events_json == "[]"


def test_normalize_values(spark):
    df = spark.createDataFrame(
        [(datetime(2030, 1, 2, 3, 4, 5), date(2030, 1, 2), Decimal("12.30"), (Decimal("1.50"), date(2030, 5, 6)), "x")],
        "t timestamp, d date, m decimal(12,2), s struct<a: decimal(12,2), b: date>, z string",
    )
    r = normalize_values(df).first()
    assert r.t == "2030-01-02T03:04:05+00:00"
    assert r.d == "2030-01-02"
    assert r.m == 12.3
    assert r.s.a == 1.5 and r.s.b == "2030-05-06"
    assert r.z == "x"


def test_partitioned_jdbc_extract(spark):
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.derby.jdbc.EmbeddedDriver")
    except Exception:
        pytest.skip("no embedded Derby driver on the classpath")
    url = "jdbc:derby:memory:custlake_test;create=true"
    rows = [(i, f"c{i % 7}", f"2030-01-{1 + i % 28:02d}", float(i)) for i in range(1, 201)]
    # Upper-case names, as a database folds unquoted identifiers.
    src = spark.createDataFrame(rows, "ORDER_ID int, CUSTOMER_ID string, ORDER_TS string, TOTAL double")
    src.write.mode("overwrite").jdbc(url, "ORDERS")
    extract = Extract("ORDERS", ("order_id", "customer_id", "order_ts", "total"), "order_id", "order_ts")
    df = read_extract(spark, url, extract, num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    assert df.columns == ["order_id", "customer_id", "order_ts", "total"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted(rows)
