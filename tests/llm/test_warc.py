"""Archives written and read back."""

from __future__ import annotations

import hashlib

from custlake.llm import warc
from custlake.session import scratch_dir


def archived(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    path = scratch_dir(spark, "archives")
    warc.write_archives(pages, path, **options)
    return warc.read_archives(spark, path)


def test_round_trip(spark):
    long = "é" * 60
    rows = [(7, "http://a/ b\r\n", long, "x"), (3, None, long, "x"), (9, "u", long, "x"),
            (4, "u", "short", "x"), (5, "u", "short", "x"), (6, "u", None, "x"), (8, "u", "", "x"),
            (10, "u", "WARC/1.1\r\n\r\n\r\nWARC/1.1\r\n" * 9, "x"), (11, "u", "\x00\r\n\r\n" * 30, "x"),
            (None, "u", long, "x")]
    records = archived(spark, rows, archive_bytes=2000)
    payloads = {r.record_id: r.payload for r in records.collect()}
    assert len(payloads) == len(rows)
    assert payloads["<urn:capture:10>"].decode() == rows[7][2]
    found = {}
    for r in warc.resolve_revisits(records).select(
            "*", warc.capture_key("record_id", "long").alias("key"),
            warc.capture_key("refers_to", "long").alias("first")).collect():
        found[r.key] = (r.record_type, r.first, r.payload_bytes, r.payload_digest)
    for key, _, html, _ in rows:
        data = (html or "").encode()
        revisit = key in (7, 9)
        assert found[key] == ("revisit" if revisit else "response", 3 if revisit else None,
                              len(data), hashlib.sha256(data).hexdigest())


def test_no_rows_and_repeated_rows(spark):
    assert archived(spark, []).count() == 0
    same = (1, "u", "x" * 200, "d")
    assert [r.record_type for r in archived(spark, [same, same]).collect()] == ["response"] * 2
