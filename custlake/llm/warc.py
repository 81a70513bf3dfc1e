"""WARC archives in which repeated payloads are stored once.

Headers alone are shuffled by payload digest to find the captures that share a
payload.  The first of them is written as a response, the others as revisit
records that refer to it.  Spark's text writer lays the records down, with the
blank lines that end a WARC record as its line separator, so archives go to any
store that Spark can write to.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.session import stored

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:capture:"


def write_archives(captures: DataFrame, path: str, key: str = "page_id", uri: str = "url",
                   payload: str = "html", min_bytes: int = 100, archive_bytes: int = 32 << 20,
                   date: datetime | None = None) -> None:
    """Write one WARC record for every row of ``captures`` to a new folder.

    Of the rows with one payload of at least ``min_bytes``, that with the smallest
    key becomes a response and the others revisits of it; shorter payloads are
    stored each time.  A null payload is empty.  A null address leaves its header
    out.  A row without a key is always a response.  An archive holds
    about ``archive_bytes``, as readers take it whole.
    """
    rows = captures.select(
        F.col(key).alias("key"), F.col(uri).cast("string").alias("uri"),
        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    originals = stored(
        rows.select("key", "digest", "bytes")
        .where(F.col("bytes") >= min_bytes)
        .groupBy("digest").agg(F.min("key").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").drop("copies"), "originals")
    mean = int(rows.agg(F.avg("bytes")).first()[0] or 0) + 1000  # a record's headers take a few hundred bytes
    when = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    joined = rows.join(originals, "digest", "left").withColumn(
        "revisit", F.coalesce(F.col("original") != F.col("key"), F.lit(False)))
    (joined.select(_record(when).alias("value")).write
     .option("lineSep", END).option("maxRecordsPerFile", max(1, archive_bytes // mean)).text(path))


def _id(key: str) -> Column:
    return F.concat(F.lit(f"<{ID}"), F.coalesce(F.url_encode(F.col(key).cast("string")), F.lit("")),
                    F.lit(">"))


def _record(when: str) -> Column:
    """A WARC record without the blank lines after it."""
    revisit = F.col("revisit")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    target = F.regexp_replace("uri", r"[\x00-\x20]", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _id("key"), F.lit(f"\r\nWARC-Date: {when}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), target), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), _id("original"),
                                 F.lit(f"\r\nWARC-Profile: {PROFILE}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END), block)


FIELDS = ("record_id", "record_type", "target_uri", "date", "payload_digest", "refers_to")
HEADERS = ("warc-record-id", "warc-type", "warc-target-uri", "warc-date", "warc-payload-digest",
           "warc-refers-to")


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive: FIELDS, then the payload (null for a revisit)."""
    at = 0
    while at < len(content):
        body = content.index(END.encode(), at) + 4
        head = content[at:body].decode("utf-8", "replace").split("\r\n")[1:]
        found = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head)}
        at = body + int(found["content-length"])
        revisit = found["warc-type"] == "revisit"
        payload = None if revisit else content[content.index(END.encode(), body) + 4:at]
        yield (*(found.get(x) for x in HEADERS), payload)
        at += 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record in a folder of uncompressed archives, with its payload as binary.

    Spark bounds the bytes of what it sends to a Python worker at once, so archives of
    the size written here come a few at a time.
    """
    names = [*FIELDS, "payload"]
    types = [*[pa.string()] * len(FIELDS), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for content in files["content"]:
                rows, size = [], 0
                for row in parse_archive(content.as_py()):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if size > 4 << 20 or len(rows) >= 10_000:
                        yield batch(rows)
                        rows, size = [], 0
                yield batch(rows)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(run, ", ".join([*(f"{f} string" for f in FIELDS), "payload binary"]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Headers of all records with the size and digest of the full payload.

    A revisit takes them from the response that it refers to.  Returns record_id,
    record_type, refers_to, payload_bytes and payload_digest (bare SHA-256 in hex).
    A revisit whose response is missing has null in the last two.
    """
    heads = stored(records.select(
        "record_id", "record_type", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")), "headers")
    full = heads.where("record_type = 'response'")
    revisits = heads.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    sources = full.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest")
    return full.unionByName(revisits.join(sources, "refers_to", "left"))


def capture_key(record_id: str, kind: str) -> Column:
    """The key from which a record's id was made, as type ``kind``."""
    name = F.regexp_extract(record_id, f"^<{ID}(.*)>$", 1)
    return F.when(name != "", F.url_decode(name)).cast(kind)
