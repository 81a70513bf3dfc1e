"""Removal of passages that earlier documents already hold, by winnowing over lines.

A window starts at every line and runs on until it holds ``min_words`` words; the
smallest line hash in it is its fingerprint.  Neighbouring windows mostly have the same
one, so far fewer fingerprints than lines are kept.  Two documents that share a run of
lines with that many words share a whole window, and so a fingerprint.

Where a fingerprint lies at several places, its match is extended to both sides: its lines
are compared in the windows that run on from them and in those that run up to them,
which together cover the whole run.  Each line of a run that has occurred before is
deleted; the first occurrence stays.  Lines are compared by 128 further bits of hash,
so lines whose fingerprints collide are not taken for equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlake.session import stored

DOC = ["doc", "digest"]


def fingerprint(line: Column) -> Column:
    """The hash of which a window takes the smallest."""
    return F.xxhash64(line)


def measured_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines with words, each with the fingerprint of the window that starts there.

    ``before`` and ``total`` count the document's words before the line and up to its end.
    ``least`` has the fingerprint and its place; it is null where under ``min_words`` words are left.
    """
    in_doc = Window.partitionBy(*DOC)
    ahead = in_doc.orderBy("before").rangeBetween(0, min_words - 1)
    return (
        docs.select(*DOC, F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .select(*DOC, "place", fingerprint(F.col("line")).alias("hash"),
                F.array(F.xxhash64(F.lit(1), "line"), F.xxhash64(F.lit(2), "line")).alias("line"),
                F.regexp_count("line", F.lit(r"\S+")).cast("long").alias("words"))
        .where(F.col("words") > 0)
        .repartition(*DOC).dropDuplicates([*DOC, "place"])
        .withColumn("total", F.sum("words").over(
            in_doc.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("before", F.col("total") - F.col("words"))
        .withColumn("least", F.when(F.sum("words").over(ahead) >= min_words,
                                    F.min(F.struct("hash", "place")).over(ahead)))
    )


def fingerprints(docs: DataFrame, min_words: int) -> DataFrame:
    """The place of every window's fingerprint, once for all windows that share it."""
    return measured_lines(docs, min_words).where(F.col("least").isNotNull()).select(
        *DOC, F.col("least.hash").alias("fingerprint"), F.col("least.place").alias("at")).distinct()


def windows_around(docs: DataFrame, shared: DataFrame, min_words: int) -> DataFrame:
    """The windows around ``shared`` fingerprints, to both sides: first and last line, and content.

    Lines without words are passed over, so no window has over ``min_words`` lines.
    """
    in_doc = Window.partitionBy(*DOC)
    ahead = in_doc.orderBy("before").rangeBetween(0, min_words - 1)
    behind = in_doc.orderBy("total").rangeBetween(1 - min_words, 0)

    def window(frame: Window, least: Column) -> Column:
        lines = F.collect_list("line").over(frame)
        return F.struct(
            F.min("place").over(frame).alias("first"), F.max("place").over(frame).alias("last"),
            F.array(F.xxhash64(F.lit(1), lines), F.xxhash64(F.lit(2), lines)).alias("content"),
            F.sum("words").over(frame).alias("words"), least.alias("least"))

    # The window that runs up to a line holds the one that starts where it does, with its fingerprint.
    lines = measured_lines(docs, min_words).select(
        *DOC, window(ahead, F.col("least")).alias("on"),
        window(behind, F.first("least").over(behind)).alias("up"))
    return (
        lines.select(*DOC, F.explode(F.array("on", "up")).alias("w"))
        .where(F.col("w.words") >= min_words)
        .select(*DOC, "w.first", "w.last", F.col("w.least.hash").alias("fingerprint"), "w.content")
        .join(shared, "fingerprint", "left_semi").drop("fingerprint")
    )


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """The places of the lines to delete, as a list for each document that has any."""
    spot = F.struct(*DOC, "at")
    shared = stored(
        fingerprints(docs, min_words)
        .groupBy("fingerprint").agg(F.min(spot).alias("a"), F.max(spot).alias("b"))
        .where(F.col("a") != F.col("b")).select("fingerprint"), "fingerprints")
    matched = stored(windows_around(docs, shared, min_words), "matches")
    start = F.struct(*DOC, "first", "last")
    origins = stored(
        matched.groupBy("content").agg(F.min(start).alias("origin"), F.max(start).alias("latest"))
        .where(F.col("origin") != F.col("latest")).select("content", "origin"), "origins")
    in_origin = F.struct(*DOC) == F.struct("origin.doc", "origin.digest")
    return (
        matched.join(origins, "content").where(start > F.col("origin"))
        .withColumn("first", F.when(
            in_origin, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first")))
        .where(F.col("first") <= F.col("last"))
        .select(*DOC, F.explode(F.sequence("first", "last")).alias("place"))
        .groupBy(*DOC).agg(F.collect_set("place").alias("gone"))
    )


def delete_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          min_words: int = 50) -> DataFrame:
    """``docs`` with every column, ``text`` without its repeated runs, and ``lines_deleted``.

    Documents come in the order of ``key``, null first.  Rows that repeat both key
    and text count as one document and lose the same lines.  Null and empty texts
    stay as they are; a text that repeats in full becomes empty.  A column named
    ``lines_deleted`` is replaced.
    """
    texts = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("digest"),
                        F.col(text).alias("text")).where(F.length("text") > 0)
    gone = stored(repeated_lines(texts, min_words), "gone")
    gone = gone.select(F.col("doc").alias("__doc"), F.col("digest").alias("__digest"),
                       F.col("gone").alias("__gone"))
    lines = F.col("__lines")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone"))
    # The lists grow with the corpus, so they are never sent whole to every executor.
    joined = docs.withColumn("__hash", F.xxhash64(text)).join(
        gone.hint("merge"), (F.col("__hash") == F.col("__digest")) & docs[key].eqNullSafe(F.col("__doc")), "left")
    return (
        joined.withColumn("__lines", F.when(F.col("__gone").isNotNull(), F.split(text, "\n")))
        .withColumn(text, F.when(lines.isNull(), F.col(text)).otherwise(
            F.array_join(F.transform(left, lambda i: lines[i]), "\n")))
        .withColumn("lines_deleted", F.coalesce(F.size("__gone"), F.lit(0)))
        .drop("__hash", "__doc", "__digest", "__gone", "__lines")
    )
