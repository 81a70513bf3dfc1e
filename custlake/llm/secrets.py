"""Credentials in texts, told apart by how many owners share them.

Patterns find candidates with their exact places.  A value that several owners or very
many repositories have is a widely copied example; one that stays with its owner looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlake.session import stored

# Kinds in the order in which spans at one place are listed. A pattern's last group is the secret
# itself, which needs at least so many characters. A run of characters is taken whole or not at
# all, so runs that are always too short are left out by the pattern already.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 6),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"((?<![0-9a-f])[0-9a-f]{24,})", 24),
    "mixed": (r"((?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{32,})", 32),
}
BASE = ("assign", "access", "hex")
DOC = ["doc", "digest"]


def _matches(kind: str) -> Column:
    """Each match of a kind with the text since the match before it."""
    pattern, _ = KINDS[kind]
    # \G continues where the last match ended, so what the lazy group skips holds no match.
    stepped = F.lit(rf"(?s)\G(.*?)({pattern})")
    text = F.col("text")
    return F.when(text.rlike(pattern), F.arrays_zip(
        F.regexp_extract_all(text, stepped, F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, stepped, F.lit(2)).alias("match"),
        F.regexp_extract_all(text, stepped, F.lit(3)).alias("secret")))


def candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: kind, secret, and its span from ``start`` to before ``stop``.

    ``docs`` has doc, digest, text, repository and owner.  Places count characters.
    """
    found = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(n).alias("rank"), _matches(k).alias("all"))
                      for n, k in enumerate(KINDS)])
    until = Window.partitionBy(*DOC, "kind").orderBy("place")
    mixed = F.col("secret").rlike("[a-z]") & F.col("secret").rlike("[A-Z]") \
        & F.col("secret").rlike("[0-9]")
    least = F.create_map(*[F.lit(x) for k, (_, n) in KINDS.items() for x in (k, n)])
    return (
        docs.select(*DOC, "repository", "owner", F.explode(found).alias("f"))
        .where(F.col("f.all").isNotNull())
        .select(*DOC, "repository", "owner", "f.kind", "f.rank",
                F.posexplode("f.all").alias("place", "m"))
        .select(*DOC, "repository", "owner", "kind", "rank", "place", "m.secret",
                F.length("m.match").alias("size"),
                (F.length("m.gap") + F.length("m.match")).cast("long").alias("step"))
        .repartition(*DOC).dropDuplicates([*DOC, "kind", "place"])
        .withColumn("stop", F.sum("step").over(until))
        .withColumn("start", F.col("stop") - F.col("size"))
        .where((F.length("secret") >= least[F.col("kind")]) & ((F.col("kind") != "mixed") | mixed))
        .drop("place", "size", "step")
    )


def _prepared(docs: DataFrame, key: str, text: str, repository: str, owner: str) -> DataFrame:
    return docs.select(
        F.col(key).alias("doc"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"),
        F.col(repository).alias("repository"), F.col(owner).alias("owner"))


def judged(docs: DataFrame, max_owners: int = 2, max_repositories: int = 100) -> DataFrame:
    """Candidates with the ``owners`` and ``repositories`` of their value, and ``live``.

    A value is live-looking if at most ``max_owners`` owners have it, in at most
    ``max_repositories`` repositories.  Secrets of
    the kind "mixed" are mere strings of letters and digits: only live ones count.
    """
    found = stored(candidates(docs), "candidates")
    shared = stored(
        found.groupBy(F.sha2("secret", 256).alias("value")).agg(
            F.count_distinct("repository").alias("repositories"),
            F.count_distinct("owner").alias("owners")), "owners")
    return (
        found.withColumn("value", F.sha2("secret", 256)).join(shared, "value")
        .withColumn("live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
        .where(F.col("kind").isin(*BASE) | F.col("live"))
    )


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 repository: str = "doc_id", owner: str = "source",
                 max_owners: int = 2, max_repositories: int = 100) -> DataFrame:
    """The secrets of every row: ``key`` and ``secrets``, a list ordered by start, then kind.

    Each has kind, start, stop (exclusive, both in characters), live, owners and
    repositories.  Rows without any, and null texts, have an empty list.  Rows that
    repeat key and text are scanned once and stay repeated.  A null owner or
    repository is not counted.
    """
    rows = _prepared(docs, key, text, repository, owner)
    lists = judged(rows, max_owners, max_repositories).groupBy(*DOC).agg(F.array_sort(F.collect_list(F.struct(
        "start", "rank", "stop", "kind", "live", "owners", "repositories"))).alias("secrets"))
    rows = rows.select(F.col("doc").alias("__key"), F.col("digest").alias("__hash"))
    return _with(rows, lists).select(F.col("__key").alias(key), F.coalesce(
        "secrets", F.array().cast(lists.schema["secrets"].dataType)).alias("secrets"))


def redact_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   repository: str = "doc_id", owner: str = "source", max_owners: int = 2,
                   max_repositories: int = 100, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of each live-looking secret; copied examples stay."""
    found = judged(_prepared(docs, key, text, repository, owner), max_owners, max_repositories).where("live")
    earlier = Window.partitionBy(*DOC).orderBy("start", "stop", "rank") \
        .rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        found.withColumn("start", F.col("stop") - F.length("secret"))
        .withColumn("start", F.greatest("start", F.max("stop").over(earlier)))
        .where(F.col("start") < F.col("stop"))
        .groupBy(*DOC).agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("__cuts"))
    )
    cut, end = F.col("__cuts"), F.length(text).cast("long")

    def piece(i: Column) -> Column:
        since = F.when(i > 0, F.get(cut, i - 1)["stop"]).otherwise(0)
        until = F.coalesce(F.get(cut, i)["start"], end)
        return F.substring(F.col(text), (since + 1).cast("int"), (until - since).cast("int"))

    joined = _with(docs.withColumns({"__key": F.col(key), "__hash": F.xxhash64(text)}), cuts)
    return joined.withColumn(text, F.when(cut.isNull(), F.col(text)).otherwise(F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(cut)), piece), mark))).select(*docs.columns)


def _with(rows: DataFrame, lists: DataFrame) -> DataFrame:
    """Rows, which have __key and __hash, with what was gathered for their document."""
    lists = stored(lists, "lists").withColumnsRenamed({"doc": "__doc", "digest": "__digest"})
    same = (F.col("__hash") == F.col("__digest")) & F.col("__key").eqNullSafe(F.col("__doc"))
    return rows.join(lists, same, "left")
