"""Name search from an index of three-letter fragments.

Every place in a lower-case name gives one fragment, the letters from there on; end
marks follow the name, so that any shorter piece of it begins some fragment.  A search
term is cut at its ``_`` into pieces.  Names that match hold every piece, so only those
listed under the rarest one are read and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlake.functions.search import name_matches
from custlake.operators.lookup import part_of, write_by_key

LETTERS = 3
END = "\x01"


def _cut(text: Column, places: Column) -> Column:
    """The fragments of ``text`` that begin at its first ``places`` places, each once."""
    at = F.when(places > 0, F.sequence(F.lit(1), places)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(at, lambda k: F.substr(text, k, F.lit(LETTERS))))


def fragments(name: Column) -> Column:
    """The different fragments of a name, in order; none for a null or empty one."""
    return _cut(F.concat(F.lower(name), F.lit(END * (LETTERS - 1))), F.length(F.lower(name)))


def pieces(term: Column) -> Column:
    """What the fragments of matching names begin with; the empty text for a term of ``_`` alone."""
    plain = F.filter(F.split(F.lower(term), "_"), lambda p: p != "")
    cut = F.flatten(F.transform(plain, lambda p: F.when(F.length(p) <= LETTERS, F.array(p)).otherwise(
        _cut(p, F.length(p) - LETTERS + 1))))
    return F.when(F.size(plain) == 0, F.array(F.lit(""))).otherwise(F.array_distinct(cut))


def write_index(customers: DataFrame, path: str, name: str = "nome") -> None:
    """Write ``customers`` under every fragment of their names, and how many each fragment has."""
    listed = customers.withColumn("fragment", F.explode(fragments(F.col(name))))
    write_by_key(listed, f"{path}/names", "fragment", name)
    names = customers.sparkSession.read.parquet(f"{path}/names")
    names.groupBy("part", "fragment").agg(F.count(F.lit(1)).alias("names")).write.parquet(f"{path}/fragments")


def find(spark: SparkSession, path: str, terms: DataFrame, name: str = "nome") -> DataFrame:
    """Each row of ``terms`` (term, cleaned) with every indexed customer whose name matches it.

    The terms are the caller's list, and so small.  Their rarest pieces are looked up in
    the list of fragments; then only the folders that hold those are read.
    """
    asked = F.broadcast(terms.withColumn("piece", F.explode(pieces(F.col("cleaned")))))
    known = spark.read.parquet(f"{path}/fragments").join(asked, F.startswith("fragment", "piece"))
    rarest = known.groupBy("term", "piece").agg(F.sum("names").alias("names")).withColumn(
        "place", F.row_number().over(Window.partitionBy("term").orderBy("names", "piece"))).where("place = 1")
    wanted = known.join(rarest.select("term", "piece"), ["term", "piece"]).select(
        "term", "cleaned", "piece", "fragment").checkpoint()
    parts = [r[0] for r in wanted.select(part_of("fragment")).distinct().collect()]
    rows = spark.read.parquet(f"{path}/names").where(F.col("part").isin(parts)).join(wanted, "fragment")
    # A name with several fragments that begin with the piece counts under the first.
    first = F.filter(fragments(F.col(name)), lambda f: F.startswith(f, F.col("piece")))[0]
    return rows.where((F.col("fragment") == first) & name_matches(F.col(name), F.col("cleaned"))).drop(
        "fragment", "piece", "part", "cleaned")
