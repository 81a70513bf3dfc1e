"""Serving operators over the unified customer rows: search, rankings, exports.

Top-k queries are written as ``orderBy(...).limit(k)`` (planned as a
per-partition top-k plus a merge) or as ``row_number() <= k`` per group, which
Spark turns into a partial per-partition group limit before the shuffle, so a
term matching most customers still moves only k rows per partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custlake.functions.search import InvalidSearchTerm, clean_term, name_matches
from custlake.functions.times import millis_text
from custlake.operators import name_index
from custlake.operators.ledger import CREDIT, DEBIT
from custlake.operators.unify import MONEY, Contribution, exact_sum, widen

TOP_K = 50
SEARCH_COLUMNS = ["id_cliente", "nome", "total_pedidos", "valor_total", "qtde_chamados", "ultima_interacao"]


def spend_order() -> list[F.Column]:
    return [F.col("valor_total").desc_nulls_last(), F.col("id_cliente").asc_nulls_last()]


def ranked_top(df: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest spenders, ties by id, with rank 1..k."""
    top = df.orderBy(*spend_order()).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*spend_order())).cast("int"))


def search(unified: DataFrame, term: str | None, k: int = TOP_K, more: tuple[str, ...] = ()) -> DataFrame:
    """Name search: cleaned term, case-insensitive containment, top k by spend; ``more`` columns follow."""
    cleaned = clean_term(term)
    hits = unified.where(name_matches(F.col("nome"), F.lit(cleaned)))
    top = ranked_top(hits, k)
    return top.select(
        "rank", "id_cliente", "nome", "total_pedidos", "valor_total", "qtde_chamados",
        millis_text("ultima_interacao").alias("ultima_interacao"), *more,
    )


def batch_search(unified: DataFrame, terms: list[str], k: int = TOP_K) -> DataFrame:
    """Many searches in one job, each with its own top k; bad terms give an error row."""
    def compare(good: DataFrame) -> DataFrame:
        # The term list is a parameter of the job, so broadcasting it is bounded by
        # what the caller passes, not by the data.
        return unified.select("id_cliente", "nome", "valor_total").join(
            F.broadcast(good), name_matches(F.col("nome"), F.col("cleaned")))

    return top_of_each(unified.sparkSession, terms, compare, k)


def indexed_search(spark: SparkSession, index: str, terms: list[str], k: int = TOP_K) -> DataFrame:
    """The same answers as :func:`batch_search`, from a written index of names."""
    return top_of_each(spark, terms, lambda good: name_index.find(spark, index, good), k)


def top_of_each(spark: SparkSession, terms: list[str], find: Callable[[DataFrame], DataFrame],
                k: int = TOP_K) -> DataFrame:
    """The k highest spenders that ``find`` returns for each term, given rows of term and cleaned."""
    seen, good, bad = set(), [], []
    for t in terms:
        if t in seen:
            continue
        seen.add(t)
        try:
            good.append((t, clean_term(t)))
        except InvalidSearchTerm:
            bad.append((t,))
    schema = "term string, rank int, id_cliente string, valor_total double, error boolean"
    errors = spark.createDataFrame([(t, 0, None, None, True) for (t,) in bad], schema)
    if not good:
        return errors
    hits = find(spark.createDataFrame(good, "term string, cleaned string"))
    w = Window.partitionBy("term").orderBy(*spend_order())
    ranked = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    found = ranked.select(
        "term", F.col("rank").cast("int"), "id_cliente", "valor_total", F.lit(False).alias("error")
    )
    return found.unionByName(errors)


def top_by_spend(unified: DataFrame, k: int = TOP_K) -> DataFrame:
    return ranked_top(unified, k).select("rank", "id_cliente", "nome", "total_pedidos", "valor_total")


def provenance_summary(unified: DataFrame) -> DataFrame:
    return unified.groupBy("origens").agg(
        F.count(F.lit(1)).alias("customers"), exact_sum("valor_total").alias("spend")
    )


def plain_number_text(c: F.Column) -> F.Column:
    """A double as plain decimal text (no exponent) that parses back to the same value."""
    s = c.cast("string")
    fixed = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,9)").cast("string"), r"0+$", ""), r"\.$", ".0")
    return F.when(s.rlike("[eE]"), fixed).otherwise(s)


def json_record(columns: list[str], numeric: set[str]) -> F.Column:
    """One JSON object per row; every value its text form, nulls kept as JSON null."""
    values = []
    for c in columns:
        v = plain_number_text(F.col(c)) if c in numeric else F.col(c).cast("string")
        values.append(v.alias(c))
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})


def with_ledger(unified: DataFrame, ledger: DataFrame) -> DataFrame:
    """Unified rows plus ledger entry count and exact balance per customer."""
    amount = F.col("amount").cast(MONEY)
    signed = F.when(F.col("entry_type") == CREDIT, amount).when(F.col("entry_type") == DEBIT, -amount)
    figures = ledger.groupBy(F.col("customer_id").alias("id_cliente")).agg(
        F.count(F.lit(1)).alias("ledger_entries"), F.sum(signed).cast("double").alias("ledger_balance"))
    wide = widen(unified, "id_cliente", [
        Contribution(figures, {"ledger_entries": 0, "ledger_balance": 0.0})])
    return wide.select(*unified.columns, "ledger_entries", "ledger_balance")
