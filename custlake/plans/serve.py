"""Serving jobs: name search, batch search, rankings, summaries and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlake.operators import serve as SV
from custlake.operators.name_index import write_index
from custlake.plans.common import latest_sql, newest
from custlake.plans.publish import read_curated
from custlake.plans.unify import UNIFIED_CUSTOMERS_SQL, unified_customers
from custlake.session import scratch_dir, use_utc

DEFAULT_TERM = "ra"
# Default terms of the batch search: plain, capitalised, accented with an
# apostrophe, with the one-character wildcard, and one that cleans to nothing.
DEFAULT_TERMS = ("ra", "Ana", "d'ávila", "_ira", "%")


def customer_search(spark: SparkSession, tables_dir: str, term: str | None = DEFAULT_TERM) -> DataFrame:
    """The 50 highest-spending customers whose name contains the cleaned term."""
    return SV.search(unified_customers(spark, tables_dir), term)


def published_search(spark: SparkSession, lake: str, term: str | None = DEFAULT_TERM) -> DataFrame:
    """Name search in the curated table as last published to ``lake``; raw data is not read."""
    use_utc(spark)
    return SV.search(read_curated(spark, lake), term, more=("run_id",))


def batch_customer_search(spark: SparkSession, tables_dir: str, terms=DEFAULT_TERMS) -> DataFrame:
    """Many name searches in one job, each with its own top 50."""
    return SV.batch_search(unified_customers(spark, tables_dir), list(terms))


def indexed_customer_search(spark: SparkSession, tables_dir: str, terms=DEFAULT_TERMS,
                            index: str | None = None) -> DataFrame:
    """Index the names of the unified customers, then answer many searches from the index.

    The index is written to ``index``, by default a new folder under the checkpoint root;
    :func:`custlake.operators.serve.indexed_search` answers further terms from it.
    """
    index = index or scratch_dir(spark, "names")
    write_index(unified_customers(spark, tables_dir).select("id_cliente", "nome", "valor_total"), index)
    return SV.indexed_search(spark, index, list(terms))


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 customers with the highest total spend."""
    return SV.top_by_spend(unified_customers(spark, tables_dir))


def provenance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified customers and spend per combination of contributing sources."""
    return SV.provenance_summary(unified_customers(spark, tables_dir))


def extended_unified_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified view with ledger entry count and balance as a fourth source."""
    return SV.with_ledger(unified_customers(spark, tables_dir), newest(spark, tables_dir, "finance_ledger"))


EXPORT_COLUMNS = ["rank", "id_cliente", "nome", "total_pedidos", "valor_total", "qtde_chamados", "ultima_interacao"]


def result_export(spark: SparkSession, tables_dir: str, results_dir: str | None = None,
                  term: str | None = DEFAULT_TERM) -> DataFrame:
    """Export a search result as text-only JSON records and store it as CSV with a header.

    Writes ``{results_dir}/result.csv/`` and ``{results_dir}/records.json/``
    (default ``results_dir``: a new folder under the checkpoint root) and
    returns (rank, record) as read back from the stored records.
    """
    result = customer_search(spark, tables_dir, term)
    base = results_dir or scratch_dir(spark, "results")
    result = result.checkpoint()
    result.write.mode("errorifexists").option("header", True).csv(f"{base}/result.csv")
    records = result.select(
        "rank", SV.json_record(EXPORT_COLUMNS, {"valor_total"}).alias("record")
    )
    records.write.mode("errorifexists").json(f"{base}/records.json")
    return spark.read.schema("rank int, record string").json(f"{base}/records.json")


def _search_sql(term: str) -> str:
    from custlake.functions.search import clean_term

    pattern = "%" + clean_term(term).lower().replace("'", "''") + "%"
    return f"""
WITH u AS ({UNIFIED_CUSTOMERS_SQL})
SELECT row_number() OVER (ORDER BY valor_total DESC, id_cliente)::INT AS rank, id_cliente, nome,
       total_pedidos, valor_total, qtde_chamados,
       strftime(ultima_interacao, '%Y-%m-%d %H:%M:%S.%g') AS ultima_interacao
FROM u WHERE lower(nome) LIKE '{pattern}' ESCAPE '\\'
ORDER BY valor_total DESC, id_cliente LIMIT 50
"""


CUSTOMER_SEARCH_SQL = _search_sql(DEFAULT_TERM)


def _batch_sql(terms) -> str:
    from custlake.functions.search import InvalidSearchTerm, clean_term

    parts, seen = [], set()
    for t in terms:
        if t in seen:
            continue
        seen.add(t)
        lit = t.replace("'", "''")
        try:
            pattern = "%" + clean_term(t).lower().replace("'", "''") + "%"
        except InvalidSearchTerm:
            parts.append(f"SELECT '{lit}' AS term, 0 AS rank, NULL::VARCHAR AS id_cliente, "
                         f"NULL::DOUBLE AS valor_total, true AS error")
            continue
        parts.append(f"""SELECT * FROM (SELECT '{lit}' AS term,
  row_number() OVER (ORDER BY valor_total DESC, id_cliente)::INT AS rank, id_cliente, valor_total, false AS error
  FROM u WHERE lower(nome) LIKE '{pattern}' ESCAPE '\\') WHERE rank <= 50""")
    return f"WITH u AS ({UNIFIED_CUSTOMERS_SQL}) " + " UNION ALL ".join(parts)


BATCH_CUSTOMER_SEARCH_SQL = _batch_sql(DEFAULT_TERMS)

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH u AS ({UNIFIED_CUSTOMERS_SQL})
SELECT row_number() OVER (ORDER BY valor_total DESC, id_cliente)::INT AS rank, id_cliente, nome,
       total_pedidos, valor_total
FROM u ORDER BY valor_total DESC, id_cliente LIMIT 50
"""

PROVENANCE_SUMMARY_SQL = f"""
WITH u AS ({UNIFIED_CUSTOMERS_SQL})
SELECT origens, count(*) AS customers, sum(valor_total::DECIMAL(18,2))::DOUBLE AS spend FROM u GROUP BY origens
"""

EXTENDED_UNIFIED_CUSTOMERS_SQL = f"""
WITH u AS ({UNIFIED_CUSTOMERS_SQL}),
l AS (
  SELECT customer_id, count(*) AS n,
    coalesce(sum(amount::DECIMAL(18,2)) FILTER (WHERE entry_type = 'CREDIT'), 0)
    - coalesce(sum(amount::DECIMAL(18,2)) FILTER (WHERE entry_type = 'DEBIT'), 0) AS b
  FROM {latest_sql('finance_ledger')} GROUP BY customer_id
)
SELECT u.*, coalesce(l.n, 0) AS ledger_entries, coalesce(l.b::DOUBLE, 0.0) AS ledger_balance
FROM u LEFT JOIN l ON u.id_cliente = l.customer_id
"""
