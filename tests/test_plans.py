"""Physical-plan checks: pushdown, single scans, no Python evaluation, partial top-k."""

from __future__ import annotations

from conftest import data_dir
from custlake.plans import serve, unify


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_unified_plan(spark):
    tables = data_dir("sf0.01")
    df = unify.unified_customers(spark, tables)
    plan = executed_plan(df)
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "EqualTo(run_id," in formatted
    assert formatted.count("support_tickets.parquet") == 1
    assert "document_json" not in formatted
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_batch_search_limits_each_term_before_the_shuffle(spark):
    df = serve.batch_customer_search(spark, data_dir("sf0.01"), ["ra", "an"])
    assert "WindowGroupLimit" in executed_plan(df)
