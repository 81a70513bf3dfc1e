"""A customer's records found in all runs of a lake that the tests build."""

from __future__ import annotations

import json

from custlake.operators.snapshots import Run
from custlake.plans import access, lake

RUNS = [Run("2026-01-01", "20260101T000000Z"), Run("2026-01-02", "20260102T000000Z")]
ORDERS = ("order_id long, customer_id string, order_ts string, status string, total double, currency string, "
          "payment_method string, sales_channel string")


def order(order_id, customer, status):
    return order_id, customer, "2026-01-01 10:00:00", status, 5.0, "BRL", None, None


def item(item_id, order_id):
    return item_id, order_id, "sku", "name", 1, 5.0, 5.0


def test_records_of_all_runs(spark, tmp_path):
    root = str(tmp_path)
    assert access.customer_records(spark, root, "a").count() == 0
    for run, status in zip(RUNS, ("open", "paid")):
        lake.write_dataset(spark, root, "sales_orders", run, spark.createDataFrame(
            [order(1, "a", "done"), order(2, "a", status), order(3, "b", "open"), order(4, None, "open")], ORDERS))
        lake.write_dataset(spark, root, "sales_order_items", run, spark.createDataFrame(
            [item(10, 1), item(10, 1), item(11, 3)], "order_item_id long, order_id long, sku string, "
            "product_name string, quantity long, unit_price double, line_total double"))
    first, last = (r.run_id for r in RUNS)
    found = {(r.dataset, json.loads(r.record).get("order_item_id") or json.loads(r.record)["order_id"],
              json.loads(r.record).get("status"), r.first_run_id, r.last_run_id, r.runs)
             for r in access.customer_records(spark, root, "a").collect()}
    assert found == {
        ("sales_orders", 1, "done", first, last, 2), ("sales_orders", 2, "open", first, first, 1),
        ("sales_orders", 2, "paid", last, last, 1), ("sales_order_items", 10, None, first, last, 2)}
    assert access.customer_records(spark, root, "nobody").count() == 0


def rows_read(df):
    """Rows that the scan of an executed plan gave out, after row groups were skipped."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.apply(0).metrics().apply("numOutputRows").value()


def test_one_customer_skips_most_row_groups(spark, tmp_path):
    root, customers = str(tmp_path), 20_000
    # Row groups of a few thousand rows, each with customers from the whole range, and no dictionaries,
    # which large row groups don't have either.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("parquet.block.size", "65536")
    conf.set("parquet.enable.dictionary", "false")
    try:
        rows = spark.range(0, 3 * customers, 1, 2).selectExpr(
            "id AS order_id", f"concat('c', hash(id % {customers})) AS customer_id",
            "cast(id AS string) AS order_ts", "'open' AS status", "1.0D AS total", "'BRL' AS currency",
            "uuid() AS payment_method", "'web' AS sales_channel")
        lake.write_dataset(spark, root, "sales_orders", RUNS[0], rows)
    finally:
        conf.unset("parquet.block.size")
        conf.unset("parquet.enable.dictionary")
    wanted = spark.range(1).selectExpr("concat('c', hash(7L))").first()[0]
    found = access.customer_rows(spark, root, "sales_orders", wanted)
    assert sorted(r.order_id for r in found.collect()) == [7, 7 + customers, 7 + 2 * customers]
    assert 0 < rows_read(found) < 3 * customers / 3
