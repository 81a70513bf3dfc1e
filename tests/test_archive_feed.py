"""The raw archive and the activity feed over small rows made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from custlake.operators import ledger
from custlake.operators.lookup import write_by_key
from custlake.plans import archive
from custlake.plans.feed import customer_activities
from custlake.session import list_dirs, scratch_dir

RUNS = "ingestion_date string, run_id string"
FIRST, SECOND = ("2026-01-01", "20260101T000000Z"), ("2026-01-02", "20260102T000000Z")


def test_archive_stores_contents_once_and_restores_each_run(spark):
    path = scratch_dir(spark, "archive")
    one = spark.createDataFrame(
        [(1, "a", *FIRST), (1, "a", *FIRST), (2, None, *FIRST), (3, "null", *FIRST)], f"id int, name string, {RUNS}")
    two = spark.createDataFrame(
        [(1, "a", None, *SECOND), (2, "", None, *SECOND), (3, "null", "x", *SECOND), (1, "a", None, *SECOND)],
        f"id int, name string, extra string, {RUNS}")
    assert archive.archive_runs(one, path, "t") == 1
    assert archive.archive_runs(two, path, "t") == 1
    both = one.withColumn("extra", F.lit(None).cast("string")).unionByName(two)
    # Archived again, neither run adds anything.
    assert archive.archive_runs(both, path, "t") == 0
    assert len(list_dirs(spark, f"{path}/t/_log")) == 2
    restored = archive.restore(spark, path, "t")
    assert rows_of(restored.select(*both.columns).collect()) == rows_of(both.collect())
    alone = archive.restore(spark, path, "t", SECOND)
    assert rows_of(alone.select(*two.columns).collect()) == rows_of(two.collect())
    # A column that came later changes no content: (1, a) is stored once for both runs.
    assert {r.run_id: r.new_contents for r in archive.first_seen(spark, path, "t").collect()} == {
        FIRST[1]: 3, SECOND[1]: 2}


def test_archive_ignores_what_a_stopped_job_left(spark):
    path = scratch_dir(spark, "archive")
    rows = spark.createDataFrame([(1, *FIRST)], f"id int, {RUNS}")
    rows.write.parquet(f"{path}/t/batch-unfinished/contents")
    with pytest.raises(LookupError):
        archive.restore(spark, path, "t")
    assert archive.archive_runs(rows, path, "t") == 1
    assert archive.restore(spark, path, "t").count() == 1


def test_archive_moves_ids_as_bytes_and_members_not_at_all(spark):
    rows = spark.createDataFrame([(1, *FIRST), (1, *FIRST)], f"id int, {RUNS}").withColumn(
        archive.ID, archive.content_id(["id"]))
    members = archive.members_of(rows)
    assert "Exchange" not in members._jdf.queryExecution().executedPlan().toString()
    assert [len(r[archive.ID]) for r in members.collect()] == [32, 32]


@pytest.mark.parametrize("change", [lambda df: df.limit(1), lambda df: df.withColumn("id", F.lit(7))])
def test_restored_rows_that_differ_are_reported(spark, change):
    rows = spark.createDataFrame([(1, *FIRST), (2, *FIRST)], f"id int, {RUNS}")
    assert archive.check_restored(rows, rows, "t").first()["rows"] == 2
    with pytest.raises(archive.RestoreError, match=FIRST[1]):
        archive.check_restored(change(rows), rows, "t")


def test_one_customer_is_read_from_one_folder(spark):
    path = scratch_dir(spark, "feed")
    rows = spark.range(4000).select(
        # Half of all activities belong to one customer.
        F.when(F.col("id") % 2 == 0, "busy").otherwise(F.concat(F.lit("c"), F.col("id") % 500)).alias("customer_id"),
        F.timestamp_seconds("id").alias("occurred_at"), F.lit("order").alias("activity"),
        F.col("id").cast("string").alias("record_id"), F.lit(1.0).alias("amount"), F.lit(None).cast("string").alias("detail"))
    write_by_key(rows, path, "customer_id", "occurred_at")
    assert spark.read.parquet(path).count() == 4000
    for customer, count in (("busy", 2000), ("c7", 8), ("nobody", 0)):
        found = customer_activities(spark, path, customer)
        assert found.count() == count
        times = [r.occurred_at for r in found.collect()]
        assert times == sorted(times, reverse=True)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(part" in plan and "EqualTo(customer_id" in plan
    folders = {f.rsplit("/", 2)[-2] for f in spark.read.parquet(path).inputFiles()}
    assert len(folders) > 100


def test_refunds_beyond_what_was_paid(spark):
    entries = spark.createDataFrame([
        ("DEBIT", 100.0, "pedido 100001"), ("CREDIT", 60.1, "#100001"),
        ("DEBIT", 50.0, "pedido 100002 e 100009"), ("CREDIT", 5.0, "taxa 12345"), ("CREDIT", 9.0, "x 100003"),
        ("DEBIT", 1.0, None)], "entry_type string, amount double, description string")
    back = spark.createDataFrame([(100001, "39.90"), (100002, "50.00"), (100002, "0.01"), (100003, None), (5, "1.00")],
                                 "order_id long, refund string").withColumn("refund", F.col("refund").cast("decimal(12,2)"))
    got = {r.order_id: tuple(r)[1:] for r in ledger.refund_review(back, entries).collect()}
    assert got == {100001: (1, 39.9, 100.0, 60.1, "covered"), 100002: (2, 50.01, 50.0, 0.0, "over"),
                   100003: (1, 0.0, 0.0, 9.0, "unpaid"), 5: (1, 1.0, 0.0, 0.0, "unpaid")}
