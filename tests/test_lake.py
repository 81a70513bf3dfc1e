"""Crawls, manifest audits and publications of a lake, on small runs that the tests build."""

from __future__ import annotations

import shutil
import uuid

import pytest

from custlake.operators.snapshots import Run
from custlake.plans import catalog, lake, publish

RUNS = [Run("2026-01-01", "20260101T000000Z"), Run("2026-01-02", "20260102T000000Z")]


def land(spark, root, run, rows, *, coupon=None, total="double"):
    """One run of orders; ``rows`` are order ids."""
    df = spark.createDataFrame([(k, float(k)) for k in rows], "order_id long, total double").selectExpr(
        "order_id", f"cast(total as {total}) total", *([f"'{coupon}' coupon_code"] if coupon else []))
    path = f"{root}/ingestion_date={run.ingestion_date}/run_id={run.run_id}"
    df.write.parquet(path)
    return path


@pytest.fixture
def table(spark):
    name = f"orders_{uuid.uuid4().hex[:8]}"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_crawls_follow_runs_that_vanish_and_return(spark, tmp_path, table):
    root = str(tmp_path / "orders")
    first = land(spark, root, RUNS[0], [1, 2])
    columns = [("order_id", "bigint"), ("total", "double")]
    assert catalog.crawl_table(spark, table, root) == (table, columns, [RUNS[0].run_id], [], 2, False)

    shutil.move(first, tmp_path / "aside")
    assert catalog.crawl_table(spark, table, root) == (table, columns, [], [RUNS[0].run_id], 0, True)

    land(spark, root, RUNS[1], [3], coupon="PROMO")
    columns = [("coupon_code", "string"), *columns]
    assert catalog.crawl_table(spark, table, root) == (
        table, columns, [RUNS[1].run_id], [RUNS[0].run_id], 1, False)

    shutil.move(tmp_path / "aside", first)
    assert catalog.crawl_table(spark, table, root) == (table, columns, [r.run_id for r in RUNS], [], 3, False)
    assert spark.sql(f"SELECT order_id, coupon_code FROM {table} ORDER BY 1").collect() == [
        (1, None), (2, None), (3, "PROMO")]


def test_crawls_refuse_a_changed_type(spark, tmp_path, table):
    land(spark, str(tmp_path), RUNS[0], [1])
    catalog.crawl_table(spark, table, str(tmp_path))
    land(spark, str(tmp_path), RUNS[1], [2], total="string")
    with pytest.raises(catalog.SchemaConflictError, match="total"):
        catalog.crawl_table(spark, table, str(tmp_path))
    assert spark.table(table).count() == 1


def test_undeclared_columns_can_be_queried_once_registered(spark, tmp_path):
    land(spark, str(tmp_path), RUNS[0], [1], coupon="PROMO")
    catalog.register_raw_table(spark, "sales_orders", str(tmp_path))
    assert spark.sql("SELECT coupon_code FROM sales_orders").collect() == [("PROMO",)]


def orders(spark, rows):
    return spark.createDataFrame(rows, "order_id long, order_ts string, status string, total double")


def test_audit_notices_changed_values_and_lost_rows(spark, tmp_path):
    root, sales = str(tmp_path), [(k, "2026-01-01", "PAID" if k % 3 else None, k / 7) for k in range(50)]
    changes = {
        "intact": lambda rows: rows.repartition(3).orderBy("total"),
        "content": lambda rows: rows.selectExpr("order_id", "order_ts", "status", "if(order_id = 9, null, total) total"),
        "row_count": lambda rows: rows.where("order_id <> 9"),
        "missing": None,
    }
    for day, (state, change) in enumerate(changes.items(), 1):
        lake.snapshot_ingest(spark, {"sales_orders": orders(spark, sales)}, root, f"2026-02-0{day}T00:00:00Z")
        folder = f"{root}/{lake.dataset_key('sales_orders', lake.run_of_instant(f'2026-02-0{day}T00:00:00Z'))}"
        shutil.move(folder, tmp_path / state)
        if change:
            change(spark.read.parquet(str(tmp_path / state))).write.parquet(folder)
    got = lake.audit_manifests(spark, root).orderBy("run_id").collect()
    assert [r.state for r in got] == list(changes)
    assert [(r.manifest_rows, r.found_rows) for r in got] == [(50, 50), (50, 50), (50, 49), (50, 0)]


def test_audit_tells_swapped_and_repeated_values_apart(spark):
    def checksum(rows):
        df = spark.createDataFrame(rows, "a string, b string")
        return df.agg(*lake.contents(df)).first()

    same = checksum([("x", "y"), ("x", "y"), (None, "z")])
    assert same == checksum([(None, "z"), ("x", "y"), ("x", "y")])
    for other in ([("y", "x"), ("x", "y"), (None, "z")], [("x", "y"), (None, "z"), (None, "z")],
                  [("x", "y"), ("x", "y"), ("z", None)], [("x", "y"), ("x", "y"), ("", "z")]):
        assert checksum(other) != same
    df = spark.createDataFrame([("x", "y"), ("x", "y"), (None, "z")], "a string, b string").selectExpr(
        "*", "cast(null as int) later")
    assert df.agg(*lake.contents(df)).first() == same


def customers(spark, names, run):
    rows = [(str(k), n, 0, 0.0, 0, None, "postgres") for k, n in enumerate(names)]
    return publish.with_lineage(spark.createDataFrame(
        rows, "id_cliente string, nome string, total_pedidos long, valor_total double, qtde_chamados long, "
              "ultima_interacao timestamp, origens string"), run)


def test_publications_are_switched_whole_and_taken_back(spark, tmp_path):
    root = str(tmp_path)

    def shown():
        in_catalog = sorted(r.nome for r in spark.table(publish.CURATED_TABLE).collect())
        assert in_catalog == sorted(r.nome for r in publish.read_curated(spark, root).collect())
        return in_catalog

    with pytest.raises(publish.NoPublicationError):
        publish.read_curated(spark, root)
    publish.publish(spark, customers(spark, ["Ana"], RUNS[0]), root)
    with pytest.raises(publish.NoPublicationError):
        publish.roll_back(spark, root)
    assert shown() == ["Ana"]

    reading = spark.table(publish.CURATED_TABLE)
    publish.publish(spark, customers(spark, ["Bia", "Rui"], RUNS[1]), root)
    assert shown() == ["Bia", "Rui"]
    assert [r.nome for r in reading.collect()] in (["Ana"], ["Bia", "Rui"], ["Rui", "Bia"])

    # A publication that stops before its log entry is never seen.
    customers(spark, ["Ida"], RUNS[1]).write.partitionBy("ano", "mes").parquet(
        f"{publish.curated_path(root)}/{publish.PUBLICATION}stopped")
    assert shown() == ["Bia", "Rui"]
    assert catalog.find_table_by_location(spark, publish.curated_path(root) + "/") == publish.CURATED_TABLE

    publish.roll_back(spark, root)
    assert shown() == ["Ana"]
    publish.publish(spark, customers(spark, ["Eva"], RUNS[1]), root)
    publish.roll_back(spark, root)
    assert shown() == ["Ana"]


def test_a_half_written_dataset_is_refused(spark, tmp_path):
    tables, root = str(tmp_path / "tables"), str(tmp_path / "lake")
    ids = spark.createDataFrame([(k, "a", None, None, 1.0, "BRL", None, None, *run) for k, run in enumerate(
        [(r.ingestion_date, r.run_id) for r in RUNS])],
        "order_id long, customer_id string, order_ts string, status string, total double, currency string, "
        "payment_method string, sales_channel string, ingestion_date string, run_id string")
    ids.write.parquet(f"{tables}/sales_orders.parquet")
    second = tmp_path / "lake" / lake.dataset_key("sales_orders", RUNS[1])
    landed = lake.land_runs(spark, tables, root, ["sales_orders"])
    assert next(landed) == RUNS[0]
    second.mkdir(parents=True)
    (second / "part-0.parquet").touch()
    with pytest.raises(lake.RunExistsError, match="stopped"):
        next(landed)
    (second / "part-0.parquet").unlink()
    assert list(lake.land_runs(spark, tables, root, ["sales_orders"])) == [RUNS[1]]
    manifests = lake.read_manifests(spark, root).selectExpr("run_id", "datasets[0].rows").collect()
    assert sorted(manifests) == [(r.run_id, 1) for r in RUNS]
    assert {r.state for r in lake.audit_manifests(spark, root).collect()} == {"intact"}
