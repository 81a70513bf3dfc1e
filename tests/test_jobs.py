"""Jobs without DuckDB SQL: sketches against exact counts, lake writes, catalog, exports."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from custlake.functions.events import parse_events
from custlake.functions.times import parse_time
from custlake.operators import sequence, snapshots, support
from custlake.plans import approx, catalog, erasure, lake, publish, serve
from custlake.plans.common import newest
from custlake.session import scratch_dir
from custlake.sources.tables import read_raw
from custlake.streaming import jobs as streaming

SF = "sf0.01"


def test_distinct_buyers_within_tolerance(spark):
    tables = data_dir(SF)
    got = {r.day: r for r in approx.approx_distinct_buyers_daily(spark, tables).collect()}
    o = newest(spark, tables, "sales_orders")
    exact = o.groupBy(F.substring("order_ts", 1, 10).cast("date").alias("day")).agg(
        F.count_distinct("customer_id").alias("b"), F.count(F.lit(1)).alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.day].orders == r.n
        assert abs(got[r.day].buyers_estimate - r.b) <= 0.05 * r.b


def test_quantiles_within_rank_tolerance(spark):
    tables = data_dir(SF)
    got = approx.approx_order_value_quantiles(spark, tables).collect()
    o = newest(spark, tables, "sales_orders").where(F.col("total").isNotNull())
    for r in got:
        vals = sorted(x[0] for x in o.where(F.col("sales_channel").eqNullSafe(F.lit(r.sales_channel)))
                      .select("total").collect())
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_against_exact(spark):
    tables = data_dir(SF)
    got = {r.sku: r for r in approx.heavy_hitter_skus(spark, tables).collect()}
    items = newest(spark, tables, "sales_order_items")
    n = items.count()
    exact = {r.sku: r["count"] for r in items.groupBy("sku").count().collect()}
    assert len(got) <= 20
    for sku, c in exact.items():
        if c > 0.05 * n:
            assert sku in got
        if c < 0.01 * n:
            assert sku not in got
    for sku, r in got.items():
        assert abs(r.lines_estimate - exact[sku]) <= 0.005 * n


def test_number_rows_is_gapless_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    out = sequence.number_rows(df, ["k", "v"], "n", start=10).orderBy("n").collect()
    assert [r.n for r in out] == list(range(10, 5010))
    assert [(r.k, r.v) for r in out] == sorted((r.k, r.v) for r in out)


def test_running_sum_with_one_hot_key(spark):
    # One key holds most rows, so it spans several range partitions.
    rows = [("hot" if i % 10 else f"k{i}", i, 100) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, o int, c long")
    out = sequence.running_sum(df, "k", ["o"], "c", "s", partitions=6).collect()
    seen: dict[str, int] = {}
    for r in sorted(out, key=lambda r: (r.k, r.o)):
        seen[r.k] = seen.get(r.k, 0) + r.c
        assert r.s == seen[r.k]


def test_snapshot_ingest_refuses_existing_run(spark):
    tables = data_dir("sf0.001")
    root = scratch_dir(spark, "lake-test")
    manifest = lake.ingest(spark, tables, "2030-01-02T03:04:05Z", root)
    rows = {(r.source, r.entity): r for r in manifest.collect()}
    assert len(rows) == 5
    assert rows[("sales", "orders")].key == "raw/sales/orders/ingestion_date=2030-01-02/run_id=20300102T030405Z/"
    assert rows[("sales", "orders")].rows == newest(spark, tables, "sales_orders").count()
    with pytest.raises(lake.RunExistsError):
        lake.ingest(spark, tables, "2030-01-02T03:04:05Z", root)
    assert lake.selected_run(spark, root).run_id == "20300102T030405Z"


def test_table_registration_counts(spark):
    tables = data_dir("sf0.001")
    got = {r.table_name: r for r in catalog.table_registration(spark, tables).collect()}
    assert set(got) == {"finance_customers", "finance_ledger", "sales_orders", "sales_order_items",
                        "support_tickets", "clientes_unificados"}
    assert got["sales_orders"].partitions == 3
    assert got["sales_orders"].partition_columns == ["ingestion_date", "run_id"]
    assert got["clientes_unificados"].partitions == 1
    assert got["sales_orders"].rows == spark.read.parquet(f"{tables}/sales_orders.parquet").count()
    name = catalog.find_table_by_location(spark, got["sales_orders"].location + "//")
    assert name == "sales_orders"
    with pytest.raises(catalog.TableNotFoundError):
        catalog.find_table_by_location(spark, "/nowhere/at/all")


def test_publish_replaces_earlier_months(spark):
    tables = data_dir("sf0.001")
    root = scratch_dir(spark, "lake-test")
    _, rows = publish.build_curated(spark, tables)
    publish.publish(spark, rows.withColumn("mes", F.lit(1)), root)
    out = publish.publish(spark, rows, root)
    assert {r.mes for r in out.select("mes").distinct().collect()} == {6}
    first_count = out.count()
    again = publish.publish(spark, rows, root)
    assert again.count() == first_count


def test_result_export_records(spark):
    tables = data_dir(SF)
    records = serve.result_export(spark, tables).orderBy("rank").collect()
    search = serve.customer_search(spark, tables).orderBy("rank").collect()
    assert len(records) == len(search)
    for rec, row in zip(records, search):
        obj = json.loads(rec.record)
        assert list(obj) == ["rank", "id_cliente", "nome", "total_pedidos", "valor_total",
                             "qtde_chamados", "ultima_interacao"]
        assert all(v is None or isinstance(v, str) for v in obj.values())
        assert float(obj["valor_total"]) == row.valor_total
        assert obj["nome"] == row.nome


def raw_tickets(spark, folder, runs, files):
    """Three tickets for each run, the newer run first in time, written as several files."""
    rows = [(f"t{r}{k}", "c1", None, "OPEN", f"2026-0{r}-01T00:00:00Z", None,
             f'[{{"ts":"2026-0{r}-1{k}T10:00:00Z","type":"NOTE","by":"a"}}]', "{}",
             f"2026-0{r}-20", f"20260{r}20T000000Z") for r in runs for k in range(3)]
    (spark.createDataFrame(rows, "ticket_id string, customer_id string, order_id long, status string, "
                           "created_at string, updated_at string, events_json string, document_json string, "
                           "ingestion_date string, run_id string")
     .repartition(files).write.mode("overwrite").parquet(f"{folder}/support_tickets.parquet"))
    return folder


@pytest.mark.parametrize("files", [1, 5])
def test_streams_take_a_run_as_one_batch_and_later_runs_once(spark, files):
    work = scratch_dir(spark, "stream")
    first = raw_tickets(spark, scratch_dir(spark, "tables"), [1], files)
    both = raw_tickets(spark, scratch_dir(spark, "tables"), [1, 2], files)

    def total(tables, job):
        return job(spark, tables, f"{work}/{job.__name__}").agg(F.sum("events")).first()[0]

    for job in (streaming.hourly_event_counts, streaming.event_counts_with_watermark):
        assert [total(t, job) for t in (first, both, both)] == [3, 6, 6]


def test_event_counts_evaluate_a_batch_once_and_take_the_newest(spark):
    work, runs = scratch_dir(spark, "counts"), spark.sparkContext.accumulator(0)
    process, schema = streaming._upsert_counts(spark, work)

    def counted(kind):
        runs.add(1)
        return kind

    def batch(rows):
        rows = spark.createDataFrame(rows, "hour int, type string, count long")
        start = F.timestamp_seconds(F.col("hour") * 3600)
        return rows.select(F.struct(start.alias("start")).alias("window"),
                           F.udf(counted, "string")("type").alias("event_type"), "count")

    process(batch([(0, "reply", 2), (0, None, 1), (1, "reply", 5)]), 0)
    for _ in range(2):  # a batch that is repeated after a stop changes nothing
        process(batch([(0, None, 4), (1, "reply", 6), (2, "open", 1)]), 1)
    assert runs.value == 9
    counts = streaming.state.read_latest(spark, work, "counts", schema).withColumn("hour", F.hour("hour"))
    got = {(r.hour, r.event_type): r.events for r in counts.collect()}
    assert got == {(0, "reply"): 2, (0, None): 4, (1, "reply"): 6, (2, "open"): 1}


def test_two_lakes_keep_their_own_publication(spark):
    one, two = scratch_dir(spark, "lake"), scratch_dir(spark, "lake")
    run = snapshots.Run("2026-06-01", "20260601T000000Z")
    for lake_, names in ((one, ["a", "b"]), (two, ["c"])):
        rows = spark.createDataFrame(
            [(n, n, 0, 0.0, 0, None, "postgres") for n in names],
            "id_cliente string, nome string, total_pedidos long, valor_total double, "
            "qtde_chamados long, ultima_interacao timestamp, origens string")
        publish.publish(spark, publish.with_lineage(rows, run), lake_)
    assert sorted(r.id_cliente for r in publish.read_curated(spark, one).collect()) == ["a", "b"]
    assert {(r.ano, r.mes) for r in publish.read_curated(spark, two).collect()} == {(2026, 6)}


def test_undeclared_columns_are_landed(spark):
    tables, lake_ = scratch_dir(spark, "tables"), scratch_dir(spark, "lake")
    raw_tickets(spark, tables, [1], 1)
    path = f"{tables}/support_tickets.parquet"
    wider = spark.read.parquet(path).withColumn("channel", F.lit("chat"))
    wide = scratch_dir(spark, "tables")
    wider.write.parquet(f"{wide}/support_tickets.parquet")
    source = read_raw(spark, wide, "support_tickets", every_column=True)
    lake.snapshot_ingest(spark, {"support_tickets": source}, lake_, "2026-06-02T03:00:00Z")
    landed = spark.read.parquet(lake.dataset_root(lake_, "support_tickets"))
    assert [r.channel for r in landed.collect()] == ["chat"] * 3


def test_order_dependent_operators_over_partition_borders_and_far_years(spark):
    rows = [("hot", datetime(1600 if k < 50 else 9999, 1, 1, 0, k % 50), k) for k in range(100)]
    df = spark.createDataFrame([*rows, (None, datetime(2020, 1, 1), 7), ("b", None, 5)],
                               "k string, t timestamp_ntz, c long")
    sums = {(r.k, r.c): r.s for r in sequence.running_sum(df, "k", ["t"], "c", "s", partitions=6).collect()}
    assert [sums["hot", k] for k in range(100)] == [k * (k + 1) // 2 for k in range(100)]
    assert (sums[None, 7], sums["b", 5]) == (7, 5)
    before = {(r.k, r.c): r.prev_c for r in sequence.previous_in_group(
        df, "k", ["t"], ["c"], partitions=6).collect()}
    assert [before["hot", k] for k in range(100)] == [None, *range(99)]


def test_event_text_has_to_be_one_whole_json_value(spark):
    event = '{"ts":"2026-01-01T00:00:00Z"}'
    texts = [f"[{event}]", event, f"[{event}] x", f"[{event}]}}", "[{'ts':'a'}]", '"text"', "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_events("t").alias("e"))
    assert [len(r.e) for r in got.collect()] == [1, 1, 0, 0, 0, 0, 0, 0]
    late = spark.createDataFrame([("2026-01-01T00:00:00Z\n",)], "t string").select(parse_time("t"))
    assert late.first()[0] is None


def test_flattened_events_stay_valid_json(spark):
    docs = ['{"events":"[call back"}', '{"events":{"ts":"a"}}', '{"events":null}', '{"events":[]}', "{}",
            '{"events":"[]"}', '{"events":"{}"}', '{"events":""}', '{"events":{}}']
    rows = spark.createDataFrame([(d,) for d in docs], "document_json string")
    got = [json.loads(r.events) for r in support.document_flatten(rows).select("events").collect()]
    assert got == ["[call back", {"ts": "a"}, [], [], [], "[]", "{}", [], []]


def test_values_are_landed_as_text(spark, tmp_path):
    # Return requests made up for the test.
    step = "named_struct('at', timestamp_ntz'{}', 'step', 'é', 'due_on', date'9999-12-31', 'cost', 1.10BD)"
    spark.sql(f"""
        SELECT 1 AS return_id, timestamp'2026-01-01T00:00:00.5-03:00' AS requested_at,
               timestamp_ntz'2026-01-02T00:00:00' AS received_at, date'9999-12-31' AS pickup_on, 0.10BD AS refund,
               array({step.format('2026-01-01T01:02:03')}, {step.format('2026-01-01T01:02:03.000004')}) AS steps
        UNION ALL SELECT 2, NULL, NULL, NULL, NULL, NULL
    """).write.parquet(f"{tmp_path}/support_returns.parquet")
    full, empty = sorted(lake.normalize_values(spark, str(tmp_path)).collect())
    assert full[:5] == (1, "2026-01-01T03:00:00.500000+00:00", "2026-01-02T00:00:00+00:00", "9999-12-31", 0.1)
    assert [tuple(s) for s in full.steps] == [("2026-01-01T01:02:03", "é", "9999-12-31", 1.1),
                                              ("2026-01-01T01:02:03.000004", "é", "9999-12-31", 1.1)]
    assert tuple(empty) == (2, None, None, None, None, None)


def test_erasing_again_erases_nothing(spark, tmp_path):
    first = erasure.erase_deleted_customers(spark, data_dir(SF), str(tmp_path / "a")).collect()
    assert sum(r.erased for r in first) > 0
    again = erasure.erase_deleted_customers(spark, str(tmp_path / "a"), str(tmp_path / "b")).collect()
    assert {r.erased for r in again} == {0}
    assert sorted(r.rows_before for r in again) == sorted(r.rows_after for r in first)
