"""Layered tables, and the customer table that is refreshed through them, on small rows that the tests build."""

from __future__ import annotations

import pytest

from custlake.plans import refresh
from custlake.sources import layers
from custlake.sources.tables import BY_TABLE

DAYS = ["2026-01-01", "2026-01-02", "2026-01-03"]


def rows(spark, *values):
    return spark.createDataFrame(list(values), "k string, v int")


def keys(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "k string")


def held(spark, path):
    return sorted(map(tuple, layers.read_layers(spark, path).collect()), key=str)


def test_newest_layer_decides_each_key(spark, tmp_path):
    path = str(tmp_path / "t")
    with pytest.raises(layers.NoTableError):
        layers.read_layers(spark, path)
    with pytest.raises(layers.NoTableError):
        layers.write_changes(rows(spark, ("a", 1)), keys(spark, "a"), path)
    layers.write_base(rows(spark, ("a", 1), ("b", 1), ("b", 1), (None, 1), ("d", None)), path, "first run/1_2")
    assert layers.read_note(spark, path) == "first run/1_2"
    # b goes, c comes, the row without a key changes and a repeats.
    layers.write_changes(rows(spark, ("a", 2), ("a", 2), ("c", 2), (None, 2)), keys(spark, "a", "b", "c", None), path)
    expected = [("a", 2), ("a", 2), ("c", 2), ("d", None), (None, 2)]
    assert held(spark, path) == sorted(expected, key=str)
    # b returns and c goes; a stopped writer's folder is not read.
    layers.write_changes(rows(spark, ("b", 3)), keys(spark, "b", "c"), path, "third")
    rows(spark, ("z", 9)).write.parquet(f"{path}/layer-stopped/rows")
    expected = sorted([("a", 2), ("a", 2), ("b", 3), ("d", None), (None, 2)], key=str)
    assert held(spark, path) == expected

    assert not layers.merge_layers(spark, path, share=2)
    assert layers.merge_layers(spark, path)
    assert held(spark, path) == expected and layers.read_note(spark, path) == "third"
    assert not layers.merge_layers(spark, path)
    layers.write_changes(rows(spark), keys(spark, "a"), path)
    assert held(spark, path) == [r for r in expected if r[0] != "a"]


def write_table(spark, folder, table, found):
    """A raw table from (day, values); columns without a value are null."""
    fields = BY_TABLE[table].schema.fields
    data = [tuple(values.get(f.name) for f in fields) + (DAYS[day], f"run{day}") for day, values in found]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in fields] + ["ingestion_date string, run_id string"])
    spark.createDataFrame(data, schema).write.mode("append").parquet(f"{folder}/{table}.parquet")


def land(spark, folder, day, names, orders):
    write_table(spark, folder, "finance_customers", [(day, {"customer_id": c, "full_name": n}) for c, n in names.items()])
    write_table(spark, folder, "sales_orders", [
        (day, {"order_id": i, "customer_id": c, "total": t}) for i, (c, t) in enumerate(orders)])
    write_table(spark, folder, "support_tickets", [(day, {"customer_id": "a", "created_at": "2026-01-01T10:00:00Z"})])


def view(table):
    return sorted((r.id_cliente, r.nome, r.total_pedidos, r.valor_total, r.qtde_chamados, r.run_id)
                  for r in table.collect())


def test_refresh_writes_changed_customers_only(spark, tmp_path):
    tables, lake = str(tmp_path / "tables"), str(tmp_path / "lake")
    names = {c: c.upper() for c in "abcdefghijklmnop"}
    same = [(c, 1.0) for c in "efghijklmnop"]
    land(spark, tables, 0, names, [("a", 5.0), ("b", 1.5), *same])
    refresh.start(spark, tables, lake)

    # b orders again, c is renamed, d is gone.
    changed = {**names, "c": "Cora"}
    del changed["d"]
    land(spark, tables, 1, changed, [("a", 5.0), ("b", 1.5), ("b", 2.25), *same])
    got = view(refresh.refresh(spark, tables, lake))
    assert got[:3] == [("a", "A", 1, 5.0, 1, "run1"), ("b", "B", 2, 3.75, 0, "run1"), ("c", "Cora", 0, 0.0, 0, "run1")]
    assert [g[0] for g in got] == sorted(changed)
    newest = layers._standing(spark, refresh.refreshed_path(lake))[-1][0]
    assert sorted(r.id_cliente for r in spark.read.parquet(f"{newest}/rows").collect()) == ["b", "c"]
    assert sorted(r.id_cliente for r in spark.read.parquet(f"{newest}/keys").collect()) == ["b", "c", "d"]

    # The next run brings d back and changes enough for a new base.
    land(spark, tables, 2, names, [("d", 1.0), *same])
    got = view(refresh.refresh(spark, tables, lake))
    refresh.start(spark, tables, str(tmp_path / "whole"))
    assert got == view(refresh.read_refreshed(spark, str(tmp_path / "whole")))
    assert len(layers._standing(spark, refresh.refreshed_path(lake))) == 1
