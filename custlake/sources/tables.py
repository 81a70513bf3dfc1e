"""Declared schemas of the five raw datasets and checked readers for them.

A raw table holds every ingest run of one dataset; each row carries its run in
``ingestion_date`` and ``run_id``.  The table may be a single Parquet file or a
folder partitioned by ``ingestion_date``/``run_id``; both read the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_COLUMNS = ("ingestion_date", "run_id")


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, D = T.StringType(), T.LongType(), T.DoubleType()

# Data columns of each dataset, in stored order (run columns excluded).
CUSTOMERS = _schema(
    ("customer_id", S), ("full_name", S), ("email", S), ("phone", S),
    ("city", S), ("state", S), ("created_at", S),
)
LEDGER = _schema(
    ("ledger_id", S), ("customer_id", S), ("entry_ts", S), ("entry_type", S),
    ("amount", D), ("description", S),
)
ORDERS = _schema(
    ("order_id", L), ("customer_id", S), ("order_ts", S), ("status", S),
    ("total", D), ("currency", S), ("payment_method", S), ("sales_channel", S),
)
ORDER_ITEMS = _schema(
    ("order_item_id", L), ("order_id", L), ("sku", S), ("product_name", S),
    ("quantity", L), ("unit_price", D), ("line_total", D),
)
TICKETS = _schema(
    ("ticket_id", S), ("customer_id", S), ("order_id", L), ("status", S),
    ("created_at", S), ("updated_at", S), ("events_json", S), ("document_json", S),
)


@dataclass(frozen=True)
class Dataset:
    """One raw dataset: its table name, lake source and entity, schema, and source order."""

    table: str
    source: str
    entity: str
    schema: T.StructType
    order: str

    @property
    def key(self) -> str:
        """The first column, the dataset's key within a run."""
        return self.schema.fields[0].name

    @property
    def data_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# The five datasets in their fixed manifest order.
DATASETS = (
    Dataset("finance_customers", "finance", "customers", CUSTOMERS, "created_at"),
    Dataset("finance_ledger", "finance", "ledger", LEDGER, "entry_ts"),
    Dataset("sales_orders", "sales", "orders", ORDERS, "order_ts"),
    Dataset("sales_order_items", "sales", "order_items", ORDER_ITEMS, "order_item_id"),
    Dataset("support_tickets", "support", "tickets", TICKETS, "created_at"),
)
BY_TABLE = {d.table: d for d in DATASETS}


class MissingColumnsError(ValueError):
    """A dataset lacks columns a job needs."""


def require_columns(df: DataFrame, columns, name: str) -> DataFrame:
    """Fail naming the dataset, the missing columns and those present."""
    _require(df.columns, columns, name)
    return df


def with_declared_types(df: DataFrame, schema: T.StructType, name: str,
                        required=None, run_columns: bool = True,
                        present: T.StructType | None = None) -> DataFrame:
    """Select the declared columns with their declared types.

    ``required`` columns must exist (default: all declared ones); optional
    declared columns that are absent come back as typed nulls, so a load that
    omits a column can still be typed and defaulted downstream.  ``present``
    is the input's schema when already known (it saves an analysis round trip).
    """
    have = {f.name: f.dataType for f in (present or df.schema).fields}
    wanted = [f.name for f in schema.fields]
    _require(list(have), wanted if required is None else required, name)
    cols = []
    for f in schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    if run_columns:
        _require(list(have), RUN_COLUMNS, name)
        cols += [F.col(c) if have[c] == T.StringType() else F.col(c).cast("string").alias(c)
                 for c in RUN_COLUMNS]
    return df.select(*cols)


def _require(present: list[str], columns, name: str) -> None:
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(
            f"dataset {name}: missing columns {missing}; present columns {present}"
        )


def table_path(tables_dir: str, table: str) -> str:
    """Where a table of a tables folder lives: ``{dir}/{table}.parquet``."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, table: str,
             required=None, every_column: bool = False) -> DataFrame:
    """Read one raw dataset (all runs) with its declared schema.

    The data is read lazily, so later projections and run filters reach the scan.
    With ``every_column``, columns that are not declared follow as they are.
    """
    ds = BY_TABLE[table]
    df = spark.read.parquet(table_path(tables_dir, table))
    typed = with_declared_types(df, ds.schema, table, required=required, present=df.schema)
    if not every_column:
        return typed
    known = {*ds.data_columns, *RUN_COLUMNS}
    return df.select(*[df[c].cast(ds.schema[c].dataType).alias(c) if c in ds.data_columns else
                       df[c].cast("string").alias(c) if c in known else df[c] for c in df.columns])


def read_lake(spark: SparkSession, lake_root: str, table: str) -> DataFrame:
    """Read one dataset from a lake laid out as ``raw/{source}/{entity}/...``.

    The run columns come from the partition folders and are kept as text.
    """
    ds = BY_TABLE[table]
    path = f"{lake_root.rstrip('/')}/raw/{ds.source}/{ds.entity}"
    schema = T.StructType(ds.schema.fields + [
        T.StructField("ingestion_date", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ])
    return spark.read.schema(schema).option("basePath", path).parquet(path)
