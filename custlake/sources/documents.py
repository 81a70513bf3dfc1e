"""Support documents exported as JSON Lines, flattened into the raw ticket columns.

Each line is one document.  The text is kept whole (``document_json``, minus
``_id``) so unknown fields survive; the fixed columns are extracted with
built-in JSON functions, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.operators.support import flattened_columns

TICKET_COLUMNS = ["ticket_id", "customer_id", "order_id", "status", "created_at", "updated_at",
                  "events_json", "document_json"]


def flatten_documents(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Raw ticket columns from a column of JSON document text (``_id`` dropped from the text)."""
    as_map = F.try_variant_get(F.try_parse_json(text_col), "$", "map<string,variant>")
    without_id = F.when(as_map.isNotNull(), F.to_json(F.map_filter(as_map, lambda k, v: k != "_id")))
    docs = lines.select(F.coalesce(without_id, F.col(text_col)).alias("document_json"))
    flat = docs.select(*flattened_columns(F.col("document_json")), "document_json")
    return flat.withColumnRenamed("events", "events_json").select(*TICKET_COLUMNS)


def read_ticket_documents(spark: SparkSession, path: str) -> DataFrame:
    """Flattened tickets from JSON Lines files at ``path``."""
    lines = spark.read.text(path).where(F.trim("value") != "")
    return flatten_documents(lines)
