"""Tables kept as a base and layers of changes, so that a change writes only what changed.

A layer holds the new rows of some keys and a list of those keys; a key that has no rows
there is gone.  Readers take the rows of each key from the newest layer that lists it.
An entry in the table's log makes a finished layer part of the table in one step, so
what a stopped writer leaves behind is never read.  Merging writes a new base once the
layers have grown to a share of the table; older layers stay where they are.  One
writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.session import list_dirs, make_dir


class NoTableError(LookupError):
    """A folder holds no layered table."""


def _standing(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Folder and note of the newest base and of every layer after it."""
    standing: list[tuple[str, str]] = []
    for entry in list_dirs(spark, f"{path}/_log"):
        _, kind, folder, note = entry.split("_", 3)
        standing = [*(standing if kind == "layer" else []), (f"{path}/{folder}", unquote(note))]
    if not standing:
        raise NoTableError(f"there is no table in {path}")
    return standing


def _add(rows: DataFrame, keys: DataFrame | None, path: str, note: str) -> None:
    spark = rows.sparkSession
    number = len(list_dirs(spark, f"{path}/_log"))
    folder, layer = f"layer-{uuid.uuid4().hex[:12]}", F.lit(number)
    rows.withColumn("layer", layer).write.parquet(f"{path}/{folder}/rows")
    if keys is not None:
        keys.withColumn("layer", layer).write.parquet(f"{path}/{folder}/keys")
    kind = "base" if keys is None else "layer"
    make_dir(spark, f"{path}/_log/{number:09d}_{kind}_{folder}_{quote(note, safe='')}")


def write_base(rows: DataFrame, path: str, note: str = "") -> None:
    """Make ``rows`` the whole table, with a note that readers can ask for."""
    _add(rows, None, path, note)


def write_changes(rows: DataFrame, keys: DataFrame, path: str, note: str = "") -> None:
    """Replace all rows of the different ``keys`` (one column) by ``rows``, which holds no other keys."""
    _standing(rows.sparkSession, path)
    _add(rows, keys, path, note)


def read_note(spark: SparkSession, path: str) -> str:
    """The note written with the newest state of the table."""
    return _standing(spark, path)[-1][1]


def read_layers(spark: SparkSession, path: str) -> DataFrame:
    """The table as of its newest layer."""
    folders = [folder for folder, _ in _standing(spark, path)]
    rows = spark.read.parquet(*[f"{folder}/rows" for folder in folders])
    if len(folders) == 1:
        return rows.drop("layer")
    keys = spark.read.parquet(*[f"{folder}/keys" for folder in folders[1:]])
    key = keys.columns[0]
    newest = keys.groupBy(F.col(key).alias("changed_key")).agg(F.max("layer").alias("newest"))
    return rows.join(newest, rows[key].eqNullSafe(newest.changed_key), "left") \
        .where("newest IS NULL OR layer = newest").select(*[c for c in rows.columns if c != "layer"])


def merge_layers(spark: SparkSession, path: str, share: float = 0.2, most: int = 30) -> bool:
    """Write a new base if the layers list over ``share`` as many keys as the base has rows, or are over ``most``.

    So the work of merging stays in proportion to what has changed.  Row counts come from file footers.
    """
    base, *layers = _standing(spark, path)
    if not layers:
        return False
    changed = spark.read.parquet(*[f"{folder}/keys" for folder, _ in layers]).count()
    if len(layers) <= most and changed <= share * spark.read.parquet(f"{base[0]}/rows").count():
        return False
    write_base(read_layers(spark, path), path, layers[-1][1])
    return True
