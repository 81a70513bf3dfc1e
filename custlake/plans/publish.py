"""Publishing the curated customer table: full publish, rollback and preview.

Every publication of ``clientes_unificados`` is written whole to a new folder under
``{lake}/curated/clientes_unificados``, partitioned by ``ano``/``mes``.  Only then does an
entry in the table's log make it the current one, and the catalog's table is pointed
to it.  Both are single steps, so a reader sees one whole publication at every
moment, also if a publication stops part-way.  Earlier ones stay where they are, which
lets queries in progress end and a bad publication be taken back; whoever runs the
lake decides how long they are kept.  One publisher at a time is assumed.
"""

from __future__ import annotations

import uuid
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.operators import snapshots, unify
from custlake.plans.unify import UNIFIED_CUSTOMERS_SQL, aligned_inputs
from custlake.session import list_dirs, make_dir, scratch_dir, use_utc

CURATED_TABLE = "clientes_unificados"
CURATED_COLUMNS = [
    "id_cliente", "nome", "total_pedidos", "valor_total", "qtde_chamados", "ultima_interacao",
    "origens", "ano", "mes", "ingestion_date", "run_id",
]
_CURATED_DDL = (
    "id_cliente STRING, nome STRING, total_pedidos BIGINT, valor_total DOUBLE, qtde_chamados BIGINT, "
    "ultima_interacao TIMESTAMP, origens STRING, ingestion_date STRING, run_id STRING, ano INT, mes INT"
)
PUBLICATION = "publication-"
BY_FOLDER = "spark.sql.hive.manageFilesourcePartitions"


class NoPublicationError(LookupError):
    """There is no publication to read or to return to."""


def curated_path(lake: str) -> str:
    return f"{lake}/curated/{CURATED_TABLE}"


def with_lineage(df: DataFrame, run: snapshots.Run) -> DataFrame:
    """Stamp every row with the run read: year and month of its date, date and id as text."""
    day = F.to_date(F.lit(run.ingestion_date))
    return df.withColumns({
        "ano": F.year(day),
        "mes": F.month(day),
        "ingestion_date": F.lit(run.ingestion_date),
        "run_id": F.lit(run.run_id),
    })


def publications(spark: SparkSession, lake: str) -> list[str]:
    """Folders of the publications that were not taken back, the current one last."""
    standing: list[str] = []
    for entry in list_dirs(spark, f"{curated_path(lake)}/_log"):
        _, action, *folder = entry.split("_")
        standing = standing + folder if action == "publish" else standing[:-1]
    return [f"{curated_path(lake)}/{folder}" for folder in standing]


def _log(spark: SparkSession, lake: str, entry: str) -> None:
    """Add an entry to the log of publications, and point the catalog's table to the current one."""
    log = f"{curated_path(lake)}/_log"
    make_dir(spark, f"{log}/{len(list_dirs(spark, log)):09d}_{entry}")
    register_curated(spark, lake)


def register_curated(spark: SparkSession, lake: str) -> None:
    """Register the catalog's table, or point it to the current publication in one step."""
    path = publications(spark, lake)[-1]
    if not spark.catalog.tableExists(CURATED_TABLE):
        # Partitions are found in the table's folder, so that no list of them has to be switched, too.
        before = spark.conf.get(BY_FOLDER)
        spark.conf.set(BY_FOLDER, "false")
        try:
            spark.sql(f"CREATE TABLE {CURATED_TABLE} ({_CURATED_DDL}) USING parquet "
                      f"PARTITIONED BY (ano, mes) LOCATION '{path}'")
        finally:
            spark.conf.set(BY_FOLDER, before)
    else:
        spark.sql(f"ALTER TABLE {CURATED_TABLE} SET LOCATION '{path}'")
    spark.catalog.refreshTable(CURATED_TABLE)


def read_curated(spark: SparkSession, lake: str) -> DataFrame:
    """The current publication of ``lake``, whatever the catalog points to."""
    standing = publications(spark, lake)
    if not standing:
        raise NoPublicationError(f"nothing is published in {lake}")
    return spark.read.schema(_CURATED_DDL).parquet(standing[-1]).select(*CURATED_COLUMNS)


def build_curated(spark: SparkSession, tables_dir: str, run: snapshots.Run | None = None):
    use_utc(spark)
    run, c, o, t = aligned_inputs(spark, tables_dir, run)
    return run, with_lineage(unify.unify_customers(c, o, t), run)


def publish(spark: SparkSession, rows: DataFrame, lake: str) -> DataFrame:
    """Make ``rows`` the whole curated table, in place of the current publication."""
    folder = f"{PUBLICATION}{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").partitionBy("ano", "mes").parquet(f"{curated_path(lake)}/{folder}")
    _log(spark, lake, f"publish_{folder}")
    return read_curated(spark, lake)


def roll_back(spark: SparkSession, lake: str) -> DataFrame:
    """Take back the current publication and return to the one before it, without raw data.

    Without an earlier publication this fails and changes nothing.
    """
    if len(publications(spark, lake)) < 2:
        raise NoPublicationError(f"{lake} has no earlier publication to return to")
    _log(spark, lake, "rollback")
    return read_curated(spark, lake)


def curated_publish(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Build the unified table of the newest aligned run with lineage and publish it.

    ``lake`` defaults to a new lake folder under the checkpoint root; pass the
    same lake again to replace its publication.
    """
    _, rows = build_curated(spark, tables_dir)
    return publish(spark, rows, lake or scratch_dir(spark, "lake"))


def table_preview(spark: SparkSession, tables_dir: str, n: int = 10, lake: str | None = None) -> DataFrame:
    """The first ``n`` rows of the published curated table, ordered by id."""
    if n <= 0:
        raise ValueError("n must be positive")
    return curated_publish(spark, tables_dir, lake).orderBy(F.col("id_cliente").asc_nulls_first()).limit(n)


def _curated_sql() -> str:
    from custlake.operators.snapshots import DUCK_NEWEST

    n = DUCK_NEWEST.format(t="finance_customers")
    return f"""
WITH u AS ({UNIFIED_CUSTOMERS_SQL}), n AS {n}
SELECT u.*, TRY_CAST(substr(n.ingestion_date, 1, 4) AS INT) AS ano,
       TRY_CAST(substr(n.ingestion_date, 6, 2) AS INT) AS mes, n.ingestion_date, n.run_id
FROM u CROSS JOIN n
"""


CURATED_PUBLISH_SQL = _curated_sql()
TABLE_PREVIEW_SQL = f"SELECT * FROM ({CURATED_PUBLISH_SQL}) ORDER BY id_cliente LIMIT 10"
