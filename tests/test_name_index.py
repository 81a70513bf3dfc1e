"""Searches answered from the index of names against a comparison with every name."""

from __future__ import annotations

import random
import re

from conftest import rows_of
from custlake.operators import name_index, serve
from custlake.session import scratch_dir

TERMS = ["a", "an", "ana", "Ana M", "a_a", "_", "__", "_______________", "a_", "_n_ ma", "ç", "zzz", "-.", "%", "", "ANA "]


def test_index_gives_what_comparing_every_name_gives(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("aAnmç -.", k=rng.randrange(14))) for _ in range(400)]
    names += [None, "", "banana ana", "Ana Maria", "ana", "a_a", "a%a", "\U0001F600ana"]
    rows = [(f"c{k}", name, float(k % 7)) for k, name in enumerate(names)]
    rows += rows[:5]  # repeated rows are found as often as they are stored
    customers = spark.createDataFrame(rows, "id_cliente string, nome string, valor_total double")
    path = scratch_dir(spark, "names")
    name_index.write_index(customers, path)
    got = serve.indexed_search(spark, path, TERMS, k=1000)
    assert rows_of(got.collect()) == rows_of(serve.batch_search(customers, TERMS, k=1000).collect())


def test_search_reads_the_folders_of_its_rarest_piece_alone(spark):
    customers = spark.range(3000).selectExpr(
        "concat('c', id) AS id_cliente", "concat('ana ', hex(xxhash64(id)), if(id = 7, ' quintela', '')) AS nome",
        "1.0D AS valor_total")
    path = scratch_dir(spark, "names")
    name_index.write_index(customers, path)
    found = name_index.find(spark, path, spark.createDataFrame(
        [("Ana _ quin_ela", "Ana _ quin_ela"), ("a_quin", " quin_ela")], "term string, cleaned string"))
    assert [(r.term, r.id_cliente) for r in found.collect()] == [("a_quin", "c7")]
    # Of 256 folders, those of "qui" or " qu" are left for both terms.
    assert re.search(r"PartitionFilters: \[[^]]*part#\d+ (= \d+|IN \(\d+,\d+\))",
                     found._jdf.queryExecution().executedPlan().toString())
