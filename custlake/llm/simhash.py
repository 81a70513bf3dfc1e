"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

Two fingerprints within ``distance`` bits agree on at least one group of bits up
to that group's own threshold, as long as the thresholds, each plus one, sum to
``distance`` plus one.  Bits that vary together share a group, and dynamic
programming over estimated candidate counts gives each group its threshold.
Fingerprints that meet under a group's bits are compared in full.  Links form
components without listing all pairs: within a bucket a search visits every
fingerprint once and reports one link for each that it reaches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.common import byte_texts, small_batches, sorted_groups
from custlake.operators.components import connected_components
from custlake.session import stored

BITS = 64
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# A row dealt to a bucket costs about as much as this many comparisons in it.
ROW_COST = 200
# Parts into which a component is dealt when its members learn its name.
SALTS = 8


def text_fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of a text's word shingles; no words give zero.

    Words are runs without ASCII white space, with A-Z in lower case.  A bit is
    set if it is set in over half of the shingles' hashes, repeats included.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(ends), 1 << 16):
        part = ends[k:k + (1 << 16)]
        hashes = np.fromiter(
            (digest(joined[a:b], seed) for a, b in zip(starts[k:], part)), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") \
            .sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle: int = 4) -> DataFrame:
    """``key`` and the ``fingerprint`` (a long with the 64 bits) of every row's text."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(x, shingle) for x in byte_texts(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(np.array(found, np.uint64).view(np.int64))],
                ["key", "fingerprint"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, fingerprint long")


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are (at least 1), and for each pair of bits how many have both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS + 1)),
             pa.array(np.append(total.ravel(), rows).astype(np.int64))], ["cell", "n"])

    cells = dict(prints.select("fingerprint").mapInArrow(count, "cell long, n long")
                 .groupBy("cell").agg(F.sum("n")).collect())
    both = np.array([cells.get(k, 0) for k in range(BITS * BITS)], float)
    return max(cells.get(BITS * BITS, 0), 1), both.reshape(BITS, BITS)


def correlated_groups(rows: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the bits into groups of nearly equal size, strongly correlated bits together."""
    share = np.diag(both) / rows
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / rows - np.outer(share, share)) / np.outer(spread, spread)
    left, dealt = list(range(BITS)), []
    for k in range(groups):
        group = [left.pop(0)]
        while len(group) < (BITS + k) // groups:
            nearest = max(left, key=lambda b: (related[b, group].sum(), -b))
            left.remove(nearest)
            group.append(nearest)
        dealt.append(sorted(group))
    return dealt


def thresholds(rows: int, both: np.ndarray, groups: list[list[int]],
               distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds for the groups, by dynamic programming, and their cost.

    A threshold of -1 leaves a group out.  The estimate takes from the bits'
    frequencies how likely two fingerprints are to differ in few bits of a group.
    """
    share = np.diag(both) / rows
    costs = []
    for group in groups:
        differ = np.array([1.0])
        for p in 2 * share[group] * (1 - share[group]):
            differ = np.convolve(differ, [1 - p, p])
        near = np.cumsum(differ)
        cost = {-1: 0.0}
        for t in range(min(distance, len(group)) + 1):
            dealt = sum(math.comb(len(group), k) for k in range(t + 1))
            cost[t] = rows * dealt * ROW_COST + rows * rows / 2 * near[t]
        costs.append(cost)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for t, more in cost.items():
                at = used + t + 1
                if at <= distance + 1 and total + more < step.get(at, (math.inf,))[0]:
                    step[at] = (total + more, [*chosen, t])
        best = step
    return best[distance + 1]


def plan_groups(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, for the cheapest number of groups."""
    plans = []
    for count in range(1, distance + 2):
        groups = correlated_groups(rows, both, count)
        cost, chosen = thresholds(rows, both, groups, distance)
        plans.append((cost, count, [(g, t) for g, t in zip(groups, chosen) if t >= 0]))
    return min(plans, key=lambda p: p[:2])[2]


def _masks(bits: list[int], most: int) -> list[int]:
    """Signed longs with up to ``most`` of ``bits`` set."""
    return [_signed(sum(1 << b for b in chosen))
            for k in range(most + 1) for chosen in combinations(bits, k)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints which steps of ``distance`` bits connect."""
    links: list[tuple[int, int]] = []
    values = values.view(np.uint64)  # a signed number's bits are counted without its sign
    if len(values) <= 64:
        apart = np.bitwise_count(values[:, None] ^ values[None, :])
        if np.count_nonzero(apart <= distance) == len(values):
            return links
    left = values
    while len(left) > 1:
        first, left = left[0], left[1:]
        name = int(first.view(np.int64))
        reached = [first]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= distance
            if near.any():
                found = left[near]
                links += [(name, x) for x in found.view(np.int64).tolist()]
                reached += list(found)
                left = left[~near]
    return links


def fingerprint_links(prints: DataFrame, distance: int = 4,
                      bucket_rows: int = 100_000) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints within ``distance`` bits.

    A bucket with over ``bucket_rows`` fingerprints is cut into chunks, and every
    pair of chunks is compared by a task of its own, so no link is lost.
    """
    rows, both = bit_counts(prints)
    dealt = None
    for number, (group, most) in enumerate(plan_groups(rows, both, distance)):
        mask = _signed(sum(1 << b for b in group))
        changes = F.array(*map(F.lit, _masks(group, most))).cast("array<long>")
        part = prints.select("fingerprint", F.explode(changes).alias("change")).select(
            F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask))
                       .bitwiseXOR(F.col("change"))).alias("bucket"), "fingerprint")
        dealt = part if dealt is None else dealt.union(part)
    large = stored(dealt.groupBy("bucket").count().where(F.col("count") > bucket_rows), "buckets")
    if not large.isEmpty():
        chunks = F.coalesce(F.ceil(F.col("count") / bucket_rows), F.lit(1))
        own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), chunks)
        dealt = dealt.join(large, "bucket", "left").select(
            "bucket", "fingerprint", own.alias("own"),
            F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("other")).select(
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
            .alias("bucket"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []
        for bucket in sorted_groups(batches, "bucket"):
            if bucket.num_rows > 1:
                links += near_links(bucket["fingerprint"].to_numpy(), distance)
            if len(links) > 50_000:
                yield _link_batch(links)
                links = []
        yield _link_batch(links)

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        run, "a long, b long")


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                      ["a", "b"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4, bucket_rows: int = 100_000) -> DataFrame:
    """Every row's ``key``, ``fingerprint`` and ``component_id``.

    Rows belong together if a chain of fingerprints with steps of at most
    ``distance`` bits joins them; ``component_id`` is the smallest key among them.
    Null texts and texts without words have fingerprint zero and link like any
    other.  Repeated rows stay repeated.  A null key never names a component
    unless all its keys are null.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("first")), "classes")
    parts = stored(connected_components(
        fingerprint_links(classes.select("fingerprint"), distance, bucket_rows)), "components")
    linked = classes.join(parts, classes.fingerprint == parts.node)
    # One component may hold much of the corpus, so its name goes to several tasks.
    least = linked.groupBy("component").agg(F.min("first").alias("least")).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    names = parts.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int")).join(
        least, ["component", "salt"]).select("node", "least")
    named = stored(
        classes.join(names, classes.fingerprint == names.node, "left")
        .select("fingerprint", F.coalesce("least", "first").alias("component_id")), "classes")
    return prints.join(named, "fingerprint").select(
        F.col("key").alias(key), "fingerprint", "component_id")


def keep_one(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The document with the smallest key of each component of near duplicates, with all columns.

    Rows that repeat both key and text count as one document and stay or go
    together.  Of rows without a key one stays, and only if no row of its component
    has a key.
    """
    text = options.get("text", "text")
    row = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"),
                   F.xxhash64(text).alias("digest"))
    found = near_duplicates(docs.select(row.alias("__row"), text), "__row", **options)
    gone = stored(found.where(F.col("__row") != F.col("component_id"))
                  .select(F.col("__row.key").alias("__key"), F.col("__row.digest").alias("__digest"))
                  .distinct(), "duplicates")
    left = docs.join(gone, docs[key].eqNullSafe(gone["__key"])
                     & (F.xxhash64(docs[text]) == gone["__digest"]), "left_anti")
    return left.where(F.col(key).isNotNull()).unionByName(
        left.where(F.col(key).isNull()).dropDuplicates([text]))
