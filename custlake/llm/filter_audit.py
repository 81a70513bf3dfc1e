"""What each of five text filters removes, in every order in which they can run.

Whole texts are dealt to ranges by prefixes just long enough to tell them apart, and
each range puts its texts into a compressed radix trie whose ends hold the smallest id,
which shows the duplicates.  Every document then comes down to a mask of the filters
it fails, and the masks' counts give the effect of each filter in all orders.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from custlake.llm.common import byte_texts, small_batches

FILTERS = "ABCDE"
DUPLICATE = 1 << 4
UPPER = bytes(range(65, 91))
SIGNS = b"#$%&*|"
FOLLOWING = bytes(range(0x80, 0xC0))  # bytes that continue a UTF-8 character
# Texts held in a trie before its rows go on, and about as much as one range holds.
TRIE_BYTES = 32 << 20


class Trie:
    """A compressed radix trie: edges carry byte strings, and a text ends at a node."""

    def __init__(self):
        self.edges: list[dict[int, tuple[bytes, int]]] = [{}]
        self.size = 0

    def insert(self, text: bytes) -> int:
        """The node at which ``text`` ends."""
        node = at = 0
        while at < len(text):
            edge = self.edges[node].get(text[at])
            if edge is None:
                self.size += len(text) - at
                return self._branch(node, text[at:])
            label, below = edge
            if not text.startswith(label, at):
                shared = shared_length(label, text[at:at + len(label)])
                middle = self._branch(node, label[:shared])
                self.edges[middle][label[shared]] = (label[shared:], below)
                label, below = label[:shared], middle
            node, at = below, at + len(label)
        return node

    def _branch(self, node: int, label: bytes) -> int:
        self.edges.append({})
        self.edges[node][label[0]] = (label, len(self.edges) - 1)
        return len(self.edges) - 1


def shared_length(one: bytes, other: bytes) -> int:
    """How many bytes two byte strings share at their beginning."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def text_mask(text: bytes) -> int:
    """The filters that a text fails by itself, a bit for each."""
    words = text.split()
    letters = len(text) - len(text.translate(None, UPPER))
    points = len(text.translate(None, FOLLOWING))
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * letters > 10 * points) << 2
        | (len(text.translate(None, SIGNS)) < len(text)) << 3
    )


@dataclass
class Ranges:
    """Ranges of texts: their bounds, and how many tasks share the texts of each."""

    bounds: list[bytes]
    shares: list[int]

    def __post_init__(self):
        self.first = np.cumsum([0, *self.shares]).tolist()

    @classmethod
    def dealt(cls, sample: list[tuple[bytes, int]], count: int) -> Ranges:
        """About ``count`` tasks' ranges from a sample of texts' beginnings and sizes.

        A bound is the shortest prefix that parts the texts on either side of it.  A range
        whose texts begin alike further than the sample reads gets several tasks.
        """
        sample = sorted(sample)
        ends = np.cumsum([size + 100 for _, size in sample])
        bounds = set()
        for k in range(1, count if sample else 1):
            at = int(np.searchsorted(ends, ends[-1] * k / count))
            if 0 < at and sample[at - 1][0] != sample[at][0]:
                before, after = sample[at - 1][0], sample[at][0]
                bounds.add(after[:shared_length(before, after) + 1])
        ordered = sorted(bounds)
        held = [0] * (len(ordered) + 1)
        for text, size in sample:
            held[bisect_right(ordered, text)] += size + 100
        return cls(ordered, [max(1, round(count * x / max(sum(held), 1))) for x in held])

    def task(self, text: bytes) -> int:
        """The task that sees this text; equal texts have the same."""
        at = bisect_right(self.bounds, text)
        return self.first[at] + (crc32(text) % self.shares[at] if self.shares[at] > 1 else 0)


class Copies:
    """Rows by their text, which a trie holds once, to tell which have a smaller id before them."""

    def __init__(self):
        self.trie = Trie()
        self.texts: dict[int, bytes] = {}
        self.least: dict[int, object] = {}
        self.rows: Counter = Counter()

    def add(self, text: bytes, key, part: str, mask: int, copies: int = 1) -> None:
        """Count ``copies`` equal rows."""
        node = self.trie.insert(text)
        if node not in self.texts:
            self.texts[node], self.least[node] = text, key
        elif key < self.least[node]:
            self.least[node] = key
        self.rows[node, key, part, mask] += copies

    def judged(self) -> Iterator[tuple]:
        """Key, part, mask and copies of every row, and its text if no other id is smaller."""
        for (node, key, part, mask), copies in self.rows.items():
            first = key == self.least[node]
            yield key, part, mask | (0 if first else DUPLICATE), copies, self.texts[node] if first else None


def masks(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang",
          sample_rows: int = 10_000, sample_bytes: int = 4096) -> DataFrame:
    """The filters that documents fail, as a bit mask: key, part, mask and the ``copies`` of the row.

    Ranges are dealt by the first ``sample_bytes`` of about ``sample_rows`` different texts,
    which sets how the work is shared, not what is found.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
                       F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    kind = rows.schema["key"].dataType.simpleString()
    size = F.octet_length("text")
    count, total = rows.agg(F.count("*"), F.sum(size.cast("long"))).first()
    chosen = F.pmod(F.xxhash64("text"), F.lit(max(1, count // sample_rows))) == 0
    sample = rows.where(chosen).select(F.substring("text", 1, sample_bytes), size, F.xxhash64("text")).distinct()
    ranges = Ranges.dealt([(bytes(t), n) for t, n, _ in sample.collect()],
                          max(1, -(-(total or 0) // TRIE_BYTES)))
    schema = pa.schema([("task", pa.int32()), ("key", to_arrow_type(rows.schema["key"].dataType)), ("part", pa.string()),
                        ("mask", pa.int32()), ("copies", pa.int64()), ("text", pa.binary())])

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, last = Copies(), ranges.first[-1]

        def flush() -> Iterator[pa.RecordBatch]:
            found = [(crc32(repr(r[0]).encode()) % last if r[4] is None else ranges.task(r[4]), *r)
                     for r in seen.judged()]
            for at in range(0, len(found), 5000):
                yield batch_of(found[at:at + 5000])

        for batch in batches:
            without = Counter()
            for data, id_, name in zip(byte_texts(batch["text"]), batch["key"].to_pylist(),
                                       batch["part"].to_pylist()):
                if id_ is None:
                    without[name, text_mask(data)] += 1
                else:
                    seen.add(data, id_, name, text_mask(data))
            if without:
                yield batch_of([(0, None, *x, n, None) for x, n in without.items()])
            if seen.trie.size > TRIE_BYTES or len(seen.rows) > 200_000:
                yield from flush()
                seen = Copies()
        yield from flush()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Copies()
        for batch in batches:
            settled = batch.filter(pc.is_null(batch["text"]))
            yield settled.select(["key", "part", "mask", "copies"])
            for row in batch.filter(pc.is_valid(batch["text"])).select(
                    ["text", "key", "part", "mask", "copies"]).to_pylist():
                seen.add(*row.values())
        found = [r[:4] for r in seen.judged()]
        for at in range(0, len(found), 10_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, schema.field(n).type) for c, n in zip(
                    zip(*found[at:at + 10_000]), ["key", "part", "mask", "copies"])],
                ["key", "part", "mask", "copies"])

    dealt = rows.mapInArrow(local, f"task int, key {kind}, part string, mask int, copies long, text binary")
    return dealt.repartitionById(ranges.first[-1], "task").mapInArrow(
        whole, f"key {kind}, part string, mask int, copies long")


def step_table() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Every step of every order, and for each figure which masks it counts."""
    steps, figures = [], {name: [] for name in ("kept", "removed", "redundant", "unique_fails", "filter")}
    mask = np.arange(1 << len(FILTERS))
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, number in enumerate(order, 1):
            fails, earlier = mask >> number & 1 == 1, mask & before != 0
            before |= 1 << number
            steps.append(("".join(FILTERS[n] for n in order), step))
            figures["kept"].append(mask & before == 0)
            figures["removed"].append(fails & ~earlier)
            figures["redundant"].append(fails & earlier)
            figures["unique_fails"].append(mask == 1 << number)
            figures["filter"].append(number)
    return steps, {name: np.array(rows, np.int64) for name, rows in figures.items()}


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  part: str = "lang") -> DataFrame:
    """What each filter removes from each part of ``docs``, at each step of every order.

    The filters: A, under 100 words; B, under 80 % different words; C, over 10 % capital
    letters; D, any of #$%&*|; E, the text of a smaller id, in any part.  Returns
    part, filter_order, step, kept, removed, redundant (failed, but gone before),
    unique_fails (failed no other filter), good_lost and toxic_lost (removed, with that
    label), and shapley, what the filter removes summed over all orders.

    A null text is empty and a null part the empty string.  Rows that repeat an id and a
    text all count and are not copies of one another; a row without an id is no copy
    and has none.  Of several labels for one id, any that is 1 counts.
    """
    known = labels.groupBy(F.col(key).alias("key")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = masks(docs, key, text, part).join(known, "key", "left").groupBy("part", "mask").agg(
        F.sum("copies").alias("n"),
        *[F.coalesce(F.sum(F.col("copies") * F.col(c)), F.lit(0)).alias(c) for c in ("good", "toxic")])
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, figures = step_table()
        for batch in batches:
            for name, found in zip(batch["part"].to_pylist(), batch["masks"].to_pylist()):
                n = np.zeros((1 << len(FILTERS), 3), np.int64)
                for row in found:
                    n[row["mask"]] = row["n"], row["good"], row["toxic"]
                removed = figures["removed"] @ n
                over_orders = np.array([removed[figures["filter"] == f, 0].sum() for f in range(len(FILTERS))])
                columns = [figures["kept"] @ n[:, 0], removed[:, 0], figures["redundant"] @ n[:, 0],
                           figures["unique_fails"] @ n[:, 0], removed[:, 1], removed[:, 2],
                           over_orders[figures["filter"]]]
                orders, places = zip(*steps)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(steps)), pa.array(orders), pa.array(places, pa.int32()),
                     *map(pa.array, columns)], ["part", "filter_order", "step", *names])

    return parts.mapInArrow(
        report, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names))
