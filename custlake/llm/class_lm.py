"""A language model over classes of words.

Every word is put into a class by exchange clustering: it moves to the class in which the
classes of all neighbouring words become likeliest.  The most frequent words move in several
sweeps, each from the counts that the moves before it left.  All rarer words then move once, from
one class that they share at first; each is too rare to change the counts by which it is placed.
A word's probability is that of its class after the class before it, times the word's share
of its class, and never zero.

Every word of every training text is counted.  Counts and classes of the commonest words are at
hand in every task; those of rarer words are joined to the texts that hold them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from custlake.llm.common import byte_texts, small_batches
from custlake.session import stored

END = xxh64_intdigest(b" ")  # ends every text; no word holds white space
ENDS = np.array([END], np.uint64).view(np.int64)
# Words that a task counts before it passes them on.
HELD = 4_000_000
PRIOR = 20.0  # how many transitions the overall shares of the classes count for


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, each text followed by END, and each text's word count."""
    found, sizes = [], []
    for text in texts:
        words = text.lower().split()  # of bytes, so only A-Z change and only ASCII space parts
        found.extend(map(xxh64_intdigest, words))
        found.append(END)
        sizes.append(len(words) + 1)
    return np.array(found, np.uint64).view(np.int64), np.array(sizes, np.int64)


def counted(batches: Iterator[np.ndarray], name: str) -> Iterator[pa.RecordBatch]:
    """How often each number comes up, in parts of bounded size."""
    def out(parts: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], [name, "n"])

    held, size = [], 0
    for numbers in batches:
        held.append(numbers)
        size += len(numbers)
        if size >= HELD:
            yield out(held)
            held, size = [], 0
    if held:
        yield out(held)


def count_words(texts: DataFrame) -> DataFrame:
    """Every word of ``text``, as its hash, with its count ``n``; ends of texts count as a word."""
    small_batches(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from counted((word_hashes(byte_texts(b["text"]))[0] for b in batches), "word")

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lookup:
    """Places of words in a sorted list of hashes."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's place, and whether it is there at all."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def of(self, hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Each hash's entry in ``values``, which ends with that of all words not in the list."""
        at, known = self(hashes)
        return values[np.where(known, at, -1)]


def beside(own: np.ndarray, sizes: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """What stands before and after each word, given ``own`` of all words and the texts' sizes.

    ``start`` stands before each text's first word, and -1 after its last.
    """
    before, after, ends = np.roll(own, 1), np.roll(own, -1), np.cumsum(sizes)
    before[ends - sizes], after[ends - 1] = start, -1
    return before, after


def neighbours(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """For each of the sorted ``words`` what stands before and after it: word, before, after.

    Both are lists of word and n.  Words are given by place; ``len(words)`` is any other word.
    """
    rare = len(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> Iterator[np.ndarray]:
            find = Lookup(words)
            for batch in batches:
                hashes, sizes = word_hashes(byte_texts(batch["text"]))
                at, known = find(hashes)
                at = np.where(known, at, rare)
                # An end also stands before each text's first word.
                yield beside(at, sizes, at[-1] if len(at) else rare)[0] * (rare + 1) + at

        yield from counted(pairs(), "pair")

    pairs = texts.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    first, second = (F.col("pair") / (rare + 1)).cast("int"), (F.col("pair") % (rare + 1)).cast("int")
    sides = F.explode(F.array(
        F.struct(second.alias("word"), F.lit(False).alias("after"), first.alias("other")),
        F.struct(first.alias("word"), F.lit(True).alias("after"), second.alias("other"))))
    sides = pairs.select(sides.alias("side"), "n").select("side.*", "n")

    def those(after: bool):
        return F.collect_list(F.when(F.col("after") == after, F.struct("other", "n")))

    return sides.groupBy("word").agg(those(False).alias("before"), those(True).alias("after"))


def plogp(x: np.ndarray) -> np.ndarray:
    """x log x, with zero at zero."""
    return x * np.log(np.maximum(x, 1))


def by_word(batch: pa.RecordBatch, side: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The neighbours on one side of each word of a batch, and their counts."""
    ends = np.append(0, np.cumsum(pc.list_value_length(batch[side]).to_numpy(zero_copy_only=False)))
    flat = batch[side].flatten()
    others, counts = flat.field("other").to_numpy(), flat.field("n").to_numpy()
    return ((others[a:b], counts[a:b]) for a, b in zip(ends, ends[1:]))


class Exchange:
    """Counts of class pairs, from which words are taken and to which they are given."""

    def __init__(self, pairs: np.ndarray):
        self.pairs = pairs.astype(float)
        self.entropy = plogp(self.pairs)
        self.firsts, self.seconds = self.pairs.sum(axis=1), self.pairs.sum(axis=0)

    def shift(self, at: int, before: np.ndarray, after: np.ndarray, own: float, sign: int) -> None:
        """Put a word with these neighbours into class ``at``, or with ``sign`` -1 take it out.

        ``own`` counts the pairs of the word with itself, which the neighbours leave out.
        """
        self.pairs[:, at] += sign * before
        self.pairs[at] += sign * after
        self.pairs[at, at] += sign * own
        self.firsts[at] += sign * (after.sum() + own)
        self.seconds[at] += sign * (before.sum() + own)
        self.entropy[at], self.entropy[:, at] = plogp(self.pairs[at]), plogp(self.pairs[:, at])

    def best(self, before: np.ndarray, after: np.ndarray, own: float) -> int:
        """The class in which the word makes all class pairs likeliest; never the last, of rare words."""
        b, a = np.flatnonzero(before), np.flatnonzero(after)
        gain = (plogp(self.pairs[b] + before[b, None]) - self.entropy[b]).sum(axis=0)
        gain += (plogp(self.pairs[:, a] + after[a]) - self.entropy[:, a]).sum(axis=1)
        # Pairs within the new class changed on both sides at once.
        same = np.diagonal(self.pairs)
        gain += plogp(same + before + after + own) - plogp(same + before) - plogp(same + after) + plogp(same)
        gain -= plogp(self.firsts + after.sum() + own) - plogp(self.firsts)
        gain -= plogp(self.seconds + before.sum() + own) - plogp(self.seconds)
        return int(np.argmax(gain[:-1]))

    def move(self, word: int, before: tuple, after: tuple, classes: np.ndarray) -> None:
        """Exchange one word, given its neighbours and their counts, and note its new class."""
        count, at = len(self.pairs), classes[word]
        own = before[1][before[0] == word].sum()
        sides = [np.bincount(classes[others], n, count) for others, n in (before, after)]
        for side in sides:
            side[at] -= own
        self.shift(at, *sides, own, -1)
        classes[word] = self.best(*sides, own)
        self.shift(classes[word], *sides, own, 1)


def class_pairs(contexts: DataFrame, classes: np.ndarray, count: int) -> np.ndarray:
    """How often each class follows each other one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            for word, (others, n) in zip(batch["word"].to_numpy(), by_word(batch, "before")):
                total[:, classes[word]] += np.bincount(classes[others], n, count)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total.ravel()[seen])], ["cell", "n"])

    pairs = np.zeros(count * count)
    for cell, n in contexts.mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect():
        pairs[cell] = n
    return pairs.reshape(count, count)


def cluster(contexts: DataFrame, size: int, count: int, sweeps: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of ``size`` frequent words, and how often each class follows each other one.

    In a sweep every task exchanges its own words, as if all others stayed where they
    are.  Class ``count`` is that of all rarer words, which stay in it meanwhile.
    """
    classes = np.append(np.arange(size) % count, count)

    for _ in range(sweeps):
        def run(batches: Iterator[pa.RecordBatch], pairs=class_pairs(contexts, classes, count + 1),
                start=classes) -> Iterator[pa.RecordBatch]:
            table, now = Exchange(pairs), start.copy()
            for batch in batches:
                words = batch["word"].to_numpy()
                for word, before, after in zip(words, by_word(batch, "before"), by_word(batch, "after")):
                    if word < size:
                        table.move(word, before, after, now)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(now[words])], ["word", "class"])

        moved = contexts.mapInArrow(run, "word int, class long").toArrow()
        classes = classes.copy()
        classes[moved["word"].to_numpy()] = moved["class"].to_numpy()
    return classes, class_pairs(contexts, classes, count + 1)


def surroundings(texts: DataFrame, words: np.ndarray, classes: np.ndarray) -> DataFrame:
    """Every word but the sorted ``words``, with the classes before and after it wherever it stands.

    ``around`` holds parts, each of pairs of 16-bit numbers.  ``classes`` ends with the class of
    all words that are not in ``words``, among which no END may be.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            hashes, pairs = np.concatenate([h for h, _ in held]), np.concatenate([p for _, p in held])
            order = np.argsort(hashes, kind="stable")
            found, first = np.unique(hashes[order], return_index=True)
            ends = np.append(first, len(hashes)).astype(np.int32) * pairs.itemsize * 2
            around = pa.Array.from_buffers(
                pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(pairs[order])])
            return pa.RecordBatch.from_arrays([pa.array(found), around], ["word", "around"])

        find, held, size = Lookup(words), [], 0
        for batch in batches:
            hashes, sizes = word_hashes(byte_texts(batch["text"]))
            other = ~find(hashes)[1]
            sides = beside(find.of(hashes, classes), sizes, find.of(ENDS, classes)[0])
            held.append((hashes[other], np.stack([side[other] for side in sides], 1).astype(np.uint16)))
            size += len(held[-1][0])
            if size >= HELD:
                yield out()
                held, size = [], 0
        if size:
            yield out()

    return texts.select("text").mapInArrow(run, "word long, around binary").groupBy("word").agg(
        F.collect_list("around").alias("around"))


def place(contexts: DataFrame, pairs: np.ndarray) -> DataFrame:
    """The count ``n`` of each word of ``surroundings`` and the ``class`` that it moves to.

    ``pairs`` says how often each class follows each other one; no word moves to the last.
    """
    def likely(table: np.ndarray) -> np.ndarray:
        """How likely each class is to stand on one side of a word of each class, as logarithms."""
        smoothed = table + PRIOR * (table.sum(axis=1, keepdims=True) + 1) / (table.sum() + len(table))
        return np.log(smoothed / smoothed.sum(axis=0))[:, :-1]

    count, tables = len(pairs), (likely(pairs), likely(pairs.T))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around = [b"".join(parts) for parts in batch["around"].to_pylist()]
            n = np.array([len(x) // 4 for x in around], np.int64)
            sides = np.frombuffer(b"".join(around), np.uint16).reshape(-1, 2)
            cells = np.repeat(np.arange(len(n)) * count, n)
            gain = sum(np.bincount(cells + side, minlength=len(n) * count).reshape(-1, count) @ table
                       for side, table in zip(sides.T, tables))
            yield pa.RecordBatch.from_arrays(
                [batch["word"], pa.array(n), pa.array(gain.argmax(axis=1))], ["word", "n", "class"])

    return contexts.mapInArrow(run, "word long, n long, class long")


LISTED = "array<struct<at:long,word:long,before:long,after:long>>"


def without_class(hashes: np.ndarray, sizes: np.ndarray, own: np.ndarray, before: np.ndarray,
                  after: np.ndarray) -> pa.ListArray:
    """Each text's words whose class in ``own`` is -1, and the classes beside them, as ``LISTED``."""
    at = np.flatnonzero(own < 0)
    ends = np.searchsorted(at, np.append(0, np.cumsum(sizes)))
    parts = [pa.array(x) for x in (at, hashes[at], before[at], after[at])]
    return pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.StructArray.from_arrays(parts, ["at", "word", "before", "after"]))


def join_classes(rows: DataFrame, rest: DataFrame, unseen: int) -> DataFrame:
    """The words that ``others`` of each row lists, with their n and class from ``rest``.

    Words that are not there have class ``unseen`` and no n.  ``before`` becomes the class before the
    word in any case; ``after`` stays -1 if the next word is listed, too, or there is none.
    """
    words = rows.select("row", F.inline("others")).join(rest, "word", "left").withColumn(
        "class", F.coalesce("class", F.lit(unseen).cast("long")))
    previous = F.lag("class").over(Window.partitionBy("row").orderBy("at"))
    return words.withColumn("before", F.when(F.col("before") < 0, previous).otherwise(F.col("before")))


def all_pairs(texts: DataFrame, words: np.ndarray, classes: np.ndarray, rest: DataFrame, count: int) -> np.ndarray:
    """How often each of ``count`` classes follows each other one, over all words of all texts.

    The sorted ``words`` have ``classes``; those of all other words are joined from ``rest``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, known, total = Lookup(words), np.append(classes, -1), np.zeros(count * count, np.int64)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            hashes, sizes = word_hashes(byte_texts(batch["text"]))
            own = find.of(hashes, known)
            before, after = beside(own, sizes, find.of(ENDS, known)[0])
            both = (own >= 0) & (before >= 0)
            total += np.bincount(before[both] * count + own[both], minlength=count * count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(sizes)) + row), without_class(hashes, sizes, own, before, after),
                 pa.nulls(len(sizes), pa.list_(pa.int64()))], ["row", "others", "pairs"])
            row += len(sizes)
        none = np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([row]), without_class(none, np.zeros(1, np.int64), none, none, none),
             pa.array([total.tolist()], pa.list_(pa.int64()))], ["row", "others", "pairs"])

    found = stored(texts.select("text").mapInArrow(run, f"row long, others {LISTED}, pairs array<long>"), "pairs")
    before, own, after = F.col("before"), F.col("class"), F.col("after")
    cells = join_classes(found, rest, -1).select(F.explode(F.array(
        before * count + own, F.when(after >= 0, own * count + after))).alias("cell"), F.lit(1).alias("n"))
    cells = cells.where("cell is not null").union(found.select(F.posexplode("pairs")))
    pairs = np.zeros(count * count)
    for cell, n in cells.groupBy("cell").agg(F.sum("n")).collect():
        pairs[cell] = n
    return pairs.reshape(count, count)


@dataclass
class Model:
    """Class transitions, and the counts of words; probabilities are decimal logarithms."""

    words: np.ndarray        # the commonest words' hashes, sorted
    counts: np.ndarray
    classes: np.ndarray
    transitions: np.ndarray  # each class after each other one; the last is that of unseen words
    sizes: np.ndarray        # what a word's count is divided by in each class
    unseen: float            # what an unseen word counts for
    tokens: int
    distinct: int
    rest: DataFrame          # word, n and class of all other words


def commonest(counts: DataFrame, most: int) -> int:
    """The least count n for which at most ``most`` words have n or more."""
    band = F.floor(F.log2("n") * 8)
    bands = counts.groupBy(band.alias("band")).agg(F.min("n").alias("least"), F.count("*").alias("words"))
    least, total = 1 << 62, 0
    for row in bands.orderBy(F.desc("band")).collect():
        total += row.words
        if total > most:
            break
        least = row.least
    return least


def transitions(pairs: np.ndarray, sizes: np.ndarray, once: np.ndarray) -> np.ndarray:
    """How likely each class follows each other one; one more class is that of unseen words.

    ``sizes`` counts the words of each class and ``once`` those seen once, which foretell how many
    are yet to be seen: an unseen word stands where a word seen once of any class might.
    """
    if not sizes.any():
        return np.append(np.zeros((len(sizes) + 1, len(sizes))), np.ones((len(sizes) + 1, 1)), axis=1)
    smoothed = pairs + PRIOR * sizes / sizes.sum()
    smoothed /= smoothed.sum(axis=1, keepdims=True)
    new = once / np.maximum(sizes + once, 1)
    known = np.append(smoothed * (1 - new), (smoothed @ new)[:, None], axis=1)
    return np.append(known, [once / once.sum() @ known], axis=0)


def fit(texts: DataFrame, text: str = "text", classes: int = 64, clustered: int = 1 << 14,
        sweeps: int = 6, common: int = 1 << 20) -> Model:
    """Count the words of all ``texts`` and put each into one of ``classes``.

    The ``clustered`` most frequent words move ``sweeps`` times, all others once.  Beyond them, the
    counts and classes of at most ``common`` words are sent to every task.
    """
    texts = texts.select(F.col(text).alias("text"))
    counts = stored(count_words(texts), "words")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.col("word") != int(ENDS[0]), F.desc("n"), "word").limit(clustered).toArrow()
    top = top.sort_by("word")
    words, n = top["word"].to_numpy(), top["n"].to_numpy()
    of, pairs = cluster(stored(neighbours(texts, words), "neighbours"), len(words), classes, sweeps)
    placed = stored(place(surroundings(texts, words, of), pairs), "classes")

    least = commonest(placed, common)
    more = placed.where(F.col("n") >= least).toArrow()
    words, n, of = (np.concatenate([x, more[name].to_numpy()])
                    for x, name in ((words, "word"), (n, "n"), (of[:-1], "class")))
    order = np.argsort(words)
    words, n, of = words[order], n[order], of[order]
    rest = placed.where(F.col("n") < least)
    sizes, once = np.bincount(of, n, classes), np.bincount(of[n == 1], minlength=classes).astype(float)
    for row in rest.groupBy("class").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once")).collect():
        sizes[row["class"]] += row.n
        once[row["class"]] += row.once
    once += 0.1 * sizes / max(tokens, 1)  # so that unseen words are never impossible
    unseen = once.sum() or 1.0
    with np.errstate(divide="ignore"):  # an empty class is never looked up
        return Model(words, n, of, np.log10(transitions(all_pairs(texts, words, of, rest, classes), sizes, once)),
                     np.log10(np.append(sizes, unseen)), unseen, tokens, distinct, rest)


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability of every row's text under ``model``.

    Returns ``key``, n_tokens (the text's end included), n_known (those seen in training),
    train_tokens, base_score (each word's smoothed share of all words), score (both decimal
    logarithms) and perplexity.  A null text is empty.  Rows may repeat or lack a key.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind, new = rows.schema["key"].dataType.simpleString(), len(model.sizes) - 1
    known_parts = {f.name: getattr(model, f.name) for f in fields(model) if f.name != "rest"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, row = SimpleNamespace(**known_parts), TaskContext.get().partitionId() << 40
        find, classes, counts = Lookup(m.words), np.append(m.classes, -1), np.append(m.counts, 1)
        start = find.of(ENDS, classes)[0] if len(m.words) else new
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes, sizes = word_hashes(byte_texts(batch["text"]))
            first = np.cumsum(sizes) - sizes
            at, known = find(hashes)
            at = np.where(known, at, -1)
            own, n = classes[at], counts[at]
            before, after = beside(own, sizes, start)
            logs = np.where(known, np.log10(n) - m.sizes[own], 0)
            logs += np.where(known & (before >= 0), m.transitions[before, own], 0)
            base = np.where(known, np.log10(n + 0.1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(np.arange(len(sizes)) + row), pa.array(sizes),
                 *(pa.array(np.add.reduceat(x, first)) for x in (known.astype(np.int64), base, logs)),
                 without_class(hashes, sizes, own, before, after)],
                ["key", "row", "n_tokens", "known", "base", "logs", "others"])
            row += len(sizes)

    scored = stored(rows.mapInArrow(
        run, f"key {kind}, row long, n_tokens long, known long, base double, logs double, others {LISTED}"),
        "scores")
    one, other = (x.ravel() for x in np.indices(model.transitions.shape))
    logs = model.transitions.ravel()
    with np.errstate(invalid="ignore"):  # an empty class is never looked up
        steps = docs.sparkSession.createDataFrame(pa.table(
            {"one": one, "other": other, "log": logs, "to_word": logs - model.sizes[other]}))
    into = steps.select(F.col("one").alias("before"), F.col("other").alias("class"), "to_word")
    onward = steps.select(F.col("one").alias("class"), F.col("other").alias("after"), "log")
    n = F.col("n")
    others = join_classes(scored, model.rest, new).join(F.broadcast(into), ["before", "class"]).join(
        F.broadcast(onward), ["class", "after"], "left").groupBy("row").agg(
        F.count(n).alias("more_known"), F.sum(F.log10(F.coalesce(n, F.lit(0)) + 0.1)).alias("more_base"),
        F.sum(F.col("to_word") + F.coalesce("log", F.lit(0.0)) + F.log10(
            F.coalesce(n.cast("double"), F.lit(model.unseen)))).alias("more_logs"))
    base = math.log10(model.tokens + 0.1 * (model.distinct + 1))

    def added(one: str, more: str):
        return F.col(one) + F.coalesce(more, F.lit(0))

    return scored.join(others, "row", "left").select(
        F.col("key").alias(key), "n_tokens", added("known", "more_known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (added("base", "more_base") - F.col("n_tokens") * base).alias("base_score"),
        added("logs", "more_logs").alias("score"),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
