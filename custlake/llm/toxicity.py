"""Toxicity scores for texts whose words may be disguised.

Disguised words (digits and signs for letters, letters apart, letters repeated) are
read as the output of a noisy channel: each sign stands for one of a few letters,
and the Viterbi path through them is the likeliest under a character model counted
over all texts.  Where letters stand apart or signs join words, a path through known words
finds where each word ends.  A logistic model over words and word beginnings, learned from
labelled documents, then scores the restored text.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlake.llm.class_lm import commonest
from custlake.llm.common import small_batches
from custlake.session import stored

# Character classes of the language model: no letter, a-z, accented Latin letters, other letters.
ALPHABET = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
CLASSES = len(ALPHABET) + 2
# Letters that a sign in a disguised word may stand for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e"}
APART = re.compile(r"(?<!\w)[^\W_](?:[ .*_-][^\W_](?![^\W_])){2,}")
# Part of every such run, and quicker to look for.
APART_WITHIN = re.compile(r"[ .*_-][^\W_][ .*_-][^\W_](?![^\W_])")
AROUND = ".,;:?()[]{}\"'“”«»"
ODD = re.compile(r"(.)\1\1")
NUMBER = re.compile(r"[-+$€]?\d+(?:[.,:/-]\d+)*[%€$+!]?")
SEPARATOR = re.compile(r"[^\w@$!|+€]|_")
# Signs that stand for letters but may also join words.
JOINT = re.compile(r"[@$!|+€]+")
# Longer words are not remembered.
LONGEST_WORD = 40
BUCKETS = 1 << 18


def letter_class(letter: str) -> int:
    """The class of a lower-case character."""
    at = ALPHABET.find(letter)
    return at + 1 if at >= 0 else (CLASSES - 1 if letter.isalpha() else 0)


def count_letters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each class follows each pair of classes in all texts."""
    small_batches(docs.sparkSession)
    cells = CLASSES ** 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.array([letter_class(chr(c)) for c in range(0x3000)], np.int64)
        total = np.zeros(cells, np.int64)
        for batch in batches:
            joined = "\n".join(x or "" for x in batch["text"].to_pylist()).lower()
            codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            codes = known[np.minimum(codes, len(known) - 1)]
            total += np.bincount(
                (codes[:-2] * CLASSES + codes[1:-1]) * CLASSES + codes[2:], minlength=cells)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["cell", "n"])

    counts = np.zeros(cells)
    for cell, n in (docs.select(F.col(text).alias("text")).mapInArrow(run, "cell long, n long")
                    .groupBy("cell").agg(F.sum("n")).collect()):
        counts[cell] = n
    return counts.reshape(CLASSES, CLASSES, CLASSES)


def count_words(texts: DataFrame, most: int, longest: int) -> dict[str, int]:
    """In how many rows each word is, for the ``most`` frequent ones in three rows or more."""
    words = F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))
    counts = stored(
        texts.select(F.explode(words).alias("word"))
        .where(F.length("word").between(1, longest))
        .groupBy("word").agg(F.count("*").alias("n")).where("n >= 3"), "words")
    # Only words that may be among the most frequent are sorted.
    least = commonest(counts, most)
    return dict(counts.where(F.col("n") >= least).collect())


def _way(last: tuple | None) -> list:
    """The steps of a path, each of which points to the one before."""
    steps = []
    while last:
        last, step = last
        steps.append(step)
    return steps[::-1]


class Restorer:
    """Turns disguised words back into plain ones."""

    def __init__(self, counts: np.ndarray, words: dict[str, int] | None = None):
        costs = np.log(counts.sum(axis=2, keepdims=True) + CLASSES) - np.log(counts + 1)
        self.costs = costs.ravel().tolist()
        total = sum((words or {}).values()) + 1
        self.words = {word: math.log(total / n) for word, n in (words or {}).items()}
        self.beginnings = {word[:n] for word in self.words for n in range(1, len(word) + 1)}
        self.unknown = math.log(total) + 1  # the cost of a letter in no known word

    def word(self, written: str) -> str:
        """The likeliest plain word, in lower case; plain words come back as they are.

        Numbers give nothing.  Words that signs join come back with spaces between them.
        """
        word = written.lower().strip(AROUND)
        if word.isalpha() and not ODD.search(word):
            return word
        if NUMBER.fullmatch(word):
            return ""
        return " ".join(self.split(word)) if SEPARATOR.search(word) else self.decode(word)

    def plain_words(self, written: str) -> list[str]:
        """All plain words that a written one may hold."""
        if written.isalpha() and not ODD.search(written):
            return [written.lower()]
        found = self.word(written).split()
        if JOINT.search(written):
            found += [word for part in JOINT.split(written) for word in self.word(part).split()]
        return found

    def decode(self, word: str) -> str:
        """The Viterbi path through what each sign, or run of one letter, may stand for."""
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for sign, run in groupby(word):
            length = len(list(run))
            letters = DISGUISES.get(sign, sign if sign.isalpha() else "")
            if not letters:
                continue  # a separator
            repeats = (length,) if length < 3 else (1, 2)
            step: dict[int, tuple[float, tuple | None]] = {}
            for start, (cost, before) in paths.items():
                for letter in letters:
                    c = letter_class(letter)
                    at, total = start, cost
                    for times in range(1, repeats[-1] + 1):
                        total += self.costs[at * CLASSES + c]
                        at = at % CLASSES * CLASSES + c
                        if times in repeats and (at not in step or total < step[at][0]):
                            step[at] = (total, (before, letter * times))
            paths = step
        last = min(paths, key=lambda at: paths[at][0] + self.costs[at * CLASSES])
        return "".join(_way(paths[last][1]))

    def split(self, written: str) -> list[str]:
        """The likeliest words in lower-case signs with separators, each of which may end a word.

        The path leads through the beginnings of known words.  Letters in no known
        word are decoded together.
        """
        signs: list[tuple[str, bool]] = []  # each with whether a separator comes before it
        parted = False
        for sign in written:
            if sign.isalpha() or sign in DISGUISES:
                signs.append((sign, parted))
            parted = not (sign.isalpha() or sign in DISGUISES)
        # For each beginning of a word: cost, words before it, and its signs if it is unknown.
        paths: dict[str | None, tuple[float, tuple | None, tuple | None]] = {"": (0.0, None, None)}
        for sign, run in groupby(signs, key=lambda x: x[0]):
            marks = [parted for _, parted in run]
            for k, parted in enumerate(marks[:3]):
                if parted:
                    self._end_word(paths)
                # Of three equal letters or more, all but the first may be there for show.
                step = {x: path for x, path in paths.items() if x} if k and len(marks) > 2 else {}
                for begun, (cost, before, odd) in paths.items():
                    if begun is not None:
                        for letter in DISGUISES.get(sign, sign):
                            longer = begun + letter
                            if longer in self.beginnings and (longer not in step or cost < step[longer][0]):
                                step[longer] = (cost, before, None)
                    if not begun and (None not in step or cost + self.unknown < step[None][0]):
                        step[None] = (cost + self.unknown, before, (odd, sign))
                paths = step
        self._end_word(paths)
        return [x if known else self.decode(x) for x, known in _way(paths[""][1])] if signs else []

    def _end_word(self, paths: dict) -> None:
        """Add the cheapest path on which a word ends here."""
        ends = [(cost + self.words.get(begun, 0.0), begun is not None, begun, before, odd)
                for begun, (cost, before, odd) in paths.items() if begun is None or begun in self.words]
        if ends:
            cost, known, begun, before, odd = min(ends, key=lambda x: x[:2])
            paths[""] = (cost, (before, (begun if known else "".join(_way(odd)), known)), None)

    def hidden_words(self, text: str) -> Iterator[str]:
        """Plain words for runs of single letters that stand apart."""
        for found in APART.finditer(text) if APART_WITHIN.search(text) else ():
            yield from self.split(found[0].lower())


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of a plain word: itself and how it begins, by 4, 5 and 6 letters."""
    if len(word) < 3:
        return ()
    code = zlib.crc32(word[:4].encode())
    found = [code] if len(word) > 3 else []
    for letter in word[4:6]:
        code = zlib.crc32(letter.encode(), code)
        found.append(code)
    return tuple([x % BUCKETS for x in (*found, zlib.crc32(f"{word[6:]}$".encode(), code))])


class Features(dict):
    """Features of written words, of those that ``kept`` holds; remembered by word."""

    def __init__(self, restorer: Restorer, kept: set[int] | None = None):
        super().__init__()
        self.restorer, self.kept = restorer, kept

    def __missing__(self, written: str) -> tuple[int, ...]:
        words = self.restorer.plain_words(written)
        found = word_features(words[0]) if len(words) == 1 else tuple(
            chain.from_iterable(map(word_features, words)))
        if self.kept is not None:
            found = tuple(self.kept.intersection(found))
        if len(self) >= 500_000:
            self.clear()
        if len(written) <= LONGEST_WORD:
            self[written] = found
        return found

    def of(self, text: str) -> set[int]:
        """The features of a whole text."""
        words = {word.strip(AROUND) for word in text.lower().split()}
        words.update(self.restorer.hidden_words(text))
        return set().union(*map(self.__getitem__, words))


@dataclass
class Model:
    """Letter and word counts for restoring words, and a weight for each feature that counts."""

    letters: np.ndarray
    words: dict[str, int]
    weights: dict[int, float]
    bias: float


def _packed(features: set[int]) -> bytes:
    """Features as the compressed gaps between them, a third of their size as numbers."""
    return zlib.compress(np.diff(np.sort(np.fromiter(features, np.int32)), prepend=0).astype("<i4").tobytes(), 1)


def _unpacked(features: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(features), "<i4"))


def marked_keys(keys: DataFrame) -> tuple[Column, np.ndarray]:
    """A bit for each of ``key``'s hashes, at least 16 times as many bits as keys.

    Returns the place of a row's bit as a column, and the bits.  Few other keys share a set bit.
    """
    size = 1 << max(15, (16 * keys.count()).bit_length())
    place = F.pmod(F.xxhash64("key"), F.lit(size))
    parts = (keys.select((place + 1).alias("at"))
             .select(F.bitmap_bucket_number("at").alias("part"), F.bitmap_bit_position("at").alias("at"))
             .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits")))
    bits = np.zeros((size >> 15, 1 << 12), np.uint8)
    for part, found in parts.collect():
        bits[part - 1] = np.frombuffer(found, np.uint8)
    return place, bits.ravel()


def labelled_features(docs: DataFrame, labels: DataFrame, restorer: Restorer) -> DataFrame:
    """The packed ``features`` and the ``label`` of every labelled text, equal texts once for each label.

    ``docs`` has key and text, ``labels`` has key and label.
    """
    docs = docs.where("key is not null").withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumn("mark", F.xxhash64("text"))
    chosen = stored(
        docs.select("key", "mark").join(labels, "key").groupBy("mark", "label").agg(F.min("key").alias("key")),
        "chosen")
    # Only texts that may be chosen are read for features; the join leaves out the few others.
    place, bits = marked_keys(chosen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Features(restorer)
        for batch in batches:
            at = batch["place"].to_numpy()
            batch = batch.filter(pa.array((bits[at >> 3] >> (at & 7) & 1).astype(bool)))
            found = pa.array([_packed(known.of(x)) for x in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["key"], batch["mark"], found], ["key", "mark", "features"])

    # Features are joined with the labels, and not texts, as they are much smaller.  The labels may
    # outgrow a task's memory, so the join sorts both sides.
    kind = docs.schema["key"].dataType.simpleString()
    found = docs.select("key", "mark", "text", place.alias("place")).mapInArrow(
        run, f"key {kind}, mark long, features binary")
    return found.join(chosen.hint("merge"), ["key", "mark"]).select("label", "features")


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "toxic", features: int = 500,
        known_words: int = 50_000, longest_word: int = 40) -> Model:
    """Count letters and words over all ``docs`` and learn weights from all that ``labels`` name.

    The ``features`` features most tied to the label get weights.  Equal texts count
    once.  Null keys and labels are left out.  Without texts of both labels, the
    score is the same for every text.  Where words run together, the ``known_words`` most
    frequent ones of at most ``longest_word`` letters are told apart.
    """
    letters = count_letters(docs, text)
    words = count_words(docs.select(F.col(text).alias("text")), known_words, longest_word)
    labels = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label")).distinct()
    rows = stored(labelled_features(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")), labels, Restorer(letters, words)), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for x, y in zip(batch["features"].to_pylist(), batch["label"].to_pylist()):
                total[y, _unpacked(x)] += 1
                total[y, BUCKETS] += 1
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), *(pa.array(t[seen]) for t in total)], ["feature", "clean", "toxic"])

    counts = (rows.mapInArrow(count, "feature long, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    counts = counts.where((F.col("toxic") >= 3) | (F.col("feature") == BUCKETS)).cache()
    clean, toxic = next(((r.clean, r.toxic) for r in counts.where(f"feature = {BUCKETS}").collect()),
                        (0, 0))
    bias = math.log((toxic + 1) / (clean + 1)) if clean or toxic else -1.0
    if not clean or not toxic:
        return Model(letters, words, {}, bias)
    tied = F.col("toxic") * F.log((F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean))
    chosen = np.array(sorted(r.feature for r in counts.where(f"feature < {BUCKETS}")
                             .orderBy(tied.desc(), "feature").limit(features).collect()), np.int64)
    counts.unpersist()
    if not len(chosen):
        return Model(letters, words, {}, bias)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(chosen, _unpacked(x), assume_unique=True))
                     for x in batch["features"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array(found, pa.list_(pa.int32()))], ["label", "found"])

    weights, bias = _logistic(rows.mapInArrow(mark, "label int, found array<int>"), len(chosen))
    return Model(letters, words, dict(zip(chosen.tolist(), weights)), bias)


def _logistic(rows: DataFrame, size: int) -> tuple[list[float], float]:
    """Weights and bias of a logistic regression of ``label`` on which of ``size`` features are ``found``."""
    vector = F.udf(lambda found: Vectors.sparse(size, found, [1.0] * len(found)), VectorUDT())
    # Rows that say the same are learned from as one with their weight.
    rows = rows.groupBy("label", "found").agg(F.count("*").cast("double").alias("weight"))
    learned = LogisticRegression(regParam=1e-4, standardization=False, weightCol="weight").fit(
        rows.select("label", "weight", vector("found").alias("features")))
    return learned.coefficients.toArray().tolist(), learned.intercept


def _scorer(model: Model) -> Callable[[pa.Array], np.ndarray]:
    """Scores texts, with what it has learned of their words kept between calls."""
    known = Features(Restorer(model.letters, model.words), set(model.weights))

    def scores(texts: pa.Array) -> np.ndarray:
        total = [model.bias + sum(map(model.weights.__getitem__, sorted(known.of(x or ""))))
                 for x in texts.to_pylist()]
        return 1 / (1 + np.exp(-np.clip(np.array(total, float), -30, 30)))

    return scores


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the ``score`` of every row's text, from 0 to 1; null counts as empty."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(scores(batch["text"]))], ["key", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)


def drop_toxic(docs: DataFrame, model: Model, text: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores less than ``limit``."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(model)
        for batch in batches:
            yield batch.filter(pa.array(scores(batch[text]) < limit))

    return docs.mapInArrow(run, docs.schema)
