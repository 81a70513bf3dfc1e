"""Token counts of the sections of documents.

A document is encoded once, as a whole, so tokens are those a model would see.
Its tokens' places are then matched with the sections' places.  A token that
crosses a boundary is counted by a stated rule:

* ``first``: where its first character lies;
* ``last``: where its last character lies;
* ``share``: in each section, by the part of its bytes that lies there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.bpe import any_encoder
from custlake.llm.common import byte_texts, small_batches
from custlake.llm.tokens import token_bytes

RULES = ("first", "last", "share")


def line_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last byte of every line, its line break included."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    ends = np.append(breaks, len(text))
    return np.append(0, breaks), ends


def count_in_spans(edges: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                   rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens in each span, and how many of them lie partly outside.

    Token n takes up the bytes from ``edges[n]`` to before ``edges[n + 1]``.
    """
    first = np.searchsorted(edges[:-1], [starts, ends])
    last = np.searchsorted(edges[1:], [starts, ends], "right")
    crossing = ((last[0] < first[0]) & (starts < ends)).astype(np.int64) \
        + ((last[1] < first[1]) & (starts < ends))
    one = (starts < ends) & (last[0] < first[0]) & (last[1] < first[1]) & (last[0] == last[1])
    if rule == "first":
        counts = (first[1] - first[0]).astype(float)
    elif rule == "last":
        counts = (last[1] - last[0]).astype(float)
    else:
        at = np.interp(np.array([starts, ends]), edges, np.arange(len(edges)))
        counts = at[1] - at[0]
    return counts, crossing - one


def section_tokens(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text",
                   sections: str | None = None, rule: str = "first") -> DataFrame:
    """One row for each section of each document: its place, tokens and boundary tokens.

    ``sections`` names a column with an array of structs of start and stop, in
    characters, stop exclusive; spans may overlap or leave gaps, and what lies past
    the text is cut off.  Without it, sections are lines, each with its line break.
    Returns ``key``, section (from 0), start, stop, tokens, and boundary_tokens,
    those of its tokens that lie partly outside.  A null or empty text has one empty
    line; a null list of sections gives no rows, and a null bound is the text's own.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    small_batches(docs.sparkSession)
    rows = docs.select(
        F.col(key).alias("key"), F.col(text).alias("text"),
        *([F.transform(sections, lambda s: s["start"].cast("long")).alias("starts"),
           F.transform(sections, lambda s: s["stop"].cast("long")).alias("stops")]
          if sections else []))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = any_encoder(ranks), token_bytes(ranks)
        size = np.fromiter(map(len, known), np.int64, len(known))
        for batch in batches:
            texts, parts = byte_texts(batch["text"]), []
            given = [batch[c].to_pylist() for c in ("starts", "stops")] if sections else None
            for k, data in enumerate(texts):
                edges = np.append(0, np.cumsum(size[encode(data.decode())]))
                # Where each character begins, in bytes, and the end of the text.
                chars = np.append(np.flatnonzero(
                    np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
                if given is None:
                    starts, ends = line_spans(data)
                    shown = np.searchsorted(chars, [starts, ends])
                else:
                    bounds = [[0 if x is None else x for x in given[0][k] or ()],
                              [len(chars) if x is None else x for x in given[1][k] or ()]]
                    shown = np.clip(np.array(bounds, np.int64), 0, len(chars) - 1)
                    shown[1] = np.maximum(shown[0], shown[1])
                    starts, ends = chars[shown]
                counts, crossing = count_in_spans(edges.astype(np.int64), starts, ends, rule)
                parts.append((np.full(len(starts), k), np.arange(len(starts)), *shown, counts,
                              crossing))
            columns = [np.concatenate(c) for c in zip(*parts)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(columns[0])), *map(pa.array, columns[1:])],
                ["key", "section", "start", "stop", "tokens", "boundary_tokens"])

    found = rows.mapInArrow(run, f"key {kind}, section long, start long, stop long, "
                                 "tokens double, boundary_tokens long")
    if rule != "share":
        found = found.withColumn("tokens", F.col("tokens").cast("long"))
    return found.withColumnRenamed("key", key)
