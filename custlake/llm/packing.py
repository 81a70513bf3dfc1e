"""Packing of tokenised documents into training sequences by first-fit decreasing.

Documents are tokenised once and cut into pieces of at most the sequence length.
Pieces are dealt at random into groups, and each group packs its own: the longest
first, each into the first sequence with room, which a tournament tree over the
sequences' free room finds in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.bpe import any_encoder
from custlake.llm.common import small_batches

CAPACITY = 1024
END_OF_TEXT = 0


def cut_pieces(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text",
               capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Every document's ids, then ``end``, in pieces of at most ``capacity`` ids.

    Returns ``key``, start (ids of the document before the piece), length,
    doc_tokens and ids (binary, 32-bit little-endian).  A null text is empty.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = any_encoder(ranks)
        for batch in batches:
            row, start, length, total, ids = [], [], [], [], []
            for k, text_ in enumerate(batch["text"].to_pylist()):
                found = encode(text_ or "")
                found.append(end)
                data = np.array(found, "<u4")
                for at in range(0, len(data), capacity):
                    piece = data[at:at + capacity]
                    row.append(k)
                    start.append(at)
                    length.append(len(piece))
                    total.append(len(data))
                    ids.append(piece.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(row, pa.int64())), *(
                    pa.array(x, pa.int64()) for x in (start, length, total)),
                 pa.array(ids, pa.binary())],
                ["key", "start", "length", "doc_tokens", "ids"])

    return rows.mapInArrow(
        run, f"key {kind}, start long, length long, doc_tokens long, ids binary"
    ).withColumnRenamed("key", key)


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin and the offset of each length, put into the first bin with room for it."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # room[n]: the most room of the bins below node n
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack(pieces: DataFrame, groups: int, capacity: int = CAPACITY, most: int = 65_536) -> DataFrame:
    """``pieces``, with the sequence that holds each and its offset there.

    Only ``length`` is read, which must not exceed ``capacity``; other columns are
    carried along.  Spark deals the rows evenly, whatever they hold, to ``groups``
    groups, each packed by a task of its own.  A group of more than about ``most`` pieces, as
    books make it, is packed in several parts, so that a task never holds more.
    """
    names = pieces.columns

    def packed(parts: list[pa.RecordBatch], first: int) -> pa.Table:
        table = pa.Table.from_batches(parts)
        lengths = table["length"].to_numpy()
        order = np.argsort(-lengths, kind="stable")
        bins, offsets = first_fit(lengths[order].tolist(), capacity)
        return table.take(pa.array(order)).append_column(
            "sequence_id", pa.array(np.array(bins, np.int64) + first)
        ).append_column("offset", pa.array(offsets, pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        parts, count = [], 0
        for batch in batches:
            if batch.num_rows:
                parts.append(batch)
                count += batch.num_rows
            if count >= most:
                yield from packed(parts, first).to_batches(max_chunksize=10_000)
                parts, count, first = [], 0, first + count  # there are no more bins than pieces
        if parts:
            yield from packed(parts, first).to_batches(max_chunksize=10_000)

    schema = pieces.select(*names).schema.add("sequence_id", "long").add("offset", "long")
    return pieces.repartition(groups).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, group_documents: int = 50_000,
                   keep_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies among the packed sequences.

    Returns ``key``, start, length, ids_crc32, doc_tokens, sequence_id and offset;
    with ``keep_ids`` also the ids, which then take part in the shuffle.  A group
    holds the pieces of about ``group_documents`` documents.  Every row counts as a
    document, also repeated ones and those without a key.
    """
    groups = max(1, -(-docs.count() // group_documents))
    pieces = cut_pieces(docs, ranks, key, text, capacity).select(
        key, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        *["ids"] * keep_ids)
    return pack(pieces, groups, capacity)


def sequences(packed: DataFrame, capacity: int = CAPACITY, padding: int = END_OF_TEXT) -> DataFrame:
    """The ids of each sequence, from pieces packed with their ids.

    They are padded to ``capacity``, but for sequences whose length is a power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    text = F.aggregate(parts["ids"], F.lit(b""), lambda a, x: F.concat(a, x))
    pad = F.lit(padding.to_bytes(4, "little") * capacity)
    size = F.when(F.bit_count(F.sum("length")) == 1, F.sum("length")).otherwise(capacity).cast("int")
    return packed.groupBy("sequence_id").agg(
        F.substring(F.concat(text, pad), F.lit(1), 4 * size).alias("ids"), F.sum("length").alias("used"))
