"""Packing documents into training sequences of a fixed length.

Each task packs the documents it reads, in order, by the sum-of-squares rule:
a document goes to the fill level at which the squared numbers of partly
filled windows, summed over all levels, become least. That keeps many
different gaps open, so most later documents find one that they fill exactly.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from dealbook.llm.byte_pairs import vocabulary
from dealbook.llm.texts import chunks, read
from dealbook.llm.token_counts import tokenizer_text

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
Piece = tuple[object, int, np.ndarray, int]     # document, place of its first id there, ids, the document's tokens


class Windows:
    """Open windows of one task, held by fill level."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, np.int64)       # open windows at each level; full ones aren't counted
        self.at: dict[int, list[list[Piece]]] = defaultdict(list)

    def level_for(self, length: int) -> int:
        """The level whose choice makes the sum of squared counts least; 0 is a new window."""
        there = self.count[1:self.size - length + 1]
        change = 2 * (self.count[1 + length:] - there) + 2
        change[-1:] -= 1                                # a full window leaves the count
        change[there == 0] = np.iinfo(np.int64).max
        best = int(change.argmin()) if len(change) else 0
        return best + 1 if len(change) and change[best] <= 2 * self.count[length] + 1 else 0

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece; the window's pieces if that fills it."""
        length = len(piece[2])
        if length == self.size:
            return [piece]
        level = self.level_for(length)
        window = self.at[level].pop() if level else []
        self.count[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            return window
        self.count[level + length] += 1
        self.at[level + length].append(window)
        return None

    def rest(self) -> Iterator[list[Piece]]:
        """What is still open, joined and cut again into full windows, then into powers of two."""
        pieces = [p for level in sorted(self.at, reverse=True) for window in self.at[level] for p in window]
        left = sum(len(p[2]) for p in pieces)
        window, room = [], self.size if left >= self.size else 1 << left.bit_length() - 1 if left else 0
        for doc, start, ids, total in pieces:
            while len(ids):
                window.append((doc, start, ids[:room], total))
                taken = len(window[-1][2])
                start, ids, room, left = start + taken, ids[taken:], room - taken, left - taken
                if not room:
                    yield window
                    window, room = [], self.size if left >= self.size else 1 << left.bit_length() - 1 if left else 0


def pack(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", size: int = 2048,
         end_id: int = 1) -> DataFrame:
    """Every document's token ids, then ``end_id``, placed in sequences of ``size`` ids.

    Returns a row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers), ``doc_tokens`` (with the end), ``sequence_id`` and
    ``offset`` in that sequence. ``size`` must be a power of two. A document
    of ``size`` ids or more fills whole sequences; its rest is packed with
    others. Windows still open at a task's end are joined and cut anew, and
    the last ids form sequences as long as powers of two, so nothing is
    padded. A null or empty text is its end id alone. Repeated rows are packed
    each time. A task holds its open windows only.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, sequence = Windows(size), TaskContext.get().partitionId() << 36
        done: list[tuple] = []

        def close(window: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in window:
                done.append((doc, start, len(ids), zlib.crc32(ids), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def taken() -> pa.RecordBatch:
            arrays = [pa.array(c, kind) for c, kind in zip(zip(*done), kinds)]
            done.clear()
            return pa.record_batch(arrays, names)

        for batch in batches:
            kinds = [batch.schema.field("i").type, *[pa.int64()] * 6]
            for part in chunks(batch, "t", 4 << 20):
                encoded = vocabulary(tokenizer).encode(part["t"])
                for row, doc in enumerate(part["i"].to_pylist()):
                    ids = np.append(encoded.of(row), end_id).astype("<u4")
                    for start in range(0, len(ids), size):
                        if full := windows.add((doc, start, ids[start:start + size], len(ids))):
                            close(full)
                if done:
                    yield taken()
        for window in windows.rest():
            close(window)
        if done:
            yield taken()

    names = [id, *(c.split()[0] for c in PIECES.split(", "))]
    rows = docs.select(docs[id].alias("i"), docs[text].cast("string").alias("t"))
    return rows.mapInArrow(run, f"`{id}` {docs.schema[id].dataType.simpleString()}, {PIECES}")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack(read(spark, folder, "documents"), tokenizer_text())
