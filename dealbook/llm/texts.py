"""Shared steps of the text jobs: reading tables, Arrow batches of texts, words.

Texts are handled as the bytes of whole Arrow batches, so that splitting,
hashing and counting run as a few numpy calls over thousands of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.plans.store import new_run_folder

#: ASCII white space: the characters that separate words.
BLANKS = (9, 10, 11, 12, 13, 32)
IS_BLANK = np.isin(np.arange(256), BLANKS)
#: What separates runs of letters: ASCII characters that aren't letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps then read the files instead of computing ``df`` again, also
    after an executor was lost.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, text: str, function: Callable[[pa.RecordBatch], pa.RecordBatch],
              schema: str, chunk_bytes: int = 1 << 20) -> DataFrame:
    """Apply ``function`` to the rows in batches of about ``chunk_bytes`` of text.

    A batch holds whole rows, so one longer text makes a larger batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text, chunk_bytes):
                yield function(part)

    return df.mapInArrow(run, schema)


def text_udf(function: Callable[[pa.Array], pa.Array], kind: str, chunk_bytes: int = 1 << 20) -> Callable:
    """``function`` of an array of texts as a column function, called on about ``chunk_bytes`` at once."""
    def run(column: pa.Array) -> pa.Array:
        batch = pa.record_batch([column], ["t"])
        return pa.concat_arrays([function(part["t"]) for part in chunks(batch, "t", chunk_bytes)])

    return F.arrow_udf(run, kind)


def chunks(batch: pa.RecordBatch, text: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``chunk_bytes`` of the column ``text``."""
    lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
    chunk = np.cumsum(lengths, dtype=np.int64) // chunk_bytes
    edges = [0, *(np.flatnonzero(np.diff(chunk)) + 1), len(chunk)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array and the offset of each, nulls as empty texts."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
WORD_BYTE_VALUE = np.where(IS_BLANK, np.uint64(0), BYTE_VALUE)
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of BASE and of its inverse modulo 2**64, ``n`` of each at least."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, n + n // 4), np.uint64)
        steps[:, 1:] = [[BASE], [pow(BASE, -1, 1 << 64)]]
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def piece_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray = BYTE_VALUE,
                 block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next one.

    Each byte counts with a power of its place, so equal pieces get equal
    hashes wherever they stand. Bytes of value 0 don't count. About ``block``
    bytes are hashed at a time, to hold few numbers at once.
    """
    edges = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), block)), len(starts)))
    found = [np.zeros(0, np.uint64)]
    for a, b in zip(edges, edges[1:]):
        start, end = starts[a], starts[b] if b < len(starts) else len(data)
        power, inverse = _powers_to(end - start)
        sums = np.add.reduceat(np.take(values, data[start:end]) * power[:end - start], starts[a:b] - start)
        found.append(mix(sums * inverse[starts[a:b] - start]))
    return np.concatenate(found)


class Words(NamedTuple):
    """Words of a batch of texts: maximal runs of characters other than ASCII white space."""

    data: np.ndarray      #: bytes of all texts
    texts: np.ndarray     #: offset of each text in data, and the end
    starts: np.ndarray    #: first byte of each word
    ends: np.ndarray      #: the byte after each word
    first: np.ndarray     #: index of each text's first word, and the number of words
    hashes: np.ndarray    #: 64-bit hash of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts) - 1), self.counts)


def split_words(column: pa.Array, lower: bool = False, gaps: np.ndarray = IS_BLANK) -> Words:
    """The words of each text, with A-Z in lower case if ``lower``.

    ``gaps`` says of each byte whether it separates words; with NO_LETTER,
    words are runs of letters.
    """
    data, texts = text_bytes(column)
    if lower:
        data = np.take(LOWER, data)
    blank = np.take(gaps, data)
    edge = np.ones(len(data) + 1, bool)     # a word can start here: the byte before is no part of it
    edge[1:-1] = blank[:-1]
    edge[texts] = True
    starts = np.flatnonzero(edge[:-1] & ~blank)
    edge[:-1] = blank                       # a word can end here
    edge[texts] = True
    ends = np.flatnonzero(edge[1:] & ~blank) + 1
    return Words(data, texts, starts, ends, np.searchsorted(starts, texts),
                 piece_hashes(data, starts, np.where(gaps, np.uint64(0), BYTE_VALUE)))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` successive values, by its first index."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = (total + hashes[i:i + n]) * np.uint64(BASE)
    return mix(total)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between successive offsets."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def representatives(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An index of each distinct hash, and for each hash its place among those."""
    bits = max(4, len(hashes).bit_length())
    of = np.full(len(hashes), -1, np.int64)
    rest = np.arange(len(hashes))
    shift = 0
    while len(rest):        # the last hash in each slot stands for its equals; others try other slots
        slots = (hashes[rest] >> np.uint64(shift) & np.uint64((1 << bits) - 1)).astype(np.int64)
        table = np.zeros(1 << bits, np.int64)
        table[slots] = rest
        of[rest] = table[slots]
        rest = rest[hashes[of[rest]] != hashes[rest]]
        shift = (shift + 7) % (64 - bits)
    distinct = np.flatnonzero(of == np.arange(len(hashes)))
    place = np.zeros(len(hashes), np.int64)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[of]


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Whether each value occurs twice or more."""
    _, place = representatives(hashes)
    return np.bincount(place)[place] > 1 if len(place) else np.zeros(0, bool)
