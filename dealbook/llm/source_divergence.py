"""How much the sources of a language differ in their vocabulary.

The corpus is indexed in one pass. Each task counts the words of a block of
texts in memory until the block is full, then passes it on as a run sorted by
term. Runs are dealt to shards by the hash of the term and merged in order, so
that a term's counts in all sources come together without any table of all
terms. Two sources differ by a chi-square sum over all terms. It starts as if
both had none of the terms; the merged counts then stream by and correct it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealbook.llm.byte_pairs import spans
from dealbook.llm.texts import NO_LETTER, chunks, mix, read, representatives, split_words, stored

#: Documents of a language that must hold a term for it to count.
MIN_DOCS = 3
#: Terms listed per source.
TOP_TERMS = 200
#: Counts of a term in a source that a block holds before it is passed on, at most about.
BLOCK = 1 << 20
#: What the shares of all terms add up to, about.
SCALE = 10 ** 9
#: A term's count in one source.
POSTING = np.dtype([("source", "<i4"), ("n", "<i8")])
INDEX = "key long, lang int, term string, docs long, postings binary"


class Sources(NamedTuple):
    """The sources of each language, by number.

    They are held in one place: the result has a row for each pair of them.
    """

    langs: list[str]
    names: list[list[str]]      #: of each language, in order

    @classmethod
    def of(cls, groups: DataFrame) -> Sources:
        """From distinct rows (lang, source)."""
        found: dict[str, list[str]] = {}
        for lang, source in sorted(map(tuple, groups.collect())):
            found.setdefault(lang, []).append(source)
        return cls(list(found), list(found.values()))


def _binary_rows(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """``data`` as successive binary values of these lengths in bytes."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(changed)


class Block:
    """Counts of terms by language and source, gathered in memory."""

    def __init__(self) -> None:
        self.parts: list[tuple] = []
        self.size = 0

    def add(self, texts: pa.Array, lang: np.ndarray, source: np.ndarray) -> None:
        """Count the terms of ``texts``, whose languages and sources are given by number."""
        words = split_words(texts, lower=True, gaps=NO_LETTER)
        rows = words.rows
        group = (lang.astype(np.uint64) << np.uint64(32) | source.astype(np.uint64))[rows]
        one, of = representatives(mix(words.hashes + mix(group)))
        first_in_text, _ = representatives(mix(words.hashes + mix(rows.astype(np.uint64))))
        lengths = words.ends[one] - words.starts[one]
        self.parts.append((words.hashes[one], lang[rows[one]], source[rows[one]], np.bincount(of, minlength=len(one)),
                           np.bincount(of[first_in_text], minlength=len(one)),
                           _binary_rows(words.data[spans(words.starts[one], lengths)], lengths)))
        self.size += len(one)

    def run(self) -> Iterator[pa.RecordBatch]:
        """One INDEX row for each term and language, in order of terms; the block is then empty."""
        columns = list(zip(*self.parts))
        self.parts, self.size = [], 0
        if not columns:
            return
        key, lang, source, n, docs = (np.concatenate(c) for c in columns[:5])
        terms = pa.concat_arrays(columns[5]).cast(pa.string())
        order = np.lexsort((source, lang, key))
        yield from merged(pa.record_batch([
            pa.array(key[order].view(np.int64)), pa.array(lang[order], pa.int32()), terms.take(pa.array(order)),
            pa.array(docs[order]), _postings(source[order], n[order], np.ones(len(order), np.int64))],
            INDEX_NAMES)).to_batches()


INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]


def _postings(source: np.ndarray, n: np.ndarray, lengths: np.ndarray) -> pa.Array:
    found = np.empty(len(source), POSTING)
    found["source"], found["n"] = source, n
    return _binary_rows(found.view(np.uint8), lengths * POSTING.itemsize)


def postings_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All POSTINGs of a column, and how many each row has."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data.view(POSTING), np.diff(offsets) // POSTING.itemsize


def merged(rows: pa.RecordBatch | pa.Table) -> pa.Table:
    """INDEX rows, in order of terms, with those of the same term and language added up."""
    table = pa.Table.from_batches([rows]) if isinstance(rows, pa.RecordBatch) else rows
    if not len(table):
        return table
    batch = table.combine_chunks().to_batches(max_chunksize=len(table))[0]
    key, lang, docs = (batch[c].to_numpy() for c in ("key", "lang", "docs"))
    other = pc.not_equal(batch["term"][1:], batch["term"][:-1]).to_numpy(zero_copy_only=False)
    starts = _starts(key, lang, np.cumsum(np.append(False, other)))
    found, lengths = postings_of(batch["postings"])
    term_of = np.repeat(np.cumsum(np.bincount(starts, minlength=len(key))) - 1, lengths)
    order = np.lexsort((found["source"], term_of))
    source, term_of = found["source"][order], term_of[order]
    edges = _starts(term_of, source)
    sums = _postings(source[edges], np.add.reduceat(found["n"][order], edges), np.bincount(term_of[edges]))
    first = batch.take(pa.array(starts))
    return pa.table([first["key"], first["lang"], first["term"], pa.array(np.add.reduceat(docs, starts)), sums],
                    INDEX_NAMES)


def index(docs: DataFrame, sources: Sources, min_docs: int = MIN_DOCS, block: int = BLOCK) -> DataFrame:
    """INDEX rows of the terms that ``min_docs`` documents of their language hold, from rows (lang, source, text)."""
    numbers = {(lang, name): (i, j) for i, (lang, names) in enumerate(zip(*sources)) for j, name in enumerate(names)}

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Block()
        for batch in batches:
            for part in chunks(batch, "text", 1 << 20):
                of = np.array([numbers[pair] for pair in zip(part["lang"].to_pylist(), part["source"].to_pylist())], np.int32)
                held.add(part["text"], of[:, 0], of[:, 1])
                if held.size >= block:
                    yield from held.run()
        yield from held.run()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None         # the last term, which the next batch may go on with
        for batch in batches:
            if len(batch):
                found = merged(pa.concat_tables([t for t in (last, pa.Table.from_batches([batch])) if t is not None]))
                last = found.slice(len(found) - 1)
                yield from _common(found.slice(0, len(found) - 1), min_docs)
        if last is not None:
            yield from _common(last, min_docs)

    return docs.mapInArrow(runs, INDEX).repartition("key").sortWithinPartitions("key", "lang", "term") \
        .mapInArrow(merge, INDEX)


def _common(found: pa.Table, min_docs: int) -> list[pa.RecordBatch]:
    return found.filter(pc.greater_equal(found["docs"], min_docs)).to_batches()


def share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (n + 1) / total), exact up to a total of 9e15, where the plain product is too large."""
    found, rest = np.divmod(n + 1, total)
    for _ in range(3):          # three digits at a time
        digits, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + digits
    return found + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """A term's part in the chi-square sum, rounded down."""
    return (p - q) * (p - q) // q


class Totals(NamedTuple):
    """What shares are made of, for one language."""

    terms: int              #: kept terms
    counts: np.ndarray      #: their occurrences in each source

    @property
    def sums(self) -> np.ndarray:
        """By what to divide a count in each source; 1 without any terms."""
        return np.maximum(self.counts + self.terms, 1)


def totals(found: DataFrame, sources: Sources) -> list[Totals]:
    """The Totals of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(len(names) + 1, np.int64) for names in sources.names]
        for batch in batches:
            postings, lengths = postings_of(batch["postings"])
            lang = batch["lang"].to_numpy()
            of = np.repeat(lang, lengths)
            for i in np.unique(lang):
                np.add.at(sums[i], postings["source"][of == i], postings["n"][of == i])
                sums[i][-1] += (lang == i).sum()
        for i, s in enumerate(sums):
            held = np.flatnonzero(s)
            yield pa.record_batch([pa.array(np.full(len(held), i), pa.int32()), pa.array(held), pa.array(s[held])],
                                  ["lang", "source", "n"])

    sums = [np.zeros(len(names) + 1, np.int64) for names in sources.names]
    for lang, source, n in found.mapInArrow(count, "lang int, source long, n long") \
            .groupBy("lang", "source").agg(F.sum("n")).collect():
        sums[lang][source] = n
    return [Totals(int(s[-1]), s[:-1]) for s in sums]


def pair_sums(source: np.ndarray, n: np.ndarray, lengths: np.ndarray, of: Totals, cells: int = 1 << 22) -> np.ndarray:
    """The summed difference of each source (row) to each other one (column) over some terms.

    ``source`` and ``n`` are the terms' postings; each term has as many as
    ``lengths`` says.
    """
    none = share(np.zeros(len(of.counts), np.int64), of.sums)      # the share of a term that a source lacks
    base = difference(none[:, None], none)
    total = base * len(lengths)
    own = share(n, of.sums[source])
    # one of the two sources has the term: the same for all terms that are as frequent there
    same, times = np.unique(np.stack([source, own]), axis=1, return_counts=True)
    step = max(1, cells // len(none))
    for start in range(0, len(times), step):
        (i, p), t = same[:, start:start + step], times[start:start + step, None]
        np.add.at(total, i, (difference(p[:, None], none) - base[i]) * t)
        np.add.at(total.T, i, (difference(none, p[:, None]) - base.T[i]) * t)
    # both have it: terms in equally many sources are handled together
    first = np.cumsum(lengths) - lengths
    for k in np.unique(lengths):
        starts, step = first[lengths == k], max(1, cells // int(k) ** 2)
        for a in range(0, len(starts), step):
            at = starts[a:a + step, None] + np.arange(k)
            i, j = source[at][:, :, None], source[at][:, None, :]
            p, q = own[at][:, :, None], own[at][:, None, :]
            np.add.at(total, (i, j), difference(p, q) - difference(p, none[j]) - difference(none[i], q) + base[i, j])
    return total


def pairs(found: DataFrame, sources: Sources, of: list[Totals]) -> DataFrame:
    """Rows (lang, source, item, value): how each source differs from each other one of its language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            postings, lengths = postings_of(batch["postings"])
            lang = batch["lang"].to_numpy()
            rows = np.repeat(lang, lengths)
            for i in np.unique(lang):
                own = postings[rows == i]
                sums[i] = sums.get(i, 0) + pair_sums(own["source"], own["n"], lengths[lang == i], of[i])
                if sums[i].size > 1 << 22:      # too many to hold
                    yield from rows_of(i, sums.pop(i))
        for i, s in sums.items():
            yield from rows_of(i, s)

    def rows_of(lang: int, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        names = pa.array(sources.names[lang], pa.string())
        for i, values in enumerate(sums):
            yield pa.record_batch([pa.array([sources.langs[lang]] * len(names)), pa.array([names[i].as_py()] * len(names)),
                                   names, pa.array(values)], ["lang", "source", "item", "value"])

    return found.mapInArrow(run, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def typical_terms(found: DataFrame, sources: Sources, of: list[Totals], top: int) -> DataFrame:
    """Rows (lang, source, item, value) of the terms more frequent in a source than in its language.

    All of a source's first ``top`` terms are there, and some others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            postings, lengths = postings_of(batch["postings"])
            lang, term = batch["lang"].to_numpy(), np.repeat(np.arange(len(lengths)), lengths)
            overall = np.add.reduceat(postings["n"], np.cumsum(lengths) - lengths) if len(lengths) else lengths
            for i in np.unique(lang):
                own = np.flatnonzero(lang[term] == i)
                source, n = postings["source"][own], postings["n"][own]
                p = share(n, of[i].sums[source])
                q = share(overall[term[own]], of[i].counts.sum() + of[i].terms)
                value = difference(p, q)
                order = np.lexsort((-value, source))
                order = order[(p > q)[order]]
                place = np.arange(len(order)) - np.searchsorted(source[order], source[order])
                least = np.full(len(sources.names[i]), -1)      # the value at the last rank, whose equals stay too
                at_last = order[place == top - 1]
                least[source[at_last]] = value[at_last]
                kept = order[value[order] >= least[source[order]]]
                names = pa.array(sources.names[i], pa.string())
                yield pa.record_batch([pa.array([sources.langs[i]] * len(kept), pa.string()), names.take(pa.array(source[kept])),
                                       batch["term"].take(pa.array(term[own][kept])), pa.array(value[kept])],
                                      ["lang", "source", "item", "value"])

    return found.mapInArrow(run, "lang string, source string, item string, value long")


def divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
               min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How the sources of each language differ: rows (lang, source, part, item, value, rank).

    Part ``pair`` has each other source of the language as an item, part
    ``term`` the ``top`` terms that are most typical of the source. Terms are
    runs of letters, with A-Z in lower case, that ``min_docs`` documents of the
    language hold. Null texts, languages and sources count as ''. Repeated
    rows count each time; a source without terms is compared like any other.
    """
    docs = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    groups = docs.select("lang", "source").distinct()
    sources = Sources.of(groups)
    found = stored(index(docs, sources, min_docs), "term-counts")
    of = totals(found, sources)
    all_pairs = groups.join(groups.withColumnRenamed("source", "item"), "lang").filter("source <> item") \
        .join(pairs(found, sources, of), ["lang", "source", "item"], "left").fillna(0, "value")
    both = all_pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").unionByName(
        typical_terms(found, sources, of, top).select("lang", "source", F.lit("term").alias("part"), "item", "value"))
    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return both.withColumn("rank", F.row_number().over(ranks)).filter((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all documents differ in vocabulary, within each language."""
    return divergence(read(spark, folder, "documents"))
