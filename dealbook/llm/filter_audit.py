"""What each filter of a cleaning job removes, in every order of the filters.

Each part of the corpus keeps a sorted list of failing ids per filter. What
some filters remove together is the union of their lists, what one removes
after others the difference of two unions. So the lists are merged once for
each set of filters, and every order is read off from the sizes. Lists are cut
by ranges of ids, whose sizes add up, so a task holds one range at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.llm.texts import mix, read, representatives, row_sums, split_words, stored, text_udf

#: What fails a document, as SQL over its MEASURES and ``repeated``, whether an earlier document has the same text.
TEXT_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "n_symbols > 0",
    "E": "repeated",
}
MEASURES = ("n_words", "n_distinct", "n_capitals", "n_symbols", "n_chars")
CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
SYMBOL = np.isin(np.arange(256), list(b"#$%&*|"))


def places(ids: np.ndarray, within: np.ndarray) -> np.ndarray:
    """How many of ``within`` are less than each of ``ids``; both are sorted.

    The search gallops: from where an even spread of ids would put each one,
    its steps double until they pass it, and halve again within the last one.
    """
    if not len(ids) or not len(within):
        return np.zeros(len(ids), np.int64)
    low = np.linspace(0, len(within) - 1, len(ids)).astype(np.int64)
    high, step = low.copy(), 1
    while (back := (low > 0) & (within[low] >= ids)).any():
        low[back] = np.maximum(low[back] - step, 0)
        step *= 2
    step = 1
    while (on := (high < len(within)) & (within[np.minimum(high, len(within) - 1)] < ids)).any():
        high[on] = np.minimum(high[on] + step, len(within))
        step *= 2
    while (open_ := low < high).any():
        middle = (low + high) // 2
        less = open_ & (within[np.minimum(middle, len(within) - 1)] < ids)
        low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def found_in(ids: np.ndarray, within: np.ndarray) -> np.ndarray:
    """Which of ``ids`` are in ``within``."""
    at = places(ids, within)
    inside = at < len(within)
    inside[inside] = within[at[inside]] == ids[inside]
    return inside


def union(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The ids in either of two sorted lists, in order; the shorter list is merged into the longer."""
    short, long = sorted((one, other), key=len)
    new = short[~found_in(short, long)]
    return np.insert(long, places(new, long), new)


def union_sizes(failing: Sequence[np.ndarray], marked: Sequence[np.ndarray], group: np.ndarray, n: int) -> np.ndarray:
    """How many ids fail any filter of a set, for each set and each of ``n`` groups.

    ``failing`` are the sorted ids that fail each filter, ``group`` is the
    group of every id. Bits of a set's number are its filters. The last axis
    counts all such ids, then those in each list of ``marked``. The empty set
    has all ids and all marked ones.
    """
    def counts(ids: np.ndarray) -> list[np.ndarray]:
        return [np.bincount(group[part], minlength=n) for part in (ids, *(m[found_in(m, ids)] for m in marked))]

    unions = [np.zeros(0, np.int64)]
    for filters in range(1, 1 << len(failing)):
        last = filters.bit_length() - 1
        unions.append(union(unions[filters ^ 1 << last], failing[last]))
    return np.array([counts(np.arange(len(group))), *map(counts, unions[1:])]).transpose(2, 0, 1)


def audit(docs: DataFrame, filters: Sequence[str], marks: Mapping[str, str], part: str = "part") -> DataFrame:
    """What each filter removes at each step of every order of the ``filters``, per part.

    ``filters`` are columns of ``docs`` that are true for rows that fail. Each
    of ``marks`` names a result column and the column of ``docs`` that is true
    for the rows it counts among those removed. Null counts as false. Every
    row is a document of its own. The result has the columns part,
    filter_order (an array of names), step, kept, removed, redundant (failing
    but removed earlier), unique_fails (failing no other filter), the marks,
    and shapley (what the filter removes, summed over all orders).
    """
    k, width = len(filters), 1 + len(marks)
    sums = [f"s{i}" for i in range(width << k)]
    orders = list(permutations(range(k)))
    filter_of = np.array(orders).ravel()
    after = np.bitwise_or.accumulate(1 << np.array(orders), axis=1).ravel()
    step = np.tile(np.arange(1, k + 1), len(orders))
    names = [[filters[f] for f in order] for order in orders for _ in range(k)]

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):      # a range of rows, which are numbered in order
                parts = batch["part"].dictionary_encode()
                ids = [np.flatnonzero(batch[c].to_numpy(zero_copy_only=False)) for c in batch.schema.names[1:]]
                sizes = union_sizes(ids[:k], ids[k:], parts.indices.to_numpy(), len(parts.dictionary))
                yield pa.record_batch([parts.dictionary, *map(pa.array, sizes.reshape(len(sizes), -1).T)], ["part", *sums])

    def by_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (1 << k) - 1
        for batch in batches:
            for part_name, *row in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                size = np.array(row).reshape(1 << k, width)
                total, size[0] = size[0, 0], 0
                removed = size[after] - size[after ^ 1 << filter_of]
                own = removed[:, 0]
                of_filter = np.zeros(k, np.int64)
                np.add.at(of_filter, filter_of, own)
                columns = [total - size[after, 0], own, size[1 << filter_of, 0] - own,
                           size[every, 0] - size[every ^ 1 << filter_of, 0], *removed[:, 1:].T, of_filter[filter_of]]
                yield pa.record_batch([pa.array([part_name] * len(step), pa.string()), pa.array(names, pa.list_(pa.string())),
                                       pa.array(step, pa.int32()), *map(pa.array, columns)], result_names)

    counts = ["kept", "removed", "redundant", "unique_fails", *marks, "shapley"]
    result_names = ["part", "filter_order", "step", *counts]
    flags = [F.coalesce(docs[c], F.lit(False)).alias(f"f{i}") for i, c in enumerate([*filters, *marks.values()])]
    return docs.select(docs[part].cast("string").alias("part"), *flags).sortWithinPartitions("part") \
        .mapInArrow(lists, "part string, " + ", ".join(f"{s} long" for s in sums)) \
        .groupBy("part").agg(*(F.sum(s).alias(s) for s in sums)) \
        .mapInArrow(by_order, "part string, filter_order array<string>, step int, " + ", ".join(f"`{c}` long" for c in counts))


def _measures(column: pa.Array) -> pa.Array:
    words = split_words(column)
    rows, data, texts = words.rows, words.data, words.texts
    distinct, _ = representatives(mix(words.hashes + mix(rows.astype(np.uint64))))
    found = [words.counts, np.bincount(rows[distinct], minlength=len(column)), row_sums(np.take(CAPITAL, data), texts),
             row_sums(np.take(SYMBOL, data), texts), row_sums((data & 0xC0) != 0x80, texts)]
    return pa.StructArray.from_arrays([pa.array(m, pa.int64()) for m in found], MEASURES)


def failures(docs: DataFrame, filters: Mapping[str, str] = TEXT_FILTERS, id: str = "doc_id", text: str = "text",
             part: str = "source") -> DataFrame:
    """Rows (id, part) with a column for each of ``filters``: whether the document fails it.

    Null texts are empty, a null part is ''. A text is repeated if a smaller
    id has the same one, in any part; a row without an id never is.
    """
    whole = F.coalesce(docs[text].cast("string"), F.lit(""))
    measure = text_udf(_measures, "struct<" + ", ".join(f"{m}: bigint" for m in MEASURES) + ">")
    measured = stored(docs.select(docs[id].alias("id"), F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"),
                                  F.unhex(F.sha2(whole, 256)).alias("digest"), measure(whole).alias("m"))
                      .select("id", "part", "digest", "m.*"), "filter-measures")
    first = measured.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    return measured.join(first, ["digest", "id"], "left") \
        .withColumn("repeated", F.col("id").isNotNull() & F.col("first").isNull()) \
        .select("id", "part", *(F.expr(sql).alias(name) for name, sql in filters.items()))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What the TEXT_FILTERS remove from each source in every order, and which good and toxic documents."""
    labels = read(spark, folder, "labels").groupBy(F.col("doc_id").alias("id")) \
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failing = failures(read(spark, folder, "documents")).join(labels, "id", "left")
    found = audit(failing, list(TEXT_FILTERS), {"good_lost": "good", "toxic_lost": "toxic"})
    return found.withColumn("filter_order", F.concat_ws("", "filter_order"))
