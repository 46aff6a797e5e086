"""Mixing sources so that every stretch of the training data holds the target weights.

Each source is cut into blocks of about equal size; small sources share blocks. Block k of a source of
weight w may run from slot floor(k / w) and must run before slot
ceil((k + 1) / w). Taking the released block with the earliest deadline in
each slot meets all deadlines, so at any point each source is less than one
block away from its share.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealbook.llm.texts import read, stored

#: Slots after which the schedule repeats.
PERIOD = 1 << 12
BLOCK_CHARS = 1 << 18
Key = TypeVar("Key", str, int)


def parts(weights: Mapping[Key, float], period: int = PERIOD) -> dict[Key, int]:
    """Blocks of each source in one period: whole numbers that sum to ``period``, one at least."""
    positive = {k: w for k, w in weights.items() if w > 0}
    if not positive or len(positive) > period:
        raise ValueError("between 1 and `period` sources need a positive weight")
    exact = {k: w / sum(positive.values()) * (period - len(positive)) for k, w in positive.items()}
    whole = {k: 1 + int(x) for k, x in exact.items()}
    by_rest = sorted(exact, key=lambda k: (int(exact[k]) - exact[k], k))
    for k in by_rest[:period - sum(whole.values())]:
        whole[k] += 1
    return whole


def block_sizes(weights: Mapping[Key, float], counts: Mapping[Key, int], most: int) -> dict[Key, float]:
    """Characters in a block of each source, ``most`` at most.

    They make up for the rounding of ``counts``: in every period each source
    gets exactly its weight, so that no error adds up.
    """
    unit = most * (sum(counts.values()) - len(counts)) / sum(weights[k] for k in counts)
    return {k: unit * weights[k] / n for k, n in counts.items()}


def schedule(counts: Mapping[Key, int]) -> list[Key]:
    """The source of each slot of one period: the earliest deadline among the released blocks."""
    period = sum(counts.values())
    waiting = [(0, source, 0) for source in sorted(counts)]     # release, source, block
    ready: list[tuple[int, Key, int]] = []                      # deadline, source, block
    slots = []
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, source, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * period // counts[source]), source, k))
        _, source, k = heapq.heappop(ready)
        slots.append(source)
        if k + 1 < counts[source]:
            heapq.heappush(waiting, ((k + 1) * period // counts[source], source, k + 1))
    return slots


def in_order(docs: DataFrame, id: str, text: str, source: str, chunk_chars: int) -> tuple[DataFrame, DataFrame]:
    """Each row with its ``_source``, that source's ``_size``, and the characters ``_before`` it there.

    Rows of a source come in a random order. Running lengths are summed in
    chunks of about ``chunk_chars`` characters, then over the chunks' totals,
    so a source's size doesn't matter. Also returns the size of each source.
    """
    docs = docs.withColumns({"_source": F.coalesce(F.col(source).cast("string"), F.lit("")),
                             "_place": F.xxhash64(F.col(id).cast("string"), F.col(text).cast("string")),
                             "_chars": F.coalesce(F.length(F.col(text).cast("string")), F.lit(0)).cast("long") + 1})
    sizes = stored(docs.groupBy("_source").agg(F.sum("_chars").alias("_size")), "source-sizes")
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    chunks = int(total // chunk_chars) + 1
    chunk = F.floor((F.shiftrightunsigned("_place", 1) / float(1 << 63)) * chunks)
    docs = docs.withColumn("_chunk", F.least(chunk, F.lit(chunks - 1)))
    sums = docs.groupBy("_source", "_chunk").agg(F.sum("_chars").alias("_sum"))
    whole = Window.partitionBy("_source").orderBy("_chunk")
    sums = sums.select(
        "_source", "_chunk",
        F.coalesce(F.sum("_sum").over(whole.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.sum("_sum").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_size"))
    own = Window.partitionBy("_source", "_chunk").orderBy(F.shiftrightunsigned("_place", 1), F.col(id)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("_within", F.coalesce(F.sum("_chars").over(own), F.lit(0)))
    return docs.join(sums, ["_source", "_chunk"]).withColumn("_before", F.col("_earlier") + F.col("_within")), sizes


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, id: str = "doc_id", text: str = "text",
                source: str = "source", flatten: float = 0.5, block_chars: int = BLOCK_CHARS,
                period: int = PERIOD, chunk_chars: int = 1 << 25, name: str = "slot") -> DataFrame:
    """All rows of ``docs`` with the slot, in the column ``name``, in which each is to be read.

    Reading by slot gives the sources their ``weights``. Without weights, they
    follow the sizes of the sources to the power ``flatten``, which favours
    small ones. The first ``period / 2`` sources have blocks of their own. All
    others share blocks, in which each has its part of their common weight. No
    row is dropped or repeated: when a source has no more text, its place stays
    empty and the others keep their ratio. Sources without a positive weight
    come after all others. A null source is the source ''. A text longer than a
    block starts in its slot and takes later ones too.
    """
    if weights is not None and not weights:
        return docs.withColumn(name, F.lit(0).cast("long"))
    names, spark, shared = docs.columns, docs.sparkSession, period // 2
    placed, sizes = in_order(docs, id, text, source, chunk_chars)
    listed_columns = "_source string, _entry int, _weight double"
    if weights is None:
        largest = sizes.orderBy(F.desc("_size"), "_source").limit(shared).collect()
        if not largest:
            return docs.withColumn(name, F.lit(0).cast("long"))
        listed = spark.createDataFrame([(r["_source"], i, float(r["_size"] ** flatten)) for i, r in enumerate(largest)],
                                       listed_columns)
        by_size = F.pow("_size", F.lit(float(flatten)))
        common = sizes.join(F.broadcast(listed), "_source", "left_anti").agg(F.sum(by_size)).first()[0] or 0.0
        entries = {i: r["_size"] ** flatten for i, r in enumerate(largest)}
        entry, weight = F.coalesce("_entry", F.lit(shared)), F.coalesce("_weight", by_size)
    else:
        heaviest = sorted(((s, float(w)) for s, w in weights.items() if w > 0), key=lambda x: (-x[1], x[0]))
        listed = spark.createDataFrame([(s, min(i, shared), w) for i, (s, w) in enumerate(heaviest)], listed_columns)
        common = sum(w for _, w in heaviest[shared:])
        entries = {i: w for i, (_, w) in enumerate(heaviest[:shared])}
        entry, weight = F.col("_entry"), F.col("_weight")
    common = float(f"{common:.9g}")     # the last digits of a sum depend on its order, and slots mustn't
    entries[shared] = common
    slots = schedule(counts := parts(entries, period))
    offsets: dict[int, list[int]] = {e: [] for e in counts}
    for i, e in enumerate(slots):
        offsets[e].append(i)
    # `period` numbers in all
    table = spark.createDataFrame([(e, offsets[e], chars) for e, chars in block_sizes(entries, counts, block_chars).items()],
                                  "_entry int, _offsets array<int>, _block_chars double")
    # A row of a shared block stands at a random place of its own length; else all sources would start in the first one.
    chance = F.shiftrightunsigned(F.xxhash64("_source", "_place"), 11) / float(1 << 53)
    at = F.when(F.col("_entry") < shared, F.col("_before")).otherwise(
        (F.col("_before") + chance * F.col("_chars")) * common / F.col("_weight"))
    n = F.size("_offsets")
    slot = F.floor(F.col("_block") / n) * period + F.expr("get(_offsets, cast(_block % size(_offsets) as int))")
    last = F.lit(1 << 62) + F.floor(F.col("_before") / block_chars)
    return placed.join(F.broadcast(listed), "_source", "left").withColumns({"_entry": entry, "_weight": weight}) \
        .join(F.broadcast(table), "_entry", "left").withColumn("_block", F.floor(at / F.col("_block_chars"))).select(
        *(F.col(f"`{c}`") for c in names), F.coalesce(slot, last).alias(name))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their slot in the training order that mixes the sources."""
    return mix_sources(read(spark, folder, "documents")).select("doc_id", "source", "n_chars", "slot")
