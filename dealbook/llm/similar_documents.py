"""Groups of documents that are linked by near-equal sets of word shingles.

Texts link when their sets' Jaccard similarity reaches a threshold. The
shingles of each text are hashed into a fixed number of groups, and the counts
of these groups are a point. Two texts can't share more shingles than the
smaller counts, summed over the groups, so an R-tree over the points finds all
texts that may be similar. Only within families of such texts are the
sets themselves compared.

The points are dealt to tasks so that no pair is missed. Texts that differ in
at most d shingles have the same shingles in all but d ranges of the hashes. So
each text is filed under each range in which it has shingles, and one tree is
built per set of texts that meet in a range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealbook.functions.joins import broadcast_if_small
from dealbook.llm.components import components
from dealbook.llm.texts import chunks, map_texts, mix, read, split_words, stored, window_hashes

#: Percent of the union that two sets must share.
THRESHOLD = 90
#: Groups that shingles are counted in.
GROUPS = 256
#: Texts that one task compares with one another, at most about; larger sets are cut into tiles.
TILE = 4096
#: Shingles of the texts whose sets one task compares, at most about, unless two longer texts meet.
TILE_SHINGLES = 1 << 21
#: Hashes of a set that one row carries to the task that compares them.
PART = 128
#: Each size class reaches up to this many times its least size.
CLASS_RATIO = 1.25


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``size`` words, A-Z in lower case.

    A shorter text is one shingle; a text without words has none.
    """
    words = split_words(column, lower=True)
    windows = window_hashes(words.hashes, size)
    found = []
    for start, end in zip(words.first, words.first[1:]):
        if end - start >= size:
            hashes = np.sort(windows[start:end - size + 1])
            found.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        elif end > start:
            found.append(mix(window_hashes(words.hashes[start:end], int(end - start)) + np.uint64(end - start)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def class_start(number: int) -> int:
    """The least size in a class of sizes."""
    return int(np.ceil(10 * CLASS_RATIO ** number)) if number else 0


def size_class(size: int) -> int:
    """The class that a set's size lies in."""
    number = max(0, int(np.log(max(size, 1) / 10) / np.log(CLASS_RATIO)))
    while class_start(number + 1) <= size:
        number += 1
    while class_start(number) > size:
        number -= 1
    return number


def most_differences(size: int, other: int, threshold: int) -> int:
    """Hashes that only one of two similar sets can have, for sets of ``size`` and at most ``other`` hashes."""
    other = min(other, 100 * size // threshold)         # a larger set isn't similar
    return (size + other) * (100 - threshold) // (100 + threshold)


def range_keys(hashes: np.ndarray, threshold: int) -> np.ndarray:
    """Keys under which every similar set shares at least one with this set.

    Similar sets meet in the class of the larger one, which cuts the hashes
    into ranges; a key is a range and all hashes in it. Each hash that only one
    set has spoils one range at most. So a set with hashes in more ranges than
    that shares one of these with any similar set. The few sets whose hashes
    lie in fewer ranges are filed under their empty ranges too.
    """
    keys, own = [], size_class(len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    for number in (own, own + 1):
        if number > own and 100 * len(hashes) < threshold * class_start(number):
            break                           # too small for any set of the next class
        largest = class_start(number + 1) - 1
        spoilt = most_differences(largest, largest, threshold)
        ranges = spoilt + spoilt // 16 + 4  # some more, as a few stay empty
        starts = (np.arange(ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges))
        edges = np.append(np.searchsorted(hashes, starts), len(hashes))
        place = np.uint64(number << 40) + np.arange(ranges, dtype=np.uint64)
        found = mix(sums[edges[1:]] - sums[edges[:-1]] + mix(place))
        filled = edges[1:] > edges[:-1]
        enough = filled.sum() > most_differences(len(hashes), largest, threshold)
        keys.append(found[filled] if enough else found)
    return np.concatenate(keys)


def set_hash(hashes: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    return int(mix(np.append(mix(hashes).sum(), np.uint64(len(hashes))))[0].view(np.int64))


def profiles(docs: DataFrame, id: str, text: str, size: int) -> DataFrame:
    """Per row: id, ``n`` shingles, ``same`` (a hash of the set) and its ``point``."""
    def of_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["t"], size)
        points = [np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype("<u4").tobytes()
                  for s in sets]
        return pa.record_batch([batch["i"], pa.array(map(len, sets), pa.int64()), pa.array(map(set_hash, sets), pa.int64()),
                                pa.array(points, pa.binary())], ["i", "n", "same", "point"])

    rows = docs.select(docs[id].alias("i"), docs[text].cast("string").alias("t"))
    return map_texts(rows, "t", of_batch,
                     f"i {docs.schema[id].dataType.simpleString()}, n long, same long, point binary")


def filed_sets(docs: DataFrame, text: str, size: int, threshold: int) -> DataFrame:
    """Rows (key, same): each distinct set under its range_keys, once for each task that reads it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in chunks(batch, "t", 1 << 20):
                keys, sames = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for hashes in shingle_sets(part["t"], size):
                    same = set_hash(hashes)
                    if len(hashes) and same not in seen:
                        seen.add(same)
                        keys.append(range_keys(hashes, threshold))
                        sames.append(np.full(len(keys[-1]), same))
                yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(sames))],
                                      ["key", "same"])

    return docs.select(docs[text].cast("string").alias("t")).mapInArrow(run, "key long, same long")


def meeting_sets(filed: DataFrame) -> DataFrame:
    """Rows (meeting, same): the distinct sets that share a key, once for all keys that the same sets share."""
    there = Window.partitionBy("key")
    marks = [F.count("*").over(there).alias("n"), F.bit_xor(F.xxhash64("same")).over(there).alias("x"),
             F.bit_xor(F.xxhash64("same", F.lit(1))).over(there).alias("y")]
    return filed.repartition("key").distinct().select("same", *marks).filter("n > 1") \
        .select(F.xxhash64("n", "x", "y").alias("meeting"), "same").distinct()


def in_tiles(members: DataFrame, group: str, tile: int, size: Column | None = None) -> DataFrame:
    """``members`` with the column ``task``, such that each pair of a group meets in one task at least.

    A group whose rows add up to more than ``tile`` is cut into tiles, and each
    pair of tiles is a task. A row counts as its ``size``, 1 by default.
    """
    sizes = members.groupBy(group).agg(F.sum(F.lit(1) if size is None else size).alias("_n"))
    members = members.join(sizes, group).withColumn("_tiles", F.ceil(F.col("_n") / tile).cast("long"))
    own = F.pmod(F.xxhash64("same", F.lit(7)), F.col("_tiles"))
    others = F.expr("sequence(0L, _tiles - 1)")
    members = members.withColumn("_own", own).withColumn("_other", F.explode(others))
    return members.withColumn("task", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))) \
        .drop("_n", "_tiles", "_own", "_other")


def by_task(members: DataFrame, link: Callable[[list[np.ndarray], int], list[tuple[int, int]]], dtype: str,
            threshold: int) -> DataFrame:
    """Edges (a, b) between sets that ``link`` finds for the rows of each task.

    ``members`` has the columns task, same and data, of numbers of ``dtype``.
    Data may come in several rows, so that batches of rows stay small.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, same, data = None, [], []

        def edges() -> Iterator[tuple[int, int]]:
            if len(same) > 1:
                for a, b in link([np.frombuffer(d[0], dtype) if len(d) == 1 else
                                  np.unique(np.concatenate([np.frombuffer(part, dtype) for part in d])) for d in data], threshold):
                    yield same[a], same[b]

        for batch in batches:
            found: list[tuple[int, int]] = []
            for t, s, d in zip(batch["task"].to_pylist(), batch["same"].to_pylist(), batch["data"]):
                if t != task:
                    found += edges()
                    task, same, data = t, [], []
                if not same or s != same[-1]:
                    same.append(s)
                    data.append([])
                data[-1].append(d.as_buffer())
            yield _edge_batch(found)
        yield _edge_batch(list(edges()))

    return members.select("task", "same", "data").repartition("task").sortWithinPartitions("task", "same") \
        .mapInArrow(run, "a long, b long")


def _edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(edges, np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def spanning_edges(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that join all linked ones of ``n`` items; ``near`` finds an item's links among those left."""
    left, found = np.arange(n), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            item = queue.pop()
            linked = near(item, left)
            found += [(item, other) for other in left[linked]]
            queue += left[linked].tolist()
            left = left[~linked]
    return found


def possible_links(points: list[np.ndarray], threshold: int, leaf: int = 32) -> list[tuple[int, int]]:
    """Edges joining all points whose sets may be similar, found with an R-tree.

    The tree packs points, in order of size and then of their largest groups,
    into leaves with the largest count of each group. The overlap of a set
    with any in a leaf is at most the sum of the smaller counts.
    """
    all_points = np.array(points, np.int64)
    size = all_points.sum(axis=1)
    order = np.lexsort((all_points[:, 1], all_points[:, 0], size))
    packed, sizes = all_points[order], size[order]
    starts = np.arange(0, len(order), leaf)
    tops, least = np.maximum.reduceat(packed, starts), np.minimum.reduceat(sizes, starts)

    def near(item: int, left: np.ndarray) -> np.ndarray:
        point, own = packed[item], sizes[item]
        bound = np.minimum(tops, point).sum(axis=1)
        # overlap / (own + other - overlap) >= threshold / 100
        open_ = (100 + threshold) * bound >= threshold * (own + least)
        linked = open_[left // leaf]
        some = left[linked]
        bound = np.minimum(packed[some], point).sum(axis=1)
        linked[linked] = (100 + threshold) * bound >= threshold * (own + sizes[some])
        return linked

    return [(int(order[a]), int(order[b])) for a, b in spanning_edges(len(order), near)]


def true_links(sets: list[np.ndarray], threshold: int) -> list[tuple[int, int]]:
    """Edges joining all sets that are similar, from the sets themselves."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), size)
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    held = len(sets)                # sets that hashes and owner are of

    def near(item: int, left: np.ndarray) -> np.ndarray:
        nonlocal hashes, owner, held
        if 2 * len(left) < held:    # those that have found their place are no longer searched
            open_ = np.zeros(len(sets), bool)
            open_[left] = True
            hashes, owner, held = hashes[open_[owner]], owner[open_[owner]], len(left)
        starts = np.searchsorted(hashes, sets[item])
        ends = np.searchsorted(hashes, sets[item], "right")
        common = np.zeros(len(sets), np.int64)
        parts = np.flatnonzero(np.diff(np.cumsum(ends - starts) >> 18)) + 1      # few places at a time
        for a, b in zip([0, *parts], [*parts, len(starts)]):
            lengths = ends[a:b] - starts[a:b]
            at = np.repeat(ends[a:b] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
            common += np.bincount(owner[at], minlength=len(sets))
        return 100 * common[left] >= threshold * (size[item] + size[left] - common[left])

    return spanning_edges(len(sets), near)


def group_similar(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 3,
                  threshold: int = THRESHOLD, tile: int = TILE) -> DataFrame:
    """Per row: its id, ``n_shingles`` and ``component_id``, the least id that it is linked with.

    Texts link when they share ``threshold`` percent, 80 at least, of all their
    distinct shingles of ``words`` words. Links are transitive. A row with a null or empty text is linked with
    nothing; rows with equal sets are linked with one another. Ids must be
    integers; rows that share one are treated as a single document's parts.
    """
    if not 80 <= threshold <= 100:
        raise ValueError("threshold must be 80 to 100")     # sizes of similar sets then differ by one class at most
    found = stored(profiles(docs, id, text, words), "shingle-profiles")
    points = found.groupBy("same").agg(F.min("point").alias("data"))
    # families: sets that a chain of possible links joins
    meetings = stored(meeting_sets(filed_sets(docs, text, words, threshold)), "meetings")
    members = in_tiles(meetings, "meeting", tile).join(points, "same")
    families = components(by_task(members, possible_links, "<u4", threshold))
    # one row of each set in a family gives its hashes, to each task that compares it
    chosen = found.join(families.withColumnRenamed("node", "same"), "same").groupBy("same", "component") \
        .agg(F.min("i").alias("i"), F.max("n").alias("n"))
    size = F.col("n") / TILE_SHINGLES + F.lit(1 / tile)
    chosen = stored(in_tiles(stored(chosen, "family-members"), "component", 1, size).select("i", "task", "same"), "family-tasks")
    chosen = docs.select(docs[id].alias("i"), docs[text].cast("string").alias("t")).join(broadcast_if_small(chosen), "i")

    def hashes(batch: pa.RecordBatch) -> pa.RecordBatch:
        tasks, sames, data = [], [], []
        for task, same, found in zip(batch["task"].to_pylist(), batch["same"].to_pylist(), shingle_sets(batch["t"], words)):
            if set_hash(found) == same:     # not another text under the same id
                parts = [found[i:i + PART].tobytes() for i in range(0, len(found), PART)]
                tasks += [task] * len(parts)
                sames += [same] * len(parts)
                data += parts
        return pa.record_batch([pa.array(tasks, pa.int64()), pa.array(sames, pa.int64()), pa.array(data, pa.binary())],
                               ["task", "same", "data"])

    sets = map_texts(chosen, "t", hashes, "task long, same long, data binary")
    linked = components(by_task(sets, true_links, "<u8", threshold))
    least = found.filter("n > 0").groupBy("same").agg(F.min("i").alias("least"))
    classes = least.join(linked.withColumnRenamed("node", "same"), "same", "left") \
        .withColumn("component", F.coalesce("component", "same"))
    ids = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(ids, "component").select("same", "component_id")
    return found.join(classes, "same", "left").select(
        F.col("i").alias(id), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("i")).alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return group_similar(read(spark, folder, "documents"))
