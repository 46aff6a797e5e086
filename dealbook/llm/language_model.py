"""Language-model scores of documents by deleted interpolation.

The probability of a word mixes two maximum-likelihood estimates: how often it
follows the word before it, and how often it occurs at all. How much the first
counts depends on how frequent the word before is. Those weights are learnt by
expectation-maximisation on counts held out from the estimates.

Documents are dealt into groups. A group sends its distinct n-grams with their
counts, as sorted arrays, to the tasks that add them up, and gets the totals
back in the same order. So each distinct n-gram of a group moves once, however
frequent it is, and no table of all n-grams is ever held in one place. Each
group is also once the part held out: its own counts are deleted from the
totals before its words are estimated for learning the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.llm.texts import BASE, map_texts, mix, read, representatives, row_sums, split_words, stored

#: Ends each document, and stands before its first word.
END = np.uint64(0x0123456789ABCDEF)
GROUP_BYTES = 8 << 20
SMOOTHING = 0.1
#: Contexts are bucketed by powers of 4 of their counts; bucket 0 is for unseen ones.
BUCKETS = 16
#: Least width of the steps of ln(1 + ratio) in which the ratio of both estimates is kept, and their number.
STEP, STEPS = 0.006, 4096


class Grams:
    """The words and word pairs of a group of documents."""

    def __init__(self, group: pa.Table):
        words = split_words(group["t"].combine_chunks(), lower=True)
        rows = len(group)
        self.first = words.first + np.arange(rows + 1)      # of each document's tokens, with its end
        tokens = np.full(len(words.hashes) + rows, END)
        tokens[np.arange(len(words.hashes)) + words.rows] = words.hashes
        before = np.concatenate([[END], tokens[:-1]])
        self.train = np.repeat(group["train"].to_numpy().astype(bool), np.diff(self.first))
        self.keys, self.of, self.own = [], [], []
        for hashes in (tokens, mix(before * np.uint64(BASE) + tokens)):
            one, of = representatives(hashes)
            order = np.argsort(hashes[one])
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            self.keys.append(hashes[one][order])            # sorted, so alike for any order of the documents
            self.of.append(place[of])                       # each token's place there
            self.own.append(np.bincount(place[of], self.train, len(one)).astype(np.int64))


def _packed(counts: np.ndarray) -> bytes:
    """Counts as bytes, all lowest bytes first, then all second ones and so on: mostly zeros, which compress well."""
    return np.ascontiguousarray(counts.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _edges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of hashes starts among sorted keys, and the end."""
    starts = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
    return np.append(np.searchsorted(keys, starts), len(keys))


def _sent(group: pa.Table, parts: int) -> pa.Table:
    """A group's distinct n-grams and their counts in its training documents, by order and hash range."""
    grams, rows = Grams(group), []
    for order, (keys, own) in enumerate(zip(grams.keys, grams.own)):
        edges = _edges(keys, parts)
        rows += [(group["g"][0].as_py(), order, part, keys[a:b].tobytes(), _packed(own[a:b]))
                 for part, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pa.table(list(map(pa.array, zip(*rows))), ["g", "gram", "part", "keys", "counts"])


def _totals(part: pa.Table) -> pa.Table:
    """The counts of one hash range added up over all groups, sent back to each in its own order."""
    keys = np.frombuffer(b"".join(part["keys"].to_pylist()), np.uint64)
    counts = np.concatenate([_unpacked(c) for c in part["counts"].to_pylist()])
    one, of = representatives(keys)
    total = np.bincount(of, counts, len(one)).astype(np.int64)
    ends = np.cumsum([len(k) // 8 for k in part["keys"].to_pylist()])
    back = [_packed(x) for x in np.split(total[of], ends[:-1])]
    single = part["gram"][0].as_py() == 0
    first = np.arange(len(back)) == 0       # tokens and types are told to one group only
    return pa.table({"g": part["g"], "gram": part["gram"], "part": part["part"], "totals": pa.array(back, pa.binary()),
                     "tokens": first * int(total.sum() * single), "types": first * int((total > 0).sum() * single)})


def step_width(scale: float) -> float:
    """Width of the steps, so that the largest ratio, which is below ``scale``, has one too."""
    return max(STEP, float(np.log1p(scale)) / (STEPS - 1))


def _codes(pair: np.ndarray, context: np.ndarray, word: np.ndarray, scale: float) -> np.ndarray:
    """Bucket of the context's count and step of the ratio of both estimates, in one number."""
    bucket = np.where(context > 0, 1 + np.log2(np.maximum(context, 1)).astype(np.int64) // 2, 0)
    ratio = np.where(context > 0, pair / np.maximum(context, 1), 0) / (word + SMOOTHING) * scale
    steps = np.minimum(np.rint(np.log1p(ratio) / step_width(scale)), STEPS - 1).astype(np.int64)
    return np.minimum(bucket, BUCKETS - 1) * STEPS + steps


def _estimates(group: pa.Table, totals: pa.Table, scale: float) -> pa.Table:
    """Per document its token counts, its unigram score and its tokens' codes; see ``estimates``."""
    grams = Grams(group)
    parts = sorted(zip(totals["gram"].to_pylist(), totals["part"].to_pylist(), totals["totals"].to_pylist()))
    count, own = [], []
    for order in (0, 1):
        total = np.concatenate([_unpacked(t) for n, _, t in parts if n == order])
        count.append(total[grams.of[order]])
        own.append(grams.own[order][grams.of[order]])
    end = grams.first[1] - 1                # any document's end
    before, own_before = (np.concatenate([[x[end]], x[:-1]]) for x in (count[0], own[0]))
    codes = _codes(count[1], before, count[0], scale)
    held = _codes(count[1] - own[1], before - own_before, count[0] - own[0], scale)[grams.train]
    held = np.bincount(held, minlength=BUCKETS * STEPS)
    seen = np.flatnonzero(held)
    rows = len(group)
    codes = np.sort(np.repeat(np.arange(rows), np.diff(grams.first)) * (BUCKETS * STEPS) + codes) % (BUCKETS * STEPS)
    raw = codes.astype(np.uint16).tobytes()
    logs = np.concatenate([[0], np.cumsum(np.log10(count[0] + SMOOTHING))])[grams.first]
    first = np.arange(rows) == 0
    return pa.table({
        "i": group["i"], "train": group["train"], "n_tokens": np.diff(grams.first),
        "n_known": row_sums(count[0] > 0, grams.first), "word_logs": np.diff(logs),
        "codes": pa.array([raw[2 * a:2 * b] for a, b in zip(grams.first, grams.first[1:])], pa.binary()),
        "held": pa.array([list(map(int, seen)) if f else None for f in first], pa.list_(pa.int32())),
        "held_counts": pa.array([held[seen].tolist() if f else None for f in first], pa.list_(pa.int64())),
        "tokens": first * int(sum(totals["tokens"].to_pylist())), "types": first * int(sum(totals["types"].to_pylist())),
    })


def estimates(docs: DataFrame, train: Column, id: str, text: str, group_bytes: int) -> tuple[DataFrame, float]:
    """What scoring needs of each document once the weights are known, and the scale of its ratios.

    ``codes`` has, for each token, the bucket of the word before and the ratio
    of both estimates, to about 0.3 %. The first row of each group also has
    the codes of the group's training tokens without its own counts (``held``,
    ``held_counts``), and its part of the numbers of ``tokens`` and ``types``.
    """
    rows = docs.select(docs[id].alias("i"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("t"),
                       train.alias("train"))
    size, n = rows.agg(F.sum(F.octet_length("t")), F.count("*")).first()
    groups = max(8, (size or 0) // group_bytes + 1)
    scale = max(1.0, (size or 0) / 8)
    # a group is a hash range of ids and texts, so rows that share an id are spread too
    rows = rows.withColumn("g", F.pmod(F.xxhash64("i", "t"), F.lit(groups)))
    sent = rows.groupBy("g").applyInArrow(lambda group: _sent(group, groups),
                                          "g long, gram long, part long, keys binary, counts binary")
    totals = sent.groupBy("gram", "part").applyInArrow(
        _totals, "g long, gram long, part long, totals binary, tokens long, types long")
    kind = docs.schema[id].dataType.simpleString()
    found = rows.groupBy("g").cogroup(totals.groupBy("g")).applyInArrow(
        lambda group, back: _estimates(group, back, scale),
        f"i {kind}, train boolean, n_tokens long, n_known long, word_logs double, codes binary, held array<int>, "
        "held_counts array<long>, tokens long, types long")
    return stored(found, "language-model"), scale


def ratios(total: float, scale: float) -> np.ndarray:
    """The ratio of both estimates for each step, with ``total`` tokens."""
    return np.expm1(np.arange(STEPS) * step_width(scale)) * (total / scale)


def learn_weights(held: np.ndarray, ratio: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The weight of the pair estimate in each bucket, from held-out counts (buckets x steps)."""
    weights = np.full(BUCKETS, 0.5)
    weights[0] = 0
    for _ in range(rounds):
        share = weights[:, None] * ratio / (1 - weights[:, None] + weights[:, None] * ratio)
        weights = np.where(held.sum(axis=1) > 0, (held * share).sum(axis=1) / np.maximum(held.sum(axis=1), 1), weights)
        weights = np.minimum(weights, 0.999)
    weights[0] = 0
    return weights


def score(docs: DataFrame, train: Column, id: str = "doc_id", text: str = "text",
          group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Log10 probabilities of all texts under a model learnt from the rows where ``train`` holds.

    Tokens are words with A-Z in lower case and one end per text; null and
    empty texts have the end alone. Returns per row its id, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens found in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies alone) and ``score``. Repeated
    rows are counted and scored each time. Without training rows both scores
    are those of unseen words.
    """
    found, scale = estimates(docs, train, id, text, group_bytes)
    tokens, types = found.agg(F.sum("tokens"), F.sum("types")).first()
    total = (tokens or 0) + SMOOTHING * ((types or 0) + 1)
    held = np.zeros(BUCKETS * STEPS)
    pairs = found.select(F.inline(F.arrays_zip("held", "held_counts"))).groupBy("held").agg(F.sum("held_counts"))
    for code, n in pairs.collect():         # BUCKETS * STEPS rows at most
        held[code] = n
    ratio = ratios(total, scale)
    weights = learn_weights(held.reshape(BUCKETS, STEPS), ratio)
    gain = np.log10(1 - weights[:, None] + weights[:, None] * ratio).ravel()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        n = batch["n_tokens"].to_numpy()
        base = batch["word_logs"].to_numpy() - n * np.log10(total)
        codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint16)
        sums = np.concatenate([[0], np.cumsum(gain[codes])])
        ends = np.concatenate([[0], np.cumsum(n)])
        return pa.record_batch([batch["i"], pa.array(~batch["train"].to_numpy(zero_copy_only=False)), batch["n_tokens"],
                                batch["n_known"], pa.array(np.full(len(n), tokens or 0)), pa.array(base),
                                pa.array(base + np.diff(sums[ends]))],
                               [id, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return map_texts(found.select("i", "train", "n_tokens", "n_known", "word_logs", "codes"), "codes", run,
                     f"`{id}` {docs.schema[id].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
                     "train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a tenth, by a checksum of the id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score(read(spark, folder, "documents"), ~F.coalesce(held_out, F.lit(False)))
