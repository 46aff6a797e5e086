"""Toxicity scores from weak supervision.

Many weak voters each look for one sign: a word of a lexicon, or a pattern (a
beginning that invented or inflected words share). A generative label model
estimates how accurate the voters are and which of them repeat each other, and
gives each document a probability of being toxic. A linear classifier trained
on those probabilities then scores every document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.llm.texts import map_texts, mix, piece_hashes, read, representatives, split_words, stored, \
    text_udf, WORD_BYTE_VALUE

#: Labelled documents that the voters, the label model and the classifier are fitted on, at most about.
FIT_ROWS = 40_000
#: Documents from this score on are toxic.
LIMIT = 0.7
#: Characters of the word beginnings that serve as patterns.
PATTERN_CHARS = (3, 4, 5, 6)
PUNCTUATION = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()])


def signs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct signs of each text, as rows and 64-bit hashes.

    Signs are the whole words and their beginnings, without ASCII punctuation
    and with A-Z in lower case.
    """
    words = split_words(column, lower=True)
    data = words.data
    kept = ~np.take(PUNCTUATION, data)
    if not kept.all():      # punctuation goes, and words with it that had nothing else
        texts = np.concatenate([[0], np.cumsum(kept)])[words.texts]
        plain = pa.LargeStringArray.from_buffers(len(texts) - 1, pa.py_buffer(texts), pa.py_buffer(data[kept]))
        words = split_words(plain)
        data = words.data
    rows, hashes = [words.rows], [words.hashes]
    # the n-th character of a word starts at the n-th byte that doesn't continue one
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(chars, words.starts)
    for n in PATTERN_CHARS:
        ends = chars[np.minimum(first + n, len(chars) - 1)] if len(chars) else first
        longer = np.flatnonzero((first + n < len(chars)) & (ends < words.ends))
        edges = np.stack([words.starts[longer], ends[longer]], axis=1).ravel()
        rows.append(words.rows[longer])
        hashes.append(mix(piece_hashes(data, edges, WORD_BYTE_VALUE)[::2] + np.uint64(n)))
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    one, _ = representatives(mix(hashes + mix(rows.astype(np.uint64))))
    return rows[one], hashes[one]


class Voters(NamedTuple):
    """Signs that tell, those that mark the same documents together as one voter."""

    signs: np.ndarray       #: sorted hashes
    of: np.ndarray          #: each sign's voter
    n: int                  #: voters

    def votes(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the voters that speak up for them, each pair once."""
        if not self.n or not len(column):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        rows, hashes = signs(column)
        at = np.minimum(np.searchsorted(self.signs, hashes), len(self.signs) - 1)
        found = self.signs[at] == hashes
        return np.divmod(np.unique(rows[found] * self.n + self.of[at[found]]), self.n)


class Model(NamedTuple):
    """A linear classifier over votes."""

    voters: Voters
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        rows, voters = self.voters.votes(column)
        total = self.bias + np.bincount(rows, self.weights[voters], len(column))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def find_voters(labelled: DataFrame) -> Voters:
    """The signs that mark toxic documents.

    A sign tells if at least 5 toxic documents have it and 4 times as large a
    share of those with it are toxic as of all. Signs that the same documents
    have, such as a word and its beginnings, are one voter.
    """
    def counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, hashes = signs(batch["t"])
        one, of = representatives(hashes)
        # sums of 32-bit hashes stay exact in doubles, and tell sets of documents apart
        sums = [np.bincount(of, batch[c].to_numpy()[rows], len(one)).astype(np.int64) for c in ("y", "text_hash")]
        return pa.record_batch([pa.array(hashes[one].view(np.int64)), pa.array(np.bincount(of, minlength=len(one))),
                                *map(pa.array, sums)], ["sign", "n", "toxic", "documents"])

    base = labelled.agg(F.avg("y")).first()[0] or 0.0
    found = map_texts(labelled.withColumn("text_hash", F.crc32(F.encode("t", "UTF-8"))), "t", counts,
                      "sign long, n long, toxic long, documents long") \
        .groupBy("sign").agg(*(F.sum(c).alias(c) for c in ("n", "toxic", "documents"))) \
        .filter((F.col("toxic") >= 5) & (F.col("toxic") / F.col("n") >= min(0.9, 4 * base)))
    rows = np.array(found.collect(), np.int64).reshape(-1, 4)       # bounded by the words of the labelled sample
    hashes = np.ascontiguousarray(rows[:, 0]).view(np.uint64)
    sets, of = np.unique(rows[:, 1:], axis=0, return_inverse=True)
    order = np.argsort(hashes)
    return Voters(hashes[order], of.ravel()[order], len(sets))


def votes(labelled: DataFrame, voters: Voters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ballots (ballots x voters), their labels, and how many documents cast each.

    A ballot is the set of voters that speak up for a document, with its label.
    """
    def of_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        cast = np.zeros((len(batch), voters.n), bool)
        cast[voters.votes(batch["t"])] = True
        return pa.record_batch([pa.array([v.tobytes() for v in np.packbits(cast, axis=1)], pa.binary()), batch["y"]],
                               ["votes", "y"])

    rows = map_texts(labelled, "t", of_batch, "votes binary, y int") \
        .groupBy("votes", "y").agg(F.count("*").alias("n")).orderBy("votes", "y").toPandas()
    packed = np.frombuffer(b"".join(rows["votes"]), np.uint8).reshape(len(rows), -1)
    return (np.unpackbits(packed, axis=1, count=voters.n).astype(np.float32), rows["y"].to_numpy(np.float64),
            rows["n"].to_numpy(np.float32))


def together(cast: np.ndarray, n: np.ndarray, rows: int = 1000) -> np.ndarray:
    """How often each two voters speak up for the same document (voters x voters), if ballot ``i`` counts ``n[i]`` times.

    Some ``rows`` are weighted at a time, so that no second copy of the ballots is held.
    """
    total = np.zeros((cast.shape[1],) * 2, np.float32)
    for i in range(0, len(cast), rows):
        total += cast[i:i + rows].T @ (cast[i:i + rows] * n[i:i + rows, None])
    return total


def label_model(cast: np.ndarray, labels: np.ndarray, n: np.ndarray, rounds: int = 10,
                trust: float = 0.98) -> np.ndarray:
    """Each ballot's probability of being toxic, from its votes and its label; ``n`` documents cast it.

    Expectation-maximisation estimates how often each voter speaks up for
    toxic and for other documents; a silent voter abstains. The label counts
    as one more voter that is right with the probability ``trust``. Voters
    that speak up together more than their accuracy explains share one vote:
    each counts with the inverse of its summed correlations, within the same
    class, with all others.
    """
    told = np.where(labels > 0, 1, -1) * np.log(trust / (1 - trust))
    belief = labels.astype(np.float32)
    both = together(cast, n)
    for _ in range(rounds):
        share = np.clip(np.average(belief, weights=n), 1e-4, 1 - 1e-4)
        classes = np.stack([belief, 1 - belief], axis=1)
        weight = classes * n[:, None]
        votes_in = cast.T @ weight
        rates = ((votes_in + 0.01) / (weight.sum(axis=0) + 1)).astype(np.float32)
        # covariance of the votes once their class is known
        expected = votes_in @ rates.T
        correlation = both - expected - expected.T + rates @ (classes.T @ weight) @ rates.T
        scale = np.sqrt(np.maximum(np.diag(correlation), 1e-6))
        correlation /= scale
        correlation /= scale[:, None]
        correlation[correlation <= 0.2] = 0
        worth = 1 / np.minimum(correlation, 1, out=correlation).sum(axis=1).clip(1)
        odds = np.log(share / (1 - share)) + told + cast @ (np.log(rates[:, 0] / rates[:, 1]) * worth)
        belief = (1 / (1 + np.exp(-np.clip(odds, -30, 30)))).astype(np.float32)
    return belief


def fit_linear(cast: np.ndarray, target: np.ndarray, n: np.ndarray, rounds: int = 40,
               penalty: float = 0.003) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on probabilities, by Newton's method; row ``i`` counts ``n[i]`` times."""
    weights = np.zeros(cast.shape[1] + 1)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(cast @ weights[:-1].astype(np.float32) + weights[-1], -30, 30)))
        error = ((guess - target) * n).astype(np.float32)
        slope = np.append(cast.T @ error, error.sum()) + penalty * weights
        worth = (np.maximum(guess * (1 - guess), 1e-4) * n).astype(np.float32)
        curve = np.empty((len(weights),) * 2)
        curve[:-1, :-1] = together(cast, worth)
        curve[-1, :-1] = curve[:-1, -1] = cast.T @ worth
        curve[-1, -1] = worth.sum()
        curve.flat[::len(weights) + 1] += penalty
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
        fit_rows: int = FIT_ROWS) -> Model:
    """A classifier from the labelled documents, or from a random ``fit_rows`` of them if there are more.

    Copies of a text with the same label count once: else all words of a toxic
    text with many copies would look like signs. Rows with a null label or
    text are left out. Without toxic documents every score is the share of
    toxic labels, near 0.
    """
    known = labels.select(labels[id].alias("i"), labels[label].cast("int").alias("y")).dropna()
    share = min(1.0, fit_rows / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("i"), F.lit(1 << 20)) < int(share * (1 << 20)))     # about fit_rows
    texts = docs.select(docs[id].alias("i"), docs[text].cast("string").alias("t"))
    labelled = stored(texts.join(F.broadcast(known), "i").dropna().select("t", "y").distinct(), "toxicity-sample")
    voters = find_voters(labelled)
    if not voters.n:
        toxic = (labelled.agg(F.avg("y")).first()[0] or 0.0) * 0.998 + 0.001
        return Model(voters, np.zeros(0), float(np.log(toxic / (1 - toxic))))
    cast, truth, n = votes(labelled, voters)
    return Model(voters, *fit_linear(cast, label_model(cast, truth, n), n))


def with_score(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``: the probability, 0 to 1, that the text is toxic.

    Null and empty texts get the score of a text without signs.
    """
    scored = text_udf(lambda texts: pa.array(model.score(texts)), "double")
    return docs.withColumn(name, scored(docs[text].cast("string")))


def held_out(id: str = "doc_id") -> Column:
    """Whether a row is kept from training, to measure the model: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def trained(docs: DataFrame, labels: DataFrame) -> Model:
    """The model learnt from the labels of ``docs`` that aren't held out."""
    return fit(docs, labels.filter(~held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents; ``predicted`` is 1 from a score of LIMIT on."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return with_score(docs, trained(docs, read(spark, folder, "labels"))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LIMIT).cast("int").alias("predicted"))
