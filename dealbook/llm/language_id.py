"""The language of each word and text, also where a text switches languages.

A linear-chain conditional random field labels all words of a text together.
What speaks for a language is a word's beginning and end, its n-grams of
characters and the word itself; how likely neighbours share a language is
learnt too. The forward-backward algorithm gives each word's probabilities,
and a text is in the language with the most words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.llm.byte_pairs import spans
from dealbook.llm.texts import NO_LETTER, Words, mix, read, representatives, split_words, stored, text_udf, window_hashes

#: Texts that are learnt from, per language, at most about.
FIT_TEXTS = 400
#: Successive words learnt from in one place of a text, and such places per text.
RUN_WORDS, RUNS = 24, 8
#: Runs, mostly of different languages, that are joined to a text that switches languages.
CHAIN = 4
#: Characters of the n-grams; those at the edge of a word, which count as one more, are its affixes.
NGRAMS = (2, 3, 4)
#: Weights per language; features share them by hash.
SLOTS = 1 << 18
UNKNOWN = "und"


def features(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of the ``chosen`` words: the place in ``chosen`` and the slot of each."""
    starts, lengths = words.starts[chosen], (words.ends - words.starts)[chosen]
    padded = np.empty(lengths.sum() + 2 * len(chosen), np.uint8)
    to = np.cumsum(lengths + 2) - lengths - 2
    padded[to], padded[to + lengths + 1] = 2, 3                     # edges of the word
    padded[spans(to + 1, lengths)] = words.data[spans(starts, lengths)]
    text = padded.tobytes().decode("utf-8", "replace").lower()
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    word = np.cumsum(points == 2) - 1
    of, hashes = [np.arange(len(chosen))], [words.hashes[chosen]]
    values = mix(points.astype(np.uint64) + np.uint64(1))
    for n in NGRAMS:
        found = window_hashes(values, n)
        inside = np.flatnonzero(word[:len(found)] == word[n - 1:]) if len(found) else np.zeros(0, np.int64)
        of.append(word[inside])
        hashes.append(mix(found[inside] + np.uint64(n)))
    return np.concatenate(of), (np.concatenate(hashes) % np.uint64(SLOTS)).astype(np.int64)


class Chains(NamedTuple):
    """Probabilities that the forward-backward algorithm finds."""

    words: np.ndarray       #: of each label, per word
    moves: np.ndarray       #: expected number of times that one label follows another


def forward_backward(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> Chains:
    """Label probabilities from each word's ``scores`` per label and the scores of ``moves`` between labels.

    ``first`` has the first word of each text, and the number of words. All
    texts are followed at once, word by word.
    """
    scores, lengths = np.asarray(scores, np.float64), np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts = first[:-1][order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0) + 1))      # texts longer than that
    own, follow = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)), np.exp(moves - moves.max())
    forward, backward, scale = np.empty_like(own), np.ones_like(own), np.empty(len(own))
    state = None
    for t, n in enumerate(running[:-1]):
        at = starts[:n] + t
        state = own[at] if state is None else own[at] * (state[:n] @ follow)
        total = state.sum(axis=1)
        state /= total[:, None]
        forward[at], scale[at] = state, total
    ahead = own / scale[:, None]
    for t in range(len(running) - 2, 0, -1):
        at = starts[:running[t]] + t
        backward[at - 1] = (ahead[at] * backward[at]) @ follow.T
    ahead *= backward
    follows = np.ones(len(own), bool)
    follows[first[:-1][lengths > 0]] = False
    follows = np.flatnonzero(follows)
    return Chains(forward * backward, follow * (forward[follows - 1].T @ ahead[follows]))


class Model(NamedTuple):
    """A conditional random field over the words of a text."""

    languages: list[str]
    weights: np.ndarray     #: of each slot and language
    moves: np.ndarray       #: score of one language after another

    def words(self, column: pa.Array) -> tuple[Words, np.ndarray]:
        """The words of all texts and their probabilities in each language."""
        words = split_words(column, gaps=NO_LETTER)
        distinct, same = representatives(words.hashes)
        of, slots = features(words, distinct)
        scores = np.stack([np.bincount(of, w[slots], len(distinct)) for w in self.weights.T], axis=1)
        return words, forward_backward(scores[same], words.first, self.moves).words

    def texts(self, column: pa.Array) -> pa.Array:
        """The language of each text and the share of its words that speak for it."""
        letters = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
        letters &= self.languages != [UNKNOWN]
        words, found = self.words(column)
        total = np.stack([np.bincount(words.rows, p, len(column)) for p in found.T], axis=1)
        score = np.where(letters, total.max(axis=1) / np.maximum(words.counts, 1), 0.0).clip(0, 1)
        names = pa.array([*self.languages, UNKNOWN]).take(pa.array(np.where(letters, total.argmax(axis=1), len(self.languages))))
        return pa.StructArray.from_arrays([names, pa.array(score)], ["language", "score"])

    def word_languages(self, column: pa.Array) -> pa.Array:
        """The words of each text, each with its language."""
        words, found = self.words(column)
        lengths = words.ends - words.starts
        raw, ends = words.data[spans(words.starts, lengths)].tobytes(), np.cumsum(lengths)
        text = pa.array([raw[e - n:e].decode("utf-8", "replace") for e, n in zip(ends.tolist(), lengths.tolist())], pa.string())
        labels = pa.array(self.languages, pa.string()).take(pa.array(found.argmax(axis=1)))
        return pa.ListArray.from_arrays(pa.array(words.first, pa.int32()),
                                        pa.StructArray.from_arrays([text, labels], ["word", "language"]))


def runs(docs: DataFrame, id: str, text: str, lang: str, per_language: int) -> DataFrame:
    """Rows (lang, run): runs of words from about ``per_language`` texts of each language.

    They lie evenly over the whole text. Words are cut at 100 characters here.
    """
    known = docs.select(docs[id].alias("i"), docs[lang].cast("string").alias("lang"), docs[text].cast("string").alias("text")).dropna()
    share = known.groupBy("lang").agg((F.lit(float(per_language << 30)) / F.count("*")).alias("share"))     # one row per language
    chosen = known.join(F.broadcast(share), "lang").filter(F.pmod(F.xxhash64("i"), F.lit(1 << 30)) < F.col("share"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = text.as_py().split()
                starts = sorted({i * max(0, len(words) - RUN_WORDS) // (RUNS - 1) for i in range(RUNS)})
                found = [" ".join(w[:100] for w in words[s:s + RUN_WORDS]) for s in starts]
                yield pa.record_batch([pa.array([lang] * len(found)), pa.array(found)], ["lang", "run"])

    return chosen.select("lang", "text").mapInArrow(cut, "lang string, run string")


def fit(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = FIT_TEXTS,
        rounds: int = 25) -> Model:
    """A model learnt from about ``per_language`` texts of each language.

    Rows with a null text, language or id are left out. Runs of words from
    different texts are joined at random, so that the model sees changes of
    language. There are as many weights as languages, whose number is small.
    """
    found = stored(runs(docs, id, text, lang, per_language), "language-sample").toArrow().combine_chunks().sort_by(
        [("run", "ascending"), ("lang", "ascending")])
    found = found.take(np.random.default_rng(1).permutation(len(found)))
    languages = sorted(set(found["lang"].to_pylist())) or [UNKNOWN]
    n = len(languages)
    weights, moves = np.zeros((SLOTS, n), np.float32), np.zeros((n, n))
    if n < 2:
        return Model(languages, weights, moves)
    label = pc.index_in(found["lang"], pa.array(languages)).to_numpy()
    words = split_words(found["run"].combine_chunks(), gaps=NO_LETTER)
    truth = np.eye(n)[label[words.rows]]
    first = np.append(words.first[:-1:CHAIN], words.first[-1])
    follows = np.setdiff1d(np.arange(1, len(truth)), first)
    true_moves = truth[follows - 1].T @ truth[follows]
    distinct, same = representatives(words.hashes)
    of, slots = features(words, distinct)
    steps, move_steps = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(rounds):         # each weight's steps shrink with the slopes it has seen
        scores = np.stack([np.bincount(of, w[slots], len(distinct)) for w in weights.T], axis=1)
        chains = forward_backward(scores[same], first, moves)
        missing = np.stack([np.bincount(same, m, len(distinct)) for m in (truth - chains.words).T], axis=1)
        slope = np.stack([np.bincount(slots, m[of], SLOTS) for m in missing.T], axis=1) - 0.01 * weights
        steps += slope ** 2
        weights += (0.2 * slope / np.sqrt(steps)).astype(np.float32)
        slope = true_moves - chains.moves
        move_steps += slope ** 2
        moves += 0.5 * slope / np.sqrt(move_steps)
    return Model(languages, weights, moves)


def with_language(docs: DataFrame, model: Model, text: str = "text", name: str = "found") -> DataFrame:
    """``docs`` with the column ``name``: a struct of the text's ``language`` and ``score``, 0 to 1.

    Null texts and those without a letter have the language ``und`` and score 0.
    """
    found = text_udf(model.texts, "struct<language: string, score: double>", 1 << 21)
    return docs.withColumn(name, found(docs[text].cast("string")))


def with_word_languages(docs: DataFrame, model: Model, text: str = "text", name: str = "words") -> DataFrame:
    """``docs`` with the column ``name``: an array of each ``word`` and its ``language``; empty for null texts."""
    found = text_udf(model.word_languages, "array<struct<word: string, language: string>>")
    return docs.withColumn(name, found(docs[text].cast("string")))


def held_out(id: str = "doc_id") -> Column:
    """Whether a row is kept from training, to measure the model: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model learnt from those that aren't held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    return with_language(docs, fit(docs.filter(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), F.col("found.language").alias("lang_pred"), "found.score")
