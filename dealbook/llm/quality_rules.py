"""Rule-based quality filtering that also judges the host a document is from.

Rules count words, symbols and repeats in each document. The failures are
summed by host, each host's rates are drawn towards those of all hosts by a
beta prior fitted to them, and hosts that mostly fail a rule lose all their
documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.llm.texts import BYTE_VALUE, IS_BLANK, mix, piece_hashes, read, repeated, representatives, row_sums, \
    split_words, stored, text_udf, window_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
LINE_VALUE = np.where(np.arange(256) == 10, np.uint64(0), BYTE_VALUE)
WINDOW = 8

#: Documents that the prior of a host's rates counts as.
LEAST_WEIGHT, MOST_WEIGHT = 10.0, 1000.0
#: What fails a document, as SQL over its measures.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "2 * n_capitals > word_chars",
}
BASE_RULES = ("few_words", "repeated_words")


def measure(column: pa.Array) -> list[np.ndarray]:
    """The MEASURES of each text."""
    words = split_words(column)
    data, texts, rows = words.data, words.texts, words.rows
    # characters: bytes that don't continue one
    chars = ((data & 0xC0) != 0x80) & ~np.take(IS_BLANK, data)
    # lines with a word that an earlier line of the text equals
    lines = np.unique(np.concatenate([texts, np.flatnonzero(data == 10) + 1]))
    lines = lines[lines < len(data)]
    hashes = piece_hashes(data, lines, LINE_VALUE)
    full = np.diff(np.searchsorted(words.starts, lines), append=len(words.starts)) > 0
    line_rows = np.searchsorted(texts, lines[full], "right") - 1
    distinct, _ = representatives(mix(hashes[full] + mix(line_rows.astype(np.uint64))))
    n_rows = len(texts) - 1
    dup_lines = np.bincount(line_rows, minlength=n_rows) - np.bincount(line_rows[distinct], minlength=n_rows)
    # words in windows that the text holds twice or more
    windows = window_hashes(words.hashes, WINDOW)
    inside = np.flatnonzero(rows[:len(windows)] == rows[WINDOW - 1:]) if len(windows) else np.zeros(0, np.int64)
    twice = inside[repeated(mix(windows[inside] + mix(rows[inside].astype(np.uint64))))]
    open_ = np.zeros(len(rows) + 1, np.int64)
    open_[twice] += 1
    np.subtract.at(open_, twice + WINDOW, 1)
    return [words.counts, row_sums(chars, texts), row_sums(np.take(SYMBOL, data), texts), dup_lines,
            row_sums(np.cumsum(open_[:-1]) > 0, words.first), row_sums(np.take(CAPITAL, data), texts)]


def _measures(column: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(m, pa.int64()) for m in measure(column)], MEASURES)


def prior_weight(mean: float, by_host: float, hosts: int, n: float, squares: float) -> float:
    """How many documents the prior counts as, from moments of a beta-binomial distribution.

    ``mean`` is the failing share of ``n`` documents, ``by_host`` the sum of
    each host's squared failures over its documents, ``squares`` that of the
    hosts' squared sizes.
    """
    chance, spread = mean * (1 - mean), n - squares / n - (hosts - 1)
    if not chance or spread <= 0:
        return LEAST_WEIGHT
    likeness = ((by_host - n * mean ** 2) / chance - (hosts - 1)) / spread     # of documents of one host, 0 by chance
    return min(MOST_WEIGHT, max(LEAST_WEIGHT, 1 / likeness - 1)) if likeness > 0 else MOST_WEIGHT


def host_rates(measured: DataFrame) -> DataFrame:
    """Each host's worst rate of failure (``rate``) over the rules, from rows of a ``host`` and its MEASURES.

    Rates are drawn towards those of all documents by a beta prior. Its weight
    follows from how much more the hosts' rates differ than they would by
    chance, given the hosts' sizes. So a host of few documents is judged mostly
    by what is usual elsewhere.
    """
    hosts = stored(measured.groupBy("host").agg(
        F.count("*").alias("n"), *(F.sum(F.expr(sql).cast("long")).alias(rule) for rule, sql in RULES.items())),
        "host-failures")
    n = F.col("n").cast("double")
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(n * n).alias("squares"),
                     *(F.sum(rule).alias(rule) for rule in RULES), *(F.sum(F.col(rule) ** 2 / n).alias(f"{rule}_by_host") for rule in RULES)).first()
    rates = []
    for rule in RULES:
        mean = (sums[rule] or 0) / (sums["n"] or 1)
        weight = prior_weight(mean, sums[f"{rule}_by_host"] or 0.0, sums["hosts"], sums["n"] or 1.0, sums["squares"] or 0.0)
        rates.append((F.col(rule) + F.lit(mean * weight)) / (F.col("n") + F.lit(weight)))
    return hosts.select("host", F.greatest(*rates).alias("rate"))


def judge(docs: DataFrame, text: str = "text", host: str = "source", name: str = "quality",
          host_limit: float = 0.5) -> DataFrame:
    """``docs`` with the column ``name``: a struct of the MEASURES, ``base_failed``, ``kept`` and ``host_rate``.

    A document is kept if it fails no rule itself and its host's worst rate is
    at most ``host_limit``. ``base_failed`` says whether it failed one of the
    BASE_RULES. Null and empty texts have no words and fail. A null host is
    the host ''. Repeated rows are judged each time.
    """
    found = text_udf(_measures, "struct<" + ", ".join(f"{m}: bigint" for m in MEASURES) + ">")
    host_name = F.coalesce(docs[host].cast("string"), F.lit(""))
    rates = host_rates(docs.select(host_name.alias("host"), found(docs[text].cast("string")).alias("m"))
                       .select("host", "m.*"))
    judged = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), host_name.alias("host"),
                         found(docs[text].cast("string")).alias("m")).select("row", "host", "m.*").join(rates, "host")
    fails = {rule: F.expr(sql) for rule, sql in RULES.items()}
    verdict = F.struct(*MEASURES, F.greatest(*(fails[rule] for rule in BASE_RULES)).alias("base_failed"),
                       (~F.greatest(*fails.values()) & (F.col("rate") <= host_limit)).alias("kept"),
                       F.col("rate").alias("host_rate"))
    return judged.select("row", verdict.alias("_verdict")).select("row.*", F.col("_verdict").alias(name))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return judge(docs).select("doc_id", "quality.*").drop("n_capitals")
