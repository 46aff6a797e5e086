"""Differences in vocabulary between sources, against a plain count of every term."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from dealbook.llm.source_divergence import Sources, divergence, index, postings_of, share

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = "lang string, source string, text string, value string, rank int"


def counted(rows, min_docs, top):
    """All result rows, with sums over all terms for all pairs."""
    terms, docs = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for lang, source, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        terms[lang or ""][source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = set()
    for lang, groups in terms.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // total for t in kept}

        p = {source: shares(counts) for source, counts in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for source, counts in groups.items():
            pairs = [(other, sum((p[source][t] - p[other][t]) ** 2 // p[other][t] for t in kept))
                     for other in groups if other != source]
            own = [(t, (p[source][t] - q[t]) ** 2 // q[t]) for t in kept if counts[t] and p[source][t] > q[t]]
            for part, items, last in (("pair", pairs, None), ("term", own, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:last]
                found |= {(lang, source, part, *item, rank) for rank, item in enumerate(ranked, 1)}
    return found


def invented(n, seed=5):
    """Made-up rows: few words, several sources, odd texts, nulls and repeats."""
    rng = random.Random(seed)
    words = ["The", "the", "é", "Éa", "x1y", "don't", "日本", "a-b", "zz", "UPPER", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "é", "long", None]),
             " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(n)]
    return rows + rows[:7] + [("en", "empty", None), ("en", "empty too", ""), ("xx", "alone", "12 34"), ("yy", "one", "a")]


def test_divergence_equals_a_plain_count(spark):
    rows = invented(300)
    docs = spark.createDataFrame([(*r, "v", 1) for r in rows], COLUMNS).repartition(5)
    for min_docs, top in ((3, 200), (1, 2)):
        found = divergence(docs, min_docs=min_docs, top=top)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        got = [tuple(r) for r in found.collect()]
        assert len(got) == len(set(got)) and set(got) == counted(rows, min_docs, top)


def test_small_blocks_and_empty_tables(spark):
    docs = spark.createDataFrame([r for r in invented(200) if None not in r], "lang string, source string, text string")
    sources = Sources.of(docs.select("lang", "source").distinct())

    def counts(**kw):
        table = index(docs, sources, **kw).toArrow()
        found, lengths = postings_of(table["postings"].combine_chunks())
        return sorted(zip(table["lang"].to_pylist(), table["term"].to_pylist(), table["docs"].to_pylist(),
                          map(str, np.split(found, np.cumsum(lengths)[:-1]))))

    assert counts(block=10) == counts() != []       # a term's runs are put together again
    assert divergence(docs.limit(0)).collect() == []


def test_shares_are_exact_for_large_counts():
    n = np.array([0, 10 ** 13, 3 * 10 ** 14 - 1])
    total = 3 * 10 ** 14
    assert share(n, np.int64(total)).tolist() == [1 + 10 ** 9 * (int(i) + 1) // total for i in n]
