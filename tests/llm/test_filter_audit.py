"""What filters remove in every order, against running them one after the other."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from dealbook.llm.filter_audit import TEXT_FILTERS, audit, failures, found_in, places, union

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def replayed(rows, filters, marks):
    """rows: (part, failed filters, marks); each order is run on the rows themselves."""
    removed_by, found = Counter(), {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in permutations(filters):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                removed_by[part, f] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), sum(f in r[1] for r in own) - len(gone), sum(r[1] == {f} for r in own),
                    *(sum(m in r[2] for r in gone) for m in marks)]
    return {(part, order, step): (*v, removed_by[part, order[step - 1]]) for (part, order, step), v in found.items()}


def test_audit_equals_running_every_order(spark):
    rng = random.Random(3)
    filters, marks = ["x", "y", "z", "part"], {"good lost": "good", "bad": "bad"}
    rows = [(rng.choice(["a", "b", "c"]), {f for f in filters if rng.random() < 0.3}, {m for m in ("good", "bad") if rng.random() < 0.2})
            for _ in range(400)] + [("none fail", set(), {"good"}), ("all fail", set(filters), set())]
    flags = [(r[0], *((f in r[1]) or None for f in filters), *(m in r[2] for m in ("good", "bad"))) for r in rows]
    docs = spark.createDataFrame(flags, "host string, " + ", ".join(f"{c} boolean" for c in (*filters, "good", "bad"))).repartition(4)
    found = audit(docs, filters, marks, part="host")
    assert {(r[0], tuple(r[1]), r[2]): tuple(r[3:]) for r in found.collect()} == replayed(rows, filters, ["good", "bad"])
    assert audit(docs.limit(0), filters, marks, part="host").collect() == []


def test_failures_of_texts(spark, documents, texts_by_id):
    seen, expected = set(), {}
    for i, text in sorted(texts_by_id.items()):
        text = text or ""
        words = WORD.findall(text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), any(c in "#$%&*|" for c in text), text in seen]
        seen.add(text)
        expected[i] = fails
    found = failures(documents)
    assert found.columns == ["id", "part", *TEXT_FILTERS]
    assert {r.id: list(r[2:]) for r in found.collect()} == expected
    assert any(f[4] for f in expected.values())
    # rows without an id or with the same one aren't copies of each other
    odd = spark.createDataFrame([(None, "same", None), (None, "same", "a"), (1, "same", "a"), (1, "same", "a"), (2, "same", "b")],
                                "doc_id long, text string, source string")
    assert sorted((r.id or 0, r.part, r.E) for r in failures(odd).collect()) == \
        [(0, "", False), (0, "a", False), (1, "a", False), (1, "a", False), (2, "b", True)]


def test_galloping_search():
    rng = np.random.default_rng(4)
    for size, other in ((0, 5), (5, 0), (1, 1), (3, 500), (500, 3), (200, 200)):
        for top in (4, 600, 10 ** 12):
            one, two = (np.unique(rng.integers(0, top, n)) for n in (size, other))
            assert places(one, two).tolist() == np.searchsorted(two, one).tolist()
            assert found_in(one, two).tolist() == np.isin(one, two).tolist()
            assert union(one, two).tolist() == np.union1d(one, two).tolist()
