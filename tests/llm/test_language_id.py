"""The chain model against all labellings of short texts, and on made-up languages."""

import random
from itertools import product

import numpy as np
import pyarrow as pa

from dealbook.llm.language_id import fit, forward_backward, with_language, with_word_languages

#: Syllables of languages made up for the test; some are shared.
SYLLABLES = {"aa": ["ka", "lo", "en", "tu", "é"], "bb": ["shi", "lo", "gro", "pf"], "cc": ["ña", "bo", "en", "ci"]}


def invented(language, n, rng):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4))) for _ in range(n))


def test_forward_backward_equals_all_labellings():
    rng = np.random.default_rng(2)
    lengths = [3, 0, 1, 5, 2]
    first = np.cumsum([0, *lengths])
    scores, moves = rng.normal(size=(first[-1], 3)) * 3, rng.normal(size=(3, 3))
    words, follow = np.zeros_like(scores), np.zeros((3, 3))
    for start, n in zip(first, lengths):
        weight = {path: np.exp(sum(scores[start + i, y] for i, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
                  for path in product(range(3), repeat=n)}
        total = sum(weight.values())
        for path, w in weight.items():
            for i, y in enumerate(path):
                words[start + i, y] += w / total
            for a, b in zip(path, path[1:]):
                follow[a, b] += w / total
    found = forward_backward(scores, first, moves)
    assert np.allclose(found.words, words) and np.allclose(found.moves, follow)
    assert forward_backward(np.zeros((0, 3)), np.zeros(1, int), moves).words.shape == (0, 3)


def test_languages_of_texts_and_words(spark):
    rng = random.Random(7)
    rows = [(i, invented(lang, rng.randint(1, 80), rng), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 #!", None), (1003, "—  …", "aa"), (None, "kalo", "bb")]
    docs = spark.createDataFrame([(*r, "other") for r in rows + odd], "doc_id long, text string, lang string, score string").repartition(3)
    model = fit(docs.filter("doc_id is null or doc_id % 4 > 0 or doc_id >= 1000"))
    found = {r.doc_id: r for r in with_language(docs, model).collect()}
    assert with_language(docs, model).columns == [*docs.columns, "found"]
    assert all((found[i].found.language, found[i].found.score) == ("und", 0) for i in range(1000, 1004))
    held = [found[i] for i, _, _ in rows if i % 4 == 0]
    assert np.mean([r.lang == r.found.language for r in held]) > 0.97
    assert all(0 <= r.found.score <= 1 for r in found.values())
    # a text that changes its language twice
    parts = [("aa", invented("aa", 12, rng)), ("cc", invented("cc", 15, rng)), ("bb", invented("bb", 12, rng))]
    mixed = spark.createDataFrame([(", ".join(t for _, t in parts),), (None,)], "text string")
    words = with_word_languages(mixed, model).collect()
    assert [w.word for w in words[0].words] == " ".join(t for _, t in parts).split() and words[1].words == []
    truth = [lang for lang, t in parts for _ in t.split()]
    assert np.mean([w.language == t for w, t in zip(words[0].words, truth)]) > 0.9


def test_without_languages_to_learn(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "aa")], "doc_id long, text string, lang string")
    assert [tuple(r.found) for r in with_language(docs, fit(docs)).collect()] == [("und", 0.0)] * 2
    assert with_language(docs.limit(0), fit(docs.limit(0))).collect() == []
    one = docs.fillna("aa", "lang")
    assert {r.doc_id: r.found.language for r in with_language(one, fit(one)).collect()} == {1: "aa", 2: "und"}
    assert fit(one).texts(pa.array([], pa.string())).to_pylist() == []
