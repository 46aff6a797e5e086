import os
import random

import pytest

#: Workers import the package from the repository, wherever the tests are started.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

#: Texts made up for the tests: empty, odd white space, repeats, other scripts.
ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "a b c", "A B C", "x\n\nx\nx", "it's  a 'test's end ",
             "日本語 テキスト　x", "é " * 40, "same line here\n" * 30, "word " * 9000, "<|endoftext|> a<|endoftext|>",
             "\x85\xa0\x1c end"]


def invented_texts(n: int, seed: int = 1) -> list[str]:
    """Random prose, with a near copy and an exact copy after every fifth text."""
    rng, texts = random.Random(seed), []
    syllables = ["ka", "lo", "mi", "tur", "en", "sa", "vo", "ri"]
    while len(texts) < n:
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 150))]
        texts.append(" ".join(words))
        if len(texts) % 5 == 0:
            changed = words[:]
            changed[rng.randrange(len(words))] = "changed"
            texts += [" ".join(changed), " ".join(words)]
    return texts[:n]


@pytest.fixture(scope="session")
def documents(spark):
    texts = ODD_TEXTS + invented_texts(120)
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 3}", i * 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long").repartition(3)


@pytest.fixture(scope="session")
def texts_by_id(documents):
    return {r.doc_id: r.text for r in documents.collect()}
