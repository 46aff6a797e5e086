"""Quality rules, toxicity, main texts and fingerprints on small made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealbook.llm.fingerprints import containment, likeness, merged, with_fingerprint
from dealbook.llm.main_text import main_text
from dealbook.llm.quality_rules import judge
from dealbook.llm.toxicity import fit, with_score

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """The measures of a text, one word and line at a time."""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times, covered, seen, repeats = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered.update(range(i, i + 8))
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(covered)


def test_quality_measures(documents, texts_by_id):
    judged = judge(documents, name="q")
    assert judged.columns == [*documents.columns, "q"]
    for r in judged.collect():
        n_words, *rest = counted(texts_by_id[r.doc_id] or "")
        q = r.q
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (n_words, *rest)
        assert q.base_failed == (n_words < 20 or 100 * q.n_repeat_words > 30 * n_words)
        assert not (q.base_failed and q.kept)


def test_bad_host_loses_good_documents(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, "bad", "x") for i in range(50)] + [(50, "bad", good), (51, "small", "x"), (52, "small", good)]
    rows += [(100 + 10 * h + i, f"h{h}", good) for h in range(20) for i in range(10)]
    kept = {r.doc_id: r.quality.kept for r in judge(spark.createDataFrame(rows, "doc_id long, source string, text string"))
            .collect()}
    assert not kept[50] and kept[100]
    assert kept[52]         # two documents say little about a host


def test_toxicity_is_learnt(spark):
    rng = random.Random(2)
    plain, rude = [f"word{i}" for i in range(300)], ["zorgly", "zorgled", "blarnt", "quimpish"]     # made up

    def text(toxic):
        words = rng.choices(plain, k=40) + (rng.choices(rude, k=2) if toxic else [])
        rng.shuffle(words)
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(800)] + [(800, None, 0), (801, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(docs, docs.filter("doc_id < 600").select("doc_id", "toxic"))
    found = with_score(docs, model).filter("doc_id >= 600").collect()
    assert all((r.score >= 0.7) == (r.toxic == 1) for r in found)
    assert with_score(docs, fit(docs, docs.filter("toxic = 0"))).agg(F.max("score")).first()[0] < 0.1


def test_no_toxic_word_is_left_out_however_many_there_are(spark):
    """Made-up toxic words, each in six documents of the labelled sample."""
    rng = random.Random(4)
    plain = [f"word{i}" for i in range(300)]
    rude = ["".join(rng.choices("bcdfgklmnprstvz", k=9)) for _ in range(320)]
    texts = [(" ".join(rng.choices(plain, k=12) + [w]), 1) for w in rude for _ in range(6)]
    texts += [(" ".join(rng.choices(plain, k=12)), 0) for _ in range(12_000)]
    docs = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(texts)], "doc_id long, text string, toxic int")
    model = fit(docs, docs.select("doc_id", "toxic"))
    fresh = spark.createDataFrame([(f"word1 {w} word2",) for w in rude], "text string")
    assert model.voters.n >= 320 and with_score(fresh, model).filter("score < 0.7").isEmpty()


def test_words_of_a_copied_toxic_text_are_no_signs(spark):
    """One toxic text, with a made-up toxic word, was copied 40 times; its other words are rare but harmless."""
    rng = random.Random(5)
    plain, rare = [f"word{i}" for i in range(300)], [f"{c}{d}rare" for c in "bcdfgk" for d in "lmnrst"]
    texts = [(" ".join([*rare, "zorgly"]), 1)] * 40
    texts += [(" ".join(rng.choices(plain, k=12) + ["zorgly"]), 1) for _ in range(40)]
    texts += [(" ".join(rng.choices(plain, k=12)), 0) for _ in range(1000)]
    docs = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(texts)], "doc_id long, text string, toxic int")
    model = fit(docs, docs.select("doc_id", "toxic"))
    fresh = spark.createDataFrame([(" ".join(rare),), ("word1 zorgly",)], "text string")
    assert [r.score >= 0.7 for r in with_score(fresh, model).collect()] == [False, True]


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("<p>short</p>", "short"),
    ("<body><nav><a>Home</a></nav><article><h1>T &amp; x</h1><p>One\n  two<br>three</article><footer>f</footer>", "T & x One two three"),
    ("<div class='ad'>buy<article><p>text</article><div id=comments><article>me too</article></div>", "text"),
    ("<script>var a='</p>';</script><style>p{}</style><!-- no --><article>a<b>b</b> c</article><form>q</form>", "ab c"),
])
def test_main_text(page, text):
    assert main_text(page) == text


BODY = "This is the text of the page, and it is long enough to be told from the short lines that are around it."


@pytest.mark.parametrize("page,text", [
    (f"<body><form id=aspnet><nav>Home</nav><p>{BODY}</p><div class=sidebar>more</div></form></body>", BODY),
    (f"<body><div class='page with-sidebar'><p>{BODY}</p><div class=sidebar>more</div></div></body>", BODY),
    (f"<body><aside><article>Read <p>this teaser</article></aside><main><p>{BODY}</p></main></body>", BODY),
    (f"<article><h2 id='navigation-systems'>Ships</h2><p>{BODY}</p></article>", f"Ships {BODY}"),
    (f"<article><p>{BODY}</p><section id='related-work'><p>Others</p></section></article>", f"{BODY} Others"),
    (f"<header>Site</header><article><header class='entry-header'><h1>Title</h1></header><p>{BODY}</p></article>", f"Title {BODY}"),
    (f"<article><p>{BODY}</p><section id='comments-section'><p>{BODY}</p></section></article>", BODY),
    (f"<article><p>{BODY}</p><form><label>Mail</label></form></article>", BODY),
])
def test_layouts_that_look_like_page_furniture(page, text):
    assert main_text(page) == text


def test_fingerprints(spark):
    words = [f"w{i}" for i in range(3000)]
    texts = {"long": " ".join(words), "part": " ".join(words[:600]), "again": "  ".join(words[:600]), "none": " ", "null": None,
             "other": " ".join(words[::-1]), "short": "a b"}
    docs = with_fingerprint(spark.createDataFrame(list(texts.items()), "name string, text string"), "text", "print")
    prints = {r.name: r.print for r in docs.collect()}
    assert prints["part"] == prints["again"] and prints["none"] == prints["null"] == [] and len(prints["short"]) == 1
    pair = docs.filter("name = 'part'").select(F.col("print").alias("a")).join(
        docs.filter("name = 'long'").select(F.col("print").alias("b")), F.lit(True))
    row = pair.select(containment("a", "b").alias("c"), likeness("a", "b").alias("l"), merged("a", "b").alias("m")).first()
    assert row.c == 1 and abs(row.l - 0.2) < 0.05 and row.m == prints["long"]


def test_hosts_are_judged_by_what_few_documents_can_tell(spark):
    """Made-up hosts: many of one document, one of three with two bad ones, and a large bad one."""
    rng = random.Random(8)
    good = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(400)]
    rows = [(good[i] if i % 10 < 9 else "too short", f"single{i}") for i in range(300)]
    rows += [(good[300], "small"), ("too short", "small"), ("too short", "small")]
    rows += [(good[301 + i], "bad") for i in range(10)] + [("too short", "bad")] * 90
    judged = judge(spark.createDataFrame(rows, "text string, source string"), name="q").collect()
    kept = {r.source: r.q.kept for r in judged if r.text != "too short"}
    assert kept.pop("bad") is False and all(kept.values())
