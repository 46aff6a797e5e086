"""Similar documents, language model, mixing and chats against plain versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealbook.llm.components import components
from dealbook.llm.conversations import format_chats
from dealbook.llm.language_model import STEPS, _codes, ratios, score
from dealbook.llm.mixing import mix_sources, parts, schedule
from dealbook.llm.similar_documents import group_similar, range_keys

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def least_linked(nodes, linked):
    """The least node of each one's component, by checking all pairs."""
    least = {n: n for n in nodes}
    pairs = [(a, b) for a in nodes for b in nodes if a < b and linked(a, b)]
    for _ in nodes:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("size,threshold,tile", [(3, 90, 4096), (5, 80, 2)])
def test_similar_groups(documents, texts_by_id, size, threshold, tile):
    sets = {}
    for i, text in texts_by_id.items():
        w = words_of(text)
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    want = least_linked(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]))
    found = group_similar(documents, words=size, threshold=threshold, tile=tile).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (101, 100)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_language_model(documents, texts_by_id):
    found = {r.doc_id: r for r in score(documents, F.col("doc_id") % 4 != 0, group_bytes=2000).collect()}
    tokens = {i: [*words_of(t), None] for i, t in texts_by_id.items()}
    counts = Counter(t for i, ts in tokens.items() if i % 4 for t in ts)
    n, total = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, ts in tokens.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 4 == 0, len(ts), sum(t in counts for t in ts), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 0.1) / total) for t in ts), rel_tol=1e-9)
        assert r.score < 0
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("size", [1e6, 3e10, 1e12, 1e15])
def test_ratios_of_rare_words_are_kept_at_any_size(size):
    one, scale = np.array([1]), size / 8        # a word that occurs once, after another that does
    step = _codes(one, one, one, scale)[0] % STEPS
    assert math.isclose(ratios(size / 6, scale)[step], size / 6 / 1.1, rel_tol=0.006)


def test_schedule_keeps_each_source_within_a_block():
    counts = parts({"a": 0.5, "b": 0.3, **{f"s{i}": 0.01 for i in range(20)}}, 1000)
    done = Counter()
    for slot, source in enumerate(schedule(counts), 1):
        done[source] += 1
        assert all(abs(done[s] - slot * n / 1000) < 1 for s, n in counts.items())
    assert done == counts


def test_mixing_keeps_all_rows_and_weights(spark):
    rows = [(i, "x" * 99, "big" if i % 4 else "small") for i in range(2000)] + [(2000, None, None), (2000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs, {"big": 1, "small": 1}, block_chars=1000, chunk_chars=20_000).orderBy("slot").collect()
    assert Counter((r.doc_id, r.source) for r in found) == Counter((r[0], r[2]) for r in rows)
    first = Counter(r.source for r in found[:800])
    assert abs(first["big"] - first["small"]) <= 20
    assert found[-1].source is None


def test_sources_keep_their_exact_weights_over_many_periods(spark):
    sizes = {"a": 3000, "b": 1700, **{f"s{i}": 60 + 7 * i for i in range(12)}}
    rows = [(f"{s}-{k}", "x" * 99, s) for s, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    found = mix_sources(docs, flatten=1, block_chars=1000, period=32).orderBy("slot").collect()
    assert found[-1].slot > 10 * 32
    done = Counter()
    for i, r in enumerate(found, 1):
        done[r.source] += 1
        share = i / len(found)
        assert all(abs(done[s] - n * share) <= 2 * 10 for s, n in sizes.items()), i     # 10 rows are a block


@pytest.mark.parametrize("given", [True, False])
def test_sources_beyond_those_with_own_blocks_are_mixed_too(spark, given):
    sizes = {f"s{i:02}": 400 if i < 8 else 20 + 4 * i for i in range(60)}
    rows = [(f"{s}-{k}", "x" * 99, s) for s, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    found = mix_sources(docs, sizes if given else None, flatten=1, block_chars=2000, period=16).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    small = sorted((r.slot, r.source) for r in found if sizes[r.source] < 400)
    half = Counter(s for _, s in small[:len(small) // 2])
    assert all(abs(half[s] - n / 2) <= 20 for s, n in sizes.items() if n < 400)     # 20 rows are a block
    assert small[0][0] < 16


def test_snapshots_of_chats_go(spark):
    # Invented chats: 2 continues 1, 3 repeats 2, 4 differs in its last turn.
    chats = {1: ["hi", "hello"], 2: ["hi", "hello", "bye"], 3: ["hi", "hello", "bye"], 4: ["hi", "hello", None], 5: ["x"]}
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, ts in chats.items() for i, t in enumerate(ts)] * 2
    found = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
             .collect()}
    assert found.keys() == {2, 4, 5}
    assert found[2].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>\n"
    assert found[4].turns == 3


@pytest.mark.parametrize("threshold", [80, 90, 97])
def test_similar_sets_share_a_key(threshold):
    rng = np.random.default_rng(threshold)
    for size in [*range(1, 60), *rng.integers(60, 3000, 60)]:
        other = int(rng.integers(size, 100 * size // threshold + 1))
        common = min(size, -(-threshold * (size + other) // (100 + threshold)))     # the least that similar sets share
        if 100 * common < threshold * (size + other - common):
            continue
        values = rng.integers(0, 1 << 64, size + other, dtype=np.uint64)
        a, b = np.unique(values[:size]), np.unique(np.concatenate([values[:common], values[size:size + other - common]]))
        assert len(np.intersect1d(range_keys(a, threshold), range_keys(b, threshold)))
