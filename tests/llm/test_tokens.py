"""Token counts and packing against the tokenizers library."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_pipeline import packed
from dealbook.llm.byte_pairs import vocabulary
from dealbook.llm.packing import pack
from dealbook.llm.token_counts import TOKENIZER_FILE, count_tokens, tokenizer_text

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.one_of(st.text(max_size=40), st.text("ab 's\ntrevlmd1é　", max_size=40)), max_size=5))
def test_ids_equal_the_library(library, texts):
    encoded = vocabulary(tokenizer_text()).encode(pa.array(texts, pa.string()))
    for row, text in enumerate(texts):
        assert encoded.of(row).tolist() == library.encode(text, add_special_tokens=False).ids


def test_counts(documents, texts_by_id, library):
    found = count_tokens(documents, tokenizer_text(), limit=100).collect()
    assert len(found) == len(texts_by_id)
    for r in found:
        text = texts_by_id[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 100)


@pytest.mark.parametrize("size", [64, 2048])
def test_packed_sequences_hold_every_id_once(documents, texts_by_id, library, size):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(documents, tokenizer_text(), size=size).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts_by_id.keys()
    for doc, found in pieces.items():
        ids = [*library.encode(texts_by_id[doc] or "", add_special_tokens=False).ids, 1]
        at = 0
        for r in sorted(found, key=lambda r: r.start):
            part = np.array(ids[at:at + r.length], "<u4")
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part.tobytes()), len(ids))
            at += r.length
        assert at == len(ids)
    for found in sequences.values():
        at = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size and at & (at - 1) == 0        # full or as long as a power of two


def test_sequences_follow_the_written_order(spark, scratch):
    # Later files are larger, and Spark reads large files first.
    rows = [(i, " ".join(str(i * k) for k in range(1000 + 200 * i))) for i in range(40)]
    path = os.path.join(scratch, "in-order")
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id") \
        .write.parquet(path)
    first = {}
    for r in packed(spark, spark.read.parquet(path), "").filter("length = 2048").collect():
        first[r.doc_id] = min(r.sequence_id, first.get(r.doc_id, r.sequence_id))
    assert len(first) > 30
    assert sorted(first, key=first.get) == sorted(first)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(none, tokenizer_text()).count() == 0
    assert pack(none, tokenizer_text()).count() == 0


def test_special_string_split_over_two_texts(library):
    texts = ["a<|end", "oftext|>b", "<|endoftext|", "", ">", "<|endoftext|<|endoftext|>", "x"]
    encoded = vocabulary(tokenizer_text()).encode(pa.array(texts))
    for row, text in enumerate(texts):
        assert encoded.of(row).tolist() == library.encode(text, add_special_tokens=False).ids
