"""Token counts of documents under a byte-pair vocabulary."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from dealbook.llm.byte_pairs import vocabulary
from dealbook.llm.texts import map_texts, read

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_text(path: str | None = None) -> str:
    """A tokenizer file's text; the default is byte_bpe_50k.json in $TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text("utf-8")


def count_tokens(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text",
                 limit: int = 512) -> DataFrame:
    """Per row: its id, ``n_bytes``, ``n_tokens`` and whether those exceed ``limit``.

    ``tokenizer`` is the text of a byte-level BPE file. No begin or end token
    is counted; a special token's string in a text counts as that one token.
    Null and empty texts have 0 tokens. Other columns are ignored, and
    repeated rows stay repeated.
    """
    def counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = vocabulary(tokenizer).encode(batch["t"]).counts()
        size = pc.fill_null(pc.binary_length(batch["t"]), 0).cast(pa.int64())
        return pa.record_batch([batch["i"], size, pa.array(tokens, pa.int64()), pa.array(tokens > limit)],
                               [id, "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(docs[id].alias("i"), docs[text].cast("string").alias("t"))
    return map_texts(rows, "t", counts,
                     f"`{id}` {docs.schema[id].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, to plan training windows and budgets."""
    return count_tokens(read(spark, folder, "documents"), tokenizer_text())
