"""The stages from documents to training sequences, on made-up texts."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dealbook.llm.texts import read

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "tur", "en", "sa", "vo"], k=rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """Documents 0-99 are good, 100-119 near copies, 200-239 toxic (by a made-up word), 300-309 too short."""
    rng = random.Random(11)
    texts = {i: prose(rng, rng.randint(60, 200)) for i in range(100)}
    texts |= {100 + i: texts[i] + " one more" for i in range(20)}
    texts |= {200 + i: f"{prose(rng, 40)} grumblix {prose(rng, 40)} grumblixen" for i in range(40)}
    texts |= {300 + i: prose(rng, 5) for i in range(10)}
    rows = [(i, t, "en", f"s{i % 4}", len(t)) for i, t in texts.items()] + [(7, texts[7], "en", "s3", 1), (None, prose(rng, 90), None, None, None), (400, None, "en", "s1", 0)]
    path = os.path.join(scratch, "pipeline")
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 300)) for i in texts if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(docs):
    return sorted(-1 if r.doc_id is None else r.doc_id for r in docs.select("doc_id").collect())


def test_stages_drop_what_they_are_for(spark, folder):
    docs = read(spark, folder, "documents")
    kept = corpus_pipeline.without_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == [i for i in ids(docs) if not 200 <= i < 300]
    kept = corpus_pipeline.of_good_quality(spark, kept, folder)
    assert kept.columns == docs.columns and ids(kept) == sorted([-1, 7, *range(120)])
    kept = corpus_pipeline.without_near_copies(spark, kept, folder)
    assert kept.columns == docs.columns and ids(kept) == [-1, *range(100)]
    mixed = corpus_pipeline.mixed(spark, kept, folder)
    assert mixed.columns == docs.columns and ids(mixed) == ids(kept)


def test_run_packs_every_kept_document(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in whole) == [-1, *range(100)]
    assert all(r.n == r.all for r in whole)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "quality rules", "near duplicates", "source mixing", "packing"]
