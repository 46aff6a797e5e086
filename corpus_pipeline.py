"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with the same columns; the last returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.functions.joins import broadcast_if_small
from dealbook.llm.mixing import mix_sources
from dealbook.llm.packing import pack
from dealbook.llm.quality_rules import judge
from dealbook.llm.similar_documents import group_similar
from dealbook.llm.texts import read, stored
from dealbook.llm.token_counts import tokenizer_text
from dealbook.llm.toxicity import LIMIT, trained, with_score


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that aren't toxic, by a model learnt from those with labels."""
    model = trained(docs, read(spark, folder, "labels"))
    return with_score(docs, model, name="_toxicity").filter(F.col("_toxicity") < LIMIT).drop("_toxicity")


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules and whose source does."""
    return judge(docs, name="_quality").filter("_quality.kept").drop("_quality")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones: that with the least id.

    Similar texts share 80 % of their distinct shingles of five words.
    Of rows that share an id one stays; rows without an id stay as they are.
    """
    first = F.max(F.col("doc_id") == F.col("component_id")).alias("first")
    groups = group_similar(docs, words=5, threshold=80).filter("doc_id is not null")
    other = stored(groups.groupBy("doc_id").agg(first, F.count("*").alias("n")).filter("not first or n > 1"), "copies")
    kept = docs.join(broadcast_if_small(other.select("doc_id")), "doc_id", "left_anti")
    again = other.filter("first").select("doc_id")      # ids of several rows
    if again.isEmpty():
        return kept
    return kept.unionByName(docs.join(broadcast_if_small(again), "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in the order that mixes their sources evenly."""
    placed = mix_sources(docs, name="_slot")
    return placed.repartitionByRange("_slot").sortWithinPartitions("_slot").drop("_slot")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents' tokens in training sequences, which follow the order in which ``docs`` was written.

    Spark reads files by size, so their rows are first put back in order.
    """
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    # part files are numbered, with more digits from the 100,000th on
    placed = docs.select("*", F.struct(F.length(file), file, row).alias("_written"))
    return pack(placed.repartitionByRange("_written").sortWithinPartitions("_written"), tokenizer_text())


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", of_good_quality),
    ("near duplicates", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a table folder; each result is written and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
