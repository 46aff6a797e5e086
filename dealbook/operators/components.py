"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.plans.store import new_run_folder


def connected(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Every node is told the least node it knows of, which tells it on in turn:
    each round links nodes to the least of their neighbours' least nodes, so
    the distance covered doubles and a chain of n nodes takes about log n
    rounds.  Each round is written to the shared folder, which ends its
    lineage.
    """
    spark = edges.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = new_run_folder(spark, "components")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    links = written(edges.where("a <> b").select("a", "b").union(edges.where("a <> b").select("b", "a")).distinct())
    names = written(links.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        # the least name among a node's neighbours, then the name that this node itself has by now
        heard = links.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("heard"))
        nearer = names.join(heard, "node").select("node", "component", F.least("component", "heard").alias("next"))
        hop = names.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        found = written(nearer.join(hop, "next").select(
            "node", F.least("next", "beyond").alias("new"), "component"))
        # a name that gives way takes all that bear it along
        moved = found.where("new < component").groupBy("component").agg(F.min("new").alias("lower"))
        if moved.isEmpty():
            return names
        names = written(found.join(moved, "component", "left").select(
            "node", F.least("new", "lower").alias("component")))
