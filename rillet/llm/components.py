"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rillet.session import new_work_dir


def _stored(df: DataFrame, folder: str) -> DataFrame:
    """Cut the lineage by writing to the shared work folder and reading back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    ``larger`` moves the larger neighbours only; otherwise the smaller ones and the node
    itself move. Minima are partial aggregates and the join can be split by key, so a node
    with very many neighbours does not gather them in one task.
    """
    if larger:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    moved = near.join(lowest, "a")
    if larger:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            lowest.select("a", F.col("root").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected edges ``(a, b)``; root is the smallest node.

    Alternates large-star and small-star steps until the edges no longer change. Each round is
    stored in the shared work folder, so a lost executor costs one round. Nodes without an
    edge to another node are not returned.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    now = _stored(edges.select("a", "b").where("a <> b").distinct(), f"{folder}/0")
    seen, step = None, 0
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct())
        seen, step = mark, step + 1
        now = _stored(_star(_star(now, True), False), f"{folder}/{step}")
