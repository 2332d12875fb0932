"""Connected components of a graph kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldvault.llm.tables import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (``a``, ``b``).

    Every node joins the first of its neighbours, and the graph of the joined
    nodes is treated the same way until no edge is left.  Most rounds go by id,
    which finishes stars around their smallest node at once; every second
    round from the third on goes by a new random order, so that long chains
    shrink by a constant share.  Every round is written and never computed again.
    """
    edges = staged(edges.where("a <> b").distinct(), "edges")
    labels = None
    turn = 0
    while labels is None or not edges.isEmpty():
        order = F.struct(F.xxhash64(F.lit(turn), "b") if turn and turn % 2 == 0 else F.lit(0).cast("long"), F.col("b"))
        around = edges.union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b")).toDF("a", "b")
        joined = staged(around.groupBy(F.col("a").alias("node")).agg(F.min(order)["b"].alias("head")), "joined")
        heads = joined.select(F.col("node").alias("n2"), F.col("head").alias("h2"))
        edges = staged(
            edges.join(joined, F.col("a") == F.col("node")).join(heads, F.col("b") == F.col("n2"))
            .where("head <> h2").select(F.least("head", "h2").alias("a"), F.greatest("head", "h2").alias("b")).distinct(), "edges")
        if labels is None:
            labels = joined
        else:
            labels = labels.join(heads, F.col("head") == F.col("n2"), "left").select("node", F.coalesce("h2", "head").alias("head"))
        turn += 1
    if turn == 1:
        return labels.withColumnRenamed("head", "component")
    labels = staged(labels, "labels")
    least = labels.groupBy(F.col("head").alias("h")).agg(F.min("node").alias("component"))
    return labels.join(least, F.col("head") == F.col("h")).select("node", "component")
