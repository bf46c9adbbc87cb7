"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.llm.common import stored


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the smallest node it reaches.

    Every round hooks each root to its smallest neighbour and then halves all paths, so the number
    of rounds grows with the logarithm of the longest path. Rounds end when no edge joins two roots.
    """
    edges = stored(edges.where("a <> b").select("a", "b"), "edges")
    roots = stored(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node")), "roots")
    between = edges
    while not between.isEmpty():
        both = between.union(between.select("b", "a"))
        hook = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("from"), F.least("a", "b").alias("to")), "hooks")
        while True:
            further = hook.select(F.col("from").alias("to"), F.col("to").alias("next"))
            jumped = stored(hook.join(further, "to").select("from", F.col("next").alias("to"), (F.col("to") > F.col("next")).alias("moved")), "hooks")
            hook = jumped.select("from", "to")
            if jumped.where("moved").isEmpty():
                break
        moves = hook.select(F.col("from").alias("root"), "to")
        roots = stored(roots.join(moves, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
        ends = hook.select(F.col("from").alias("b"), F.col("to").alias("d"))
        between = stored(between.join(hook.select(F.col("from").alias("a"), F.col("to").alias("c")), "a").join(ends, "b")
                         .where("c <> d").select(F.col("c").alias("a"), F.col("d").alias("b")).distinct(), "edges")
    return roots
