"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with a node of its component.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    self-links do not matter, and a null end is ignored. Returns
    ``(node, root)``, one row per node with a link to another node; nodes
    share a root exactly when a chain of links joins them.

    Each pass lets every node point at the neighbour (or itself) with the
    smallest hash of that pass, then contracts the graph along the
    pointers. The fresh random order halves long chains as well as stars,
    so the passes grow with the logarithm of the number of nodes. Nothing is
    collected: neighbour minima combine before the shuffle, and every join
    reads stored tables, whose hot keys adaptive execution splits.
    """
    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    nodes = None
    step = 0
    while not edges.isEmpty():
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.lit(step), c).alias("h"), c.alias("to"))
        best = both.groupBy("a").agg(F.min(order(F.col("b"))).alias("best"))
        own = order(F.col("a"))
        pointers = stored(best.select(F.col("a").alias("at"), F.least("best", own)["to"].alias("to")), "pointers")
        if nodes is None:
            nodes = pointers.select(F.col("at").alias("node"), F.col("to").alias("root"))
        else:
            moved = nodes.join(pointers, F.col("root") == F.col("at"), "left")
            nodes = stored(moved.select("node", F.coalesce("to", "root").alias("root")), "roots")
        for end in ("a", "b"):
            edges = edges.join(pointers, F.col(end) == F.col("at")).drop(end, "at").withColumnRenamed("to", end)
        edges = stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    if nodes is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    return nodes
