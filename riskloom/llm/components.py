"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import Staging


def components(links: DataFrame, staging: Staging) -> DataFrame:
    """``node, component`` for every node in ``links`` (a, b): the smallest node reachable from it.

    In each round every node joins the neighbour of smallest hash, or itself,
    and links are redrawn between what is left. A constant share of the nodes
    goes each time, whatever the shape of the graph, so the number of rounds
    grows with the logarithm of its size. Minima are taken before rows are
    shuffled, so a node with very many links is no burden to one task. The
    links are counted to know when to stop; nothing else reaches the driver.
    """
    def rank(node: str):
        return F.struct(F.xxhash64(node).alias("h"), F.col(node).alias("v"))

    edges = staging.write(links.filter("a <> b").select("a", "b").distinct(), "edges")
    both = edges.select("a").union(edges.select("b")).distinct()
    owner = staging.write(both.select(F.col("a").alias("node"), F.col("a").alias("root")), "roots")
    while not edges.isEmpty():
        ways = edges.union(edges.select("b", "a"))
        near = ways.groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b"))
        step = staging.write(near.select(F.col("a").alias("old"), F.least(rank("a"), rank("b"))["v"].alias("new")), "step")
        owner = staging.write(owner.join(step, owner["root"] == step["old"], "left")
                              .select("node", F.coalesce("new", "root").alias("root")), "roots")
        a, b = step.toDF("a", "a2"), step.toDF("b", "b2")
        moved = edges.join(a, "a").join(b, "b").select(F.col("a2").alias("a"), F.col("b2").alias("b"))
        edges = staging.write(moved.filter("a <> b").distinct(), "edges")
    smallest = owner.groupBy("root").agg(F.min("node").alias("component"))
    return owner.join(smallest, "root").select("node", "component")
