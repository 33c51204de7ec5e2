"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstats.llm.exchange import saved


def components(edges: DataFrame) -> DataFrame:
    """The nodes of the edges (a, b) with the smallest node they can reach: node, component.

    Each pass points every node to its smallest neighbour, follows that one's pointer and merges what
    they join, until no edge is left between different nodes. Only minima are taken by node, so a
    node with very many edges is merged within the tasks that read them. Pointers are saved before
    they are joined: Spark then knows their size, and can deal a hub's rows to several tasks.
    """
    one_way = edges.select("a", "b").where("a <> b")
    links = saved(one_way.union(one_way.select("b", "a")).distinct())
    labels = links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    first = True
    while not links.isEmpty():
        nearest = saved(links.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        further = nearest.select(F.col("a").alias("to"), F.col("to").alias("end"))
        nearest = saved(nearest.join(further, "to").select("a", F.col("end").alias("to")))
        if first:  # every node still has a pointer of its own
            labels, first = nearest.select(F.col("a").alias("node"), F.col("to").alias("component")), False
        else:
            labels = saved(
                labels.join(nearest.withColumnRenamed("a", "component"), "component", "left")
                .select("node", F.coalesce("to", "component").alias("component")))
        links = saved(
            links.join(nearest, "a").select("b", F.col("to").alias("x"))
            .join(nearest.withColumnRenamed("a", "b"), "b").select(F.col("x").alias("a"), F.col("to").alias("b"))
            .where("a <> b").distinct())
    return labels
