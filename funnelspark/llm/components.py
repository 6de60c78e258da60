"""Connected components of a large graph by randomised contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    In each round a node joins the neighbour, or itself, that comes first, follows it to where that one goes,
    and edges inside a joined group go. At first the nodes with the most neighbours come first, so stars end
    in one round; later a hash of the round decides. The number of groups then falls by a constant factor
    on average, so the rounds grow with the logarithm of the graph, whatever its shape.
    Groups are summed up before they are shuffled, and joins are between stored tables, so Spark can
    split them at a node with very many neighbours. Loops and repeated edges do no harm.
    """
    edges = stored(edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")), "edges")
    for k in count():
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(
            F.col("b").alias("a"), F.col("a").alias("b")), F.struct("a", F.col("a").alias("b")), F.struct(
            F.col("b").alias("a"), "b"))).alias("e")).select("e.a", "e.b")
        order = [F.xxhash64(F.lit(k), "b"), F.col("b")]
        if not k:
            both = both.join(stored(both.groupBy(F.col("a").alias("b")).agg(F.count("*").alias("known")), "neighbours"), "b")
            order = [-F.col("known"), *order]
        joins = stored(both.groupBy("a").agg(F.min(F.struct(*order))["b"].alias("to")), "joins")
        further = joins.select(F.col("a").alias("to"), F.col("to").alias("further"))
        joins = stored(joins.join(further, "to").select("a", F.col("further").alias("to")), "joins")
        groups = stored(groups.join(joins, groups["component"] == joins["a"], "left").select(
            "node", F.coalesce("to", "component").alias("component")), "groups") if k else joins.toDF("node", "component")
        for end in ("a", "b"):
            edges = edges.join(joins.select(F.col("a").alias(end), "to"), end).drop(end).withColumnRenamed("to", end)
        edges = stored(edges.filter("a <> b").select("a", "b"), "edges")
        if edges.isEmpty():
            break
    smallest = groups.groupBy("component").agg(F.min("node").alias("smallest"))
    return groups.join(smallest, "component").select("node", F.col("smallest").alias("component"))
