"""Connected components with DataFrames, in few rounds for chains of any length.

Every round points the neighbours of each node at the least node next to it, first
those above the node and then those below it. That shortens long chains by a factor
per round, so the number of rounds grows with the logarithm of the longest chain and
needs no limit. Both steps are grouped minimums with partial aggregation and a join
that Spark can split, so a node with a third of all edges is no task of its own. The
edges of each round are checkpointed to the shared folder to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.operators.numbering import reliable_checkpoint


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): the least node reachable through ``links`` from each node that has one.

    Nodes may be of any type that Spark can order. Links with a null end, links of a node
    with itself and repeated links change nothing.
    """
    edges = reliable_checkpoint(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct())
    before, now = None, _fingerprint(edges)
    while now != before and now[0]:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        above = (edges.select(F.col("low").alias("high"), F.col("high").alias("other")).join(least, "high")
                 .select(F.col("other").alias("high"), F.least("high", "least").alias("low")).distinct())
        below = above.groupBy("high").agg(F.min("low").alias("least"))
        edges = reliable_checkpoint(
            above.join(below, "high").where(F.col("low") != F.col("least"))
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(below.withColumnRenamed("least", "low")).distinct())
        before, now = now, _fingerprint(edges)
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))


def connected_components(edges: DataFrame, entity: str, token: str) -> DataFrame:
    """(entity, component): the least entity id reachable through shared tokens.

    ``edges`` holds (entity, token) pairs. Entities without edges are absent.
    """
    pairs = reliable_checkpoint(edges.select(entity, token).distinct())
    first = pairs.groupBy(token).agg(F.min(entity).alias("first"))
    found = linked_components(pairs.join(first, token), entity, "first").withColumnRenamed("node", entity)
    return (pairs.select(entity).distinct().join(found, entity, "left")
            .select(entity, F.coalesce("component", entity).alias("component")))
