"""Connected components of a link table, as repeated joins.

Every round replaces the links by ones to smaller neighbours (alternating
"large star" and "small star" steps), so any graph turns into stars around
each component's smallest node in a logarithmic number of rounds, with never
more links than at the start plus one per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.common import written


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Per node ``a``: the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_smallest_neighbour(both), "a").where("b > a")
                .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    smallest = _smallest_neighbour(links)
    moved = links.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal link sets."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; ``component`` is the smallest node reached.

    ``links`` has two bigint columns, the linked nodes, in any order.  Nodes
    without links are not listed.  Self links and repeats are harmless.
    """
    a, b = links.columns
    links = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                         .where("a <> b").distinct(), "links")
    state = _state(links)
    while state[0]:
        links = written(_small_star(_large_star(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
