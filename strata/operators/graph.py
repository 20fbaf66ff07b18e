"""Connected components of a graph of links, without holding a component in one task.

Each round points nodes at the smallest node of their neighbourhood, first the larger
neighbours and then the smaller ones, until every component is a star around its
smallest node.  The number of rounds grows with the logarithm of the longest chain,
and the loop ends when a round changes nothing.  Rounds are joins and map-side
combined minima; the links are checkpointed each round to the cluster's checkpoint
folder, so a lost executor costs one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir

#: Links that one task reads at the start of a round.  Later rounds have few links, and many
#: near-empty tasks would each write shuffle files of their own.
LINKS_PER_TASK = 500_000


def _with_smallest(links: DataFrame) -> DataFrame:
    """Add ``m``, the smallest of ``a`` and all its ``b`` values, to each link."""
    smallest = links.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.min("a")).alias("m"))
    return links.join(smallest, F.col("a") == F.col("n")).select("a", "b", "m")


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; ``component`` is the smallest node that
    can be reached from it.  Links with a NULL end are ignored; a node linked only to
    itself is its own component."""
    shared_dir(links.sparkSession)  # makes sure a checkpoint folder is set
    ends = links.select(F.col(a).alias("x"), F.col(b).alias("y")).filter("x IS NOT NULL AND y IS NOT NULL")
    current = ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().checkpoint()
    single = current.filter("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    current = current.filter("a > b")
    state = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            break
        state = seen
        current = current.coalesce(max(1, math.ceil(seen[0] / LINKS_PER_TASK)))
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = _with_smallest(larger)
        current = (
            smaller.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smaller.select("a", F.col("m").alias("b")))
            .distinct()
            .checkpoint()
        )
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    linked = stars.unionByName(roots)
    return linked.unionByName(single.join(linked, "node", "left_anti"))


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """(node, component) for every node of ``memberships``, rows that each put a node in a
    group: nodes of one group are connected.  ``component`` is the smallest node of the
    node's component.  Each node is linked to its group's smallest, never to all."""
    rows = memberships.select(F.col(node).alias("x"), F.col(group).alias("g")).filter("x IS NOT NULL").distinct()
    hubs = rows.filter("g IS NOT NULL").groupBy("g").agg(F.min("x").alias("y"))
    links = rows.join(hubs, "g", "left").select("x", F.coalesce("y", "x").alias("y"))
    found = linked_components(links, "x", "y")
    return found.select(F.col("node").alias(node), "component")
