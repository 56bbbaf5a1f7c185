"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.llm.storage import discard, staged


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _nearest_to_least(links: DataFrame, both: DataFrame) -> DataFrame:
    """Link each neighbour in ``links`` (a, b) to the least node around ``a`` in ``both``."""
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its least node.

    Nodes are re-linked to ever smaller nodes, alternately over their larger
    and their smaller neighbours, until each component is a star around its
    least node.  No step gathers a node's neighbours, so hubs are only a
    matter of skewed joins, and the number of rounds grows with the logarithm
    of a component's size.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = staged(links, "links")
    before = _state(links)
    while before[0]:
        turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        large = _nearest_to_least(turned, links.union(turned)).where("a != b").distinct()
        small = _nearest_to_least(large, large)
        kept = large.groupBy("a").agg(F.min("b").alias("b"))
        former, links = links, staged(small.union(kept).where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        discard(former)
        after = _state(links)
        if after == before:
            break
        before = after
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
