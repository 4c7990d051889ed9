"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.storage import settled, stored


def _with_least(links: DataFrame) -> DataFrame:
    """Each link a-b with the least node next to a. The small table is written first, so that
    the join can split the links of a node that very many others are linked to."""
    least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "least")
    return links.join(least, "a")


@settled
def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links a-b; component is its least node.

    Alternates two steps that keep connectivity: link the larger neighbours of a node to its
    least neighbour, then link a node's smaller neighbours to the least of them. Ends when
    every node is linked to the least of its component only, after a number of rounds that
    grows with the logarithm of the size of a component.
    """
    node = F.col("a"), F.col("b")
    links = links.select(F.greatest(*node).alias("a"), F.least(*node).alias("b")).where("a != b").distinct()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = (_with_least(both).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        smaller = _with_least(stored(larger, "links"))
        links = stored(
            smaller.select("a", F.col("least").alias("b"))
            .union(smaller.where("b != least").select("b", "least")).distinct(), "links")
        was, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == was or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
