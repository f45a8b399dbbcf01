"""Connected groups of a link table of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tables import checkpointed


def _lowest(pairs: DataFrame) -> DataFrame:
    """The lowest neighbour of each node, or the node itself where that is lower still."""
    return pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _towards_larger(pairs: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's lowest neighbour."""
    both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    moved = both.where("b > a").join(_lowest(both), "a")
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _towards_smaller(pairs: DataFrame) -> DataFrame:
    """Tie a node and all its smaller neighbours to the lowest of them."""
    low = _lowest(pairs)
    moved = pairs.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def _settled(pairs: DataFrame) -> bool:
    """Whether every node is either tied to one other node, or has only nodes tied to it."""
    ends = pairs.select(F.explode(F.expr("array(struct(a as node, 1 as tied), struct(b as node, 0 as tied))")).alias("end"))
    roles = ends.groupBy("end.node").agg(F.sum("end.tied").alias("ties"), F.min("end.tied").alias("only_tied"))
    return roles.where("ties > 1 or ties > only_tied").isEmpty()


def connected_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, root) for every linked node; root is the lowest node that it can reach.

    ``links`` holds pairs of comparable, non-null nodes in any direction, with
    repeats and self-links allowed. Each step keeps at most one row per link
    and stores it in the shared folder; the number of steps grows with the
    logarithm of the longest chain. Links and groups stay on the executors.
    """
    high, low = F.greatest(left, right), F.least(left, right)
    pairs = checkpointed(links.where(F.col(left) != F.col(right)).select(high.alias("a"), low.alias("b")).distinct())
    while not _settled(pairs):
        pairs = checkpointed(_towards_smaller(_towards_larger(pairs)))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
