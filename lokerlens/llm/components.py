"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lokerlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component.

    ``links`` has two comparable columns, ``a`` and ``b``. Each round lets
    every node pass its smallest neighbour on, first to its larger, then to
    its smaller neighbours, until only stars remain; the number of rounds
    grows with the logarithm of the longest chain. Smallest neighbours are
    found by a map-side combined minimum, so a node with very many links does
    not gather them in one task. Nodes without links are absent.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())

    def hand_over(edges: DataFrame, lowest: DataFrame) -> DataFrame:
        return (edges.join(lowest, "a").select(F.col("b").alias("x"), F.col("m").alias("y"))
                .where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")))

    def digest(edges: DataFrame) -> tuple:
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        large = hand_over(both.where("b > a"), lowest).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = stored(hand_over(large, lowest).union(lowest.select("a", F.col("m").alias("b"))).distinct())
        if digest(small) == digest(links):
            break
        links = small
    return small.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        small.select("b", "b").distinct())
