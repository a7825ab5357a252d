"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import settled


class Groups:
    """Joined sets of the numbers 0 to n-1."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = sorted((self.find(i), self.find(j)))
        self.parent[j] = i


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``, where the
    component is the smallest node reachable.  Nodes are integers.

    Each round first ties every larger neighbour of a node to the node's
    smallest neighbour, then does the same for its smaller neighbours.  Trees
    flatten into stars in a logarithmic number of rounds.  Each step is a
    grouped minimum and a join, so a node with very many links is combined
    before it is shuffled, and its join can be split.

    Self-links and repeated links are ignored; links with a null end too.  An
    empty graph gives an empty result.
    """
    a, b = F.col("a"), F.col("b")
    stars = settled(edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before, now = None, _signature(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        least = least.select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
        upper = both.where("high < low").join(least, F.col("high") == F.col("node"))
        upper = upper.select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()

        least = upper.groupBy("high").agg(F.min("low").alias("least"))
        lower = upper.join(least.withColumnRenamed("high", "node"), F.col("high") == F.col("node"))
        lower = lower.select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low"))
        stars = settled(lower.distinct())
        before, now = now, _signature(stars)
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
