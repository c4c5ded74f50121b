"""Connected components of a large table of links, by alternating star rounds.

A round links every node's larger neighbours, then its smaller ones, to its
least neighbour. Stars of nodes around their component's least node remain,
after a number of rounds that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.session import materialize


def large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    joined = both.join(least, "node").where("near > node")
    return joined.select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's least node) for every node of ``links`` that isn't itself a root.

    ``links`` has two columns of numbers, one row per link in any direction;
    repeated links, links of a node to itself and nulls change nothing.
    """
    a, b = links.columns
    state = materialize(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    mark = before = None
    while mark is None or mark != before:
        before = mark
        state = materialize(small_star(large_star(state)), "links")
        mark = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    return state.select(F.col("high").alias("node"), F.col("low").alias("root"))
