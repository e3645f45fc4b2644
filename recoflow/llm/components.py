"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoflow.llm.common import saved


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a bigint, b bigint) with the smallest node it is linked to.

    Returns (node, component) for every node with an edge to another one; no edges give no rows.
    Each round hangs the neighbours of every node on its smallest neighbour, first the larger
    neighbours, then the smaller ones, until each component is a star.  The rounds grow with the
    logarithm of a component's size.  Only ids are shuffled, minima are combined before the shuffle,
    and each round is written, so no component is ever gathered in one place.
    """
    now = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a <> b").distinct(), "edges")
    state = _state(now)
    while state[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        now = saved(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "edges")
        before, state = state, _state(now)
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
