"""Connected components of a table of links, without collecting any of it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``a``, ``b``; a component's number
    is its smallest node.

    Rounds of two steps turn every component into a star around its smallest node. First
    each node's larger neighbours are tied to its smallest neighbour, then each node and
    its smaller neighbours are tied to the smallest of them. The number of rounds grows
    with the logarithm of the longest chain. Each round is written to the shared
    checkpoint folder, so a lost executor doesn't bring earlier rounds back.
    """
    edges = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 2**40)).first()) != before:
        before = now
        ends = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = ends.groupBy("node").agg(F.min("other").alias("least"))
        ends = ends.join(least, "node").where("other > node").select(
            F.col("other").alias("high"), F.least("node", "least").alias("low"))
        lowest = ends.groupBy("high").agg(F.min("low").alias("lowest"))
        tied = ends.join(lowest, "high")
        edges = cut_lineage(tied.select(F.explode(F.array(
            F.struct("high", F.col("lowest").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("lowest").alias("low")))).alias("e"))
            .select("e.*").where("high <> low").distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())


def least_linked(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest node that each row and each column of a block of links reaches within it.

    ``links[i, j]`` tells whether nodes ``left[i]`` and ``right[j]`` are linked. Linking each
    node with its result ties the same groups together as all the links do.
    """
    none = np.iinfo(np.int64).max
    while True:
        columns = np.minimum(right, np.where(links, left[:, None], none).min(axis=0))
        rows = np.minimum(left, np.where(links, columns[None], none).min(axis=1))
        if (rows == left).all() and (columns == right).all():
            return rows, columns
        left, right = rows, columns
