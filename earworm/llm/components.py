"""Connected components of links between documents, by alternating stars.

Each pass hooks every neighbour of a node to the smallest node around it, first
for the larger neighbours and then for the smaller ones, until all links point from
a node to the smallest of its component. A pass is two grouped minimums and two
joins, so no component is ever gathered in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earworm.llm.tables import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    around = _both_ways(links)
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (around.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from larger to smaller nodes."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    hooked = links.join(least, "a")
    return (hooked.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())


def smallest_linked(links: DataFrame) -> DataFrame:
    """For every node on a link but the smallest of each component: ``node`` and ``component``, that smallest node.

    ``links`` has the longs ``a`` and ``b``; direction, repeats and links of a node to itself do not matter.
    """
    links = saved(links.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == mark or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = tuple(state)
        links = saved(_small_star(_large_star(links)), "links")


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as the links a-b, with one link from every node to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[left], least[right])
        if (least[left] == low).all() and (least[right] == low).all():
            break
        np.minimum.at(least, left, low)
        np.minimum.at(least, right, low)
        least = least[least]
    hooked = least != np.arange(len(nodes))
    return nodes[hooked], nodes[least[hooked]]
