"""Connected components of a graph given as a table of links between whole numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.stored import saved


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each node to the smallest node it reaches through them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if (new == label).all():
            outer = label != np.arange(len(nodes))
            return nodes[outer], nodes[label[outer]]
        label = new


def _star(links: DataFrame, small: bool) -> DataFrame:
    """One star step. Large: move a node's larger neighbours to its least one; small: its smaller ones."""
    if small:
        sides = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        sides = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            links.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
    least = sides.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    moved = sides.join(least, "u")
    if small:
        ends = moved.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
    else:
        ends = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return ends.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns node and component, its smallest node.

    Large and small star steps alternate until every node hangs on the smallest
    node of its component. A node with very many neighbours is only ever
    aggregated or joined, never gathered. Nodes without links do not appear; no
    links give no rows. The links are written after each round, so a lost
    executor costs one round at most.

    links: columns a and b, not null; repeated links and links to oneself count once or not at all.
    """
    links = saved(links.where("a != b").select("a", "b").distinct(), "links")
    last = None
    while True:
        state = links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if tuple(state) == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        last = tuple(state)
        links = saved(_star(_star(links, small=False), small=True), "links")
