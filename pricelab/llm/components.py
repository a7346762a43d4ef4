"""Connected components of a graph given as an edge table, in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Edges are rewired towards smaller nodes until each node hangs on its
    component's smallest one: first the larger neighbours of each node move to
    the node's smallest neighbour, then the smaller ones. The number of rounds
    grows with the logarithm of the graph. Each round is checkpointed in the
    shared folder, so a lost executor does not start it over. No node's
    neighbours are gathered in one place.
    """
    checkpoint_dir(edges.sparkSession)
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a > b").distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a")
        edges = (small.select("a", F.col("m").alias("b"))
                 .union(small.select("b", "m").filter("b > m")).distinct().checkpoint())
        # Edges only ever move to smaller nodes, so an unchanged sum means an unchanged graph.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now


def smallest_reachable(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest number reachable from each of 0..n-1 over the pairs (left, right)."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        label = label[label]
        if np.array_equal(label, before):
            return label
