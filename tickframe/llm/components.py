"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; the
    component is the smallest node reachable.  Links of a node to itself and
    links with a null end are ignored.

    Each round hangs the larger neighbours of every node, and then its smaller
    ones, on the smallest neighbour, so that every component shrinks to a star
    around its smallest node in a logarithmic number of rounds.  Only minima
    per node are aggregated, so a node with very many links costs one partial
    aggregate per task; no neighbour list is ever gathered.  Each round is
    checkpointed in the shared folder.
    """
    links = materialize(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("high") != F.col("low")))
        .distinct())
    seen = _signature(links)
    while seen[0]:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        hung = both.join(least, "node").where("other > node").select(
            F.col("other").alias("high"), F.least("least", "node").alias("low"))
        lowest = hung.groupBy("high").agg(F.min("low").alias("least"))
        links = materialize(
            hung.join(lowest, "high").where("low > least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(lowest.select("high", F.col("least").alias("low")))
            .distinct())
        now = _signature(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                           F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` items linked pairwise by ``a[i] - b[i]``, the smallest item
    that each can reach.  Works on one task's own links."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        if np.array_equal(low, np.maximum(label[a], label[b])):
            break
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
    return label
