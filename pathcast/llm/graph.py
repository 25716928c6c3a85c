"""Connected components, of one task's links and of a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.session import checkpoint_dir


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``size`` points over links ``a``-``b``."""
    roots = np.arange(size)
    while len(a):
        low = np.minimum(roots[a], roots[b])
        if (low == roots[a]).all() and (low == roots[b]).all():
            break
        np.minimum.at(roots, a, low)
        np.minimum.at(roots, b, low)
        roots = roots[roots]
    return roots


def linked_nodes(nodes: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Columns (node, links, root) for the nodes that a link (a, b) starts from.

    ``links`` counts the rows it links to, copies included, and ``root`` is the
    smallest node it is connected to. Links are given in both directions.
    """
    order = np.argsort(nodes, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    roots = local_roots(len(nodes), rank[a], rank[b])
    links = np.bincount(a, weights=copies[b], minlength=len(nodes)).astype(np.int64)
    some = np.flatnonzero(links)
    return nodes[some], links[some], nodes[order][roots[rank[some]]]


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two long columns ``a`` and ``b``. Returns ``node`` and
    ``component`` for every node that is not itself the smallest. Alternates
    large-star and small-star steps: each hangs neighbours on the smallest one
    they know, until all links are stars. Every step is a grouped minimum and
    an equi-join, so a node with very many neighbours can be split, and the
    links after each round are checkpointed to the shared folder.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = mark
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        hung = links.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = hung.union(lowest).distinct().checkpoint()
