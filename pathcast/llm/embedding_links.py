"""Near-duplicate vectors found by lattice hashing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.llm.buckets import bucket_tasks
from pathcast.llm.graph import components, linked_nodes
from pathcast.llm.hashing import BASE, grouped, mixed, tabled
from pathcast.llm.tables import staged

TABLES = 12
# Lattices of 8 dimensions per table, and the length of a vector of length 1 in their units.
LATTICES, SCALE = 2, 1.4
# Vectors that a task compares at a time; larger buckets are cut into blocks.
BLOCK_VECTORS = 2000


def nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of an even sum (the lattice D8)."""
    near = np.rint(points)
    off = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_cells(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest point of the lattice E8, the best one of its other half, and how much farther that is.

    E8 is D8 and D8 moved by one half in all coordinates. Points are doubled, so they are whole.
    """
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    more = ((points - half) ** 2).sum(axis=1) - ((points - whole) ** 2).sum(axis=1)
    first = np.where((more >= 0)[:, None], whole, half)
    second = np.where((more >= 0)[:, None], half, whole)
    return (2 * first).astype(np.int64), (2 * second).astype(np.int64), np.abs(more)


@lru_cache(maxsize=4)
def projections(size: int) -> np.ndarray:
    """Random directions for all lattices of all tables."""
    return np.random.default_rng(11).normal(size=(size, TABLES * LATTICES * 8)) * SCALE / np.sqrt(8)


def cell_hashes(vectors: np.ndarray) -> np.ndarray:
    """Two cells per table for vectors of length 1: the home cell and the neighbour closest by."""
    moved = vectors @ projections(vectors.shape[1])
    weights = mixed(np.arange(1, 9, dtype=np.uint64) * BASE)
    out = np.zeros((len(vectors), TABLES, 2), dtype=np.uint64)
    for table in range(TABLES):
        cells = [nearest_cells(moved[:, 8 * i : 8 * i + 8]) for i in range(table * LATTICES, (table + 1) * LATTICES)]
        # The neighbour differs in the lattice where the vector is nearest to a border.
        border = np.argmin([margin for _, _, margin in cells], axis=0)
        for lattice, (first, second, _) in enumerate(cells):
            home = (first.astype(np.uint64) * weights).sum(axis=1)
            next_door = (second.astype(np.uint64) * weights).sum(axis=1)
            out[:, table, 0] = mixed(out[:, table, 0] * BASE + home)
            out[:, table, 1] = mixed(out[:, table, 1] * BASE + np.where(border == lattice, next_door, home))
    return out


def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors that can link, scaled to length 1, with their cells."""
    for batch in batches:
        sizes = batch["embedding"].map(len)
        for size, group in batch.groupby(sizes):
            vectors = np.stack(group["embedding"].to_list()).astype(np.float64)
            lengths = np.linalg.norm(vectors, axis=1)
            good = np.isfinite(lengths) & (lengths > 0)
            group, vectors = group[good], vectors[good] / lengths[good, None]
            if not size or not len(group):
                continue
            cells = cell_hashes(vectors)
            cells = mixed(cells + mixed(group["label"].to_numpy().astype(np.uint64) * BASE + np.uint64(size))[:, None, None])
            yield pd.DataFrame(
                {
                    "vec_id": group["vec_id"],
                    "print": [hashlib.blake2b(v.tobytes(), digest_size=16, salt=str(k).encode()[:16]).digest() for v, k in zip(vectors, group["label"])],
                    "vector": [v.tobytes() for v in vectors],
                    "cells": list(cells.reshape(len(group), -1).astype(np.int64)),
                }
            )


def verified_links(batches: Iterable[pd.DataFrame], cosine: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Check all pairs of each bucket by their cosine; a pair counts in the first bucket it shares."""
    for group in grouped(batches, "bucket"):
        vectors = np.stack([np.frombuffer(v) for v in group["vector"]])
        linked = vectors @ vectors.T >= cosine
        np.fill_diagonal(linked, False)
        if group["split"][0]:
            sides = group["side"]
            linked &= sides[:, None] != sides[None, :]
        a, b = np.nonzero(linked)
        cells = np.stack(group["cells"])
        table, here = int(group["band"][0]), group["hash"][0]
        seen = np.zeros(len(a), dtype=bool)
        for earlier in range(table + 1):
            for x in (2 * earlier, 2 * earlier + 1):
                for y in (2 * earlier, 2 * earlier + 1):
                    both = cells[a, x] == cells[b, y]
                    seen |= both & (cells[a, x] < here) if earlier == table else both
        a, b = a[~seen], b[~seen]
        if len(a):
            yield linked_nodes(group["node"], group["copies"], a, b)


def similar_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``, and name their groups.

    Returns one row per row of ``embeddings``: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest vec_id reachable over
    links, its own included) and ``kept`` (vec_id is component_id).

    Vectors are projected at random into several tables of E8 lattices and
    meet in the cell of the nearest lattice point or in the neighbour closest
    to them. Pairs that meet are verified in double precision; tasks return
    counts and one connection per vector, never the pairs. Equal vectors are
    one node from the start, and large cells are cut into blocks.

    Vectors that are null, zero, empty or hold a null or non-finite number, and
    those without a label, link with nothing, nor do vectors of unlike length.
    Repeated rows count as copies of each other; rows without a vec_id keep a
    null component.
    """
    source = embeddings.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    usable = source.where("vec_id is not null and label is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x))")
    found = staged(
        usable.withColumn("label", F.xxhash64("label")).mapInPandas(hashed, "vec_id long, print binary, vector binary, cells array<long>"), "vectors"
    )
    nodes = staged(found.groupBy("print").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "nodes")
    vectors = found.join(nodes, [found["print"] == nodes["print"], found["vec_id"] == nodes["node"]]).select("node", "copies", "vector", "cells")
    vectors = staged(vectors.dropDuplicates(["node"]), "distinct")
    places = vectors.select("node", F.lit(1).alias("size"), F.posexplode("cells").alias("place", "hash"))
    places = places.select("node", "size", F.floor(F.col("place") / 2).cast("int").alias("band"), "hash").distinct()
    checked = (
        bucket_tasks(places, BLOCK_VECTORS)
        .join(vectors, "node")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(
            lambda batches: tabled(verified_links(batches, cosine), ["node", "links", "root"]), "node long, links long, root long"
        )
    )
    checked = staged(checked, "links")
    labels = components(checked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    classes = nodes.join(links, "node", "left").join(labels, "node", "left")
    classes = found.select("vec_id", "print").join(classes, "print").groupBy("vec_id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.min(F.coalesce("component", "node")).alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return source.select("vec_id").join(classes, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
