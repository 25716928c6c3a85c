"""Similarity join of texts on their word n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.llm.buckets import bucket_tasks
from pathcast.llm.graph import components, linked_nodes
from pathcast.llm.hashing import grouped, mixed, shingle_sets, tabled, text_blocks
from pathcast.llm.tables import staged

# Shingles and texts that a task compares at a time; larger buckets are cut into blocks.
BLOCK_SHINGLES, BLOCK_TEXTS = 1_000_000, 2000


def band_count(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` minimum hashes that find a pair at ``similarity`` with probability ``recall``."""
    return ceil(log(1 - recall) / log(1 - similarity**rows))


def signatures(batches: Iterable[pd.DataFrame], words: int, bands: int, rows: int) -> Iterator[pd.DataFrame]:
    """Shingle set and band hashes of every text that has a word."""
    random = np.random.default_rng(7)
    factors = random.integers(1, 2**32, (bands * rows, 2), dtype=np.uint32) | np.uint32(1)
    for block, texts in text_blocks(batches):
        shingles, sizes = shingle_sets(texts, words)
        full = np.flatnonzero(sizes)
        if not len(full):
            continue
        ends = np.cumsum(sizes[full])
        starts = ends - sizes[full]
        hashes = np.zeros((bands, len(full)), dtype=np.uint64)
        for i, (factor, offset) in enumerate(factors):
            moved = shingles * factor
            moved ^= moved >> np.uint32(15)
            moved *= offset
            hashes[i // rows] = mixed(hashes[i // rows] + np.minimum.reduceat(moved, starts) + np.uint64(1))
        yield pd.DataFrame(
            {
                "doc_id": block["doc_id"].to_numpy()[full],
                "shingles": [shingles[s:e].tobytes() for s, e in zip(starts, ends)],
                "bands": list(hashes.T.astype(np.int64)),
            }
        )


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two of ``sets`` share."""
    sizes = [len(s) for s in sets]
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = times[column] > 1
    row, column = row[common], (np.cumsum(times > 1) - 1)[column[common]]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 2048
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        start, end = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - first)), dtype=np.float32)
        part[row[start:end], column[start:end] - first] = 1
        out += part @ part.T
    return out


def verified_links(batches: Iterable[pd.DataFrame], similarity: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Check all pairs of each bucket on their full shingle sets.

    A pair that meets in several bands counts in the first of them only, and
    repeated rows count once. Yields for each linked text how many documents it
    links to here, and the smallest text it is connected to.
    """
    for group in grouped(batches, "bucket"):
        first = np.unique(group["node"], return_index=True)[1]
        group = {name: column[first] for name, column in group.items()}
        sets = [np.frombuffer(s, dtype=np.uint32) for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets], dtype=np.float32)
        shared = shared_counts(sets)
        linked = shared >= np.float32(similarity) * (sizes[:, None] + sizes[None, :] - shared) - np.float32(1e-3)
        np.fill_diagonal(linked, False)
        sides = group["side"]
        if group["split"][0]:
            linked &= sides[:, None] != sides[None, :]
        bands = np.stack(group["bands"])
        for earlier in bands.T[: int(group["band"][0])]:
            linked &= earlier[:, None] != earlier[None, :]
        a, b = np.nonzero(linked)
        if not len(a):
            continue
        yield linked_nodes(group["node"], group["copies"], a, b)


def comparisons(texts: DataFrame) -> DataFrame:
    """Deal the texts of every bucket to tasks that hold few shingles and few texts.

    A task keeps a number for each two of its texts, so a short text takes as
    much of a block as its share of ``BLOCK_TEXTS``.
    """
    block = 4 * BLOCK_SHINGLES
    size = F.greatest(F.length("shingles"), F.lit(block // BLOCK_TEXTS))
    return bucket_tasks(texts.select("node", size.alias("size"), F.posexplode("bands").alias("band", "hash")), block)


def similar_documents(
    documents: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.9995, rows: int = 5
) -> DataFrame:
    """Find the documents whose sets of word n-grams are similar, and their groups.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``similarity``. Returns one row per
    document: ``doc_id``, ``n_links`` (other documents linked directly) and
    ``class_id`` (smallest doc_id reachable over links, its own included).

    Minimum hashes are cut into as many bands of ``rows`` as the target
    ``recall`` at the threshold needs. Texts with equal sets are one node from
    the start. Nodes that agree in a band meet in a bucket, where each pair is
    verified on the full sets; buckets of the same members are checked once,
    and large ones are cut into blocks whose pairs go to separate tasks. Tasks
    return counts and one connection per text, never the pairs.

    A document of fewer than ``words`` words is one shingle. Null, empty and
    wordless texts link with nothing. Rows that share a doc_id count as one
    document; rows without one keep a null class. Other columns are ignored.
    """
    bands = band_count(similarity, recall, rows)
    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = source.where("doc_id is not null").mapInPandas(
        lambda batches: signatures(batches, words, bands, rows), "doc_id long, shingles binary, bands array<long>"
    )
    signed = staged(signed.withColumn("print", F.unhex(F.md5("shingles"))), "shingles")
    nodes = signed.groupBy("print").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    nodes = staged(nodes, "nodes")
    texts = signed.join(nodes, [signed["print"] == nodes["print"], signed["doc_id"] == nodes["node"]]).select(
        "node", "copies", "shingles", "bands"
    )
    texts = staged(texts, "texts")

    checked = (
        comparisons(texts)
        .join(texts, "node")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(
            lambda batches: tabled(verified_links(batches, similarity), ["node", "links", "root"]), "node long, links long, root long"
        )
    )
    checked = staged(checked, "links")
    labels = components(checked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        nodes.join(links, "node", "left")
        .join(labels, "node", "left")
        .select(
            "print",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    found = signed.select("doc_id", "print").join(classes, "print").groupBy("doc_id").agg(F.max("links").alias("links"), F.min("component").alias("component"))
    return source.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "doc_id").alias("class_id"),
    )
