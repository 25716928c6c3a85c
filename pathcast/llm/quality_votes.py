"""Quality of texts by the votes of their nearest labelled neighbours."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.llm.hashing import text_blocks, word_hashes
from pathcast.llm.tables import staged

# Three bytes in a row are counted in this many buckets; one more counts repeated words.
BUCKETS = 4096
TERMS = BUCKETS + 1
# Texts whose counts or similarities a task holds at a time.
ROWS = 500


def repeated_words(texts: list[bytes]) -> np.ndarray:
    """Share of the words in each text that equal both words before them."""
    words, sizes = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    same = (words[2:] == words[1:-1]) & (words[2:] == words[:-2]) & (owner[2:] == owner[:-2])
    return np.bincount(owner[2:][same], minlength=len(texts)) / np.maximum(sizes, 1)


def term_shares(texts: list[bytes]) -> np.ndarray:
    """Shares of the byte triples in each text and of its repeated words, damped so that frequent ones do not drown the rest.

    Case, digits and punctuation count, as it is by them that junk differs from prose.
    """
    sizes = np.array([len(t) for t in texts])
    letters = np.frombuffer(b"".join(texts) + b"\0\0", dtype=np.uint8).astype(np.uint32)
    mixed = (letters[:-2] * 65_537 + letters[1:-1] * 257 + letters[2:]) * np.uint32(2_654_435_769) >> np.uint32(20)
    owner = np.repeat(np.arange(len(texts)), sizes)
    # A triple that reaches into the next text is no triple of this one.
    inside = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(owner)) > 2
    counts = np.bincount(owner[inside] * BUCKETS + mixed[inside], minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)
    shares = np.column_stack([counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), repeated_words(texts)])
    return np.sqrt(shares).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def latent_space(counts: np.ndarray, dimensions: int) -> np.ndarray:
    """Weights of the terms, and the main directions of the weighted texts (latent semantic analysis)."""
    rare = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
    table = unit(counts * rare)
    # The directions come from a random projection that is sharpened twice, which is enough for a few dozen.
    basis = np.random.default_rng(1).normal(size=(TERMS, min(dimensions + 10, *table.shape))).astype(np.float32)
    for _ in range(3):
        basis = np.linalg.qr(table.T @ (table @ basis))[0]
    turned = np.linalg.svd(table @ basis, full_matrices=False)[2]
    return (rare[:, None] * (basis @ turned.T)[:, :dimensions]).astype(np.float32)


def voted(batches: Iterable[pd.DataFrame], space: np.ndarray, known: np.ndarray, labels: np.ndarray, neighbours: int) -> Iterator[pd.DataFrame]:
    """Mean label of the nearest labelled texts, weighted by their cosine; nearer ones count much more."""
    share = labels.mean()
    nearest = min(neighbours, len(labels))
    for block, texts in text_blocks(batches):
        scores = []
        for start in range(0, len(texts), ROWS):
            cosine = unit(term_shares(texts[start : start + ROWS]) @ space) @ known.T
            places = np.argpartition(-cosine, nearest - 1, axis=1)[:, :nearest]
            weights = np.maximum(np.take_along_axis(cosine, places, axis=1), 0) ** 8
            # One vote in a thousand goes to the share of all texts, which decides where nothing is near.
            scores.append(((weights * labels[places]).sum(axis=1) + 0.001 * share) / (weights.sum(axis=1) + 0.001))
        yield pd.DataFrame({"key": block["key"].to_numpy(), "score": np.concatenate(scores).astype(float)})


def held_out(column: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: one in three, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(
    documents: DataFrame, labels: DataFrame, max_labels: int = 4000, dimensions: int = 64, neighbours: int = 15
) -> DataFrame:
    """Score every document's quality by the labels of the most similar labelled documents.

    Returns per row of ``documents``: ``doc_id``, ``held_out`` (its label was
    not used), ``score`` (0 to 1, higher: quality 1 is likelier) and
    ``predicted`` (1 from 0.5 on).

    At most about ``max_labels`` labelled documents, chosen by a hash of their
    id, span a latent space of byte triples and repeated words. Their vectors and labels, of that
    bounded size, go to every task. There each document is projected into the
    space and compared with all of them, block by block: the cosines are exact,
    and the ``neighbours`` nearest vote with weights by similarity. A document
    does not vote on itself unless its label was learned.

    Null and empty texts, and those near to nothing, get the share of quality 1
    among the labels. Repeated rows are scored alike. Null labels and labels of
    unknown documents are ignored; of several labels for a document the lowest
    counts. Without any label the score is 0.5. A row without a doc_id is scored
    but never learned from. Other columns are ignored.
    """
    rated = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min(F.col("quality").cast("int")).alias("quality"))
    rated = rated.where(~held_out())
    share = min(1.0, max_labels / max(rated.count(), 1))
    rated = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # About max_labels rows of two numbers, so small enough for every task.
    learned = documents.select("doc_id", "text").join(F.broadcast(rated), "doc_id").dropDuplicates(["doc_id"])
    sample = staged(learned.select("quality", "text").mapInPandas(counted, "quality int, counts binary"), "labelled").toPandas()
    # Ids travel as text: a null among whole numbers would turn them into floating point.
    rows = documents.select(F.col("doc_id").cast("string").alias("key"), F.col("text").cast("string"))
    if len(sample):
        counts = np.stack([np.frombuffer(c, dtype=np.float16) for c in sample["counts"]]).astype(np.float32)
        space = latent_space(counts, dimensions)
        known, marks = unit(counts @ space), sample["quality"].to_numpy().astype(float)
        scored = rows.mapInPandas(lambda batches: voted(batches, space, known, marks, neighbours), "key string, score double")
    else:
        scored = rows.select("key", F.lit(0.5).alias("score"))
    doc_id = F.col("key").cast(documents.schema["doc_id"].dataType).alias("doc_id")
    return scored.select(doc_id, held_out("key").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The terms of the labelled texts, in half precision."""
    for block, texts in text_blocks(batches):
        for start in range(0, len(texts), ROWS):
            counts = term_shares(texts[start : start + ROWS]).astype(np.float16)
            yield pd.DataFrame({"quality": block["quality"].iloc[start : start + ROWS].to_numpy(), "counts": [c.tobytes() for c in counts]})
