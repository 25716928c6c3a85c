"""Benchmark passages found in documents through a positional inverted index."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.llm.hashing import WORD_BYTES, text_blocks
from pathcast.llm.tables import map_rows

# The test items are sent to the tasks in blocks of at most this much text.
ITEM_BLOCK_BYTES = 16_000_000
# Postings that are intersected at a time.
BATCH_POSTINGS = 1_000_000
# Keeps only word bytes, in lower case, and turns all others into spaces.
TO_WORDS = bytes(b or ord(" ") for b in WORD_BYTES.tolist())


class Phrases(NamedTuple):
    """The distinct test phrases of one length, a row of term numbers each, and pairs of phrase and item sorted by phrase."""

    terms: np.ndarray
    owners: np.ndarray


def test_phrases(texts: list[bytes], window: int) -> tuple[dict[bytes, int], list[Phrases]]:
    """Number the terms of the test texts and cut each text into windows.

    A text of fewer words than ``window``, but not none, is one phrase.
    """
    vocabulary: dict[bytes, int] = {}
    by_length: dict[int, tuple[list, list]] = {}
    for item, text in enumerate(texts):
        terms = [vocabulary.setdefault(w, len(vocabulary)) for w in text.translate(TO_WORDS).split()]
        size = min(window, len(terms))
        for start in range(len(terms) - size + 1 if size else 0):
            rows, owners = by_length.setdefault(size, ([], []))
            rows.append(terms[start : start + size])
            owners.append(item)
    found = []
    for rows, owners in by_length.values():
        terms, phrase = np.unique(np.array(rows, dtype=np.int64), axis=0, return_inverse=True)
        found.append(Phrases(terms, np.unique(np.stack([phrase.ravel(), owners], axis=1), axis=0)))
    return vocabulary, found


class PositionalIndex:
    """Postings of the test terms in one block of documents.

    ``postings[first[t]:first[t + 1]]`` are the ascending positions of term ``t``.
    Positions run on through the block, with a gap after each document.
    """

    def __init__(self, texts: list[bytes], vocabulary: dict[bytes, int], gap: int):
        words = [text.translate(TO_WORDS).split() for text in texts]
        self.sizes = np.array([len(w) for w in words], dtype=np.int64)
        self.starts = np.cumsum(self.sizes + gap) - self.sizes - gap
        unknown = len(vocabulary)
        self.terms = np.full(int((self.sizes + gap).sum()), unknown, dtype=np.int64)
        for start, found in zip(self.starts, words):
            self.terms[start : start + len(found)] = [vocabulary.get(w, unknown) for w in found]
        known = np.flatnonzero(self.terms != unknown)
        self.postings = known[np.argsort(self.terms[known], kind="stable")]
        self.first = np.searchsorted(self.terms[self.postings], np.arange(unknown + 1))

    def near(self, terms: np.ndarray, slack: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (phrase, start) where a phrase occurs, some phrases at a time.

        Starts from the postings of each phrase's rarest term, shifted by its
        offset, and keeps those that the postings of the next rarer terms
        confirm. With ``slack``, a term may stand up to that many words from its place.
        """
        lengths = np.diff(self.first)[terms].min(axis=1)
        # Phrases without postings are done; the others share out the postings to look at.
        some = np.flatnonzero(lengths)
        part = np.cumsum(lengths[some]) // BATCH_POSTINGS
        for rows in np.split(some, np.flatnonzero(np.diff(part)) + 1):
            phrase, start = self.intersected(terms[rows], slack)
            yield rows[phrase], start

    def intersected(self, terms: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``terms``, start) where the row occurs."""
        counts = np.diff(self.first)[terms]
        order = np.argsort(counts, axis=1, kind="stable")
        rows = np.arange(len(counts))
        rarest = order[:, 0]
        lengths = counts[rows, rarest]
        phrase = np.repeat(rows, lengths)
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        start = self.postings[self.first[terms[phrase, rarest[phrase]]] + place] - rarest[phrase]
        for step in order.T[1:]:
            term, offset = terms[phrase, step[phrase]], step[phrase]
            kept = np.zeros(len(phrase), dtype=bool)
            for shift in range(-slack, slack + 1):
                at = start + offset + shift
                inside = (at >= 0) & (at < len(self.terms))
                kept |= inside & (self.terms[np.where(inside, at, 0)] == term)
            phrase, start = phrase[kept], start[kept]
        return phrase, start


def marked(
    batches: Iterable[pd.DataFrame], items: pd.DataFrame, window: int, slack: int, columns: list[str]
) -> Iterator[pd.DataFrame]:
    """Add the items and the word positions that ``items`` hit to what earlier blocks found."""
    vocabulary, phrases = test_phrases([t.encode("utf-8", "replace") for t in items["text"]], window)
    names = items["item_id"].astype(str).to_numpy()
    for block, texts in text_blocks(batches):
        index = PositionalIndex(texts, vocabulary, window + slack)
        hit = np.zeros(len(index.terms) + 1, dtype=np.int64)
        pairs = []
        for group in phrases:
            for phrase, start in index.near(group.terms, slack):
                # A loose match at a text's edge may reach over it, into the gap.
                np.add.at(hit, np.maximum(start, 0), 1)
                np.add.at(hit, np.minimum(start + group.terms.shape[1], len(hit) - 1), -1)
                middle = start + group.terms.shape[1] // 2
                document = np.searchsorted(index.starts, middle, side="right") - 1
                quoted = np.unique(np.stack([document, phrase], axis=1), axis=0)
                first, last = np.searchsorted(group.owners[:, 0], quoted[:, 1]), np.searchsorted(group.owners[:, 0], quoted[:, 1], side="right")
                sizes = last - first
                place = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
                pairs.append(np.stack([np.repeat(quoted[:, 0], sizes), group.owners[place, 1]], axis=1))
        covered = np.cumsum(hit[:-1]) > 0
        found: dict[int, set[str]] = {}
        for document, item in np.unique(np.concatenate(pairs), axis=0) if pairs else ():
            found.setdefault(document, set()).add(names[item])
        out = block[columns].copy()
        hits = [covered[start : start + size] for start, size in zip(index.starts, index.sizes)]
        for new, old in zip(hits, block["hits"]):
            if old:
                new |= np.unpackbits(np.frombuffer(old, np.uint8), count=len(new)).astype(bool)
        out["n_words"] = index.sizes
        out["n_hit"] = [int(h.sum()) for h in hits]
        out["hits"] = [np.packbits(h).tobytes() for h in hits]
        out["items"] = [sorted({*old, *found.get(i, ())}) for i, old in enumerate(block["items"])]
        yield out


def item_blocks(benchmark: DataFrame) -> Iterator[pd.DataFrame]:
    """The test items with text, in blocks of bounded size."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BLOCK_BYTES
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()


def contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slack: int = 0,
    one_in: int = 20,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Find the test items that documents quote, and how much of each document they cover.

    An item occurs in a document where ``window`` consecutive words of it do
    (all its words, if it has fewer). ``slack`` lets each word but the rarest
    stand up to that many places from where the item has it. Returns the
    ``keep`` columns of every row of ``documents``, and ``n_words``, ``n_hit``
    (words inside an occurrence), ``items`` (sorted item_ids), ``n_items``,
    ``items_sha256`` (digest of the comma-joined ids) and ``contaminated`` (at
    least one word ``one_in`` that many is hit).

    Each task indexes its documents block by block: postings of the test terms,
    intersected from a phrase's rarest term on. The index is thus sharded by
    document, nothing is shuffled, and a passage that very many documents quote
    costs each of them the same. The test items travel to the tasks in blocks
    of bounded size.

    Null and empty texts have no words and no hits, and items without a text or
    an id are ignored. Repeated rows are judged each by itself; an item_id that
    comes twice counts once.
    """
    names = ["text" if c == "text" else f"kept_{i}" for i, c in enumerate(keep)]
    types = [documents.schema[c].dataType.simpleString() for c in keep]
    found = documents.select(
        *[F.col(c).alias(n) for c, n in zip(keep, names) if n != "text"],
        "text",
        F.lit(None).cast("binary").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    blocks = list(item_blocks(benchmark))
    for i, items in enumerate(blocks):
        carried = dict(zip(names, types))
        if i < len(blocks) - 1:
            carried["text"] = "string"
        found = map_rows(
            found,
            lambda batches, items=items, carried=list(carried): marked(batches, items, window, slack, carried),
            "".join(f"{n} {t}, " for n, t in carried.items()) + "n_words long, n_hit long, hits binary, items array<string>",
            names,
        )
    return found.select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)],
        "n_words",
        "n_hit",
        "items",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).alias("contaminated"),
    )
