"""Vectorised hashing of bytes and words, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

BASE = np.uint64(0x9E3779B97F4A7C15)
# Texts are hashed in blocks of about this many bytes, so the arrays of a task
# stay small however many texts its partition holds.
BLOCK_BYTES = 2_000_000

# Words are runs of digits, letters and all non-ASCII characters; A-Z count as
# a-z. Every other byte is a separator and maps to zero.
WORD_BYTES = np.zeros(256, dtype=np.uint8)
WORD_BYTES[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
WORD_BYTES[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
WORD_BYTES[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
WORD_BYTES[128:] = np.arange(128, 256)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> np.ndarray:
    out = np.full(size, BASE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(size: int) -> np.ndarray:
    """``BASE ** i`` modulo 2**64 for i below ``size``."""
    return _powers(1 << max(10, int(size - 1).bit_length()))[:size]


def text_blocks(batches: Iterable[pd.DataFrame], column: str = "text") -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Cut batches into blocks of about ``BLOCK_BYTES``; null texts count as empty."""
    for batch in batches:
        texts = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in batch[column]]
        start, size = 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text) + 1
            if size >= BLOCK_BYTES or end == len(texts):
                yield batch.iloc[start:end], texts[start:end]
                start, size = end, 0


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    buffer = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8)
    values = WORD_BYTES[buffer]
    inside = values != 0
    bounds = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = bounds[::2], bounds[1::2]
    text_ends = np.cumsum(np.array([len(t) + 1 for t in texts], dtype=np.int64))
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), counts
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    return mixed(np.add.reduceat(values[inside] * powers(int(lengths.max()))[place], first)), counts


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each text as sorted 32-bit hashes, and their number.

    A text of fewer words than ``words``, but not none, has one shingle: all of it.
    """
    hashes, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    grams = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(words):
        shifted = np.zeros_like(grams)
        shifted[: len(hashes) - i] = hashes[i:]
        grams = grams * BASE + np.where(left > i, shifted, np.uint64(0))
    whole = (left >= words) | (left == counts[owner])
    keys = np.sort((owner[whole].astype(np.uint64) << np.uint64(32)) | (mixed(grams[whole]) >> np.uint64(32)))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    sizes = np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(texts))
    return keys.astype(np.uint32), sizes


def grouped(batches: Iterable[pd.DataFrame], key: str) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each whole group, from batches sorted by ``key``; a group may span batches."""
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        if not len(batch):
            continue
        columns = {name: batch[name].to_numpy() for name in batch.columns}
        values = columns[key]
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for start, end in zip(cuts, cuts[1:]):
            group = {name: column[start:end] for name, column in columns.items()}
            if held and held[key][0] == values[start]:
                group = {name: np.concatenate([held[name], column]) for name, column in group.items()}
            elif held:
                yield held
            held = group
    if held:
        yield held


def tabled(parts: Iterable[tuple[np.ndarray, ...]], columns: list[str], rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Small results put together to tables of about ``rows`` rows."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= rows:
            yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held)))))
            held, size = [], 0
    if held:
        yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held)))))
