"""Token counts of a document's sections, from one encoding of the whole document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.llm.bpe import encoder, read_ranks
from pathcast.llm.hashing import text_blocks
from pathcast.llm.tables import map_rows

RULES = ("first", "last", "most")


def owners(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Section of each token: an interval join of token spans with section bounds.

    Section i spans the bytes from ``bounds[i]`` to ``bounds[i + 1]``. A token
    that crosses a bound goes to the section of its first byte, of its last, or
    to the one that holds most of its bytes (the earliest of equals).
    """
    first = np.searchsorted(bounds, starts, side="right") - 1
    if rule == "first":
        return first
    last = np.searchsorted(bounds, ends - 1, side="right") - 1
    if rule == "last":
        return last
    for token in np.flatnonzero(first != last):
        span = np.arange(first[token], last[token] + 1)
        share = np.minimum(bounds[span + 1], ends[token]) - np.maximum(bounds[span], starts[token])
        first[token] = span[share.argmax()]
    return first


def counted(batches: Iterable[pd.DataFrame], ranks: bytes, rule: str) -> Iterator[pd.DataFrame]:
    """Encode each text once and count its tokens per line."""
    encode = encoder(ranks)
    for block, texts in text_blocks(batches):
        sizes, starts, ends, tokens = [], [], [], []
        for text in texts:
            token_ends = np.cumsum(encode.token_bytes[encode.encode(text.decode("utf-8"))])
            letters = np.frombuffer(text, dtype=np.uint8)
            lines = np.flatnonzero(letters[:-1] == ord("\n")) + 1
            bounds = np.concatenate([[0], lines, [len(text)]])
            # Bytes that continue a character are 10xxxxxx.
            characters = np.concatenate([[0], np.cumsum((letters & 0xC0) != 0x80)])[bounds]
            token_starts = np.concatenate([[0], token_ends])[:-1]
            sizes.append(len(lines) + 1)
            starts.append(characters[:-1])
            ends.append(characters[1:])
            tokens.append(np.bincount(owners(token_starts, token_ends, bounds, rule), minlength=len(lines) + 1))
        yield pd.DataFrame(
            {
                "doc_id": np.repeat(block["doc_id"].to_numpy(), sizes),
                "section": np.concatenate([np.arange(size) for size in sizes]),
                "start": np.concatenate(starts),
                "end": np.concatenate(ends),
                "n_tokens": np.concatenate(tokens),
            }
        )


def section_token_counts(documents: DataFrame, rule: str = "first", tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every line of every document.

    Each document is encoded once, as a whole, so the counts of its sections
    add up to its own. Token spans follow from the lengths of the tokens and
    are matched to the lines' spans; ``rule`` says which line gets a token that
    crosses a line's end: that of its ``first`` character, of its ``last``, or
    the one with ``most`` of it.

    Returns one row per line, its newline included: ``doc_id``, ``section``
    (from 0), ``start`` and ``end`` (code points, end exclusive) and
    ``n_tokens``. A null or empty text has one empty section without tokens.
    Repeated rows are counted each by itself, a null doc_id stays null, and
    other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = read_ranks(tokenizer_dir)
    return map_rows(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        lambda batches: counted(batches, ranks, rule),
        "doc_id long, section int, start long, end long, n_tokens long",
    )
