"""Packing of tokenized documents into training sequences of equal cost."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pathcast.llm.bpe import encoder, read_ranks
from pathcast.llm.hashing import text_blocks
from pathcast.llm.tables import map_rows

# Documents are packed in blocks of about this many sequences.
BLOCK_SEQUENCES = 1024
# Sequence numbers that one task may give out.
TASK_SEQUENCES = 1 << 36


def capacities(tokens: int, length: int) -> np.ndarray:
    """Sequences that ``tokens`` fill to the last place: full ones, then powers of two."""
    full, rest = divmod(tokens, length)
    return np.array([length] * full + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1], dtype=np.int64)


def attention_cost(tokens: np.ndarray | int, width: int):
    """Estimated cost of a run of tokens that attend to each other: linear plus quadratic."""
    return tokens * (width + tokens)


def balanced(sizes: np.ndarray, length: int, width: int) -> list[tuple[int, int, int, int, int]]:
    """Assign documents to sequences: pieces (document, start, length, sequence, offset).

    Documents go in descending order to the sequence of the lowest cost that
    has room for all of them; parts of a whole sequence's length come first.
    What fits nowhere is cut over the places left, cheapest sequence first.
    """
    room = capacities(int(sizes.sum()), length)
    offset = np.zeros(len(room), dtype=np.int64)
    cost = np.zeros(len(room))
    pieces: list[tuple[int, int, int, int, int]] = []

    def place(document: int, start: int, size: int, sequence: int) -> None:
        pieces.append((document, start, size, sequence, int(offset[sequence])))
        offset[sequence] += size
        room[sequence] -= size
        cost[sequence] += attention_cost(size, width)

    sequence = 0
    rests = []
    for document, size in enumerate(sizes.tolist()):
        for start in range(0, size - length + 1, length):
            place(document, start, length, sequence)
            sequence += 1
        if size % length:
            rests.append((size % length, document, size - size % length))
    rests.sort(key=lambda r: (-r[0], r[1]))
    left = []
    for size, document, start in rests:
        open_cost = np.where(room >= size, cost, np.inf)
        best = int(open_cost.argmin()) if len(open_cost) else 0
        if np.isfinite(open_cost[best]):
            place(document, start, size, best)
        else:
            left.append((size, document, start))
    gaps = iter(np.lexsort((cost, room == 0))[: int((room > 0).sum())].tolist())
    gap = next(gaps, None)
    for size, document, start in left:
        while size:
            if not room[gap]:
                gap = next(gaps)
            part = min(size, int(room[gap]))
            place(document, start, part, gap)
            start, size = start + part, size - part
    return pieces


def packed(batches: Iterable[pd.DataFrame], ranks: bytes, length: int, end_id: int, width: int) -> Iterator[pd.DataFrame]:
    """Encode the documents of a partition and pack them block by block."""
    encode = encoder(ranks).encode
    number = TaskContext.get().partitionId() * TASK_SEQUENCES
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def flush() -> pd.DataFrame:
        nonlocal number
        documents, sizes, ids = (np.concatenate(x) for x in zip(*held))
        first = np.cumsum(sizes) - sizes
        pieces = balanced(sizes, length, width)
        rows = pd.DataFrame(pieces, columns=["row", "start", "length", "sequence_id", "offset"])
        begins = (first[rows["row"]] + rows["start"]).to_numpy()
        rows["ids_crc32"] = [zlib.crc32(ids[b : b + n]) for b, n in zip(begins, rows["length"])]
        rows["doc_id"], rows["doc_tokens"] = documents[rows["row"]], sizes[rows["row"]]
        rows["sequence_id"] += number
        number = int(rows["sequence_id"].max()) + 1
        held.clear()
        return rows[["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]]

    tokens = 0
    for block, texts in text_blocks(batches):
        ids = [np.append(encode(text.decode("utf-8")), np.uint32(end_id)) for text in texts]
        held.append((block["doc_id"].to_numpy(), np.array([len(i) for i in ids]), np.concatenate(ids).astype("<u4")))
        tokens += len(held[-1][2])
        if tokens >= BLOCK_SEQUENCES * length:
            yield flush()
            tokens = 0
    if held:
        yield flush()


def pack_documents(
    documents: DataFrame, length: int = 2048, end_id: int = 1, width: int = 4096, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized documents into sequences of at most ``length`` tokens.

    A document's tokens are its text's ids and then ``end_id``. Returns one row
    per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (checksum of its ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    The cost of a sequence is estimated as linear plus quadratic in the pieces
    it holds, for a model ``width`` wide, and documents go in descending order
    to the cheapest sequence with room. Documents are cut only where no
    sequence could hold them whole, and only as many sequences are opened as
    the tokens fill: all of full length, but for a few per block whose lengths
    are powers of two, so none needs padding.

    Each task packs its own documents in blocks, with sequence numbers of its
    own, so no text or token is shuffled. Null texts count as empty and are
    packed as the end id alone. Repeated rows are packed each by itself. A
    null doc_id stays null. Other columns are ignored.
    """
    ranks = read_ranks(tokenizer_dir)
    return map_rows(
        documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"),
        lambda batches: packed(batches, ranks, length, end_id, width),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
