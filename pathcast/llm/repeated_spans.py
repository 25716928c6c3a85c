"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.llm.buckets import bucket_tasks
from pathcast.llm.hashing import BASE, grouped, mixed, tabled, text_blocks
from pathcast.llm.tables import map_rows, staged

# Length of the strings whose hashes choose the anchors: a power of two.
GRAM = 32
# Contexts that a task compares at a time; larger groups are cut into blocks.
BLOCK_CONTEXTS = 20_000


def gram_hashes(letters: np.ndarray) -> np.ndarray:
    """Hash of each ``GRAM`` bytes."""
    hashes, size, factor = letters.astype(np.uint64) + np.uint64(1), 1, int(BASE)
    while size < GRAM:
        hashes = hashes[:-size] + np.uint64(factor) * hashes[size:]
        size, factor = 2 * size, factor * factor % 2**64
    # Zero is left for places without an anchor.
    return np.maximum(mixed(hashes), np.uint64(1 << 32))


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[: size - width or None], values[width - size :])


def anchors(batches: Iterable[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Anchor positions of every text, with a hash of their gram and of their context.

    In each ``length`` bytes the gram of the lowest hash is an anchor, so equal
    strings have an anchor at the same place. The context of an anchor is all
    that such a string can hold: up to ``length - GRAM`` bytes before it, and
    ``length`` from it on.
    """
    before = length - GRAM
    for block, texts in text_blocks(batches):
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        letters = np.frombuffer(b"".join(texts) + bytes(length), dtype=np.uint8)
        hashes = gram_hashes(letters)
        starts = np.cumsum(sizes) - sizes
        order = (hashes >> np.uint64(32)).astype(np.uint32)
        lowest = sliding(order, before + 1, np.minimum)
        whole = np.zeros(len(lowest) + 1, dtype=np.int32)
        long = sizes >= length
        whole[starts[long]] += 1
        whole[starts[long] + sizes[long] - length + 1] -= 1
        lowest[np.cumsum(whole[:-1]) == 0] = 0
        # A gram is an anchor if it is the lowest of any string that holds it.
        reach = sliding(np.concatenate([np.zeros(before, dtype=np.uint32), lowest]), before + 1, np.maximum)
        at = np.flatnonzero((reach == order[: len(reach)]) & (reach > 0))
        text = np.searchsorted(starts, at, side="right") - 1
        left = np.minimum(at - starts[text], before)
        right = np.minimum(starts[text] + sizes[text] - at, length)
        context = mixed((left * 1000 + right).astype(np.uint64))
        for step in range(-before, length, GRAM):
            context = mixed(context * BASE + hashes[np.clip(at + step, at - left, at + right - GRAM)])
        yield pd.DataFrame(
            {
                "text_key": block["text_key"].to_numpy()[text],
                "at": at - starts[text],
                "before": left,
                "after": right,
                "gram": hashes[at].astype(np.int64),
                "context": context.astype(np.int64),
            }
        )


def repeated(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows whose gram comes more than once, from rows sorted by it."""
    last = None
    for batch in batches:
        if last is not None:
            batch = pd.concat([last, batch])
        gram = batch["gram"].to_numpy()
        same = gram[1:] == gram[:-1]
        keep = np.append(same, False) | np.insert(same, 0, False)
        # The last row waits for the next batch; it is marked if it already has a partner.
        waits, paired = batch.iloc[-1:], bool(keep[-1]) or (last is not None and len(batch) == 1 and last.attrs.get("paired", False))
        if last is not None and last.attrs.get("paired"):
            keep[0] = True
        yield batch.iloc[:-1][keep[:-1]]
        last = waits.copy()
        last.attrs["paired"] = paired
    if last is not None and last.attrs["paired"]:
        yield last


def contexts(batches: Iterable[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The bytes around each wanted anchor: backwards before it, and from it on."""
    for block, texts in text_blocks(batches):
        rows = [
            (node, text[max(0, at - length + GRAM) : at][::-1], text[at : at + length])
            for text, wanted in zip(texts, block["wanted"])
            for node, at in ((w["node"], w["at"]) for w in wanted)
        ]
        yield pd.DataFrame(rows, columns=["node", "left", "right"])


def common(a: list[bytes], width: int) -> np.ndarray:
    """Length of the common prefix of each string and the next."""
    sizes = np.array([len(x) for x in a])
    table = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in a), dtype=np.uint8).reshape(len(a), width)
    unlike = np.concatenate([table[1:] != table[:-1], np.ones((len(a) - 1, 1), dtype=bool)], axis=1)
    return np.minimum(unlike.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))


def prefix_intervals(shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Nodes of the common-prefix interval tree: (prefix length, first, last) of sorted suffixes.

    ``shared`` has the common prefix of each suffix and the next. A stack keeps
    the open intervals; one closes where the common prefix gets shorter.
    """
    stack: list[tuple[int, int]] = []
    for place, size in enumerate([*shared.tolist(), -1]):
        first = place
        while stack and stack[-1][0] > size:
            depth, first = stack.pop()
            yield depth, first, place
        if size >= 0 and (not stack or stack[-1][0] < size):
            stack.append((size, first))


def repeats(batches: Iterable[pd.DataFrame], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Parts around each anchor that lie in strings of ``length`` bytes that another context has too.

    The suffixes from the anchors of one gram on are sorted. Each interval of
    their prefix tree is a group that cannot be extended to the right. Its
    members, sorted by what stands before them, are told apart by their left
    extensions, and every occurrence that shares enough is reported.
    """
    for group in grouped(batches, "bucket"):
        nodes, left, right = group["node"], group["left"], group["right"]
        order = np.array(sorted(range(len(nodes)), key=right.__getitem__))
        by_left = np.array(sorted(range(len(nodes)), key=left.__getitem__))
        rank = np.empty(len(nodes), dtype=np.int64)
        rank[by_left] = np.arange(len(nodes))
        extensions = np.append(common([left[i] for i in by_left], length), 0)
        before, after = np.zeros(len(nodes), dtype=np.int64), np.zeros(len(nodes), dtype=np.int64)
        for depth, first, last in prefix_intervals(common([right[i] for i in order], length)):
            places = np.sort(rank[order[first : last + 1]])
            members = by_left[places]
            # Two strings share what all neighbours between them in sorted order share.
            shared = np.minimum.reduceat(extensions, places)[:-1]
            extension = np.maximum(np.append(shared, 0), np.insert(shared, 0, 0))
            enough = extension + depth >= length
            members = members[enough]
            # All these strings hold the anchor, so together they are one part.
            before[members] = np.maximum(before[members], extension[enough])
            after[members] = np.maximum(after[members], depth)
        some = after > 0
        yield nodes[some], before[some], after[some]


def kept(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the covered parts out of each text."""
    for block, texts in text_blocks(batches):
        rows = []
        for text, spans in zip(texts, block["spans"]):
            rest, end, removed, runs = [], 0, 0, 0
            for start, stop in sorted((s["start"], s["end"]) for s in spans) if spans is not None else ():
                if start > end or not runs:
                    rest.append(text[end:start])
                    runs += 1
                    removed += stop - start
                elif stop > end:
                    removed += stop - end
                end = max(end, stop)
            rest = b"".join([*rest, text[end:]])
            rows.append((len(text), removed, runs, rest))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        out.insert(0, "doc_id", block["doc_id"].to_numpy())
        yield out


def without_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts elsewhere.

    Elsewhere is any other place of any document, the same one included.
    Strings are judged on the input, overlaps count, and none crosses documents.
    Returns one row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes.

    A sparse suffix array: of every ``length`` bytes one anchor is indexed,
    chosen by content, so equal strings meet at the same anchor. Anchors whose
    whole surroundings repeat are settled by counting. For the others the
    surroundings are fetched once per distinct one, and a common-prefix
    interval tree over the suffixes of each anchor finds all occurrences of
    each maximal repeat. Very frequent anchors are cut into blocks, and every
    two blocks are compared in a task of their own.

    Null and empty texts, and those shorter than ``length``, keep all they
    have. Repeated rows repeat each other. A null doc_id stays null.
    """
    source = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    source = source.withColumn("text_key", F.xxhash64("doc_id", "text"))
    fields = "text_key long, at int, before int, after int, gram long, context long"
    found = source.select("text_key", "text").where(F.octet_length("text") >= length).mapInPandas(lambda batches: anchors(batches, length), fields)
    found = staged(found.repartition("gram").sortWithinPartitions("gram").mapInPandas(repeated, fields), "anchors")

    node = F.xxhash64("gram", "context").alias("node")
    distinct = staged(
        found.groupBy("gram", node).agg(F.count("*").alias("times"), F.min(F.struct("text_key", "at", "before", "after")).alias("one")), "contexts"
    )
    tasks = bucket_tasks(distinct.select("node", F.lit(1).alias("size"), F.lit(0).alias("band"), F.col("gram").alias("hash")), BLOCK_CONTEXTS)
    tasks = staged(tasks.select("node", "bucket"), "tasks")
    wanted = distinct.join(tasks.select("node").distinct(), "node", "left_semi")
    wanted = wanted.groupBy("one.text_key").agg(F.collect_list(F.struct("node", "one.at")).alias("wanted"))
    around = source.select("text_key", "text").join(wanted, "text_key").mapInPandas(
        lambda batches: contexts(batches, length), "node long, left binary, right binary"
    )
    partly = (
        tasks.join(around, "node")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(lambda batches: tabled(repeats(batches, length), ["node", "before", "after"]), "node long, before int, after int")
    )
    wholly = distinct.where(f"times > 1 and one.before + one.after >= {length}").select("node", "one.before", "one.after")
    covered = staged(partly.union(wholly).groupBy("node").agg(F.max("before").alias("before"), F.max("after").alias("after")), "covered")
    spans = found.select("text_key", "at", node).join(covered, "node").groupBy("text_key").agg(
        F.collect_set(F.struct((F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("end"))).alias("spans")
    )
    cut = source.join(spans, "text_key", "left").select("doc_id", "text", "spans")
    return map_rows(cut, kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
