"""Toxicity scores from boosted trees over dense features of a text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.llm.contamination import TO_WORDS
from pathcast.llm.hashing import text_blocks
from pathcast.llm.tables import map_rows, staged

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes".encode().split()
)
NEARBY_WORDS = 4
# Characters that stand in for letters, and those letters.
STAND_INS = bytes.maketrans(b"013457@$!", b"oieastasi")
DISGUISED = re.compile(rb"[A-Za-z][0-9@$!*#]+[A-Za-z]")
CAPITALS = [bytes([c]) for c in range(ord("A"), ord("Z") + 1)]
PUNCTUATION = [b"!", b"?", b"*"]
STEM_BYTES = (4, 5)
FEATURES = (
    "lexicon_density",
    "lexicon_hits",
    "lexicon_entries",
    "strongest_entry",
    "disguised_hits",
    "second_person",
    "capitals",
    "punctuation",
    "disguises",
)


def entries(word: bytes) -> tuple[bytes, ...]:
    """Lexicon keys of a word: its beginnings, and the whole word with a mark after it."""
    return (*(word[:size] for size in STEM_BYTES if len(word) >= size), word + b" ")


def entry_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other texts of a block each lexicon key occurs."""
    for block, texts in text_blocks(batches):
        counts = (Counter(), Counter())
        for text, toxic in zip(texts, block["toxic"]):
            words = set(text.translate(TO_WORDS).split())
            counts[int(toxic)].update({entry for word in words for entry in entries(word)})
        keys = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"entry": keys, "toxic": [counts[1][k] for k in keys], "other": [counts[0][k] for k in keys]})


def entry_weight(toxic: int, other: int, all_toxic: int, all_other: int) -> float:
    """Log odds of a key that marks toxic texts beyond chance, else 0.

    Beyond chance means a log-likelihood ratio of 25 against equal shares.
    """
    if toxic * all_other <= 10 * other * all_toxic:
        return 0.0
    share = (toxic + other) / (all_toxic + all_other)
    ratio = 2 * toxic * np.log(toxic / (share * all_toxic)) + (2 * other * np.log(other / (share * all_other)) if other else 0)
    return float(np.log((toxic + 0.5) / (all_toxic + 1) * (all_other + 1) / (other + 0.5))) if ratio >= 25 else 0.0


def text_features(
    batches: Iterable[pd.DataFrame], lexicon: dict[bytes, tuple[int, int]], totals: tuple[int, int], columns: list[str]
) -> Iterator[pd.DataFrame]:
    """Dense features of every text.

    A text the lexicon was learned from (``seen``) is first taken out of the
    counts, so that its own label does not show in its features.
    """
    weights = {None: {k: entry_weight(*n, *totals) for k, n in lexicon.items()}}
    for label in (0, 1):
        less = {k: (n[0] - label, n[1] - 1 + label) for k, n in lexicon.items()}
        weights[label] = {k: entry_weight(max(n[0], 0), max(n[1], 0), *totals) if n[0] > 0 else 0.0 for k, n in less.items()}
    for block, texts in text_blocks(batches):
        rows = []
        for text, seen in zip(texts, block["seen"]):
            known = weights[None if pd.isna(seen) else int(seen)]
            words = text.translate(TO_WORDS).split()
            hits, found = [], {}
            for place, word in enumerate(words):
                if word[:4] in known or word[:5] in known or word + b" " in known:
                    weight, entry = max((known.get(e, 0.0), e) for e in entries(word))
                    if weight:
                        hits.append(place)
                        found[entry] = weight
            disguised = [
                w for w in text.split() if DISGUISED.search(w) and any(known.get(e) for e in entries(w.translate(STAND_INS).translate(TO_WORDS).strip()))
            ]
            near = sum(
                any(w in SECOND_PERSON for w in words[max(0, place - NEARBY_WORDS) : place + NEARBY_WORDS + 1]) for place in hits
            )
            size = max(len(text), 1)
            rows.append(
                (
                    len(hits) / max(len(words), 1),
                    len(hits),
                    len(found),
                    max(found.values(), default=0.0),
                    len(disguised),
                    near / max(len(words), 1),
                    sum(map(text.count, CAPITALS)) / size,
                    sum(map(text.count, PUNCTUATION)) / size,
                    len(DISGUISED.findall(text)) / size,
                )
            )
        out = pd.DataFrame(rows, columns=FEATURES, dtype=float)
        for column in columns:
            out[column] = block[column].to_numpy()
        yield out


def fold(column: str = "doc_id"):
    """One of five parts of the documents, by a checksum of the id. Part 0 is held out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5


def toxicity_scores(documents: DataFrame, labels: DataFrame, max_labels: int = 50_000, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every document's toxicity with a model learned from labelled ones.

    Returns the ``keep`` columns of every row, ``held_out`` (its label was not
    used), ``score`` (0 to 1, calibrated) and ``predicted`` (1 from 0.5 on).

    Of five parts of the labelled documents, part 0 is held out. Parts 1 to 3
    teach a lexicon (words and word beginnings that mark toxic texts) and
    gradient-boosted trees over lexicon density, closeness to second-person
    words, capitals, punctuation and disguised spellings. Part 4 calibrates
    the trees' output by isotonic regression. At most about ``max_labels``
    labelled documents are used, chosen by a hash of their id; every document
    is scored on its whole text.

    Null and empty texts have all features 0 and get the score of such texts.
    Repeated rows get equal scores. Null labels and labels of unknown documents
    are ignored; of several labels for one document the highest counts. If the
    labels lack one of the two classes, the score is the share of toxic ones (0
    without labels). A row without a doc_id is scored but never learned from.
    """
    rated = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    rated = rated.where(fold() > 0)
    share = min(1.0, max_labels / max(rated.count(), 1))
    rated = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about max_labels rows of two numbers, so small enough for every task.
    learned = documents.select("doc_id", "text").join(F.broadcast(rated), "doc_id")
    learned = staged(learned.withColumn("part", fold()), "labelled")

    teaching = learned.where("part < 4")
    counts = {int(r["toxic"]): r["count"] for r in teaching.groupBy("toxic").count().collect()}
    names = [f"kept_{i}" for i in range(len(keep))]
    kept = documents.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], "doc_id", "text", F.lit(None).cast("int").alias("seen"))
    held_out = F.coalesce(fold() == 0, F.lit(False)).alias("held_out")
    if len(counts) < 2:
        score = F.lit(float(counts.get(1, 0) > 0))
        return kept.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], held_out, score.alias("score"), score.cast("int").alias("predicted"))

    totals = (counts[1], counts[0])
    found = teaching.mapInPandas(entry_counts, "entry binary, toxic long, other long").groupBy("entry").agg(F.sum("toxic"), F.sum("other"))
    # Their number is bounded by the words of the labelled documents.
    found = found.where(F.col("sum(toxic)") * totals[1] > 10 * F.col("sum(other)") * totals[0]).where("`sum(toxic)` > 2")
    lexicon = {bytes(r[0]): (r[1], r[2]) for r in found.collect()}
    lexicon = {k: n for k, n in lexicon.items() if entry_weight(*n, *totals)}

    def featured(rows: DataFrame, columns: list[str]) -> DataFrame:
        fields = "".join(f"{c} double, " for c in FEATURES) + ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns)
        table = map_rows(rows, lambda batches: text_features(batches, lexicon, totals, columns), fields, columns)
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)

    sample = learned.withColumn("seen", F.when(F.col("part") < 4, F.col("toxic")))
    sample = staged(sample.transform(featured, ["toxic", "part"]).drop("features"), "features")
    sample = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample)
    trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=15, stepSize=0.3, seed=1).fit(sample.where("part < 4"))
    output = vector_to_array("probability")[1].alias("output")
    rest = sample.where("part = 4")
    if rest.select("toxic").distinct().count() < 2:
        rest = sample
    curve = IsotonicRegression(featuresCol="output", labelCol="toxic", predictionCol="score").fit(trees.transform(rest).select("toxic", output))
    scored = curve.transform(trees.transform(featured(kept, [*names, "doc_id"])).select(*names, "doc_id", output))
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), "score"))
    return scored.select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)], held_out, score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )
