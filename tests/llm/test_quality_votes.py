"""Quality votes: held-out accuracy, exact neighbours and odd rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pathcast.llm.quality_votes import held_out, quality_scores, term_shares, unit, voted
from tests.llm.texts import documents, sentence


def junk(seed):
    """Made-up junk of three kinds: cell bars, shouting and one word over and over."""
    words = sentence(seed, 60)
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 60)][seed % 3]


def test_labels_held_out_are_not_learned(spark):
    texts = [" ".join(sentence(i, 40)) for i in range(60)]
    own = [r[0] for r in documents(spark, texts).where(held_out()).select("doc_id").collect()]
    scores = [
        quality_scores(documents(spark, texts), spark.createDataFrame([(i, int(i % 2 if i not in own else flip)) for i in range(1, 61)], "doc_id long, quality int"))
        .orderBy("doc_id").select("score").collect()
        for flip in (0, 1)
    ]
    assert scores[0] == scores[1]


def test_votes_come_from_the_nearest_texts():
    texts = [" ".join(sentence(i % 5, 30 + i)) for i in range(50)]
    space = np.random.default_rng(2).normal(size=(term_shares([b"x"]).shape[1], 8)).astype(np.float32)
    vectors = unit(term_shares([t.encode() for t in texts]) @ space)
    known, labels = vectors[:30], np.arange(30) % 2
    scores = pd.concat(voted([pd.DataFrame({"key": range(50), "text": texts})], space, known, labels.astype(float), 4))["score"]
    for vector, score in zip(vectors, scores):
        near = sorted(((float(vector @ k), label) for k, label in zip(known, labels)), reverse=True)[:4]
        weights = [max(c, 0) ** 8 for c, _ in near]
        assert score == pytest.approx((sum(w * label for w, (_, label) in zip(weights, near)) + 0.0005) / (sum(weights) + 0.001), abs=1e-4)


def test_missing_labels_ids_and_rows(spark):
    big = 2**60 + 1
    rows = spark.createDataFrame([(None, "a text"), (big, "a text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {(r["doc_id"], r["score"], r["predicted"]) for r in quality_scores(rows, none).collect()} == {(None, 0.5, 1), (big, 0.5, 1)}
    one = spark.range(1, 40).select(F.col("id").alias("doc_id"), F.lit(0).alias("quality"))
    found = quality_scores(rows.union(one.selectExpr("doc_id", "'words of it'")), one).collect()
    assert {r["predicted"] for r in found} == {0} and {None, big} <= {r["doc_id"] for r in found}
    assert quality_scores(rows.limit(0), one).count() == 0
