"""Similarity joins of texts and vectors against all-pairs computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathcast.llm.embedding_links import cell_hashes, nearest_cells, similar_vectors
from pathcast.llm.graph import components
from pathcast.llm.ngram_join import BLOCK_TEXTS, band_count, comparisons, similar_documents
from tests.llm.texts import documents, sentence, words_of


def connected(ids, links):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_similar_documents_equal_all_pairs(spark):
    texts = []
    for seed in range(12):
        base = sentence(seed, 60)
        texts.append(" ".join(base))
        for edit in range(seed % 4):
            changed = list(base)
            changed[(edit * 17) % 60] = "changed" + str(edit)
            texts.append(" ".join(changed).upper() if edit == 1 else ", ".join(changed))
    texts += [texts[0], None, "", "...", "two words", "Two words!", "other words"]
    rows = {r["doc_id"]: r for r in similar_documents(documents(spark, texts)).collect()}

    sets = {}
    for i, text in enumerate(texts, 1):
        words = words_of(text)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = connected(sets, links)
    assert len(rows) == len(texts) and links
    for i in sets:
        assert rows[i]["n_links"] == sum(i in pair for pair in links), texts[i - 1]
        assert rows[i]["class_id"] == root[i]


def test_similar_documents_of_repeated_rows_and_missing_ids(spark):
    text = " ".join(sentence(1, 30))
    rows = [(1, text), (1, text), (2, text), (None, text)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["class_id"] or 0, r["n_links"]) for r in found) == [(0, 0, 0), (1, 1, 2), (1, 1, 2), (2, 1, 2)]


def test_tasks_of_many_short_texts_stay_small(spark):
    # 30,000 texts of 26 shingles that agree in a band.
    texts = spark.range(30_000).selectExpr("id AS node", "cast(repeat('x', 104) AS binary) AS shingles", "array(1L) AS bands")
    tasks = comparisons(texts).groupBy("bucket").agg(F.count("*").alias("texts"))
    blocks = 30_000 // BLOCK_TEXTS
    assert tasks.count() == blocks * (blocks + 1) // 2
    assert tasks.agg(F.max("texts")).first()[0] < 2.2 * BLOCK_TEXTS


def test_similar_documents_of_an_empty_table(spark):
    assert similar_documents(documents(spark, [])).count() == 0


def test_bands_reach_the_recall():
    bands = band_count(0.8, 0.9995, 5)
    assert 1 - (1 - 0.8**5) ** bands >= 0.9995 > 1 - (1 - 0.8**5) ** (bands - 1)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 130)}


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, links int, print string")


def test_similar_vectors_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 64))
    data = np.concatenate([base, base[:20] + 0.15 * random.normal(size=(20, 64)), base[:5]]).astype(np.float32)
    labels = [int(i % 3) for i in range(40)] + [int(i % 3) for i in range(20)] + [int(i % 3) for i in range(5)]
    rows = [(i, labels[i], v.tolist(), 0, "") for i, v in enumerate(data)]
    odd = [None, [0.0] * 64, [float("nan")] + [1.0] * 63, [float("inf")] + [1.0] * 63, [], [1.0, None]]
    rows += [(100 + i, 0, v, 0, "") for i, v in enumerate(odd)] + [(200, None, data[0].tolist(), 0, ""), (201, 0, [1.0, 0.0], 0, ""), (202, 0, [2.0, 0.0], 0, "")]
    found = {r["vec_id"]: r for r in similar_vectors(vectors(spark, rows)).collect()}

    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.93
    links = [(a, b) for a in range(65) for b in range(a + 1, 65) if labels[a] == labels[b] and close[a, b]] + [(201, 202)]
    root = connected(list(found), links)
    assert len(found) == len(rows) and len(links) > 20
    for i, row in found.items():
        assert (row["n_links"], row["component_id"], row["kept"]) == (sum(i in p for p in links), root[i], root[i] == i)


def test_similar_vectors_of_an_empty_table(spark):
    assert similar_vectors(vectors(spark, [])).count() == 0


def test_lattice_points_are_the_nearest():
    random = np.random.default_rng(5)
    points = random.normal(size=(200, 8)) * 2
    first, second, margin = nearest_cells(points)
    assert (margin >= 0).all() and (first != second).any(axis=1).all()
    for cells in (first, second):
        assert (cells.sum(axis=1) % 4 == 0).all() and ((cells % 2).min(axis=1) == (cells % 2).max(axis=1)).all()
    # No point of E8 is farther than 1 from its nearest lattice point.
    assert (((points - first / 2) ** 2).sum(axis=1) <= 1 + 1e-9).all()


@pytest.mark.parametrize("cosine, least", [(0.93, 0.95), (0.97, 0.99)])
def test_cells_find_most_pairs_at_the_threshold(cosine, least):
    random = np.random.default_rng(9)
    a, b = random.normal(size=(2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    near = cell_hashes(cosine * a + np.sqrt(1 - cosine**2) * b)
    met = (cell_hashes(a)[:, :, :, None] == near[:, :, None, :]).any(axis=(1, 2, 3))
    assert met.mean() >= least
