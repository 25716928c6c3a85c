"""Golden values, tokenizer cases and laws of the word model."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pathcast.operators import text_model as tm
from pathcast.functions.tokens import tokens
from pathcast.plans import classify
from pathcast.sources.model_store import load_model, train_and_save
from tests.conftest import data_dir


def corpus(spark, rows):
    return spark.createDataFrame(rows, "label string, text string")


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def scores_of(df):
    return {(r.doc_id, r.label): r.score for r in df.collect()}


TOY = [
    ("fruit", "apple\nApple apple\npear"),
    ("tools", "saw\nhammer"),
]
TOY_TEXT = [(1, "apple\nsaw new")]


def test_toy_corpus_scores(spark):
    model = tm.train(corpus(spark, TOY))
    assert model.totals.first().asDict() == {"total_tokens": 6, "vocab_size": 5}
    s = scores_of(tm.score_documents(docs(spark, TOY_TEXT), model))
    # Each word's count in the class plus one, over the class's tokens plus the vocabulary.
    assert s[(1, "fruit")] == pytest.approx(math.log(3 / 9 * 1 / 9 * 1 / 9))
    assert s[(1, "tools")] == pytest.approx(math.log(1 / 7 * 2 / 7 * 1 / 7))
    p = scores_of(tm.score_documents(docs(spark, TOY_TEXT), model, use_prior=True))
    assert p[(1, "fruit")] - s[(1, "fruit")] == pytest.approx(math.log(4 / 6))
    assert p[(1, "tools")] - s[(1, "tools")] == pytest.approx(math.log(2 / 6))


def test_prior_changes_the_answer(spark):
    model = tm.train(corpus(spark, [("a", "x\n" * 9), ("b", "y")]))
    d = docs(spark, [(1, "z")])
    s = scores_of(tm.score_documents(d, model))
    assert s[(1, "a")] == pytest.approx(-2.397895, abs=1e-6)
    assert s[(1, "b")] == pytest.approx(-1.098612, abs=1e-6)
    assert tm.classify(tm.score_documents(d, model)).first().predicted == "b"
    p = scores_of(tm.score_documents(d, model, use_prior=True))
    assert p[(1, "a")] == pytest.approx(-2.503256, abs=1e-6)
    assert p[(1, "b")] == pytest.approx(-3.401197, abs=1e-6)
    assert tm.classify(tm.score_documents(d, model, use_prior=True)).first().predicted == "a"


@pytest.mark.parametrize("line,space,whitespace", [
    ("a  b", ["a", "", "b"], ["a", "", "b"]),
    (" a", ["", "a"], ["", "a"]),
    ("a b  ", ["a", "b"], ["a", "b"]),
    ("a\tb", ["a\tb"], ["a", "b"]),
    ("", [], []),          # an empty text has no lines at all
    ("\n", [""], []),      # one empty line: one empty training token
    ("  ", [], []),
    ("x\r\ny\rz\n", ["x", "y", "z"], ["x", "y", "z"]),
    ("a\n\nb", ["a", "", "b"], ["a", "b"]),
    ("a \t\u000b\f", ["a", "\t\u000b\f"], ["a"]),
])
def test_tokenizer_cases(spark, line, space, whitespace):
    df = spark.createDataFrame([(line,)], "text string")
    row = df.select(tokens("text", "space").alias("s"), tokens("text", "whitespace").alias("w")).first()
    assert row.s == space
    assert row.w == whitespace


def test_null_text_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "text string")
    row = df.select(tokens("text", "space").alias("s"), tokens("text", "whitespace").alias("w")).first()
    assert row.s == [] and row.w == []


def test_empty_and_null_texts_score_zero_and_take_the_smallest_label(spark):
    model = tm.train(corpus(spark, TOY))
    d = docs(spark, [(1, None), (2, ""), (3, " \t \n")])
    out = {r.doc_id: r for r in tm.classify(tm.score_documents(d, model)).collect()}
    assert {k: (v.predicted, v.score) for k, v in out.items()} == {
        1: ("fruit", 0.0), 2: ("fruit", 0.0), 3: ("fruit", 0.0)}


def test_class_without_tokens_is_kept_and_never_wins_with_prior(spark):
    model = tm.train(corpus(spark, [("a", "x y"), ("b", ""), ("c", "z")]))
    classes = {r.label: (r.n_tokens, r.prior) for r in model.classes.collect()}
    assert classes["b"] == (0, 0.0)
    assert sum(p for _, p in classes.values()) == pytest.approx(1.0)
    d = docs(spark, [(1, "q"), (2, None)])
    got = {r.doc_id: r.predicted for r in tm.classify(tm.score_documents(d, model, use_prior=True)).collect()}
    assert got == {1: "a", 2: "a"}


def test_likelihoods_sum_to_one_per_class(spark):
    rows = [("p", "a b a\nc"), ("q", "b b\n\n d e"), ("p", "A a"), ("r", "\n")]
    model = tm.train(corpus(spark, rows))
    v = model.totals.first().vocab_size
    per_class = (model.likelihoods.join(model.classes, "label")
                 .groupBy("label", "n_tokens").agg(F.sum("p").alias("s"), F.count("*").alias("w")).collect())
    for r in per_class:
        assert r.s + (v - r.w) / (r.n_tokens + v) == pytest.approx(1.0)


def test_saved_model_round_trip_keeps_v(spark, scratch_dir):
    rows = [("p", "a b a\nc"), ("q", "b b d e")]
    model = train_and_save(corpus(spark, rows), f"{scratch_dir}/model")
    loaded = load_model(spark, f"{scratch_dir}/model", classes=["p"])
    assert loaded.totals.first().vocab_size == model.totals.first().vocab_size == 5
    assert {r.label for r in loaded.likelihoods.collect()} == {"p"}
    # Saving again replaces the earlier model.
    train_and_save(corpus(spark, [("z", "only")]), f"{scratch_dir}/model")
    assert [r.label for r in load_model(spark, f"{scratch_dir}/model").classes.collect()] == ["z"]


def test_top_words_ranks_ties_by_word(spark):
    model = tm.train(corpus(spark, [("a", "b a c a b d")]))
    got = [(r.rank, r.word, r.n) for r in tm.top_words(model, 3).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_scores_match_the_textbook_form(spark):
    rows = [("p", "a b a\nc c"), ("q", "b  d\te"), ("r", "a")]
    model = tm.train(corpus(spark, rows))
    d = docs(spark, [(1, "a b zz"), (2, "d\te e")])
    got = scores_of(tm.score_documents(d, model))
    n = {(r.label, r.word): r.n for r in model.likelihoods.collect()}
    nc = {r.label: r.n_tokens for r in model.classes.collect()}
    v = model.totals.first().vocab_size
    words = {1: ["a", "b", "zz"], 2: ["d", "e", "e"]}
    for doc, ws in words.items():
        for c in nc:
            want = sum(math.log((n.get((c, w), 0) + 1) / (nc[c] + v)) for w in ws)
            assert got[(doc, c)] == pytest.approx(want, rel=1e-12)


def test_saved_model_is_reused_only_for_the_same_corpus(spark, scratch_dir):
    import time

    src = f"{scratch_dir}/corpus"
    spark.createDataFrame([("p", "a b"), ("q", "c")], "label string, text string").write.parquet(src)
    path = f"{scratch_dir}/model"
    train_and_save(spark.read.parquet(src), path)
    train_and_save(spark.read.parquet(src), path, reuse=True)
    current = open(f"{path}/_CURRENT").read()
    train_and_save(spark.read.parquet(src), path, reuse=True)
    assert open(f"{path}/_CURRENT").read() == current
    # A different plan over the same files trains again.
    only_p = spark.read.parquet(src).where("label = 'p'")
    assert [r.label for r in train_and_save(only_p, path, reuse=True).classes.collect()] == ["p"]
    only_q = spark.read.parquet(src).where("label = 'q'")
    assert [r.label for r in train_and_save(only_q, path, reuse=True).classes.collect()] == ["q"]
    time.sleep(1.1)
    spark.createDataFrame([("z", "d")], "label string, text string").write.mode("overwrite").parquet(src)
    model = train_and_save(spark.read.parquet(src), path, reuse=True)
    assert [r.label for r in model.classes.collect()] == ["z"]


def test_tied_scores_take_the_smallest_label_in_any_word_order(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(12)]
    counts = [1, 2, 3, 5, 7, 11, 1, 2, 3, 5, 7, 11]
    text = lambda shift: " ".join(w for w, n in zip(words[shift:] + words[:shift], counts) for _ in range(n))
    # Both classes have the same counts, each moved half way round, so a text of all words ties.
    model = tm.train(corpus(spark, [("b", text(0)), ("a", text(6)), ("c", text(0))]))
    texts = [(i, " ".join(rng.sample(words, 12) * rng.randint(1, 3))) for i in range(200)]
    assert {r.predicted for r in tm.classify(tm.score_documents(docs(spark, texts), model)).collect()} == {"a"}


def test_several_thousand_classes(spark):
    model = tm.train(corpus(spark, [(f"c{i:05d}", f"word{i} common") for i in range(12_000)]))
    got = tm.classify(tm.score_documents(docs(spark, [(1, "word11999"), (2, "common"), (3, "word7 common")]), model))
    assert {r.doc_id: r.predicted for r in got.collect()} == {1: "c11999", 2: "c00000", 3: "c00007"}


def test_a_stopped_training_leaves_the_old_model(spark, scratch_dir, monkeypatch):
    from pathcast.sources import model_store

    path = f"{scratch_dir}/model"
    train_and_save(corpus(spark, [("p", "a b"), ("q", "c")]), path)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(model_store, "word_likelihoods", stop)
    with pytest.raises(KeyboardInterrupt):
        train_and_save(corpus(spark, [("z", "d")]), path)
    model = model_store.load_model(spark, path)
    assert sorted(r.label for r in model.classes.collect()) == ["p", "q"] and model.likelihoods.count() == 3


@pytest.mark.parametrize("use_prior", [False, True])
def test_best_class_equals_the_best_of_all_scores(spark, use_prior):
    corpus = spark.createDataFrame([("b", "x y y"), ("a", "x y y"), ("c", "z z z z z"), ("empty", " ")], "label string, text string")
    docs = spark.createDataFrame([(1, "x y"), (2, "z q"), (3, "never seen"), (4, ""), (5, None)], "doc_id long, text string")
    model = tm.train(corpus)
    rows = lambda df: {(r["doc_id"], r["predicted"], round(r["score"], 9)) for r in df.collect()}
    assert rows(tm.best_class(docs, model, use_prior)) == rows(tm.classify(tm.score_documents(docs, model, use_prior)))
    assert tm.best_class(docs, tm.train(corpus.limit(0)), use_prior).count() == 0


def test_a_trained_model_is_not_trained_again(spark, scratch_dir):
    from pathcast.sources import fs

    classify.train_text_classifier(spark, data_dir("sf0.001"), out_dir=scratch_dir)
    versions = fs.list_dirs(spark, f"{scratch_dir}/word_model")
    classify.classify_texts(spark, data_dir("sf0.001"), out_dir=scratch_dir).count()
    assert fs.list_dirs(spark, f"{scratch_dir}/word_model") == versions and len(versions) == 1
