"""Texts that are legal but extreme, and ids that pandas would round."""

import time

from pathcast.llm import repeated_spans
from pathcast.llm.contamination import contaminated_documents
from pathcast.llm.language_id import page_languages
from pathcast.llm.pseudonyms import KEY_CONF, pseudonymized
from pathcast.llm.repeated_spans import without_repeats
from pathcast.llm.tables import passing_tables, staged
from pathcast.llm.toxicity import toxicity_scores
from pathcast.sources import fs
from tests.llm.texts import documents, sentence

BIG = 2**60 + 1


def test_a_very_long_mail_address(spark):
    # A made-up address of 60,000 letters and dots.
    text = "write to ann@" + "a." * 30_000 + "example soon"
    assert pseudonymized(documents(spark, [text]), "key").first()["text"].startswith("write to user.")


def test_a_missing_key_is_drawn_once_a_session(spark):
    spark.conf.unset(KEY_CONF)
    table = documents(spark, ["born 1980-02-29"])
    assert pseudonymized(table).collect() == pseudonymized(table).collect()
    spark.conf.unset(KEY_CONF)


def test_pages_of_unclosed_markup_take_linear_time(spark):
    texts = spark.createDataFrame([(i, t * 20, l) for i, (t, l) in enumerate([("the house ", "en"), ("das haus ", "de")] * 5)], "doc_id long, text string, lang string")
    pages = [(1, None, "the house " + "<!-- " * 400_000), (None, None, "das haus " * 9 + "<" * 1_000_000), (BIG, None, "the house <script> " + "<style> " * 200_000)]
    start = time.monotonic()
    rows = page_languages(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), texts).collect()
    assert {r["page_id"] for r in rows} == {1, None, BIG} and time.monotonic() - start < 60


def test_one_word_repeated_in_text_and_benchmark(spark):
    benchmark = spark.createDataFrame([(i, "0 " * (20 + i)) for i in range(20)], "item_id long, text string")
    rows = contaminated_documents(documents(spark, ["0 " * 100_000, "0 " * 12]), benchmark).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"], r["n_items"]) for r in rows] == [(100_000, 100_000, 20), (12, 0, 0)]


def test_strings_around_a_gram_of_hash_zero_are_found(spark):
    # Every hash of this kind is lifted above zero, which marks places without an anchor.
    import numpy as np

    hashes = repeated_spans.gram_hashes(np.zeros(100, dtype=np.uint8))
    assert (hashes >> np.uint64(32) > 0).all()


def test_ids_beside_a_null_stay_exact(spark):
    text = " ".join(sentence(1, 60))
    rows = spark.createDataFrame([(None, text), (BIG, text)], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    labels = spark.createDataFrame([(BIG, 1)], "doc_id long, toxic int")
    for found in (contaminated_documents(rows, benchmark), without_repeats(rows), toxicity_scores(rows, labels)):
        assert {r["doc_id"] for r in found.collect()} == {None, BIG}


def test_passing_tables_are_removed(spark):
    with passing_tables(spark):
        table = staged(spark.range(3), "passing")
        kept = staged(table, "lasting", lasting=True)
    assert kept.count() == 3
    folder = table.inputFiles()[0].rsplit("/", 1)[0]
    assert not fs.exists(spark, folder)
