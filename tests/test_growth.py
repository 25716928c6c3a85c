"""The growing word model, repeatable loads, the column catalog and the path forecaster."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pathcast import schemas
from pathcast.operators import catalog, path_forecast
from pathcast.operators import text_model as tm
from pathcast.plans import forecast, growth
from pathcast.sources.model_store import load_model
from pathcast.sources.sinks import append_load, append_partition, read_loads
from tests.conftest import data_dir

# Made-up labelled texts; delivery 0 comes before anything is known, and delivery 3 is empty.
TEXTS = {
    0: [(10, "b", "x y x"), (20, "a", "z")],
    1: [(11, "b", "x q"), (21, "a", "x"), (31, "c", "")],
    2: [(12, "a", "z z y"), (22, "c", "w w"), (32, "a", "")],
    3: [],
    4: [(14, "c", "w"), (24, "b", "y x")],
}


def plain_result(deliveries):
    """The expected rows, one text at a time."""
    counts, sizes, out = Counter(), Counter(), []
    for delivery, texts in deliveries.items():
        vocabulary = {word for _, word in counts}
        right = None
        if sum(sizes.values()):
            right = 0
            for _, label, text in texts:
                def score(c):
                    return round(sum(math.log((counts[c, w] + 1) / (sizes[c] + len(vocabulary))) for w in text.split()), 9)
                right += min(sizes, key=lambda c: (-score(c), c)) == label
        for _, label, text in texts:
            sizes[label] += len(text.split())
            counts.update((label, w) for w in text.split())
        if texts:
            out.append((delivery, len(texts), right, None if right is None else right / len(texts),
                        sum(sizes.values()), len({word for _, word in counts})))
    return out


def test_growing_model_equals_plain_counting_and_a_repeated_delivery_changes_nothing(spark, scratch_dir):
    def learn(delivery):
        rows = spark.createDataFrame(TEXTS[delivery], "text_id long, label string, text string")
        growth.learn_delivery(rows, delivery, scratch_dir)

    def result():
        return sorted(map(tuple, read_loads(spark, f"{scratch_dir}/progress", schemas.LOAD_RESULTS).collect()))

    def model():
        return sorted(map(tuple, load_model(spark, f"{scratch_dir}/model").likelihoods.collect()))

    for delivery in TEXTS:
        learn(delivery)
    want = plain_result(TEXTS)
    assert result() == want
    every = spark.createDataFrame([row for rows in TEXTS.values() for row in rows], "text_id long, label string, text string")
    assert model() == sorted(map(tuple, tm.train(every).likelihoods.select("label", "word", "n", "p").collect()))
    before = model()
    learn(1)
    assert result() == want and model() == before
    assert read_loads(spark, f"{scratch_dir}/corpus", schemas.TRAINING_TEXTS).count() == every.count()


def test_repeated_load_replaces_its_own_rows(spark, scratch_dir):
    t = f"{scratch_dir}/t"
    schema = spark.createDataFrame([], "v long, ds string").schema
    for value, load in [(1, "a"), (2, "b"), (3, "a")]:
        append_partition(spark.createDataFrame([(value,)], "v long"), t, "20260301", load)
    append_partition(spark.createDataFrame([(4,)], "v long"), t, "20260302", "a")
    assert sorted(map(tuple, read_loads(spark, t, schema).collect())) == [(2, "20260301"), (3, "20260301"), (4, "20260302")]
    with pytest.raises(ValueError):
        append_load(spark.createDataFrame([(1,)], "v long"), t, "../b")


def test_column_catalog_takes_only_whole_metadata(spark):
    # Made-up metadata, some of it broken on purpose.
    usable = '{"partitionKeys":[{"type":"string","name":"ds"}],"columns":[{"name":"a\\u00e9","type":"int","comment":" C "},7,{"type":"x"}]}'
    texts = [usable, usable, None, "", usable[:-1], usable + "]", usable + "}", usable + " x", usable + "," + usable, "[]",
             '{"columns":{}}', '{"columns":null}', '{"size":1}', '{"columns":[]}']
    rows = spark.createDataFrame([("p", f"t{i}", "TABLE", t, "d") for i, t in enumerate(texts)],
                                 "project_name string, name string, type string, raw_meta string, ds string")
    described = catalog.with_metadata(rows)
    kept = {r.raw_meta for r in described.where("reason is null").collect()}
    assert kept == {usable, '{"columns":[]}'}
    assert described.where("reason = 'no list of columns'").count() == 4
    found = catalog.table_columns(described.where("name = 't0'").unionByName(described.where("name = 't0'"))).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([
        ("d", "p", "t0", 1, False, "aé", "int", " C "), ("d", "p", "t0", 3, False, None, "x", None),
        ("d", "p", "t0", 1, True, "ds", "string", None)], key=repr)


def test_forecaster_learns_a_weekly_rhythm(spark):
    days = path_forecast.days_between("20260301", "20260426")
    # Made-up paths: one read twice each Sunday, one daily, one once a day, one without a name.
    rows = [("weekly", 2, d) for d in days[::7]] + [("daily", 3, d) for d in days] + [("once", 1, d) for d in days] + [(None, 5, days[0])]
    series = spark.createDataFrame(rows, "full_json_path string, json_path_count long, ds string")
    for end, weekly in [("20260425", 1), ("20260426", 0)]:
        labels = path_forecast.daily_labels(series.where(F.col("ds") <= end), "20260301", end)
        model = path_forecast.train_forecaster(labels, "20260301", end)
        got = dict(map(tuple, path_forecast.forecast(model, labels, "20260301", end).collect()))
        assert got == {"weekly": weekly, "daily": 1, "once": 0}
    assert path_forecast.train_forecaster(labels.limit(0), "20260301", "20260426") is None


def test_forecaster_is_no_worse_than_repeating_the_last_day(spark, scratch_dir):
    source = data_dir("sf0.1")
    got = {r.full_json_path: (r.predicted, r.actual) for r in forecast.train_cache_forecaster(spark, source, out_dir=scratch_dir).collect()}
    last = forecast.evaluate.daily_path_totals(forecast.cleaned_reads(spark, source), "20260426", "20260426")
    repeated = {r.full_json_path for r in last.where("json_path_count >= 2").collect()}
    assert len(got) > 100
    assert sum(p == a for p, a in got.values()) >= sum((k in repeated) == a for k, (_, a) in got.items())
    lines = spark.read.text(f"{scratch_dir}/path_forecast_lines")
    assert {r.value for r in lines.collect()} == {f"{k}^^{p}" for k, (p, _) in got.items()}
