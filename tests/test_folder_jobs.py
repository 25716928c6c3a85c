"""Jobs over text folders and forecaster files, and tables replaced by name: hand-worked cases."""

import os

import pytest
from pyspark.errors import PySparkException

from pathcast import schemas
from pathcast.operators import text_model as tm
from pathcast.operators.evaluate import actual_counts
from pathcast.plans.classify import classify_text_folder
from pathcast.plans.forecast import score_forecast_files
from pathcast.plans.named import load_named_workload_tables
from pathcast.sources.named import ensure_table, replace_days


def write_files(folder, *contents):
    os.makedirs(folder)
    for i, content in enumerate(contents):
        with open(f"{folder}/{i}.txt", "w", newline="") as fh:
            fh.write(content)


def test_a_folder_is_one_document_however_it_is_cut(spark, scratch_dir, caplog):
    # The same lines in one file and in several, and in another order.
    for name, fruit, texts in (("a", ["red apple\n\nred pear\n"], ["red\tred saw\n apple  x"]), ("b", ["red pear", "red apple\r\n\r\n"], [" apple  x\r\n", "", "red\tred saw\n"])):
        write_files(f"{scratch_dir}/{name}/train/fruit", *fruit)
        write_files(f"{scratch_dir}/{name}/train/tools", "saw saw\n")
        write_files(f"{scratch_dir}/{name}/texts", *texts)
    results = [
        {r["label"]: (round(r["score"], 9), r["predicted"]) for r in classify_text_folder(
            spark, f"{scratch_dir}/{n}/train", ["fruit", "missing", "tools"], f"{scratch_dir}/{n}/texts", f"{scratch_dir}/{n}/model").collect()}
        for n in "ab"]
    assert results[0] == results[1] and "missing" in caplog.text
    corpus = spark.createDataFrame([("fruit", "red apple\n\nred pear\n"), ("tools", "saw saw\n")], "label string, text string")
    plain = tm.score_documents(spark.createDataFrame([(1, "red\tred saw\n apple  x")], "doc_id long, text string"), tm.train(corpus))
    assert {k: v[0] for k, v in results[0].items()} == {r["label"]: round(r["score"], 9) for r in plain.collect()}
    assert [k for k, v in results[0].items() if v[1]] == ["fruit"]


def test_a_folder_without_words_scores_zero(spark, scratch_dir):
    for label in ("b", "a"):
        write_files(f"{scratch_dir}/train/{label}", "word\n")
    write_files(f"{scratch_dir}/texts", "\n \n")
    rows = classify_text_folder(spark, f"{scratch_dir}/train", ["b", "a"], f"{scratch_dir}/texts", f"{scratch_dir}/model").collect()
    assert {tuple(r) for r in rows} == {("a", 0.0, True), ("b", 0.0, False)}


def test_every_line_of_a_forecaster_file_has_a_class(spark, scratch_dir):
    lines = ["p@t@c@a^^1", "p@t@c@a^^1\r", "p@t@c@b^^0", "p@t@c@b^^1", "p@t@c@c^^1", "p@t@c@d^^1", "", "x^^2", "p@t@c@e^^0"]
    os.makedirs(f"{scratch_dir}/predictions")
    for name, content in (("predict_20260427_001.txt", lines), ("predict_20260428_001.txt", lines[::-1]), ("predict_20260428_002.txt", ["?"])):
        with open(f"{scratch_dir}/predictions/{name}", "w", newline="") as fh:
            fh.write("".join(line + "\n" for line in content))
    write_files(f"{scratch_dir}/actual", "".join(f"p@t@c@{p}^^{n}^^20260427\n" for p, n in (("a", 2), ("b", 5), ("c", 1), ("e", 0))))
    rows = {r["file_name"]: tuple(r)[1:] for r in score_forecast_files(spark, f"{scratch_dir}/predictions", f"{scratch_dir}/actual", scratch_dir).collect()}
    # Compared are a and e (right) and c (wrong); d has no actual line, and the next day has none at all.
    assert rows["predict_20260427_001.txt"] == (9, 2, 2, 1, 1, 3, 2, 2 / 3)
    assert rows["predict_20260428_001.txt"] == (9, 2, 2, 1, 4, 0, 0, None)
    assert rows["predict_20260428_002.txt"] == (1, 1, 0, 0, 0, 0, 0, None)
    assert spark.read.parquet(f"{scratch_dir}/prediction_file_quarantine").count() == 5


def test_actual_counts_cover_known_paths(spark):
    reads = [("p", "t", "c", "a", 3, None, "20260401"), ("p", "t", "c", "b", 4, None, "20260427"), ("p", "t", "c", "a ", 1, None, "20260427"), ("p", "t", None, "a", 1, None, "20260427")]
    rows = actual_counts(spark.createDataFrame(reads, schemas.PATH_READS), ["20260427", "20260428"], "20260401", "20260426").collect()
    assert {tuple(r) for r in rows} == {("p@t@c@a", 1, "20260427"), ("p@t@c@b", 4, "20260427"), ("p@t@c@a", 0, "20260428")}


def test_named_tables_replace_exactly_the_given_days(spark, scratch_dir):
    name = "replaced_days"
    ensure_table(spark, name, schemas.STATEMENTS, f"{scratch_dir}/{name}")
    rows = lambda *days: spark.createDataFrame([("p", f"select {d}", d) for d in days], schemas.STATEMENTS)
    replace_days(rows("20260301", "20260302", "20260303"), name, ["20260301", "20260302", "20260303"])
    replace_days(rows("20260302", "20260302"), name, ["20260301", "20260302"])
    assert sorted(r["ds"] for r in spark.table(name).collect()) == ["20260302", "20260302", "20260303"]
    with pytest.raises(PySparkException):
        replace_days(rows("20260309"), name, ["20260301"])
    # A later session that knows only the files sees the same table.
    spark.sql(f"DROP TABLE {name}")
    ensure_table(spark, name, schemas.STATEMENTS, f"{scratch_dir}/{name}")
    assert spark.table(name).count() == 3
    spark.sql(f"DROP TABLE {name}")


def test_loading_some_days_again_changes_nothing(spark, scratch_dir):
    xml = "<Query>select get_json_object(c, '$.a') from t;</Query></SQL>"
    log = [("p", str(i), "j", "o", None, "5", 1, 0, 9, xml, f"2026030{i}") for i in (1, 2, 3)]
    spark.createDataFrame(log, schemas.JOB_INSTANCES).createOrReplaceTempView("some_log")
    spark.createDataFrame([("p", "t", "TABLE", "{}", "20260301")], schemas.TABLE_META).createOrReplaceTempView("some_catalog")
    load = lambda *days: {tuple(r) for r in load_named_workload_tables(spark, "some_log", "some_catalog", "default", scratch_dir, *days).collect()}
    expected = {(t, f"2026030{i}", 1) for i in (1, 2, 3) for t in ("json_job_usage", "json_statements", "path_access")} | {("table_catalog", "20260301", 1)}
    assert load("20260301", "20260303") == expected == load("20260302", "20260304")
