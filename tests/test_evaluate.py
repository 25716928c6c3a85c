"""Labels, hold-out, accuracy and forecaster-line parsing."""

import pytest
from pyspark.errors import PySparkException

from pathcast.operators import evaluate

READS = "project_name string, table_name string, col_name string, json_path string, " \
        "json_path_count long, frequency double, ds string"


def test_accuracy_example(spark):
    series = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2), ("d", 10)], "full_json_path string, json_path_count long")
    actual = evaluate.cache_labels(series).select("full_json_path", "label")
    predicted = spark.createDataFrame([("a", 0), ("b", 1), ("c", 1), ("d", 1)], "full_json_path string, label int")
    acc = evaluate.prediction_accuracy(actual, predicted, ["full_json_path"]).first()
    assert (acc.n, acc.hits, acc.misses, acc.accuracy) == (4, 3, 1, 0.75)
    bal = evaluate.label_balance(actual).first()
    assert (bal.n_cacheable, bal.n_not_cacheable, bal.cacheable_ratio) == (2, 2, 0.5)


def test_accuracy_rejects_unmatched_keys_unless_lenient(spark):
    actual = spark.createDataFrame([("a", 1), ("b", 0)], "full_json_path string, label int")
    predicted = spark.createDataFrame([("a", 1), ("x", 0)], "full_json_path string, label int")
    with pytest.raises(PySparkException):
        evaluate.prediction_accuracy(actual, predicted, ["full_json_path"]).collect()
    acc = evaluate.prediction_accuracy(actual, predicted, ["full_json_path"], strict=False).first()
    assert (acc.n, acc.hits) == (1, 1)
    empty = spark.createDataFrame([], "full_json_path string, label int")
    assert evaluate.prediction_accuracy(empty, empty, ["full_json_path"]).first().accuracy is None


def test_holdout_split(spark):
    series = spark.createDataFrame([("a", 3, "20260301"), ("a", 2, "20260302"), ("b", 1, "20260302")],
                                   "full_json_path string, json_path_count long, ds string")
    history, labels = evaluate.holdout_split(series, "20260302")
    assert [tuple(r) for r in history.collect()] == [("a", 3, "20260301")]
    assert sorted(tuple(r) for r in labels.collect()) == [("a", 1), ("b", 0)]


def test_parse_prediction_lines_sets_odd_lines_aside(spark):
    # Made-up forecaster lines, including malformed ones.
    lines = [("predict_20260427_000.txt", i + 1, s) for i, s in enumerate([
        "p@t@c@a^^1", "p@t@c@b^^0\r", "", "only", "a^^1^^2", "p@t@c@d^^1.0", "p@t@c@e^^yes",
        "p@t@c@f^^ 1", "p@t@c@g^^-", "p@t@c@h^^2", "^^1", " p@t@c@a ^^0", "p@t@c@i^^1\r\r"])]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    valid, quarantine = evaluate.parse_prediction_lines(df)
    got = sorted((r.line_no, r.full_json_path, r.label, r.ds) for r in valid.collect())
    assert got == [(1, "p@t@c@a", 1, "20260427"), (2, "p@t@c@b", 0, "20260427"),
                   (12, " p@t@c@a ", 0, "20260427")]
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert reasons[3] == "field_count" and reasons[5] == "field_count" and reasons[11] == "empty_path"
    assert reasons[13] == "bad_label"
    assert len(reasons) == 10
    counts = evaluate.prediction_file_counts(df).first()
    assert (counts.n_valid, counts.n_quarantined) == (3, 10)


def test_compare_predictions_drops_conflicts_and_unknown_paths(spark):
    clean = spark.createDataFrame([
        ("p", "t", "c", "a", 3, 1.0, "20260401"), ("p", "t", "c", "a", 2, 1.0, "20260427"),
        ("p", "t", "c", "b", 1, 1.0, "20260402"), ("p", "t", "c", "n", 5, 1.0, "20260427")], READS)
    valid = spark.createDataFrame([
        ("20260427", "p@t@c@a", 1), ("20260427", "p@t@c@a", 1),   # repeated with one label
        ("20260427", "p@t@c@b", 1), ("20260427", "p@t@c@b", 0),   # conflicting
        ("20260427", "p@t@c@n", 0),                                # read only on the day
        ("20260427", "p@t@c@z", 1)], "ds string, full_json_path string, label int")
    compared, unmatched, conflicting = evaluate.compare_predictions(valid, clean, "20260401", "20260426")
    assert sorted(tuple(r) for r in compared.collect()) == [
        ("20260427", "p@t@c@a", 1, 1), ("20260427", "p@t@c@n", 0, 1)]
    assert [r.full_json_path for r in unmatched.collect()] == ["p@t@c@z"]
    assert [r.full_json_path for r in conflicting.collect()] == ["p@t@c@b"]


def test_label_statistics_match_a_dense_grid(spark):
    rows = [("p", "t", "c", k, n, 1.0, d) for k, n, d in [
        ("a", 2, "20260301"), ("a", 3, "20260302"), ("a", 1, "20260303"), ("a", 5, "20260305"),
        ("b", 1, "20260302"), ("c", 4, "20260303"), ("c", 4, "20260304")]]
    clean = spark.createDataFrame(rows, READS)
    stab = {r.full_json_path: (r.n_positive, r.n_flips, r.first_positive_ds)
            for r in evaluate.label_stability(clean, "20260301", "20260305").collect()}
    assert stab == {"p@t@c@a": (3, 2, "20260301"), "p@t@c@b": (0, 0, None), "p@t@c@c": (2, 2, "20260303")}
    acc = {r.ds: (r.n, r.hits, r.n_cacheable)
           for r in evaluate.previous_day_forecast_accuracy(clean, "20260301", "20260305").collect()}
    assert acc == {"20260302": (3, 3, 1), "20260303": (3, 1, 1), "20260304": (3, 3, 1), "20260305": (3, 1, 1)}


def test_days_with_nothing_to_compare_have_a_row(spark):
    rows = [("d1", 1, 1), ("d1", 0, 1), ("d2", 1, None)]
    got = evaluate.accuracy_by(spark.createDataFrame(rows, "ds string, predicted int, actual int"), "ds").orderBy("ds").collect()
    assert [(r.n, r.hits, r.misses, r.accuracy, r.cacheable_ratio) for r in got] == [(2, 1, 1, 0.5, 1.0), (0, 0, 0, None, None)]


def test_cache_read_coverage_by_hand(spark):
    from pathcast.operators import evaluate

    # Day 1: a is cached and read, b is predicted both ways, c is cached and unread. Day 2 has no reads.
    valid = spark.createDataFrame(
        [("1", "p@t@c@a", 1), ("1", "p@t@c@a", 1), ("1", "p@t@c@b", 1), ("1", "p@t@c@b", 0), ("1", "p@t@c@c", 1), ("2", "p@t@c@a", 0)],
        "ds string, full_json_path string, label int")
    reads = [("a", 6, "1"), ("b", 3, "1"), ("d", 1, "1"), (None, 2, "1"), ("a", 9, "3")]
    clean = spark.createDataFrame([("p", "t", "c", path, n, ds) for path, n, ds in reads],
                                  "project_name string, table_name string, col_name string, json_path string, "
                                  "json_path_count long, ds string")
    got = sorted(tuple(r) for r in evaluate.cache_read_coverage(valid, clean).collect())
    assert got == [("1", 2, 1, 12, 6, 3, 0.5), ("2", 0, 0, 0, 0, 0, None)]
