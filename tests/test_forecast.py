"""The worth-caching forecaster against a brute-force computation and on held-out days."""

import math

import pytest

from pathcast.functions.days import days_between
from pathcast.operators import evaluate
from pathcast.plans import forecast, reads
from tests.conftest import data_dir

READS = "project_name string, table_name string, col_name string, json_path string, " \
        "json_path_count long, frequency double, ds string"


def test_forecast_scores_match_brute_force(spark):
    rows = [("p", "t", "c", k, n, None, d) for k, n, d in [
        ("a", 2, "20260301"), ("a", 5, "20260304"), ("a", 1, "20260305"),
        ("b", 3, "20260305"), ("b", 1, "20260302"), ("n", 9, "20260303")]]
    rows.append(("p", None, "c", "z", 9, None, "20260305"))   # null part: not forecast
    clean = spark.createDataFrame(rows, READS)
    got = {r.full_json_path: (r.ds, r.score, r.label)
           for r in evaluate.forecast_labels(clean, "20260301", "20260305", half_life_days=2.0).collect()}
    days = days_between("20260301", "20260305")
    weights = {d: 0.5 ** ((len(days) - 1 - i) / 2.0) for i, d in enumerate(days)}
    total = sum(weights.values())
    positive = {"p@t@c@a": ["20260301", "20260304"], "p@t@c@b": ["20260305"], "p@t@c@n": ["20260303"]}
    assert set(got) == set(positive)
    for path, pos in positive.items():
        score = sum(weights[d] for d in pos) / total
        assert got[path][0] == "20260306"
        assert got[path][1] == pytest.approx(score)
        assert got[path][2] == int(score >= 0.5)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_holdout_accuracy_is_consistent(spark, scale):
    row = forecast.forecast_holdout_accuracy(spark, data_dir(scale)).first()
    n_paths = evaluate.forecast_labels(reads.cleaned_reads(spark, data_dir(scale)),
                                       "20260401", "20260426").count()
    assert row.ds == "20260427" and row.n == n_paths
    assert 0 <= row.hits <= row.n and 0 <= row.baseline_hits <= row.n
    assert math.isclose(row.accuracy, row.hits / row.n)
