"""Approximate profiles stay within their error bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from pathcast import KEY
from pathcast.functions.keys import full_json_path
from pathcast.operators import access, approx
from pathcast.operators import text_model as tm
from pathcast.plans import classify, reads
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_paths_within_five_percent(spark, scale):
    raw = reads.raw_reads(spark, data_dir(scale))
    trimmed = access.trim_keys(raw)
    exact = {r.ds: r.n for r in trimmed.select(*KEY, "ds").distinct().groupBy("ds").agg(F.count("*").alias("n")).collect()}
    est = {r.ds: r.est_paths for r in approx.approx_daily_distinct_paths(trimmed).collect()}
    assert set(est) == set(exact)
    for ds, n in exact.items():
        assert abs(est[ds] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_bounds(spark, scale):
    clean = reads.cleaned_reads(spark, data_dir(scale))
    counts = {}
    for r in clean.select("ds", "json_path_count").collect():
        counts.setdefault(r.ds, []).append(r.json_path_count)
    for r in approx.approx_path_count_quantiles(clean).collect():
        values = sorted(counts[r.ds])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, "the quantile must be a value that occurs"
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_top_paths_cover_heavy_hitters(spark, scale):
    clean = reads.cleaned_reads(spark, data_dir(scale))
    totals = {r.p: r.t for r in clean.where(full_json_path().isNotNull())
              .groupBy(full_json_path().alias("p")).agg(F.sum("json_path_count").alias("t")).collect()}
    s = sum(totals.values())
    got = {r.full_json_path: r.est_reads for r in approx.approx_top_paths(clean).collect()}
    for p, t in totals.items():
        if t >= 0.005 * s:
            assert p in got
    for p, est in got.items():
        assert totals[p] >= 0.0025 * s
        assert abs(est - totals[p]) <= 0.001 * s


@pytest.mark.parametrize("scale", SCALES)
def test_vocabulary_estimate_within_two_percent(spark, scale):
    corpus = classify.corpus(spark, data_dir(scale))
    exact = tm.vocabulary(tm.word_counts(corpus)).count()
    est = tm.approx_vocabulary_size(corpus).first().vocab_size_estimate
    assert abs(est - exact) <= 0.02 * exact
