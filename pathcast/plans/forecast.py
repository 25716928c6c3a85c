"""Jobs that label, forecast and score which JSON paths are worth caching."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast import schemas
from pathcast.functions.days import days_between
from pathcast.operators import cache_plan, evaluate, path_forecast
from pathcast.plans import RECENT_PERIOD, SPAN, TRAIN_PERIOD, VERIFY_DAY
from pathcast.plans.reads import cleaned_reads
from pathcast.session import output_root
from pathcast.sources.sinks import materialize, write_delimited
from pathcast.sources.tables import read_table
from pathcast.sources.text import read_delimited, read_file_lines


def _root(spark: SparkSession, source_dir: str, out_dir: str | None) -> str:
    return out_dir or output_root(spark, source_dir)


def parse_prediction_lines(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed prediction rows from the forecaster's raw lines.

    Invalid lines are written to a quarantine table with a reason, and the
    valid and quarantined lines of every file are counted into another.
    """
    root = _root(spark, source_dir, out_dir)
    lines = read_table(spark, source_dir, "prediction_lines")
    valid, quarantine = evaluate.parse_prediction_lines(lines)
    materialize(quarantine, f"{root}/prediction_quarantine")
    materialize(evaluate.prediction_file_counts(lines), f"{root}/prediction_file_counts")
    return valid


def _compared(spark: SparkSession, source_dir: str, root: str, known=RECENT_PERIOD):
    lines = read_table(spark, source_dir, "prediction_lines")
    valid, quarantine = evaluate.parse_prediction_lines(lines)
    clean = cleaned_reads(spark, source_dir, *SPAN)
    compared, unmatched, conflicting = evaluate.compare_predictions(valid, clean, known[0], known[1])
    return compared, unmatched, conflicting, quarantine


def score_cache_predictions(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per forecast day: hits, misses, accuracy and label balance of the forecaster's predictions.

    Malformed lines are quarantined; unmatched and conflicting keys are
    written out, and their counts per day go to ``prediction_key_report``.
    """
    root = _root(spark, source_dir, out_dir)
    compared, unmatched, conflicting, quarantine = _compared(spark, source_dir, root)
    materialize(quarantine, f"{root}/prediction_quarantine")
    um = materialize(unmatched, f"{root}/prediction_unmatched")
    cf = materialize(conflicting, f"{root}/prediction_conflicting")
    report = (um.select("ds", F.lit(1).alias("u"), F.lit(0).alias("c"))
              .unionByName(cf.select("ds", F.lit(0).alias("u"), F.lit(1).alias("c")))
              .groupBy("ds").agg(F.sum("u").alias("n_unmatched"), F.sum("c").alias("n_conflicting")))
    materialize(report, f"{root}/prediction_key_report")
    # A day whose predictions are all unmatched or conflicting has a row as well.
    predictions = compared.unionByName(um, allowMissingColumns=True).unionByName(cf, allowMissingColumns=True)
    return evaluate.accuracy_by(predictions, "ds").select(
        "ds", "n", "hits", "misses", "accuracy", "n_cacheable", "n_not_cacheable", "cacheable_ratio")


def export_actual_counts(spark: SparkSession, source_dir: str, path: str, start: str = VERIFY_DAY, end: str = SPAN[1],
                         known=RECENT_PERIOD) -> None:
    """Write the actual counts of the days ``start`` to ``end`` as ``path^^count^^day`` lines."""
    counts = evaluate.actual_counts(cleaned_reads(spark, source_dir, *SPAN), days_between(start, end), *known)
    write_delimited(counts, path, "^^")


def score_forecast_files(spark: SparkSession, prediction_dir: str, actual_dir: str, out_dir: str) -> DataFrame:
    """Score a forecaster's text files against exported actual counts, file by file.

    Malformed lines are written to a quarantine table under ``out_dir`` with a reason.
    """
    lines = read_file_lines(spark, prediction_dir)
    quarantine = evaluate.parse_prediction_lines(lines.withColumn("line_no", F.lit(None).cast("long")))[1]
    materialize(quarantine.drop("line_no"), f"{out_dir}/prediction_file_quarantine")
    return evaluate.score_prediction_files(lines, read_delimited(spark, actual_dir, schemas.SERIES))


def prediction_accuracy_by_project(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast accuracy per forecast day and project (the path's text before its first ``@``)."""
    root = _root(spark, source_dir, out_dir)
    compared = _compared(spark, source_dir, root)[0]
    with_project = compared.withColumn("project_name", F.substring_index("full_json_path", "@", 1))
    return evaluate.accuracy_by(with_project, "ds", "project_name").select(
        "ds", "project_name", "n", "hits", "accuracy", "n_cacheable")


def cache_read_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per forecast day: how much of the day's reads a cache of the predicted paths would have served."""
    valid, _ = evaluate.parse_prediction_lines(read_table(spark, source_dir, "prediction_lines"))
    return evaluate.cache_read_coverage(valid, cleaned_reads(spark, source_dir, *SPAN))


def previous_day_forecast_accuracy(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                                   end: str = SPAN[1]) -> DataFrame:
    """Day by day, accuracy of forecasting each path's label as the previous day's label."""
    return evaluate.previous_day_forecast_accuracy(cleaned_reads(spark, source_dir, start, end), start, end)


def label_stability(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """Per path: days worth caching, label flips between consecutive days, first positive day."""
    return evaluate.label_stability(cleaned_reads(spark, source_dir, start, end), start, end)


def cacheable_path_candidates(spark: SparkSession, source_dir: str, start: str = RECENT_PERIOD[0],
                              end: str = RECENT_PERIOD[1], min_days: int = 20) -> DataFrame:
    """Paths read at least twice a day on at least ``min_days`` days of the recent window."""
    return evaluate.cacheable_path_candidates(cleaned_reads(spark, source_dir, start, end), start, end, min_days)


def forecast_cache_labels(spark: SparkSession, source_dir: str, start: str = RECENT_PERIOD[0],
                          end: str = RECENT_PERIOD[1], half_life_days: float = 7.0,
                          out_dir: str | None = None) -> DataFrame:
    """Forecast each path's worth-caching label for the day after ``end``.

    See ``evaluate.forecast_labels``: an exponentially weighted share of
    recent positive days, labelled 1 from one half. The forecast is saved and
    exported as ``path^^label`` lines, the format the scorer reads.
    """
    root = _root(spark, source_dir, out_dir)
    clean = cleaned_reads(spark, source_dir, start, end)
    saved = materialize(evaluate.forecast_labels(clean, start, end, half_life_days), f"{root}/forecast_labels")
    write_delimited(saved, f"{root}/forecast_lines", "^^", ["full_json_path", "label"])
    return saved


def forecast_holdout_accuracy(spark: SparkSession, source_dir: str, start: str = RECENT_PERIOD[0],
                              end: str = RECENT_PERIOD[1], half_life_days: float = 7.0) -> DataFrame:
    """Accuracy of the forecast on the day after the window, beside the previous-day baseline."""
    clean = cleaned_reads(spark, source_dir, *SPAN)
    return evaluate.forecast_holdout_accuracy(clean, start, end, half_life_days)


def train_cache_forecaster(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a forecaster on the training series, save it, and forecast the verify day with the saved model.

    Per path of the recent period: ``predicted`` is 1 if at least two reads are
    expected, ``actual`` 1 if there were. The forecast is exported as
    ``path^^label`` lines. Without a training row there is no model and no forecast.
    """
    from pathcast.plans.series import build_predict_series, build_train_series

    root = _root(spark, source_dir, out_dir)
    asked = build_predict_series(spark, source_dir, out_dir=root).select("full_json_path").distinct()
    labels = path_forecast.daily_labels(build_train_series(spark, source_dir, out_dir=root), *TRAIN_PERIOD)
    model = path_forecast.train_forecaster(labels, *TRAIN_PERIOD)
    if model is None:
        return spark.createDataFrame([], "full_json_path string, predicted int, actual int")
    model.write().overwrite().save(f"{root}/path_forecaster")
    model = LogisticRegressionModel.load(f"{root}/path_forecaster")
    predicted = path_forecast.forecast(model, labels.join(asked, "full_json_path", "left_semi"), *TRAIN_PERIOD)
    saved = materialize(predicted, f"{root}/path_forecast")
    write_delimited(saved, f"{root}/path_forecast_lines", "^^", ["full_json_path", "predicted"])
    day = evaluate.daily_path_totals(cleaned_reads(spark, source_dir, VERIFY_DAY, VERIFY_DAY), VERIFY_DAY, VERIFY_DAY)
    worth = day.where(F.col("json_path_count") >= evaluate.MIN_CACHE_COUNT).select("full_json_path", F.lit(1).alias("actual"))
    return saved.join(worth, "full_json_path", "left").fillna(0, ["actual"])


def cache_size_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the verify day's reads that a cache of the most-read recent paths serves, for every size."""
    return cache_plan.cache_size_curve(cleaned_reads(spark, source_dir, *SPAN), *RECENT_PERIOD, VERIFY_DAY)


# DuckDB SQL stating the results of the jobs above over the source tables (as
# views named after them), with the default parameters.
def _forecast_sqls() -> dict[str, str]:
    from pathcast.plans.reads import KEY_SQL, calendar_cte, clean_cte
    from pathcast.plans.series import FULL_PATH_SQL

    no_null = " AND ".join(f"{k} IS NOT NULL" for k in KEY_SQL.split(", "))
    valid = """
SELECT file_name, line_no, f[1] AS full_json_path, CAST(f[2] AS INTEGER) AS label,
       regexp_extract(file_name, 'predict_([0-9]{8})', 1) AS ds
FROM (SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), '^^') AS f FROM prediction_lines)
WHERE len(f) = 2 AND f[1] <> '' AND f[2] IN ('0', '1')
"""
    compared = f"""
WITH v AS ({valid}),
pk AS (SELECT ds, full_json_path, min(label) AS lo, max(label) AS hi FROM v GROUP BY ALL),
s AS (SELECT ds, full_json_path, lo AS predicted FROM pk WHERE lo = hi),
{clean_cte(*SPAN)},
a AS (SELECT {FULL_PATH_SQL} AS full_json_path, ds, sum(json_path_count) AS c FROM clean
      WHERE {FULL_PATH_SQL} IS NOT NULL GROUP BY ALL),
k AS (SELECT DISTINCT {FULL_PATH_SQL} AS full_json_path FROM clean
      WHERE ds BETWEEN '{RECENT_PERIOD[0]}' AND '{RECENT_PERIOD[1]}' AND {FULL_PATH_SQL} IS NOT NULL)
SELECT s.ds, s.full_json_path, s.predicted, CAST(coalesce(a.c, 0) >= 2 AS INTEGER) AS actual
FROM s LEFT JOIN a ON a.full_json_path = s.full_json_path AND a.ds = s.ds
WHERE a.c IS NOT NULL OR s.full_json_path IN (SELECT full_json_path FROM k)
"""
    grid = f"""
WITH {clean_cte(*SPAN)}, {calendar_cte(*SPAN)},
d AS (SELECT {{key}} AS k, ds, sum(json_path_count) AS c FROM clean WHERE {no_null} GROUP BY ALL),
u AS (SELECT DISTINCT k FROM d),
g AS (SELECT u.k, cal.ds, CASE WHEN coalesce(d.c, 0) >= 2 THEN 1 ELSE 0 END AS label
      FROM u CROSS JOIN cal LEFT JOIN d ON d.k = u.k AND d.ds = cal.ds)
SELECT k, ds, label, lag(label) OVER (PARTITION BY k ORDER BY ds) AS prev FROM g
"""
    return {
        "CACHE_SIZE_CURVE_SQL": f"""
WITH {clean_cte(*SPAN)},
p AS (SELECT {FULL_PATH_SQL} AS k, ds, json_path_count AS c FROM clean),
w AS (SELECT k, sum(c) AS window_reads FROM p
      WHERE k IS NOT NULL AND ds BETWEEN '{RECENT_PERIOD[0]}' AND '{RECENT_PERIOD[1]}' GROUP BY k),
n AS (SELECT k, sum(c) AS c FROM p WHERE ds = '{VERIFY_DAY}' GROUP BY k),
r AS (SELECT w.k, window_reads, coalesce(n.c, 0) AS next_reads,
             row_number() OVER (ORDER BY window_reads DESC, w.k) AS cache_size FROM w LEFT JOIN n ON n.k = w.k)
SELECT k AS full_json_path, cache_size, CAST(window_reads AS BIGINT) AS window_reads,
       CAST(next_reads AS BIGINT) AS next_reads,
       CAST(sum(next_reads) OVER (ORDER BY cache_size) AS BIGINT) AS served_reads,
       sum(next_reads) OVER (ORDER BY cache_size) / nullif((SELECT sum(c) FROM n), 0) AS coverage
FROM r
""",
        "PARSE_PREDICTION_LINES_SQL": valid,
        "SCORE_CACHE_PREDICTIONS_SQL": f"""
SELECT ds, count(*) AS n, count(*) FILTER (WHERE predicted = actual) AS hits,
       count(*) - count(*) FILTER (WHERE predicted = actual) AS misses,
       count(*) FILTER (WHERE predicted = actual) / count(*) AS accuracy,
       count(*) FILTER (WHERE actual = 1) AS n_cacheable,
       count(*) - count(*) FILTER (WHERE actual = 1) AS n_not_cacheable,
       count(*) FILTER (WHERE actual = 1) / count(*) AS cacheable_ratio
FROM ({compared}) GROUP BY ds
""",
        "PREDICTION_ACCURACY_BY_PROJECT_SQL": f"""
SELECT ds, split_part(full_json_path, '@', 1) AS project_name, count(*) AS n,
       count(*) FILTER (WHERE predicted = actual) AS hits,
       count(*) FILTER (WHERE predicted = actual) / count(*) AS accuracy,
       count(*) FILTER (WHERE actual = 1) AS n_cacheable
FROM ({compared}) GROUP BY ALL
""",
        "CACHE_READ_COVERAGE_SQL": f"""
WITH v AS ({valid}), {clean_cte(*SPAN)},
c AS (SELECT ds, full_json_path FROM v GROUP BY ALL HAVING min(label) = 1),
a AS (SELECT {FULL_PATH_SQL} AS full_json_path, ds, sum(json_path_count) AS n FROM clean GROUP BY ALL),
r AS (SELECT a.ds, sum(n) AS total, sum(n) FILTER (WHERE c.ds IS NULL AND n >= 2 AND a.full_json_path IS NOT NULL) AS missed
      FROM a LEFT JOIN c ON c.ds = a.ds AND c.full_json_path = a.full_json_path GROUP BY a.ds),
s AS (SELECT c.ds, count(*) AS n_cached, count(*) FILTER (WHERE n IS NULL) AS n_unread, sum(n) AS served
      FROM c LEFT JOIN a ON c.ds = a.ds AND c.full_json_path = a.full_json_path GROUP BY c.ds)
SELECT d.ds, coalesce(n_cached, 0) AS n_cached, coalesce(n_unread, 0) AS n_unread,
       CAST(coalesce(total, 0) AS BIGINT) AS total_reads, CAST(coalesce(served, 0) AS BIGINT) AS served_reads,
       CAST(coalesce(missed, 0) AS BIGINT) AS missed_reads, coalesce(served, 0) / nullif(total, 0) AS coverage
FROM (SELECT DISTINCT ds FROM v) AS d LEFT JOIN r ON r.ds = d.ds LEFT JOIN s ON s.ds = d.ds
""",
        "PREVIOUS_DAY_FORECAST_ACCURACY_SQL": f"""
SELECT ds, count(*) AS n, count(*) FILTER (WHERE prev = label) AS hits,
       count(*) FILTER (WHERE prev = label) / count(*) AS accuracy,
       count(*) FILTER (WHERE label = 1) AS n_cacheable
FROM ({grid.format(key="(" + KEY_SQL + ")")}) WHERE ds > '{SPAN[0]}' GROUP BY ds
""",
        "LABEL_STABILITY_SQL": f"""
SELECT k AS full_json_path, CAST(sum(label) AS BIGINT) AS n_positive,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> label) AS n_flips,
       min(ds) FILTER (WHERE label = 1) AS first_positive_ds
FROM ({grid.format(key=FULL_PATH_SQL)}) GROUP BY k
""",
        "CACHEABLE_PATH_CANDIDATES_SQL": f"""
WITH {clean_cte(*RECENT_PERIOD)},
d AS (SELECT {FULL_PATH_SQL} AS full_json_path, ds, sum(json_path_count) AS c FROM clean
      WHERE {no_null} GROUP BY ALL)
SELECT full_json_path, count(*) FILTER (WHERE c >= 2) AS n_positive_days, CAST(sum(c) AS BIGINT) AS total_reads
FROM d GROUP BY full_json_path HAVING count(*) FILTER (WHERE c >= 2) >= 20
""",
    }


_SQL = _forecast_sqls()
CACHE_SIZE_CURVE_SQL = _SQL["CACHE_SIZE_CURVE_SQL"]
PARSE_PREDICTION_LINES_SQL = _SQL["PARSE_PREDICTION_LINES_SQL"]
SCORE_CACHE_PREDICTIONS_SQL = _SQL["SCORE_CACHE_PREDICTIONS_SQL"]
PREDICTION_ACCURACY_BY_PROJECT_SQL = _SQL["PREDICTION_ACCURACY_BY_PROJECT_SQL"]
CACHE_READ_COVERAGE_SQL = _SQL["CACHE_READ_COVERAGE_SQL"]
PREVIOUS_DAY_FORECAST_ACCURACY_SQL = _SQL["PREVIOUS_DAY_FORECAST_ACCURACY_SQL"]
LABEL_STABILITY_SQL = _SQL["LABEL_STABILITY_SQL"]
CACHEABLE_PATH_CANDIDATES_SQL = _SQL["CACHEABLE_PATH_CANDIDATES_SQL"]
