"""Jobs that build the forecaster's daily series, labels and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast import schemas
from pathcast.functions.days import days_between
from pathcast.operators import evaluate, joblog, series
from pathcast.plans import RECENT_PERIOD, TRAIN_PERIOD, VERIFY_DAY
from pathcast.plans.reads import cleaned_reads
from pathcast.session import output_root
from pathcast.sources.sinks import materialize, overwrite_partitions, read_partitioned, write_delimited
from pathcast.sources.tables import read_table


def _root(spark: SparkSession, source_dir: str, out_dir: str | None) -> str:
    return out_dir or output_root(spark, source_dir)


def fill_and_store(clean: DataFrame, start: str, end: str, root: str, name: str) -> DataFrame:
    """Zero-fill ``clean`` over start..end, saving the key universe and the filled days.

    Returns the filled rows read back from ``<root>/<name>``; the universe goes
    to ``<root>/<name>_universe``. Rerunning replaces the period's days, so
    rows are never duplicated.
    """
    spark = clean.sparkSession
    materialize(series.path_universe(clean, start, end), f"{root}/{name}_universe")
    overwrite_partitions(series.zero_fill(clean, start, end), f"{root}/{name}", days_between(start, end))
    return read_partitioned(spark, f"{root}/{name}", schemas.PATH_READS, start, end)


def export_series(ordered: DataFrame, path: str) -> None:
    """``path^^count^^day`` lines, each path's rows together and in day order."""
    write_delimited(series.cluster_series(ordered), path, "^^", ["full_json_path", "json_path_count", "ds"])


def zero_fill_path_reads(spark: SparkSession, source_dir: str, start: str = TRAIN_PERIOD[0],
                         end: str = TRAIN_PERIOD[1], out_dir: str | None = None) -> DataFrame:
    """Every path read in the period gets a row on every day, with zeros where unread."""
    root = _root(spark, source_dir, out_dir)
    return fill_and_store(cleaned_reads(spark, source_dir, start, end), start, end, root, "path_reads_filled")


def _series_table(ordered: DataFrame, root: str, name: str) -> DataFrame:
    """Save a series table, export it as lines, and return it read back in order."""
    saved = materialize(ordered, f"{root}/{name}")
    export_series(saved, f"{root}/{name}_lines")
    return saved.orderBy(F.col("full_json_path").asc_nulls_first(), "ds")


def build_train_series(spark: SparkSession, source_dir: str, start: str = TRAIN_PERIOD[0],
                       end: str = TRAIN_PERIOD[1], out_dir: str | None = None) -> DataFrame:
    """The forecaster's training series from the zero-filled reads, saved and exported."""
    root = _root(spark, source_dir, out_dir)
    filled = zero_fill_path_reads(spark, source_dir, start, end, out_dir=root)
    return _series_table(series.series_dataset(filled, start, end, order=False), root, "train_series")


def build_predict_series(spark: SparkSession, source_dir: str, start: str = RECENT_PERIOD[0],
                         end: str = RECENT_PERIOD[1], out_dir: str | None = None) -> DataFrame:
    """The forecaster's input: zero-filled series of the paths read in the recent period."""
    root = _root(spark, source_dir, out_dir)
    filled = fill_and_store(cleaned_reads(spark, source_dir, start, end), start, end, root, "predict_filled")
    return _series_table(series.series_dataset(filled, start, end, order=False), root, "predict_series")


def build_verify_labels(spark: SparkSession, source_dir: str, ds: str = VERIFY_DAY,
                        universe_start: str = RECENT_PERIOD[0], universe_end: str = RECENT_PERIOD[1],
                        out_dir: str | None = None) -> DataFrame:
    """The verify day's series (zeros for universe paths not read) with cache labels, exported."""
    root = _root(spark, source_dir, out_dir)
    clean = cleaned_reads(spark, source_dir, min(universe_start, ds), max(universe_end, ds))
    universe = series.path_universe(clean, universe_start, universe_end)
    day = series.series_dataset(series.fill_day(universe, clean, ds), ds, ds, order=False)
    saved = materialize(evaluate.cache_labels(day), f"{root}/verify_labels")
    write_delimited(series.cluster_series(saved), f"{root}/verify_lines", "^^",
                    ["full_json_path", "json_path_count", "ds"])
    return saved


def holdout_series_labels(spark: SparkSession, source_dir: str, end: str = TRAIN_PERIOD[1],
                          start: str = TRAIN_PERIOD[0], out_dir: str | None = None) -> DataFrame:
    """Split the training series at its last day: history is written, the last day becomes labels."""
    root = _root(spark, source_dir, out_dir)
    train = build_train_series(spark, source_dir, start, end, out_dir=root)
    history, labels = evaluate.holdout_split(train, end)
    materialize(history, f"{root}/holdout_history")
    saved = materialize(labels, f"{root}/holdout_labels")
    write_delimited(saved, f"{root}/holdout_label_lines", "^^", ["full_json_path", "label"])
    return saved


def series_lookup(spark: SparkSession, source_dir: str, col_name: str = "ext_props", json_path: str = "sku",
                  start: str = TRAIN_PERIOD[0], end: str = TRAIN_PERIOD[1]) -> DataFrame:
    """The zero-filled series of one column name and path across every project and table."""
    filled = series.zero_fill(cleaned_reads(spark, source_dir, start, end), start, end)
    return series.series_lookup(filled, col_name, json_path, start, end)


def job_log_to_training_series(spark: SparkSession, source_dir: str, start: str = TRAIN_PERIOD[0],
                               end: str = TRAIN_PERIOD[1], out_dir: str | None = None) -> DataFrame:
    """The whole workload analysis: job log to statements, path counts, zero-fill and series.

    Every intermediate table is written (statements, per-job and daily path
    counts partitioned by day, the filled table and the series), each step
    reading the table the previous one wrote, so a rerun or a restart after a
    stop leaves every table as one clean run would.
    """
    root = _root(spark, source_dir, out_dir) + "/from_job_log"
    log = read_table(spark, source_dir, "job_instances")
    days = days_between(start, end)
    stmts = joblog.extract_statements(log, start, end, keep=("id",)).withColumnRenamed("id", "job_id")
    overwrite_partitions(stmts, f"{root}/statements", days)
    stored = read_partitioned(spark, f"{root}/statements", schemas.JOB_STATEMENTS, start, end)
    overwrite_partitions(joblog.job_path_access(stored), f"{root}/job_path_access", days)
    per_job = read_partitioned(spark, f"{root}/job_path_access", schemas.JOB_PATH_ACCESS, start, end)
    overwrite_partitions(joblog.daily_path_access(per_job), f"{root}/daily_path_access", days)
    daily = read_partitioned(spark, f"{root}/daily_path_access", schemas.PATH_READS, start, end)
    filled = fill_and_store(daily, start, end, root, "filled")
    return _series_table(series.series_dataset(filled, start, end, order=False), root, "series")


def resampled_path_series(spark: SparkSession, source_dir: str, start: str = TRAIN_PERIOD[0],
                          end: str = TRAIN_PERIOD[1], seed: int = 42) -> DataFrame:
    """Synthetic daily series for every path read in the period, drawn from its own zero-filled counts."""
    filled = series.zero_fill(cleaned_reads(spark, source_dir, start, end), start, end)
    return series.resampled_series(filled, start, end, seed)


# DuckDB SQL stating the results of the jobs above over the source tables (as
# views named after them), with the default parameters.
def _fill_sql(start: str, end: str) -> str:
    """SQL of the zero-filled cleaned reads of a period (plain-equality gaps)."""
    from pathcast.plans.reads import KEY_SQL, calendar_cte, clean_cte

    same = " AND ".join(f"c.{k} = u.{k}" for k in KEY_SQL.split(", "))
    return f"""
WITH {clean_cte(start, end)}, {calendar_cte(start, end)},
u AS (SELECT DISTINCT {KEY_SQL} FROM clean)
SELECT {KEY_SQL}, json_path_count, frequency, ds FROM clean
UNION ALL
SELECT u.project_name, u.table_name, u.col_name, u.json_path, CAST(0 AS BIGINT), CAST(0 AS DOUBLE), cal.ds
FROM u CROSS JOIN cal
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE {same} AND c.ds = cal.ds)
"""


FULL_PATH_SQL = ("trim(project_name, ' ') || '@' || trim(table_name, ' ') || '@' || "
                 "trim(col_name, ' ') || '@' || trim(json_path, ' ')")


def _series_sql(filled: str, where: str = "TRUE") -> str:
    return f"""
SELECT DISTINCT {FULL_PATH_SQL} AS full_json_path, json_path_count, ds FROM ({filled}) WHERE {where}
ORDER BY full_json_path NULLS FIRST, ds
"""


ZERO_FILL_PATH_READS_SQL = _fill_sql(*TRAIN_PERIOD)
BUILD_TRAIN_SERIES_SQL = _series_sql(_fill_sql(*TRAIN_PERIOD))
BUILD_PREDICT_SERIES_SQL = _series_sql(_fill_sql(*RECENT_PERIOD))
SERIES_LOOKUP_SQL = _series_sql(_fill_sql(*TRAIN_PERIOD),
                                "trim(col_name, ' ') = 'ext_props' AND trim(json_path, ' ') = 'sku'")
HOLDOUT_SERIES_LABELS_SQL = f"""
SELECT full_json_path, CAST(json_path_count >= 2 AS INTEGER) AS label
FROM ({_series_sql(_fill_sql(*TRAIN_PERIOD))}) WHERE ds = '{TRAIN_PERIOD[1]}'
"""


def _verify_sql() -> str:
    from pathcast.plans.reads import KEY_SQL, clean_cte

    same = " AND ".join(f"c.{k} = u.{k}" for k in KEY_SQL.split(", "))
    filled = f"""
WITH {clean_cte(RECENT_PERIOD[0], VERIFY_DAY)},
u AS (SELECT DISTINCT {KEY_SQL} FROM clean WHERE ds BETWEEN '{RECENT_PERIOD[0]}' AND '{RECENT_PERIOD[1]}')
SELECT {KEY_SQL}, json_path_count, ds FROM clean WHERE ds = '{VERIFY_DAY}'
UNION ALL
SELECT {KEY_SQL}, CAST(0 AS BIGINT), '{VERIFY_DAY}' FROM u
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE {same} AND c.ds = '{VERIFY_DAY}')
"""
    return f"""
SELECT full_json_path, json_path_count, ds, CAST(json_path_count >= 2 AS INTEGER) AS label
FROM (SELECT DISTINCT {FULL_PATH_SQL} AS full_json_path, json_path_count, ds FROM ({filled}))
"""


BUILD_VERIFY_LABELS_SQL = _verify_sql()


def _job_log_series_sql() -> str:
    from pathcast.plans.reads import KEY_SQL, calendar_cte
    from pathcast.plans.workload import DAILY_PATH_ACCESS_SQL

    start, end = TRAIN_PERIOD
    same = " AND ".join(f"c.{k} = u.{k}" for k in KEY_SQL.split(", "))
    filled = f"""
WITH daily AS ({DAILY_PATH_ACCESS_SQL}), clean AS (SELECT * FROM daily WHERE ds BETWEEN '{start}' AND '{end}'),
{calendar_cte(start, end)}, u AS (SELECT DISTINCT {KEY_SQL} FROM clean)
SELECT {KEY_SQL}, json_path_count, ds FROM clean
UNION ALL
SELECT u.project_name, u.table_name, u.col_name, u.json_path, CAST(0 AS BIGINT), cal.ds
FROM u CROSS JOIN cal WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE {same} AND c.ds = cal.ds)
"""
    return _series_sql(filled)


JOB_LOG_TO_TRAINING_SERIES_SQL = _job_log_series_sql()
