"""Jobs over the delivered daily path-read counts: cleaning and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathcast import schemas
from pathcast.functions.days import days_between
from pathcast.operators import access, approx, joblog
from pathcast.plans import SPAN
from pathcast.sources.sinks import finish_swaps, overwrite_partitions, read_partitioned
from pathcast.sources.tables import read_table


def raw_reads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "path_reads")


def cleaned_reads(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """``path_reads`` with trimmed keys and one row per key and day (not persisted)."""
    return access.clean_path_reads(raw_reads(spark, source_dir), start, end)


def clean_path_reads_in_place(spark: SparkSession, table: str, start: str = SPAN[0],
                              end: str = SPAN[1]) -> DataFrame:
    """Rewrite the days start..end of a ``ds``-partitioned path-read table in place.

    Key parts are trimmed and each key and day keeps one row. Days outside
    the range are untouched; the rewrite is staged first, so a job that stops
    midway loses nothing and a rerun finishes it. Cleaning is idempotent, so
    a second run changes nothing.
    """
    finish_swaps(spark, table, schemas.PATH_READS)
    table_df = read_partitioned(spark, table, schemas.PATH_READS, start, end)
    overwrite_partitions(access.clean_path_reads(table_df), table, days_between(start, end), in_place=True)
    return read_partitioned(spark, table, schemas.PATH_READS, start, end)


def count_histogram(spark: SparkSession, source_dir: str, ds: str = "20260310") -> DataFrame:
    """For one day: paths per read count and their share of the day."""
    return access.count_histogram(cleaned_reads(spark, source_dir, ds, ds), ds)


def count_bands(spark: SparkSession, source_dir: str, ds: str = "20260311") -> DataFrame:
    """For one day: paths per band of read counts (empty bands report 0)."""
    return access.count_bands(cleaned_reads(spark, source_dir, ds, ds), ds)


def recurring_paths(spark: SparkSession, source_dir: str,
                    days: tuple[str, ...] = ("20260310", "20260311", "20260312"),
                    lo: int = 5, hi: int = 10) -> DataFrame:
    """Paths read on each given day whose first-day count is in (lo, hi]."""
    return access.recurring_paths(cleaned_reads(spark, source_dir, min(days), max(days)), days, lo, hi)


def top_paths(spark: SparkSession, source_dir: str, ds: str = "20260310", k: int = 10) -> DataFrame:
    """The ``k`` most-read paths of one day, ranked."""
    return access.top_paths(cleaned_reads(spark, source_dir, ds, ds), ds, k)


def column_totals(spark: SparkSession, source_dir: str, ds: str = "20260310") -> DataFrame:
    """For one day: reads per JSON column, largest first."""
    return access.column_totals(cleaned_reads(spark, source_dir, ds, ds), ds)


def json_column_path_inventory(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                               end: str = SPAN[1]) -> DataFrame:
    """Per JSON column: distinct paths, reads, active days, first and last day."""
    return access.json_column_path_inventory(cleaned_reads(spark, source_dir, start, end))


def path_reads_quality_report(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                              end: str = SPAN[1]) -> DataFrame:
    """Daily data-quality figures of the delivered path counts."""
    return access.path_reads_quality_report(raw_reads(spark, source_dir), start, end)


def path_churn_by_day(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """Per day of the span: paths read, read for the first time, and for the last time."""
    return access.path_churn_by_day(cleaned_reads(spark, source_dir, start, end), start, end)


def path_active_calendar(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                         end: str = SPAN[1]) -> DataFrame:
    """Every day between each path's first and last day of reads."""
    from pathcast.operators.series import date_spine

    return date_spine(access.key_spans(cleaned_reads(spark, source_dir, start, end)))


def day_buckets(spark: SparkSession, source_dir: str, interval: int = 6, start: str = SPAN[0],
                end: str = SPAN[1]) -> DataFrame:
    """Each path's active range cut into buckets of ``interval + 1`` days."""
    from pathcast.operators.series import day_buckets as buckets

    return buckets(access.key_spans(cleaned_reads(spark, source_dir, start, end)), interval)


def uncataloged_path_tables(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                            end: str = SPAN[1]) -> DataFrame:
    """Tables whose paths were read but that no catalog snapshot lists."""
    catalog = read_table(spark, source_dir, "table_meta")
    return access.uncataloged_path_tables(cleaned_reads(spark, source_dir, start, end), catalog)


def reconcile_path_reads(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                         end: str = SPAN[1]) -> DataFrame:
    """Per day, how far counts derived from the job log agree with the delivered counts."""
    log = read_table(spark, source_dir, "job_instances")
    stmts = joblog.extract_statements(log, start, end, keep=("id",)).withColumnRenamed("id", "job_id")
    derived = joblog.daily_path_access(joblog.job_path_access(stmts))
    return access.reconcile_path_reads(derived, cleaned_reads(spark, source_dir, start, end))


def approx_daily_distinct_paths(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                                end: str = SPAN[1]) -> DataFrame:
    """Estimated distinct paths per day (HyperLogLog++)."""
    from pathcast.sources.tables import in_days

    trimmed = access.trim_keys(raw_reads(spark, source_dir).where(in_days(start, end)))
    return approx.approx_daily_distinct_paths(trimmed)


def approx_path_count_quantiles(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                                end: str = SPAN[1]) -> DataFrame:
    """Approximate p50, p90 and p99 of per-path daily counts."""
    return approx.approx_path_count_quantiles(cleaned_reads(spark, source_dir, start, end))


def approx_top_paths(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """The heaviest-read paths of the period with their read totals."""
    return approx.approx_top_paths(cleaned_reads(spark, source_dir, start, end))




# DuckDB SQL stating the results of the jobs above over the source tables (as
# views named after them), with the default parameters.
def clean_cte(start: str = SPAN[0], end: str = SPAN[1], name: str = "clean") -> str:
    """SQL of a CTE holding the cleaned path reads of a day range."""
    return f"""{name} AS (
  SELECT trim(project_name, ' ') AS project_name, trim(table_name, ' ') AS table_name,
         trim(col_name, ' ') AS col_name, trim(json_path, ' ') AS json_path,
         CAST(sum(json_path_count) AS BIGINT) AS json_path_count, avg(frequency) AS frequency, ds
  FROM path_reads WHERE ds BETWEEN '{start}' AND '{end}'
  GROUP BY ALL)"""


def calendar_cte(start: str, end: str, name: str = "cal") -> str:
    """SQL of a CTE holding every day of a range as ``ds``."""
    a, b = f"{start[:4]}-{start[4:6]}-{start[6:]}", f"{end[:4]}-{end[4:6]}-{end[6:]}"
    return (f"{name} AS (SELECT strftime(d, '%Y%m%d') AS ds FROM "
            f"generate_series(DATE '{a}', DATE '{b}', INTERVAL 1 DAY) AS t(d))")


KEY_SQL = "project_name, table_name, col_name, json_path"
SPANS_SQL = f"spans AS (SELECT {KEY_SQL}, min(ds) AS f, max(ds) AS l FROM clean GROUP BY ALL)"

COUNT_HISTOGRAM_SQL = f"""
WITH {clean_cte()}, d AS (SELECT * FROM clean WHERE ds = '20260310')
SELECT json_path_count, count(*) AS kind_summary, count(*) / (SELECT count(*) FROM d) AS ratio
FROM d GROUP BY json_path_count
"""

COUNT_BANDS_SQL = f"""
WITH {clean_cte()}, d AS (SELECT * FROM clean WHERE ds = '20260311'),
b(band_lo, band_hi) AS (VALUES (1, 1), (2, 4), (5, 5), (6, 10), (11, NULL))
SELECT CAST(band_lo AS BIGINT) AS band_lo, CAST(band_hi AS BIGINT) AS band_hi,
       (SELECT count(*) FROM d WHERE json_path_count >= band_lo
          AND (band_hi IS NULL OR json_path_count <= band_hi)) AS n_paths
FROM b
"""

RECURRING_PATHS_SQL = f"""
WITH {clean_cte()}
SELECT count(*) AS n_paths
FROM (SELECT * FROM clean WHERE ds = '20260310') a
JOIN (SELECT * FROM clean WHERE ds = '20260311') b
  ON a.project_name = b.project_name AND a.table_name = b.table_name
 AND a.col_name = b.col_name AND a.json_path = b.json_path
JOIN (SELECT * FROM clean WHERE ds = '20260312') c
  ON c.project_name = b.project_name AND c.table_name = b.table_name
 AND c.col_name = b.col_name AND c.json_path = b.json_path
WHERE a.json_path_count > 5 AND a.json_path_count <= 10
"""

TOP_PATHS_SQL = f"""
WITH {clean_cte()}
SELECT CAST(row_number() OVER (ORDER BY json_path_count DESC, project_name ASC NULLS FIRST,
         table_name ASC NULLS FIRST, col_name ASC NULLS FIRST, json_path ASC NULLS FIRST) AS INTEGER) AS rank,
       project_name, table_name, col_name, json_path, json_path_count, frequency, ds
FROM clean WHERE ds = '20260310'
ORDER BY rank LIMIT 10
"""

COLUMN_TOTALS_SQL = f"""
WITH {clean_cte()}
SELECT project_name, table_name, col_name, CAST(sum(json_path_count) AS BIGINT) AS col_count, count(*) AS n_paths
FROM clean WHERE ds = '20260310' GROUP BY ALL
"""

JSON_COLUMN_PATH_INVENTORY_SQL = f"""
WITH {clean_cte()}
SELECT project_name, table_name, col_name,
       count(DISTINCT json_path) + CAST(bool_or(json_path IS NULL) AS BIGINT) AS n_paths,
       CAST(sum(json_path_count) AS BIGINT) AS total_reads, count(DISTINCT ds) AS n_days,
       min(ds) AS first_ds, max(ds) AS last_ds
FROM clean GROUP BY ALL
"""

PATH_READS_QUALITY_REPORT_SQL = """
WITH r AS (SELECT * FROM path_reads WHERE ds BETWEEN '20260301' AND '20260429'),
d AS (SELECT ds, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM r) GROUP BY ds),
c AS (SELECT ds, count(*) AS n_clean FROM (
        SELECT DISTINCT trim(project_name, ' '), trim(table_name, ' '), trim(col_name, ' '),
                        trim(json_path, ' '), ds FROM r) GROUP BY ds)
SELECT r.ds, count(*) AS n_rows, count(*) - any_value(d.n_distinct) AS n_exact_copies,
       count(*) FILTER (WHERE starts_with(project_name, ' ') OR ends_with(project_name, ' ')
                          OR starts_with(table_name, ' ') OR ends_with(table_name, ' ')
                          OR starts_with(col_name, ' ') OR ends_with(col_name, ' ')
                          OR starts_with(json_path, ' ') OR ends_with(json_path, ' ')) AS n_padded,
       count(*) FILTER (WHERE col_name IS NULL OR json_path IS NULL) AS n_null_part,
       count(*) FILTER (WHERE starts_with(json_path, '$.')) AS n_prefixed,
       count(*) - any_value(c.n_clean) AS n_merged
FROM r JOIN d USING (ds) JOIN c USING (ds)
GROUP BY r.ds
"""

PATH_CHURN_BY_DAY_SQL = f"""
WITH {clean_cte()}, {SPANS_SQL}, {calendar_cte(*SPAN)}
SELECT cal.ds,
       (SELECT count(*) FROM clean WHERE clean.ds = cal.ds) AS n_active,
       (SELECT count(*) FROM spans WHERE f = cal.ds) AS n_first,
       (SELECT count(*) FROM spans WHERE l = cal.ds) AS n_last
FROM cal
"""

PATH_ACTIVE_CALENDAR_SQL = f"""
WITH {clean_cte()}, {SPANS_SQL}
SELECT {KEY_SQL}, strftime(d, '%Y%m%d') AS ds
FROM (SELECT {KEY_SQL}, unnest(generate_series(strptime(f, '%Y%m%d'), strptime(l, '%Y%m%d'), INTERVAL 1 DAY)) AS d
      FROM spans)
"""

DAY_BUCKETS_SQL = f"""
WITH {clean_cte()}, {SPANS_SQL}
SELECT {KEY_SQL}, CAST(date_diff('day', strptime(f, '%Y%m%d'), s) // 7 AS INTEGER) AS bucket,
       strftime(s, '%Y%m%d') AS start_ds,
       strftime(least(s + INTERVAL 6 DAY, strptime(l, '%Y%m%d')), '%Y%m%d') AS end_ds
FROM (SELECT {KEY_SQL}, f, l, unnest(generate_series(strptime(f, '%Y%m%d'), strptime(l, '%Y%m%d'), INTERVAL 7 DAY)) AS s
      FROM spans)
"""

UNCATALOGED_PATH_TABLES_SQL = f"""
WITH {clean_cte()},
listed AS (SELECT DISTINCT project_name, name FROM table_meta WHERE type IN ('TABLE', 'VIEW')),
named AS (SELECT * FROM clean WHERE project_name IS NOT NULL AND table_name IS NOT NULL),
k AS (SELECT project_name, table_name, count(*) AS n_keys
      FROM (SELECT DISTINCT project_name, table_name, col_name, json_path FROM named) GROUP BY ALL),
a AS (SELECT project_name, table_name, CAST(sum(json_path_count) AS BIGINT) AS total_reads,
             min(ds) AS first_ds, max(ds) AS last_ds FROM named GROUP BY ALL)
SELECT a.project_name, a.table_name, n_keys, total_reads, first_ds, last_ds
FROM a JOIN k USING (project_name, table_name)
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.project_name = a.project_name AND l.name = a.table_name)
"""


def _reconcile_sql() -> str:
    from pathcast.plans.workload import DAILY_PATH_ACCESS_SQL

    same = " AND ".join(f"dp.{k} IS NOT DISTINCT FROM cl.{k}" for k in KEY_SQL.split(", "))
    return f"""
WITH {clean_cte()}, dp AS ({DAILY_PATH_ACCESS_SQL}),
j AS (SELECT coalesce(dp.ds, clean.ds) AS ds, dp.json_path_count AS d, clean.json_path_count AS v
      FROM dp FULL OUTER JOIN clean ON {same.replace('cl.', 'clean.')} AND dp.ds = clean.ds)
SELECT ds, count(*) FILTER (WHERE d IS NOT NULL AND v IS NOT NULL) AS n_both,
       count(*) FILTER (WHERE d IS NOT NULL AND v IS NULL) AS n_derived_only,
       count(*) FILTER (WHERE d IS NULL AND v IS NOT NULL) AS n_delivered_only,
       count(*) FILTER (WHERE d = v) AS n_equal,
       CAST(coalesce(sum(d), 0) AS BIGINT) AS derived_calls,
       CAST(coalesce(sum(v), 0) AS BIGINT) AS delivered_calls
FROM j GROUP BY ds
"""


RECONCILE_PATH_READS_SQL = _reconcile_sql()
