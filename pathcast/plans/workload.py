"""Jobs over the raw job log: usage tables, statements, per-path call counts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathcast import schemas
from pathcast.functions.days import days_between
from pathcast.operators import cache_plan, joblog, table_access
from pathcast.plans import RECENT_PERIOD, SPAN
from pathcast.session import output_root
from pathcast.sources.sinks import overwrite_partitions, read_partitioned
from pathcast.sources.tables import read_table


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "job_instances")


def _write_days(df: DataFrame, target: str, schema, start: str, end: str) -> DataFrame:
    """Replace the days start..end of ``target`` with ``df`` and return those days read back."""
    overwrite_partitions(df, target, days_between(start, end))
    return read_partitioned(df.sparkSession, target, schema, start, end)


def collect_json_job_usage(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1],
                           out_dir: str | None = None) -> DataFrame:
    """Finished jobs calling the JSON-path function, with their call count, into a day-partitioned table.

    Rerunning a range replaces exactly those days (emptying days left without
    rows) and keeps all other days.
    """
    target = f"{out_dir or output_root(spark, source_dir)}/json_job_usage"
    return _write_days(joblog.job_usage(_log(spark, source_dir), start, end), target,
                       schemas.JOB_USAGE, start, end)


def heavy_json_jobs(spark: SparkSession, source_dir: str, ds: str = "20260315", over: int = 10) -> DataFrame:
    """Names of one day's jobs, any status, with more than ``over`` JSON-path calls."""
    return joblog.heavy_jobs(_log(spark, source_dir), ds, over)


def daily_marker_jobs(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """Job-log rows per day whose XML calls the JSON-path function, any status."""
    return joblog.daily_marker_jobs(_log(spark, source_dir), start, end)


def daily_dml_jobs(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """Finished jobs per day whose XML holds a select or insert inside a query block."""
    return joblog.daily_dml_jobs(_log(spark, source_dir), start, end)


def extract_json_statements(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1],
                            out_dir: str | None = None) -> DataFrame:
    """Statements of finished JSON-calling jobs, stored by day (empty statements dropped)."""
    target = f"{out_dir or output_root(spark, source_dir)}/json_job_statements"
    return _write_days(joblog.extract_statements(_log(spark, source_dir), start, end), target,
                       schemas.STATEMENTS, start, end)


def extract_dml_statements(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1],
                           out_dir: str | None = None) -> DataFrame:
    """Statements of every finished job, with or without JSON-path calls, stored by day."""
    target = f"{out_dir or output_root(spark, source_dir)}/job_statements"
    return _write_days(joblog.extract_statements(_log(spark, source_dir), start, end, markers=None), target,
                       schemas.STATEMENTS, start, end)


def normalize_statements(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                         end: str = SPAN[1]) -> DataFrame:
    """JSON-calling statements cleaned for a SQL parser."""
    return joblog.normalize_statements(joblog.extract_statements(_log(spark, source_dir), start, end))


def statement_extraction_yield(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                               end: str = SPAN[1]) -> DataFrame:
    """Per day: finished JSON-calling jobs and how many of them yield a statement."""
    return joblog.statement_extraction_yield(_log(spark, source_dir), start, end)


def marker_case_audit(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """Per day: rows calling the function in lower case, upper case, or only other spellings."""
    return joblog.marker_case_audit(_log(spark, source_dir), start, end)


def daily_json_job_share(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                         end: str = SPAN[1]) -> DataFrame:
    """Per day: finished jobs, those calling the JSON-path function, and their share."""
    return joblog.daily_json_job_share(_log(spark, source_dir), start, end)


def project_daily_json_usage(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                             end: str = SPAN[1]) -> DataFrame:
    """Per project and day: jobs run, finished, calling the function, and their calls."""
    return joblog.project_daily_json_usage(_log(spark, source_dir), start, end)


def owner_json_usage(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """Job owners ranked by the JSON-path calls of their finished jobs."""
    return joblog.owner_json_usage(_log(spark, source_dir), start, end)


def json_job_runtime_profile(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                             end: str = SPAN[1]) -> DataFrame:
    """Per day: run times and task counts of finished jobs with and without JSON-path calls."""
    return joblog.json_job_runtime_profile(_log(spark, source_dir), start, end)


def dedupe_job_instances(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest logged state of every job instance, one row per id."""
    return joblog.latest_job_state(_log(spark, source_dir))


def job_log_quality_report(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                           end: str = SPAN[1]) -> DataFrame:
    """Daily data-quality figures of the raw job log."""
    return joblog.job_log_quality_report(_log(spark, source_dir), start, end)


def _job_statements(spark: SparkSession, source_dir: str, start: str, end: str) -> DataFrame:
    stmts = joblog.extract_statements(_log(spark, source_dir), start, end, keep=("id",))
    return stmts.withColumnRenamed("id", "job_id")


def job_path_access(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1],
                    out_dir: str | None = None) -> DataFrame:
    """Calls per finished job, day and JSON path, written to a day-partitioned table."""
    target = f"{out_dir or output_root(spark, source_dir)}/job_path_access"
    jpa = joblog.job_path_access(_job_statements(spark, source_dir, start, end))
    return _write_days(jpa, target, schemas.JOB_PATH_ACCESS, start, end)


def cache_ready_hour(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """Share of the repeated JSON-path reads that the day's cache can still serve, by the hour at which it is ready."""
    access = joblog.job_path_access(_job_statements(spark, source_dir, start, end))
    return cache_plan.cache_ready_hour(access, _log(spark, source_dir), joblog.FINISHED)


def daily_path_access(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1],
                      out_dir: str | None = None) -> DataFrame:
    """Daily calls per JSON path over all finished jobs, written to a day-partitioned table."""
    target = f"{out_dir or output_root(spark, source_dir)}/daily_path_access"
    daily = joblog.daily_path_access(joblog.job_path_access(_job_statements(spark, source_dir, start, end)))
    return _write_days(daily, target, schemas.PATH_READS, start, end)


def resolved_path_access(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1],
                         out_dir: str | None = None) -> DataFrame:
    """Daily calls per JSON path, credited to the table that holds the column, written to a day-partitioned table.

    Joins and aliases are resolved with the catalog's column lists; see
    ``table_access.resolved_path_access``.
    """
    target = f"{out_dir or output_root(spark, source_dir)}/resolved_path_access"
    found = table_access.resolved_path_access(_job_statements(spark, source_dir, start, end),
                                              read_table(spark, source_dir, "table_meta"))
    return _write_days(found, target, schemas.PATH_READS, start, end)


def plan_next_day_cache(spark: SparkSession, source_dir: str, start: str = RECENT_PERIOD[0], end: str = RECENT_PERIOD[1],
                        max_bytes: int = 2**30) -> DataFrame:
    """JSON paths to extract on the day after ``end`` and keep in a cache of ``max_bytes``; see ``cache_plan.plan_cache``."""
    return cache_plan.plan_cache(_job_statements(spark, source_dir, start, end), read_table(spark, source_dir, "table_meta"),
                                 days_between(start, end), max_bytes)


def co_read_paths(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """Pairs of JSON paths of one column that the same jobs read, to be extracted and cached in one parse."""
    return joblog.co_read_paths(joblog.job_path_access(_job_statements(spark, source_dir, start, end)))


def recurring_statements(spark: SparkSession, source_dir: str, start: str = SPAN[0],
                         end: str = SPAN[1]) -> DataFrame:
    """Statements of finished jobs that recur on several days with only their dates changed."""
    return joblog.recurring_statements(
        joblog.extract_statements(_log(spark, source_dir), start, end, markers=None))


# DuckDB SQL stating the results of the jobs above over the source tables (as
# views named after them), with the default parameters. Statements are found by
# cutting the text at the tags and putting the parts together again.
SPAN_SQL = "ds BETWEEN '20260301' AND '20260429'"
MARKER_SQL = "(contains(source_xml, 'get_json_object') OR contains(source_xml, 'GET_JSON_OBJECT'))"
CALLS_SQL = "len(regexp_extract_all(coalesce(source_xml, ''), 'get_json_object|GET_JSON_OBJECT'))"
QUERY_PARTS_SQL = "string_split(source_xml, '<Query>')"


def _up_to_last(text: str, tag: str) -> str:
    """SQL for what stands before the last ``tag`` of ``text``."""
    return f"array_to_string(string_split({text}, '{tag}')[1:-2], '{tag}')"


def _has_keyword(text: str) -> str:
    return "(" + " OR ".join(f"contains({text}, '{word}')" for word in ("select", "SELECT", "insert", "INSERT")) + ")"


# The last query tag with a keyword between it and the last closing tag after a semicolon.
STATEMENT_SQL = f"""coalesce(list_filter(list_transform(range(2, len({QUERY_PARTS_SQL}) + 1),
    lambda i: {_up_to_last(f"array_to_string({QUERY_PARTS_SQL}[i:], '<Query>')", ";</Query>")}),
    lambda body: {_has_keyword("body")})[-1], '')"""
DML_BLOCK_SQL = _has_keyword(_up_to_last(f"array_to_string({QUERY_PARTS_SQL}[2:], '<Query>')", "</Query></SQL>"))

COLLECT_JSON_JOB_USAGE_SQL = f"""
SELECT project_name, id, job_name, owner_kp, owner_name, status, tasks_num, start_time, end_time,
       source_xml, CAST({CALLS_SQL} AS BIGINT) AS json_count, ds
FROM job_instances
WHERE {SPAN_SQL} AND status = '5' AND source_xml IS NOT NULL AND {CALLS_SQL} >= 1
"""

HEAVY_JSON_JOBS_SQL = f"""
SELECT job_name FROM job_instances WHERE ds = '20260315' AND {CALLS_SQL} > 10
"""

DAILY_MARKER_JOBS_SQL = f"""
SELECT ds, count(*) AS n_jobs FROM job_instances WHERE {SPAN_SQL} AND {MARKER_SQL} GROUP BY ds
"""

DAILY_DML_JOBS_SQL = f"""
SELECT ds, count(*) AS n_jobs FROM job_instances
WHERE {SPAN_SQL} AND status = '5'
  AND {DML_BLOCK_SQL}
GROUP BY ds
"""

JSON_STATEMENTS_SQL = f"""
SELECT project_name, sql, ds FROM (
  SELECT project_name, {STATEMENT_SQL} AS sql, ds FROM job_instances
  WHERE {SPAN_SQL} AND status = '5' AND source_xml IS NOT NULL AND {MARKER_SQL})
WHERE sql <> ''
"""
EXTRACT_JSON_STATEMENTS_SQL = JSON_STATEMENTS_SQL

EXTRACT_DML_STATEMENTS_SQL = f"""
SELECT project_name, sql, ds FROM (
  SELECT project_name, {STATEMENT_SQL} AS sql, ds FROM job_instances
  WHERE {SPAN_SQL} AND status = '5' AND source_xml IS NOT NULL)
WHERE sql <> ''
"""

NORMALIZE_STATEMENTS_SQL = f"""
SELECT project_name,
       replace(replace(replace(
         regexp_replace(regexp_replace(sql, 'LIFECYCLE[ \\t\\n\\x0B\\f\\r]+[0-9]+', '', 'g'),
                        'lifecycle[ \\t\\n\\x0B\\f\\r]+[0-9]+', '', 'g'),
         '&gt;', '>'), '&lt;', '<'), ':', '_') AS sql,
       ds
FROM ({JSON_STATEMENTS_SQL})
"""

STATEMENT_EXTRACTION_YIELD_SQL = f"""
SELECT ds, count(*) AS n_candidates, count(*) FILTER (WHERE {STATEMENT_SQL} <> '') AS n_statements,
       count(*) FILTER (WHERE {STATEMENT_SQL} <> '') / count(*) AS yield_ratio
FROM job_instances WHERE {SPAN_SQL} AND status = '5' AND {MARKER_SQL}
GROUP BY ds
"""

MARKER_CASE_AUDIT_SQL = f"""
SELECT ds, count(source_xml) AS n_rows,
       count(*) FILTER (WHERE contains(source_xml, 'get_json_object')) AS n_lower,
       count(*) FILTER (WHERE contains(source_xml, 'GET_JSON_OBJECT')) AS n_upper,
       count(*) FILTER (WHERE contains(lower(source_xml), 'get_json_object')
                          AND NOT contains(source_xml, 'get_json_object')
                          AND NOT contains(source_xml, 'GET_JSON_OBJECT')) AS n_other_only
FROM job_instances WHERE {SPAN_SQL} GROUP BY ds
"""

DAILY_JSON_JOB_SHARE_SQL = f"""
SELECT ds, count(*) AS n_finished, count(*) FILTER (WHERE {MARKER_SQL}) AS n_json,
       count(*) FILTER (WHERE {MARKER_SQL}) / count(*) AS share
FROM job_instances WHERE {SPAN_SQL} AND status = '5' GROUP BY ds
"""

PROJECT_DAILY_JSON_USAGE_SQL = f"""
SELECT project_name, ds, count(*) AS n_rows, count(*) FILTER (WHERE status = '5') AS n_finished,
       count(*) FILTER (WHERE status = '5' AND c >= 1) AS n_json_jobs,
       CAST(coalesce(sum(c) FILTER (WHERE status = '5'), 0) AS BIGINT) AS json_calls
FROM (SELECT project_name, ds, status, {CALLS_SQL} AS c FROM job_instances WHERE {SPAN_SQL})
GROUP BY project_name, ds
"""

OWNER_JSON_USAGE_SQL = f"""
SELECT owner_kp, count(*) AS n_json_jobs, CAST(sum(json_count) AS BIGINT) AS json_calls,
       count(DISTINCT project_name) AS n_projects,
       CAST(row_number() OVER (ORDER BY sum(json_count) DESC, owner_kp ASC) AS INTEGER) AS rank
FROM ({COLLECT_JSON_JOB_USAGE_SQL})
GROUP BY owner_kp
"""

JSON_JOB_RUNTIME_PROFILE_SQL = f"""
SELECT ds, {CALLS_SQL} >= 1 AS has_json, count(*) AS n_jobs, avg(end_time - start_time) AS avg_duration_s,
       max(end_time - start_time) AS max_duration_s, CAST(coalesce(sum(tasks_num), 0) AS BIGINT) AS total_tasks
FROM job_instances WHERE {SPAN_SQL} AND status = '5' AND end_time IS NOT NULL
GROUP BY ALL
"""

DEDUPE_JOB_INSTANCES_SQL = """
SELECT project_name, id, job_name, owner_kp, owner_name, status, tasks_num, start_time, end_time, source_xml, ds
FROM (SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY ds DESC, (end_time IS NULL) ASC, end_time DESC, status ASC,
        tasks_num ASC NULLS FIRST, source_xml ASC NULLS FIRST, project_name ASC NULLS FIRST,
        job_name ASC NULLS FIRST, owner_kp ASC NULLS FIRST, owner_name ASC NULLS FIRST,
        start_time ASC NULLS FIRST) AS rn
      FROM job_instances)
WHERE rn = 1
"""

JOB_LOG_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT * FROM job_instances WHERE {SPAN_SQL}),
     f AS (SELECT id, min(ds) AS first_ds FROM r GROUP BY id),
     d AS (SELECT ds, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM r) GROUP BY ds)
SELECT r.ds, count(*) AS n_rows, count(*) - any_value(d.n_distinct) AS n_exact_copies,
       count(*) FILTER (WHERE end_time IS NULL) AS n_unfinished,
       count(*) FILTER (WHERE r.ds > strftime(make_timestamp(start_time * 1000000), '%Y%m%d')) AS n_late,
       count(*) FILTER (WHERE source_xml IS NULL) AS n_null_xml,
       count(*) FILTER (WHERE r.ds > f.first_ds) AS n_seen_before
FROM r JOIN f USING (id) JOIN d USING (ds)
GROUP BY r.ds
"""

JOB_PATH_ACCESS_SQL = f"""
WITH s0 AS (
  SELECT id AS job_id, project_name, ds, {STATEMENT_SQL} AS sql FROM job_instances
  WHERE {SPAN_SQL} AND status = '5' AND source_xml IS NOT NULL AND {MARKER_SQL}),
s AS (
  SELECT job_id, ds, project_name, sql FROM s0 WHERE sql <> ''
  QUALIFY row_number() OVER (PARTITION BY job_id, ds ORDER BY project_name, sql) = 1),
t AS (
  SELECT job_id, project_name, ds, sql,
         CASE WHEN regexp_matches(sql, '(?i)\\bfrom\\b') THEN
           nullif(regexp_extract(substring(sql, length(regexp_extract(sql, '(?is)^(.*?)\\bfrom\\b', 1)) + 5),
                                 '^\\s+([\\w.]+)', 1), '') END AS ident
  FROM s WHERE sql <> ''),
m AS (
  SELECT job_id, project_name, ds, regexp_extract(ident, '([^.]*)$', 1) AS table_name,
         unnest(regexp_extract_all(sql,
           '(?:get_json_object|GET_JSON_OBJECT) *\\( *(?:\\w+\\.)?\\w+ *, *(?:''\\$\\.[^'']*''|"\\$\\.[^"]*")')) AS call
  FROM t),
c AS (
  SELECT job_id, project_name, table_name, regexp_extract(call, '\\( *(?:\\w+\\.)?(\\w+) *,', 1) AS col_name,
         substring(call, strpos(call, '$.') + 2, length(call) - strpos(call, '$.') - 2) AS json_path, ds
  FROM m),
g AS (
  SELECT job_id, project_name, table_name, col_name, json_path, count(*) AS json_path_count, ds
  FROM c GROUP BY ALL)
SELECT job_id, project_name, table_name, col_name, json_path, json_path_count,
       json_path_count / sum(json_path_count) OVER (PARTITION BY job_id, col_name) AS frequency, ds
FROM g
"""

CACHE_READY_HOUR_SQL = f"""
WITH j AS ({JOB_PATH_ACCESS_SQL}),
st AS (SELECT id AS job_id, ds, min(start_time) AS start_time FROM job_instances WHERE status = '5' GROUP BY ALL),
k AS (SELECT project_name, table_name, col_name, json_path, ds FROM j GROUP BY ALL HAVING sum(json_path_count) >= 2),
r AS (SELECT json_path_count AS n, start_time - epoch(strptime(j.ds, '%Y%m%d')) AS s
      FROM j JOIN k ON j.project_name = k.project_name AND j.table_name IS NOT DISTINCT FROM k.table_name
        AND j.col_name = k.col_name AND j.json_path = k.json_path AND j.ds = k.ds
      JOIN st ON st.job_id = j.job_id AND st.ds = j.ds)
SELECT CAST(h AS INTEGER) AS hour, CAST((SELECT coalesce(sum(n), 0) FROM r) AS BIGINT) AS total_reads,
       CAST((SELECT coalesce(sum(n), 0) FROM r WHERE s >= h * 3600) AS BIGINT) AS served_reads,
       (SELECT coalesce(sum(n), 0) FROM r WHERE s >= h * 3600) / nullif((SELECT sum(n) FROM r), 0) AS coverage
FROM range(24) AS t(h)
"""

DAILY_PATH_ACCESS_SQL = f"""
WITH j AS ({JOB_PATH_ACCESS_SQL}),
d AS (SELECT project_name, table_name, col_name, json_path, CAST(sum(json_path_count) AS BIGINT) AS json_path_count, ds
      FROM j GROUP BY ALL)
SELECT project_name, table_name, col_name, json_path, json_path_count,
       json_path_count / sum(json_path_count) OVER (PARTITION BY project_name, table_name, col_name, ds) AS frequency,
       ds
FROM d
"""

CO_READ_PATHS_SQL = f"""
WITH j AS ({JOB_PATH_ACCESS_SQL}),
n AS (SELECT project_name, table_name, col_name, json_path, count(*) AS n FROM j GROUP BY ALL),
p AS (
  SELECT a.project_name, a.table_name, a.col_name, a.json_path AS path_a, b.json_path AS path_b, count(*) AS n_together
  FROM j AS a JOIN j AS b ON a.job_id = b.job_id AND a.ds = b.ds AND a.project_name = b.project_name
    AND a.table_name IS NOT DISTINCT FROM b.table_name AND a.col_name = b.col_name AND a.json_path < b.json_path
  GROUP BY ALL)
SELECT p.*, a.n AS n_a, b.n AS n_b, n_together / (a.n + b.n - n_together) AS overlap
FROM p
JOIN n AS a ON a.project_name = p.project_name AND a.table_name IS NOT DISTINCT FROM p.table_name
  AND a.col_name = p.col_name AND a.json_path = path_a
JOIN n AS b ON b.project_name = p.project_name AND b.table_name IS NOT DISTINCT FROM p.table_name
  AND b.col_name = p.col_name AND b.json_path = path_b
"""


def _dates_replaced(text: str) -> str:
    """SQL for ``text`` with dates as the word DATE. Neighbours share the sign between them, hence two passes."""
    for _ in range(2):
        text = (f"regexp_replace({text}, '(^|[^0-9])([0-9]{{8}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})($|[^0-9])', "
                "'\\1DATE\\3', 'g')")
    return text


RECURRING_STATEMENTS_SQL = f"""
SELECT project_name, trim(regexp_replace({_dates_replaced("sql")}, '[ \\t\\r\\n]+', ' ', 'g'), ' ') AS template,
       count(*) AS n_runs, count(DISTINCT ds) AS n_days, min(ds) AS first_ds, max(ds) AS last_ds
FROM ({EXTRACT_DML_STATEMENTS_SQL})
GROUP BY ALL HAVING count(DISTINCT ds) >= 2
"""
