"""Job-log mining: which finished jobs call the JSON-path function, their SQL, and its calls.

``job_log`` below is a DataFrame with the columns of ``schemas.JOB_INSTANCES``.
Every operator takes an inclusive ``start``/``end`` day range, which becomes a
filter pushed into the scan, and selects the wide ``source_xml`` column only
where it is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcast import KEY
from pathcast.functions.days import epoch_day
from pathcast.functions.markers import MARKERS, has_marker, marker_count
from pathcast.functions.statements import (
    with_statement,
    first_from_table,
    has_dml_block,
    json_calls,
    normalize_sql,
)
from pathcast.session import checkpoint_dir
from pathcast.sources.tables import in_days

FINISHED = "5"   # status code of a finished (terminated) job instance
LOG_COLUMNS = ("project_name", "id", "job_name", "owner_kp", "owner_name", "status",
               "tasks_num", "start_time", "end_time", "source_xml")


def job_usage(job_log: DataFrame, start: str | None = None, end: str | None = None,
              markers: Sequence[str] = MARKERS, status: str = FINISHED) -> DataFrame:
    """Finished jobs whose XML calls the JSON-path function, with ``json_count``.

    Every column of the log is kept; repeated rows stay repeated.
    """
    return (job_log.where(in_days(start, end) & (F.col("status") == status)
                          & F.col("source_xml").isNotNull())
            .withColumn("json_count", marker_count("source_xml", markers))
            .where(F.col("json_count") >= 1)
            .select(*LOG_COLUMNS, "json_count", "ds"))


def heavy_jobs(job_log: DataFrame, ds: str, over: int = 10,
               markers: Sequence[str] = MARKERS) -> DataFrame:
    """Names of one day's jobs, any status, with more than ``over`` marker calls."""
    return (job_log.where((F.col("ds") == ds) & (marker_count("source_xml", markers) > over))
            .select("job_name"))


def daily_marker_jobs(job_log: DataFrame, start: str | None = None, end: str | None = None,
                      markers: Sequence[str] = MARKERS) -> DataFrame:
    """Job-log rows per day, any status, whose XML holds a marker."""
    return (job_log.where(in_days(start, end) & has_marker("source_xml", markers))
            .groupBy("ds").agg(F.count(F.lit(1)).alias("n_jobs")))


def daily_dml_jobs(job_log: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Finished jobs per day whose XML holds a select or insert inside a query block."""
    return (job_log.where(in_days(start, end) & (F.col("status") == FINISHED)
                          & has_dml_block("source_xml"))
            .groupBy("ds").agg(F.count(F.lit(1)).alias("n_jobs")))


def extract_statements(job_log: DataFrame, start: str | None = None, end: str | None = None,
                       markers: Sequence[str] | None = MARKERS, keep: Sequence[str] = ()) -> DataFrame:
    """Non-empty SQL statements of finished jobs, one per job row at most.

    ``markers=None`` keeps every finished job with XML (all DML); otherwise
    only jobs whose XML holds a marker. ``keep`` carries extra log columns,
    such as ``id``, along with ``project_name``, ``sql`` and ``ds``.
    """
    cond = in_days(start, end) & (F.col("status") == FINISHED) & F.col("source_xml").isNotNull()
    if markers is not None:
        cond = cond & has_marker("source_xml", markers)
    rows = job_log.where(cond).select(*keep, "project_name", "source_xml", "ds")
    return with_statement(rows, only_found=True).select(*keep, "project_name", "sql", "ds")


def filter_statements(statements: DataFrame, contains: str | None = None) -> DataFrame:
    """Drops null and empty statements; optionally keeps those holding a substring."""
    cond = F.col("sql").isNotNull() & (F.col("sql") != "")
    if contains is not None:
        cond = cond & F.col("sql").contains(contains)
    return statements.where(cond)


def normalize_statements(statements: DataFrame) -> DataFrame:
    """Statements cleaned for a SQL parser; see ``normalize_sql``."""
    return statements.withColumn("sql", normalize_sql("sql"))


def statement_extraction_yield(job_log: DataFrame, start: str | None = None,
                               end: str | None = None) -> DataFrame:
    """Per day: finished marker jobs, how many yield a statement, and the share."""
    candidates = job_log.where(in_days(start, end) & (F.col("status") == FINISHED) & has_marker())
    return (with_statement(candidates.select("source_xml", "ds"))
            .groupBy("ds")
            .agg(F.count(F.lit(1)).alias("n_candidates"),
                 F.count_if(F.col("sql") != "").alias("n_statements"))
            .withColumn("yield_ratio", F.col("n_statements") / F.col("n_candidates")))


def marker_case_audit(job_log: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per day: rows with XML, with the lower-case marker, the upper-case one, or only other spellings."""
    lower, upper = MARKERS
    x = F.col("source_xml")
    has_lower, has_upper = x.contains(lower), x.contains(upper)
    other = F.lower(x).contains(lower) & ~has_lower & ~has_upper
    return (job_log.where(in_days(start, end))
            .groupBy("ds")
            .agg(F.count(x).alias("n_rows"),
                 F.count_if(has_lower).alias("n_lower"),
                 F.count_if(has_upper).alias("n_upper"),
                 F.count_if(other).alias("n_other_only")))


def daily_json_job_share(job_log: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per day: finished rows, those calling the JSON-path function, and their share."""
    return (job_log.where(in_days(start, end) & (F.col("status") == FINISHED))
            .groupBy("ds")
            .agg(F.count(F.lit(1)).alias("n_finished"),
                 F.count_if(has_marker()).alias("n_json"))
            .withColumn("share", F.col("n_json") / F.col("n_finished")))


def project_daily_json_usage(job_log: DataFrame, start: str | None = None,
                             end: str | None = None) -> DataFrame:
    """Per project and day: rows, finished rows, finished rows with calls, and their calls."""
    finished = F.col("status") == FINISHED
    calls = marker_count()
    return (job_log.where(in_days(start, end))
            .groupBy("project_name", "ds")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(finished).alias("n_finished"),
                 F.count_if(finished & (calls >= 1)).alias("n_json_jobs"),
                 F.sum(F.when(finished, calls).otherwise(0)).cast("long").alias("json_calls")))


def owner_json_usage(job_log: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Owners ranked by the JSON-path calls of their finished jobs (ties by owner id)."""
    usage = job_usage(job_log, start, end).select("owner_kp", "project_name", "json_count")
    per_owner = (usage.groupBy("owner_kp")
                 .agg(F.count(F.lit(1)).alias("n_json_jobs"),
                      F.sum("json_count").cast("long").alias("json_calls"),
                      F.count_distinct("project_name").alias("n_projects")))
    # Owners are ranked inside ranges of the order; the checkpoint keeps the ranges the same for both uses.
    order = [F.col("json_calls").desc(), F.col("owner_kp").asc()]
    checkpoint_dir(job_log.sparkSession)
    ranges = per_owner.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
              .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (ranges.withColumn("place", place).join(F.broadcast(before), "part")
            .select(*per_owner.columns, (F.col("before") + F.col("place")).cast("int").alias("rank")))


def json_job_runtime_profile(job_log: DataFrame, start: str | None = None,
                             end: str | None = None) -> DataFrame:
    """Per day and with/without JSON calls: finished jobs, mean and longest run, tasks."""
    duration = F.col("end_time") - F.col("start_time")
    return (job_log.where(in_days(start, end) & (F.col("status") == FINISHED)
                          & F.col("end_time").isNotNull())
            .withColumn("has_json", marker_count() >= 1)
            .groupBy("ds", "has_json")
            .agg(F.count(F.lit(1)).alias("n_jobs"),
                 F.avg(duration).alias("avg_duration_s"),
                 F.max(duration).alias("max_duration_s"),
                 F.coalesce(F.sum("tasks_num"), F.lit(0)).cast("long").alias("total_tasks")))


def latest_job_state(job_log: DataFrame) -> DataFrame:
    """One row per job id holding its latest logged state.

    Latest means greatest ``ds``; then a row with an ``end_time`` before one
    without; then the greatest ``end_time``; remaining ties go to the smallest
    status, then ``tasks_num`` and ``source_xml`` (nulls first), then the other
    columns. This is a plain ``min`` over a sort-key struct, so partial
    aggregation collapses repeated ids before the shuffle, however hot an id is.
    """
    desc_ds = F.translate(F.col("ds"), "0123456789", "9876543210")
    key = F.struct(
        desc_ds.alias("k_ds"),
        F.col("end_time").isNull().alias("k_open"),
        (-F.col("end_time")).alias("k_end"),
        F.col("status"), F.col("tasks_num"), F.col("source_xml"),
        F.col("project_name"), F.col("job_name"), F.col("owner_kp"), F.col("owner_name"),
        F.col("start_time"), F.col("end_time"), F.col("ds"),
    )
    best = job_log.groupBy("id").agg(F.min(key).alias("best"))
    return best.select(*[F.col("id") if c == "id" else F.col(f"best.{c}").alias(c)
                         for c in (*LOG_COLUMNS, "ds")])


def job_log_quality_report(job_log: DataFrame, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    """Per day: rows, exact copies, unfinished, late, missing XML, and ids seen on an earlier day.

    Copies are found with a SHA-256 fingerprint of the whole row, so the
    distinct count shuffles 32 bytes per row instead of the XML.
    """
    rows = job_log.where(in_days(start, end))
    fingerprint = F.sha2(F.to_json(F.struct(*LOG_COLUMNS, "ds")), 256)
    slim = rows.select(
        "id", "ds", fingerprint.alias("fp"),
        F.col("end_time").isNull().alias("unfinished"),
        (F.col("ds") > epoch_day("start_time")).alias("late"),
        F.col("source_xml").isNull().alias("null_xml"),
    )
    first_day = slim.groupBy("id").agg(F.min("ds").alias("first_ds"))
    flagged = slim.join(first_day, "id").withColumn("seen_before", F.col("ds") > F.col("first_ds"))
    return (flagged.groupBy("ds")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("fp").alias("n_distinct"),
                 F.count_if("unfinished").alias("n_unfinished"),
                 F.count_if(F.coalesce("late", F.lit(False))).alias("n_late"),
                 F.count_if("null_xml").alias("n_null_xml"),
                 F.count_if("seen_before").alias("n_seen_before"))
            .select("ds", "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_exact_copies"),
                    "n_unfinished", "n_late", "n_null_xml", "n_seen_before"))


def parsed_jobs(statements: DataFrame) -> DataFrame:
    """``job_id``, ``ds`` and a struct of the job's project, statement, table and parsed calls."""
    return statements.select("job_id", "ds", F.struct(
        F.col("project_name"), F.col("sql"), first_from_table("sql").alias("table_name"),
        json_calls("sql").alias("calls")).alias("job"))


def one_per_job(jobs: DataFrame) -> DataFrame:
    """Of ``parsed_jobs`` with equal id and day, the smallest by project, then statement."""
    return jobs.groupBy("job_id", "ds").agg(F.min("job").alias("job"))


def job_path_access(statements: DataFrame) -> DataFrame:
    """Calls per job, day and JSON path, with the path's share of the job's calls to its column.

    ``statements`` has ``job_id``, ``project_name``, ``sql`` and ``ds``. A job
    repeated with the same id and day counts once; the share is over all days
    of the job. The table is the one after the first FROM and the project is
    the job's, so attribution is exact for single-table statements; joins,
    views and nested calls are not resolved.

    One exchange by job serves the choice of its row, the counts and the share.
    """
    jobs = one_per_job(parsed_jobs(statements.repartition("job_id")))
    calls = jobs.select(
        "job_id", "ds", F.col("job.project_name").alias("project_name"),
        F.col("job.table_name").alias("table_name"),
        F.explode("job.calls").alias("call"))
    counted = (calls.groupBy("job_id", "ds", "project_name", "table_name",
                             F.col("call.col_name").alias("col_name"),
                             F.col("call.json_path").alias("json_path"))
               .agg(F.count(F.lit(1)).alias("json_path_count")))
    per_column = Window.partitionBy("job_id", "col_name")
    return counted.select(
        "job_id", *KEY, "json_path_count",
        (F.col("json_path_count") / F.sum("json_path_count").over(per_column)).alias("frequency"),
        "ds")


def with_column_share(daily: DataFrame) -> DataFrame:
    """Adds ``frequency``: each path's share of the calls to its column that day; null keys count as equal.

    The totals are aggregated and joined back, so a column with very many paths
    is not one task.
    """
    column = ("project_name", "table_name", "col_name", "ds")
    totals = (daily.groupBy(*column).agg(F.sum("json_path_count").alias("_total"))
              .select("_total", *[F.col(c).alias(f"_{c}") for c in column]))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in column])
    return daily.join(totals, same).select(
        *KEY, "json_path_count", (F.col("json_path_count") / F.col("_total")).alias("frequency"), "ds")


def daily_path_access(job_path_access_df: DataFrame) -> DataFrame:
    """Daily calls per JSON path over all jobs, with its share of the column's calls."""
    daily = (job_path_access_df.groupBy(*KEY, "ds")
             .agg(F.sum("json_path_count").cast("long").alias("json_path_count")))
    return with_column_share(daily)


def co_read_paths(job_path_access_df: DataFrame) -> DataFrame:
    """Pairs of JSON paths of one column that the same job runs read together.

    A run is one job on one day. ``n_together`` counts the runs that read both
    paths, ``n_a`` and ``n_b`` those that read each, and ``overlap`` is their
    Jaccard similarity. Runs that read the same set of paths are counted
    before the set is spread into pairs, so a job that repeats daily costs one set.
    """
    column = ["project_name", "table_name", "col_name"]
    sets = (job_path_access_df.groupBy("job_id", "ds", *column)
            .agg(F.array_sort(F.collect_set("json_path")).alias("paths"))
            .groupBy(*column, "paths").agg(F.count(F.lit(1)).alias("runs")))
    firsts = sets.select(*column, "runs", "paths", F.explode("paths").alias("path_a"))
    later = F.filter("paths", lambda path: path > F.col("path_a"))
    pairs = (firsts.select(*column, "runs", "path_a", F.explode(later).alias("path_b"))
             .groupBy(*column, "path_a", "path_b").agg(F.sum("runs").alias("n_together")))
    reads = firsts.groupBy(*column, "path_a").agg(F.sum("runs").alias("n"))
    for side in ("a", "b"):
        one = reads.select(*[F.col(c).alias(f"_{c}") for c in column], F.col("path_a").alias("_path"),
                           F.col("n").alias(f"n_{side}"))
        same = F.col(f"path_{side}") == F.col("_path")
        for c in column:
            same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
        pairs = pairs.join(one, same).drop("_path", *[f"_{c}" for c in column])
    either = F.col("n_a") + F.col("n_b") - F.col("n_together")
    return pairs.select(*column, "path_a", "path_b", "n_together", "n_a", "n_b",
                        (F.col("n_together") / either).alias("overlap"))


def recurring_statements(statements: DataFrame, min_days: int = 2) -> DataFrame:
    """Statements that come back on ``min_days`` days or more with only their dates changed.

    Dates (``yyyymmdd`` or ``yyyy-mm-dd``, no digit beside them) become the
    word DATE and runs of white space one space; what is left is the
    ``template``. Runs are counted per day before days are put together.
    """
    dated = F.regexp_replace("sql", r"(?<![0-9])(?:[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])", "DATE")
    template = F.trim(F.regexp_replace(dated, r"[ \t\r\n]+", " "))
    return (statements.groupBy("project_name", template.alias("template"), "ds")
            .agg(F.count(F.lit(1)).alias("runs"))
            .groupBy("project_name", "template")
            .agg(F.sum("runs").alias("n_runs"), F.count(F.lit(1)).alias("n_days"),
                 F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))
            .where(F.col("n_days") >= min_days))
