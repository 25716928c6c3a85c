"""The workload analysis loaded into named tables of the session's catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast import schemas
from pathcast.functions.days import days_between
from pathcast.operators import joblog
from pathcast.operators.catalog import catalog_snapshot
from pathcast.plans import SPAN
from pathcast.sources.named import ensure_table, replace_days

TARGETS = {
    "json_job_usage": schemas.JOB_USAGE,
    "json_statements": schemas.STATEMENTS,
    "table_catalog": schemas.TABLE_META,
    "path_access": schemas.PATH_READS,
}


def load_named_workload_tables(spark: SparkSession, job_log: str, catalog: str, database: str, location: str,
                               start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """Load the days ``start`` to ``end`` of four tables in ``database`` and count their rows per day.

    ``job_log`` and ``catalog`` are table names. ``json_job_usage`` gets the
    finished jobs with JSON-path calls, ``json_statements`` their SQL,
    ``table_catalog`` the tables and views of the snapshots, and ``path_access``
    the daily calls per path. Missing tables are created with their files under
    ``location``. Exactly the loaded days are replaced, also those left empty,
    so loading a range again changes nothing.

    Returns ``table_name, ds, n_rows`` for all days with rows.
    """
    log, days = spark.table(job_log), days_between(start, end)
    statements = joblog.extract_statements(log, start, end, keep=("id",)).withColumnRenamed("id", "job_id")
    results = {
        "json_job_usage": joblog.job_usage(log, start, end),
        "json_statements": joblog.extract_statements(log, start, end),
        "table_catalog": catalog_snapshot(spark.table(catalog), start, end),
        "path_access": joblog.daily_path_access(joblog.job_path_access(statements)),
    }
    for table, schema in TARGETS.items():
        ensure_table(spark, f"{database}.{table}", schema, f"{location.rstrip('/')}/{table}")
        replace_days(results[table], f"{database}.{table}", days)
    counts = [spark.table(f"{database}.{table}").groupBy("ds").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(table).alias("table_name"), "ds", "n_rows") for table in TARGETS]
    return reduce(DataFrame.unionByName, counts)
