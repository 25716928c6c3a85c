"""Jobs over the daily catalog snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathcast import schemas
from pathcast.functions.days import days_between
from pathcast.operators import catalog
from pathcast.plans import SPAN
from pathcast.session import output_root
from pathcast.sources.sinks import overwrite_partitions, read_partitioned
from pathcast.sources.tables import read_table


def snapshot_table_catalog(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1],
                           out_dir: str | None = None) -> DataFrame:
    """Table and view rows of the catalog snapshots, written to a day-partitioned table.

    Rerunning replaces only the snapshot days it covers.
    """
    target = f"{out_dir or output_root(spark, source_dir)}/table_catalog"
    snap = catalog.catalog_snapshot(read_table(spark, source_dir, "table_meta"), start, end)
    overwrite_partitions(snap, target, days_between(start, end))
    return read_partitioned(spark, target, schemas.TABLE_META, start, end)


def catalog_lookup(spark: SparkSession, source_dir: str, ds: str = "20260301",
                   project_name: str = "content_lab_00009", name: str = "dim_refund_case_di") -> DataFrame:
    """``raw_meta`` of one named table or view on one snapshot day."""
    return catalog.catalog_lookup(read_table(spark, source_dir, "table_meta"), ds, project_name, name)


def catalog_table_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables and views added and removed between consecutive snapshots, per project."""
    return catalog.catalog_table_churn(read_table(spark, source_dir, "table_meta"))


def build_column_catalog(spark: SparkSession, source_dir: str, start: str = SPAN[0], end: str = SPAN[1],
                         out_dir: str | None = None) -> DataFrame:
    """Every table's columns as typed rows, from the metadata of the catalog snapshots.

    Rows whose metadata can't be used go to ``column_catalog_quarantine`` with a
    reason. Rerunning replaces only the snapshot days it covers, in both tables.
    """
    root = out_dir or output_root(spark, source_dir)
    days = days_between(start, end)
    described = catalog.with_metadata(catalog.catalog_snapshot(read_table(spark, source_dir, "table_meta"), start, end))
    unusable = described.where("reason is not null").select("project_name", "name", "type", "raw_meta", "reason", "ds")
    overwrite_partitions(unusable, f"{root}/column_catalog_quarantine", days)
    overwrite_partitions(catalog.table_columns(described), f"{root}/column_catalog", days)
    return read_partitioned(spark, f"{root}/column_catalog", schemas.TABLE_COLUMNS, start, end) \
        .select(*schemas.TABLE_COLUMNS.names)


# DuckDB SQL stating the results of the jobs above over the source tables (as
# views named after them), with the default parameters.
SNAPSHOT_TABLE_CATALOG_SQL = """
SELECT project_name, name, type, raw_meta, ds FROM table_meta
WHERE ds BETWEEN '20260301' AND '20260429' AND type IN ('TABLE', 'VIEW')
"""

CATALOG_LOOKUP_SQL = """
SELECT raw_meta FROM table_meta
WHERE ds = '20260301' AND project_name = 'content_lab_00009' AND name = 'dim_refund_case_di'
  AND type IN ('TABLE', 'VIEW')
"""

CATALOG_TABLE_CHURN_SQL = """
WITH e AS (SELECT DISTINCT ds, project_name, name FROM table_meta WHERE type IN ('TABLE', 'VIEW')),
days AS (SELECT ds, lag(ds) OVER (ORDER BY ds) AS prev FROM (SELECT DISTINCT ds FROM e)),
cur AS (SELECT d.ds, e.project_name, e.name FROM days d JOIN e ON e.ds = d.ds WHERE d.prev IS NOT NULL),
pre AS (SELECT d.ds, e.project_name, e.name FROM days d JOIN e ON e.ds = d.prev),
allp AS (SELECT ds, project_name FROM cur UNION SELECT ds, project_name FROM pre)
SELECT a.ds, a.project_name,
  (SELECT count(*) FROM cur WHERE cur.ds = a.ds AND cur.project_name = a.project_name) AS n_present,
  (SELECT count(*) FROM cur WHERE cur.ds = a.ds AND cur.project_name = a.project_name AND NOT EXISTS (
     SELECT 1 FROM pre WHERE pre.ds = cur.ds AND pre.project_name = cur.project_name AND pre.name = cur.name)) AS n_added,
  (SELECT count(*) FROM pre WHERE pre.ds = a.ds AND pre.project_name = a.project_name AND NOT EXISTS (
     SELECT 1 FROM cur WHERE cur.ds = pre.ds AND cur.project_name = pre.project_name AND cur.name = pre.name)) AS n_removed
FROM allp a
"""
