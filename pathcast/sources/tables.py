"""Declared-schema scans of the input tables (S3 ``scan_days``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def in_days(start: str | None, end: str | None, column: str = "ds") -> Column:
    """Inclusive day range on a ``yyyyMMdd`` string column; either end may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return cond


def scan_days(df: DataFrame, start: str | None = None, end: str | None = None,
              cols: Sequence[str] | None = None, limit: int | None = None) -> DataFrame:
    """One day or an inclusive day range of a table, optionally projected and capped.

    The range becomes a pushed-down filter (or a partition filter on a
    ``ds``-partitioned table); ``limit`` is only for spot checks.
    """
    out = df.where(in_days(start, end))
    if cols:
        out = out.select(*cols)
    if limit is not None:
        out = out.limit(limit)
    return out
