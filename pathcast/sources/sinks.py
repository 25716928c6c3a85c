"""Table sinks: day-partitioned overwrite and append, plain tables, delimited text.

Day-partitioned tables are Parquet folders with one ``ds=<yyyyMMdd>`` sub-folder
per day, always read back with a declared schema so that ``ds`` stays a string.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pathcast.sources import fs

STAGING = "_staging"
# Follows the name of an unpartitioned table to name the folder of its new versions.
REPLACEMENTS = ".replacements"


def read_partitioned(spark: SparkSession, path: str, schema: StructType,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """Read a ``ds``-partitioned table; a day range becomes a partition filter."""
    from pathcast.sources.tables import in_days

    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.where(in_days(start, end))


def _partitions(spark: SparkSession, path: str, part: str) -> set[str]:
    prefix = f"{part}="
    return {d[len(prefix):] for d in fs.list_dirs(spark, path) if d.startswith(prefix)}


def _apply_staged(spark: SparkSession, target: str, run_dir: str, schema: StructType) -> None:
    """Replace the target's partitions with the staged ones and empty named ones left without rows."""
    meta = json.loads(fs.read_text(spark, f"{run_dir}/_DAYS") or "{}")
    named = set(meta.get("days") or [])
    part = meta.get("partition_col", "ds")
    staged_days = _partitions(spark, run_dir, part)
    if staged_days:
        staged = spark.read.schema(schema).option("basePath", run_dir).parquet(run_dir)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part).parquet(target))
    existing = _partitions(spark, target, part)
    _empty_days(spark, target, schema, (named & existing) - staged_days, part)
    fs.write_text(spark, f"{run_dir}/_APPLIED", "")


def _pending_runs(spark: SparkSession, target: str) -> list[str]:
    root = f"{target}/{STAGING}"
    runs = []
    for name in fs.list_dirs(spark, root):
        run_dir = f"{root}/{name}"
        if fs.exists(spark, f"{run_dir}/_SUCCESS") and fs.exists(spark, f"{run_dir}/_DAYS") \
                and not fs.exists(spark, f"{run_dir}/_APPLIED"):
            runs.append(run_dir)
    return runs


def finish_swaps(spark: SparkSession, target: str, schema: StructType) -> None:
    """Finish in-place rewrites of ``target`` that stopped midway.

    Call this before reading a table that is about to be rewritten in place:
    a plan made earlier would list files that the finished swap replaces.
    """
    for run_dir in _pending_runs(spark, target):
        _apply_staged(spark, target, run_dir, schema)


def _empty_days(spark: SparkSession, target: str, schema: StructType, days: Iterable[str],
                part: str = "ds") -> None:
    data_schema = StructType([f for f in schema.fields if f.name != part])
    for day in sorted(days):
        # A named partition with no new rows is replaced by an empty one.
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{target}/{part}={day}")


def overwrite_partitions(df: DataFrame, target: str, days: Iterable[str] | None = None,
                         in_place: bool = False, partition_col: str = "ds") -> None:
    """Replace days of a ``ds``-partitioned table with the rows of ``df``.

    * Days present in ``df`` are replaced; all other days of the target survive.
    * ``days`` names the days the caller recomputed: a named day for which
      ``df`` has no rows is emptied, so a rerun never leaves stale rows behind.
      The days that received rows are observed during the write itself
      (``DataFrame.observe``), so this costs no extra pass over ``df``.
    * ``in_place=True`` is for a ``df`` that reads the target itself. The
      result is then first written to a staging folder inside the target
      (ignored by readers because of its leading underscore) and only then
      swapped in. If a job stops during the swap, ``finish_swaps`` completes
      it. Callers run that before they read the table, so no day is ever lost.

    Without ``in_place`` a stopped job is repaired by running it again, since
    its source is intact. ``partition_col`` names another partition column
    than ``ds``.
    """
    from pyspark.sql import Observation

    spark = df.sparkSession
    schema = df.schema
    part = partition_col
    if part not in schema.fieldNames():
        raise ValueError(f"overwrite_partitions needs a {part} column")
    named = set(days or [])
    if in_place:
        finish_swaps(spark, target, schema)
        run_dir = f"{target}/{STAGING}/{uuid.uuid4().hex}"
        df.hint("rebalance", part).write.mode("errorifexists").partitionBy(part).parquet(run_dir)
        fs.write_text(spark, f"{run_dir}/_DAYS", json.dumps({"days": sorted(named), "partition_col": part}))
        _apply_staged(spark, target, run_dir, schema)
        fs.delete_own(spark, run_dir)
        return
    seen = Observation("written_days")
    # Rebalancing by the partition column lets adaptive execution write about
    # one file per day (splitting a day that is too large) instead of one
    # file per task and day.
    observed = df.hint("rebalance", part).observe(seen, F.collect_set(F.col(part).cast("string")).alias("days"))
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part).parquet(target))
    written = set(seen.get.get("days") or [])
    existing = _partitions(spark, target, part)
    _empty_days(spark, target, schema, (named & existing) - written, part)


def append_load(df: DataFrame, target: str, load_id: str | int) -> None:
    """Append the rows of one load to the table ``target``; loading it again replaces its own rows only.

    Each load has a folder of its own, ``load=<load_id>``, so a job that stopped
    or ran twice leaves every row once. ``read_loads`` reads such tables.
    """
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", str(load_id)):
        raise ValueError(f"a load id may hold letters, digits, '_', '.' and '-' only: {load_id!r}")
    df.write.mode("overwrite").parquet(f"{target}/load={load_id}")


def read_loads(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """All rows of a table of loads; name ``load`` in ``schema`` to get the load ids as well."""
    if not fs.exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", target).parquet(target).select(*schema.fieldNames())


def append_partition(df: DataFrame, target: str, ds: str, load_id: str | int | None = None) -> None:
    """Append rows to one day of a ``ds``-partitioned table.

    With a ``load_id`` the rows of an earlier append to that day under the same
    id are replaced, so a rerun adds nothing twice. A table takes appends either
    with load ids or without, as their folders differ in depth; ``read_loads``
    reads the former.
    """
    if load_id is not None:
        append_load(df.drop("ds"), f"{target}/ds={ds}", load_id)
        return
    (df.drop("ds").withColumn("ds", F.lit(ds)).write.mode("append")
     .partitionBy("ds").parquet(target))


def finish_replacement(spark: SparkSession, target: str, schema: StructType) -> None:
    """Finish replacements of the unpartitioned table ``target`` that stopped midway, complete ones only."""
    for name in fs.list_dirs(spark, f"{target}{REPLACEMENTS}"):
        staged = f"{target}{REPLACEMENTS}/{name}"
        if fs.exists(spark, f"{staged}/_SUCCESS") and not fs.exists(spark, f"{staged}/_APPLIED"):
            spark.read.schema(schema).parquet(staged).write.mode("overwrite").parquet(target)
            fs.write_text(spark, f"{staged}/_APPLIED", "")


def materialize(df: DataFrame, target: str, mode: str = "overwrite", in_place: bool = False) -> DataFrame:
    """Store ``df`` as an unpartitioned table and return it read back.

    ``mode`` is ``error`` (create), ``ignore`` (create if absent) or
    ``overwrite`` (replace). Spark refuses to overwrite a path that the same
    plan reads, so a ``df`` computed from the target itself needs
    ``in_place=True``: it is then written to a fresh folder first and copied
    over the target from there. If a job stops during the copy,
    ``finish_replacement`` completes it; callers run that before they read the
    table, so they find the old or the new rows and never a part of them.
    """
    spark = df.sparkSession
    if mode not in ("error", "errorifexists", "ignore", "overwrite"):
        raise ValueError(f"unknown mode {mode}")
    if mode == "overwrite" and in_place:
        staged = f"{target}{REPLACEMENTS}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staged)
        finish_replacement(spark, target, df.schema)
        fs.delete_own(spark, staged)
    else:
        df.write.mode(mode).parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def write_delimited(df: DataFrame, path: str, sep: str = "^^", cols: Sequence[str] | None = None,
                    null_value: str = "", mode: str = "overwrite") -> None:
    """Export rows as lines of text joined by ``sep`` with no quoting or trimming.

    Row order within each output file follows the DataFrame's partition order,
    so a DataFrame clustered by key and sorted within partitions exports each
    key's rows together and in order.
    """
    cols = list(cols or df.columns)
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(null_value)) for c in cols]
    df.select(F.concat_ws(sep, *parts).alias("value")).write.mode(mode).text(path)
