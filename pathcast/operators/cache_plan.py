"""Which JSON paths to extract once and cache for the next day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcast import KEY
from pathcast.functions.keys import full_json_path
from pathcast.operators.catalog import LISTED_TYPES
from pathcast.operators.table_access import credited_calls, job_calls
from pathcast.session import checkpoint_dir
from pathcast.sources.tables import in_days


def parses_saved(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """``KEY``, ``ds`` and ``n``: the parses of a column that each path stands for.

    A job that reads several paths of one column needs that column parsed once
    if they are extracted together. So the job counts as one for the column, in
    equal shares for the different paths that it reads there.
    """
    jobs = job_calls(statements).select("ds", "tables", F.array_distinct("calls").alias("calls"))
    same = F.filter("calls", lambda c: (c["col_name"] == F.col("call.col_name")) & (c["qualifier"] == F.col("call.qualifier")))
    calls = jobs.withColumn("call", F.explode("calls")).select("ds", "tables", "call", (1 / F.size(same)).alias("n"))
    return credited_calls(calls, catalog)


def listed_tables(catalog: DataFrame, end: str) -> DataFrame:
    """``project_name, table_name, column_bytes`` of the tables in the last snapshot up to ``end``.

    ``column_bytes`` is the table's size shared out evenly over its columns.
    Tables without a readable size are left out, as no budget can hold them.
    """
    tables = catalog.where(F.col("type").isin(*LISTED_TYPES) & (F.col("ds") <= end))
    last = tables.agg(F.max("ds")).scalar()
    meta = F.from_json("raw_meta", "size long, columns array<struct<name string>>")
    return (tables.where((F.col("ds") == last) & F.try_parse_json("raw_meta").isNotNull())
            .select("project_name", F.col("name").alias("table_name"), (meta["size"] / F.greatest(F.size(meta["columns"]), F.lit(1))).alias("column_bytes"))
            .groupBy("project_name", "table_name").agg(F.max("column_bytes").alias("column_bytes"))
            .where("column_bytes is not null"))


def running_total(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` up to and with each row in ``order``, which must leave no ties.

    Rows are summed up inside ranges of the order, after the totals of the
    ranges before, so no task sees all rows. The checkpoint keeps the ranges the
    same for both uses.
    """
    checkpoint_dir(df.sparkSession)
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so this window and the broadcast stay small.
    before = (ranges.groupBy("_range").agg(F.sum(value).alias("_sum"))
              .select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranges.withColumn(name, F.sum(value).over(inside)).join(F.broadcast(before), "_range")
            .withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before"))


def plan_cache(statements: DataFrame, catalog: DataFrame, days: Sequence[str], max_bytes: int,
               half_life_days: float = 7.0) -> DataFrame:
    """The JSON paths worth most to cache on the day after ``days``, within ``max_bytes``.

    A path is worth the parses it is expected to save: its mean over ``days``,
    where recent days weigh more (half as much for each ``half_life_days``) and
    a day without reads counts 0. Its size is estimated as an equal part of its
    column, among the paths read there. Paths are taken by worth per byte until
    the next does not fit, so no other choice of the same total size saves more.
    Paths of tables that the catalog's last snapshot no longer lists are left out.

    Returns ``KEY``, ``expected_parses``, ``bytes`` and ``total_bytes`` (of all
    paths up to this one).
    """
    weights = {day: 0.5 ** (age / half_life_days) for age, day in enumerate(sorted(days, reverse=True))}
    weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col("ds")]
    worth = (parses_saved(statements, catalog).where(F.col("ds").isin(*days))
             .groupBy(*KEY).agg((F.sum(F.col("n") * weight) / sum(weights.values())).alias("expected_parses")))
    column = ["project_name", "table_name", "col_name"]
    held = (worth.join(worth.groupBy(*column).agg(F.count(F.lit(1)).alias("paths")), column)
            .join(listed_tables(catalog, max(days)), ["project_name", "table_name"])
            .select(*KEY, "expected_parses", F.ceil(F.col("column_bytes") / F.col("paths")).alias("bytes")))
    # Rounded, so that the order does not hang on how parts were summed up.
    density = F.round(F.col("expected_parses") / F.greatest("bytes", F.lit(1)), 15)
    ranked = running_total(held, [density.desc(), *[F.col(k).asc() for k in KEY]], "bytes", "total_bytes")
    return ranked.where(F.col("total_bytes") <= max_bytes)


def cache_size_curve(clean: DataFrame, start: str, end: str, next_ds: str) -> DataFrame:
    """How many reads of the day ``next_ds`` a cache serves as it takes in paths by their reads from start to end.

    One row per path read in the period, at its place ``cache_size``: most reads
    first, ties by path. ``served_reads`` adds up the day's reads of this path
    and all before it, and ``coverage`` is their share of all reads of the day,
    those of other paths and of keys with null parts included.

    Paths are placed inside ranges of the order, so no task holds all of them;
    what lies before a range comes from one row per range.
    """
    reads = F.col("json_path_count")
    inside = in_days(start, end)
    paths = (clean.where(inside | (F.col("ds") == next_ds)).groupBy(full_json_path().alias("full_json_path"))
             .agg(F.count_if(inside).alias("n"), F.coalesce(F.sum(F.when(inside, reads)), F.lit(0)).alias("window_reads"),
                  F.coalesce(F.sum(F.when(F.col("ds") == next_ds, reads)), F.lit(0)).alias("next_reads"))
             .where("full_json_path is not null and n > 0").drop("n"))
    order = [F.col("window_reads").desc(), F.col("full_json_path").asc()]
    checkpoint_dir(clean.sparkSession)
    # The checkpoint keeps the ranges the same for both uses.
    ranges = paths.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("next_reads").alias("served"))
              .select("part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "served")]))
    here = Window.partitionBy("part").orderBy(*order)
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (ranges.withColumn("place", F.row_number().over(here)).withColumn("served", F.sum("next_reads").over(so_far))
              .join(F.broadcast(before), "part"))
    served = F.col("served") + F.col("served_before")
    all_reads = clean.where(F.col("ds") == next_ds).agg(F.sum(reads)).scalar()
    return placed.select("full_json_path", (F.col("place") + F.col("n_before")).alias("cache_size"), "window_reads",
                         "next_reads", served.alias("served_reads"), F.try_divide(served, all_reads).alias("coverage"))


def cache_ready_hour(job_path_access: DataFrame, job_log: DataFrame, finished: str, min_count: int = 2) -> DataFrame:
    """Share of the day's repeated path reads that a cache still serves if it is ready at a given hour.

    A job reads its paths when it starts: at the smallest ``start_time`` of its
    rows of that day with the status ``finished``. Only paths read ``min_count``
    times that day count. Returns the hours 0 to 23 with ``total_reads`` (the same in all),
    ``served_reads`` (by jobs that start at or after the full hour, UTC) and ``coverage``.
    """
    starts = (job_log.where(F.col("status") == finished).groupBy(F.col("id").alias("job_id"), "ds")
              .agg(F.min("start_time").alias("start_time")))
    midnight = F.unix_date(F.to_date("ds", "yyyyMMdd")).cast("long") * 86400
    hour = F.greatest(F.least(F.floor((F.col("start_time") - midnight) / 3600), F.lit(23)), F.lit(-1)).cast("int")
    per_hour = (job_path_access.join(starts, ["job_id", "ds"], "left").withColumn("hour", F.coalesce(hour, F.lit(-1)))
                .groupBy(*KEY, "ds", "hour").agg(F.sum("json_path_count").alias("reads")))
    # At most 25 hours per path and day.
    repeated = (per_hour.groupBy(*KEY, "ds").agg(F.sum("reads").alias("total"), F.collect_list(F.struct("hour", "reads")).alias("hours"))
                .where(F.col("total") >= min_count).select(F.inline("hours")))
    served = [F.struct(F.lit(h).alias("hour"), F.coalesce(F.sum(F.when(F.col("hour") >= h, F.col("reads"))), F.lit(0)).alias("served_reads"))
              for h in range(24)]
    total = F.coalesce(F.sum("reads"), F.lit(0)).alias("total_reads")
    return (repeated.agg(total, F.array(*served).alias("served")).select("total_reads", F.inline("served"))
            .select("hour", "total_reads", "served_reads", F.try_divide("served_reads", "total_reads").alias("coverage")))
