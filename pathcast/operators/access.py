"""Path-access analytics over daily read counts (``path_reads``-shaped tables).

A path-access table has the columns of ``schemas.PATH_READS``: the four key
parts, ``json_path_count``, ``frequency`` and ``ds``. Grouping treats null key
parts as equal; joins by "plain equality" never match a null part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast import KEY
from pathcast.functions.days import day_array
from pathcast.functions.keys import key_has_null, trimmed
from pathcast.sources.tables import in_days

COUNT = "json_path_count"
DEFAULT_BANDS = ((1, 1), (2, 4), (5, 5), (6, 10), (11, None))


def trim_keys(path_access: DataFrame) -> DataFrame:
    """Key parts without leading and trailing spaces."""
    return path_access.withColumns({k: trimmed(k) for k in KEY})


def merge_duplicates(path_access: DataFrame) -> DataFrame:
    """One row per key and day: counts summed, ``frequency`` averaged unweighted.

    The average skips null frequencies and is null when all are null.
    """
    return (path_access.groupBy(*KEY, "ds")
            .agg(F.sum(COUNT).cast("long").alias(COUNT), F.avg("frequency").alias("frequency"))
            .select(*KEY, COUNT, "frequency", "ds"))


def clean_path_reads(path_reads: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Trimmed keys and one row per key and day; cleaning twice changes nothing."""
    return merge_duplicates(trim_keys(path_reads.where(in_days(start, end))))


def count_histogram(clean: DataFrame, ds: str) -> DataFrame:
    """For one day: rows per distinct count and their share of the day's rows."""
    day = clean.where(F.col("ds") == ds).select(COUNT)
    total = day.agg(F.count(F.lit(1))).scalar()
    return (day.groupBy(COUNT).agg(F.count(F.lit(1)).alias("kind_summary"))
            .withColumn("ratio", F.col("kind_summary") / total))


def count_bands(clean: DataFrame, ds: str, bands: Sequence[tuple] = DEFAULT_BANDS) -> DataFrame:
    """For one day: rows whose count lies in each inclusive band; empty bands report 0."""
    c = F.col(COUNT)
    day = clean.where(F.col("ds") == ds)
    aggs = []
    for i, (lo, hi) in enumerate(bands):
        cond = c >= lo if hi is None else c.between(lo, hi)
        aggs.append(F.count_if(cond).alias(f"b{i}"))
    counts = day.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(lo).cast("long").alias("band_lo"),
                              F.lit(hi).cast("long").alias("band_hi"),
                              F.col(f"b{i}").alias("n_paths"))
                     for i, (lo, hi) in enumerate(bands)])
    return counts.select(F.inline(rows))


def recurring_paths(clean: DataFrame, days: Sequence[str], lo: int = 5, hi: int = 10) -> DataFrame:
    """Keys read on all given days whose first-day count is in (lo, hi].

    Equivalent to an inner self-join on the key for every day (so duplicate
    rows multiply and null key parts never match), computed as one grouped
    aggregate over the few days instead of a chain of joins.
    """
    first, *rest = days
    c = F.col(COUNT)
    per_key = (clean.where(F.col("ds").isin(*days) & ~key_has_null())
               .groupBy(*KEY)
               .agg(F.count_if((F.col("ds") == first) & (c > lo) & (c <= hi)).alias("n0"),
                    *[F.count_if(F.col("ds") == d).alias(f"n{i + 1}") for i, d in enumerate(rest)]))
    product = F.col("n0")
    for i in range(len(rest)):
        product = product * F.col(f"n{i + 1}")
    return per_key.agg(F.coalesce(F.sum(product), F.lit(0)).cast("long").alias("n_paths"))


def top_paths(clean: DataFrame, ds: str, k: int = 10) -> DataFrame:
    """The ``k`` most-read paths of a day, ties by key ascending (nulls first), ranked."""
    order = [F.col(COUNT).desc(), *[F.col(c).asc_nulls_first() for c in KEY]]
    top = clean.where(F.col("ds") == ds).orderBy(*order).limit(k)
    # The ranking window only ever sees the k rows that survived the top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      *KEY, COUNT, "frequency", "ds")


def column_totals(clean: DataFrame, ds: str) -> DataFrame:
    """For one day: reads and rows per JSON column, largest first."""
    cols = ("project_name", "table_name", "col_name")
    return (clean.where(F.col("ds") == ds).groupBy(*cols)
            .agg(F.sum(COUNT).cast("long").alias("col_count"), F.count(F.lit(1)).alias("n_paths"))
            .orderBy(F.col("col_count").desc(), *[F.col(c).asc_nulls_first() for c in cols]))


def json_column_path_inventory(clean: DataFrame) -> DataFrame:
    """Per JSON column: distinct paths (a null path counts), reads, active days, first and last day."""
    return (clean.groupBy("project_name", "table_name", "col_name")
            .agg(F.count_distinct(F.struct("json_path")).alias("n_paths"),
                 F.sum(COUNT).cast("long").alias("total_reads"),
                 F.count_distinct("ds").alias("n_days"),
                 F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")))


def path_reads_quality_report(path_reads: DataFrame, start: str | None = None,
                              end: str | None = None) -> DataFrame:
    """Per day: rows, exact copies, padded keys, null parts, ``$.`` paths, rows merged by cleaning."""
    padded = None
    for k in KEY:
        term = F.col(k).startswith(" ") | F.col(k).endswith(" ")
        padded = term if padded is None else padded | term
    whole = F.struct(*KEY, COUNT, "frequency")
    cleaned_key = F.struct(*[trimmed(k).alias(k) for k in KEY])
    return (path_reads.where(in_days(start, end)).groupBy("ds")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(whole).alias("n_distinct"),
                 F.count_if(F.coalesce(padded, F.lit(False))).alias("n_padded"),
                 F.count_if(F.col("col_name").isNull() | F.col("json_path").isNull()).alias("n_null_part"),
                 F.count_if(F.col("json_path").startswith("$.")).alias("n_prefixed"),
                 F.count_distinct(cleaned_key).alias("n_clean"))
            .select("ds", "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_exact_copies"),
                    "n_padded", "n_null_part", "n_prefixed",
                    (F.col("n_rows") - F.col("n_clean")).alias("n_merged")))


def key_spans(clean: DataFrame) -> DataFrame:
    """First and last day with a row, per key."""
    return clean.groupBy(*KEY).agg(F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))


def path_churn_by_day(clean: DataFrame, start: str, end: str) -> DataFrame:
    """Per calendar day: keys read, read for the first time in the span, and for the last time.

    Days without rows report zeros. Three event streams (activity, first day,
    last day) and the calendar are stacked and summed per day, so there is no
    join; the calendar is a literal array the size of the span.
    """
    rows = clean.where(in_days(start, end))
    spans = key_spans(rows)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    events = (rows.select("ds", one.alias("a"), zero.alias("f"), zero.alias("l"))
              .unionByName(spans.select(F.col("first_ds").alias("ds"), zero.alias("a"), one.alias("f"),
                                        zero.alias("l")))
              .unionByName(spans.select(F.col("last_ds").alias("ds"), zero.alias("a"), zero.alias("f"),
                                        one.alias("l")))
              .unionByName(rows.sparkSession.range(1).select(
                  F.explode(day_array(start, end)).alias("ds"), zero.alias("a"), zero.alias("f"),
                  zero.alias("l"))))
    return (events.groupBy("ds")
            .agg(F.sum("a").alias("n_active"), F.sum("f").alias("n_first"), F.sum("l").alias("n_last")))


def uncataloged_path_tables(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tables read in the period that no catalog snapshot lists as a table or view."""
    listed = (catalog.where(F.col("type").isin("TABLE", "VIEW"))
              .select("project_name", F.col("name").alias("table_name")).distinct())
    read = (clean.where(F.col("project_name").isNotNull() & F.col("table_name").isNotNull())
            .groupBy("project_name", "table_name")
            .agg(F.count_distinct(F.struct("col_name", "json_path")).alias("n_keys"),
                 F.sum(COUNT).cast("long").alias("total_reads"),
                 F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")))
    return read.join(listed, ["project_name", "table_name"], "left_anti")


def reconcile_path_reads(derived: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per day: keys on both sides, on one side only, with equal counts, and each side's calls.

    Both inputs have one row per key and day. They are stacked and grouped by
    key and day (null parts equal), which replaces a null-safe full outer join.
    """
    zero = F.lit(None).cast("long")
    both = (derived.select(*KEY, "ds", F.col(COUNT).alias("d"), zero.alias("v"))
            .unionByName(delivered.select(*KEY, "ds", zero.alias("d"), F.col(COUNT).alias("v"))))
    per_key = both.groupBy(*KEY, "ds").agg(F.sum("d").alias("d"), F.sum("v").alias("v"),
                                           F.count("d").alias("nd"), F.count("v").alias("nv"))
    has_d, has_v = F.col("nd") > 0, F.col("nv") > 0
    return (per_key.groupBy("ds")
            .agg(F.count_if(has_d & has_v).alias("n_both"),
                 F.count_if(has_d & ~has_v).alias("n_derived_only"),
                 F.count_if(~has_d & has_v).alias("n_delivered_only"),
                 F.count_if(has_d & has_v & (F.col("d") == F.col("v"))).alias("n_equal"),
                 F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("derived_calls"),
                 F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("delivered_calls")))
