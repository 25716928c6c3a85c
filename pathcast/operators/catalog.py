"""Catalog snapshots: table and view rows, lookups and churn between snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcast.sources.tables import in_days

LISTED_TYPES = ("TABLE", "VIEW")


def catalog_snapshot(catalog: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows of type exactly TABLE or VIEW, columns unchanged, repeats kept."""
    return (catalog.where(in_days(start, end) & F.col("type").isin(*LISTED_TYPES))
            .select("project_name", "name", "type", "raw_meta", "ds"))


def catalog_lookup(catalog: DataFrame, ds: str, project_name: str, name: str) -> DataFrame:
    """``raw_meta`` of one table or view on one snapshot day, exact match."""
    return (catalog.where((F.col("ds") == ds) & (F.col("project_name") == project_name)
                          & (F.col("name") == name) & F.col("type").isin(*LISTED_TYPES))
            .select("raw_meta"))


def catalog_table_churn(catalog: DataFrame) -> DataFrame:
    """Per snapshot day after the first and project: tables present, added and removed.

    Each entry (project, table) of a snapshot is also emitted on the next
    snapshot day as "previous"; grouping entries by day then tells present,
    added and removed apart without joining snapshots to each other.
    """
    entries = catalog.where(F.col("type").isin(*LISTED_TYPES)).select("ds", "project_name", "name").distinct()
    # One row per snapshot day, paired with the previous and next ones; the
    # joins on it are left to adaptive execution, which broadcasts it when small.
    days = entries.select("ds").distinct()
    nxt = days.select("ds", F.lead("ds").over(Window.orderBy("ds")).alias("next_ds"),
                      F.lag("ds").over(Window.orderBy("ds")).alias("prev_ds"))
    current = entries.join(nxt.select("ds", "prev_ds"), "ds") \
        .where(F.col("prev_ds").isNotNull()) \
        .select("ds", "project_name", "name", F.lit(1).alias("cur"), F.lit(0).alias("prev"))
    previous = entries.join(nxt.select("ds", "next_ds"), "ds") \
        .where(F.col("next_ds").isNotNull()) \
        .select(F.col("next_ds").alias("ds"), "project_name", "name", F.lit(0).alias("cur"),
                F.lit(1).alias("prev"))
    per_entry = current.unionByName(previous).groupBy("ds", "project_name", "name") \
        .agg(F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    return (per_entry.groupBy("ds", "project_name")
            .agg(F.count_if(F.col("cur") == 1).alias("n_present"),
                 F.count_if((F.col("cur") == 1) & (F.col("prev") == 0)).alias("n_added"),
                 F.count_if((F.col("cur") == 0) & (F.col("prev") == 1)).alias("n_removed")))


def with_metadata(snapshot: DataFrame) -> DataFrame:
    """Add ``meta``, the parsed ``raw_meta``, and ``reason``, which says why it can't be used (null if it can).

    Usable metadata is one complete JSON object with a list under ``columns``.
    """
    # The parser ignores what follows a value. Inside brackets of either kind, extra text is an error.
    listed = F.try_parse_json(F.concat(F.lit("["), "raw_meta", F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"m":'), "raw_meta", F.lit("}")))
    alone = named.isNotNull() & (F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1)
    meta = F.when(alone, F.try_variant_get(named, "$.m", "variant"))
    columns = F.try_variant_get("meta", "$.columns", "array<variant>")
    reason = (F.when(F.col("raw_meta").isNull(), "no metadata").when(F.col("meta").isNull(), "not one complete JSON value")
              .when(columns.isNull(), "no list of columns"))
    return snapshot.withColumn("meta", meta).withColumn("reason", reason)


def table_columns(described: DataFrame) -> DataFrame:
    """Columns and partition keys of the tables in the result of ``with_metadata``, without repeats.

    ``position`` is the place in the table's list of columns or of partition
    keys, from 1. Entries that are no objects are left out; a missing name, type
    or comment is null.
    """
    def entries(key: str, is_partition_key: bool) -> Column:
        found = F.coalesce(F.try_variant_get("meta", f"$.{key}", "array<variant>"), F.array().cast("array<variant>"))
        return F.transform(found, lambda entry, i: F.struct(
            (i + 1).alias("position"), F.lit(is_partition_key).alias("is_partition_key"), entry.alias("entry")))

    rows = described.where("reason is null").select(
        "ds", "project_name", F.col("name").alias("table_name"),
        F.inline(F.concat(entries("columns", False), entries("partitionKeys", True))))
    texts = [F.try_variant_get("entry", f"$.{key}", "string").alias(f"col_{key}") for key in ("name", "type", "comment")]
    return (rows.where(F.schema_of_variant("entry").startswith("OBJECT"))
            .select("ds", "project_name", "table_name", "position", "is_partition_key", *texts).distinct())
