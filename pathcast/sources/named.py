"""Tables of the session's catalog: declared columns, partitioned by day, read and replaced by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pathcast.sources import fs


def ensure_table(spark: SparkSession, name: str, schema: StructType, location: str, partition_col: str = "ds") -> None:
    """Create the table ``name`` if the catalog lacks it.

    Its files lie in ``location``. Those that an earlier session left there are
    part of it, also where the catalog itself lasts no longer than a session.
    """
    if spark.catalog.tableExists(name):
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({partition_col}) "
              f"LOCATION '{location}'")
    if fs.is_dir(spark, location):
        spark.sql(f"MSCK REPAIR TABLE {name}")


def partition_days(spark: SparkSession, name: str) -> set[str]:
    return {r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def replace_days(df: DataFrame, name: str, days: Iterable[str]) -> None:
    """Replace ``days`` of the table ``name`` with the rows of ``df``, and no other day.

    ``df`` may hold rows of these days only. Days without rows are emptied. The
    days written are observed on the way, so ``df`` is computed once.
    """
    spark = df.sparkSession
    days = set(days)
    seen = Observation("written_days")
    columns = spark.table(name).columns
    inside = F.assert_true(F.col("ds").isin(*days), F.lit("a row lies outside the days to replace")).isNull()
    rows = df.where(inside).select(*columns).hint("rebalance", "ds")
    rows = rows.observe(seen, F.collect_set("ds").alias("days"))
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    for day in sorted((days & partition_days(spark, name)) - set(seen.get["days"] or [])):
        nothing = ", ".join(f"NULL AS `{c}`" for c in columns if c != "ds")
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (ds = '{day}') SELECT {nothing} WHERE false")
