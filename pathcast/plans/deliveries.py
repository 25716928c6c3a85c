"""Incremental merge of path-read deliveries into the cleaned table.

The cleaned table keeps, per trimmed key and day, the summed count and the
sum and number of non-null frequencies, so a new delivery merges exactly:
the mean of all frequencies ever merged equals the plain average that a full
clean would compute. Each delivery is first stored under its own id; the
cleaned days it touches are then recomputed from all stored deliveries and
swapped in. Merging a delivery again replaces its own stored rows, so it
changes nothing, and a stopped merge is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from pathcast import KEY, schemas
from pathcast.operators.access import trim_keys
from pathcast.sources import fs
from pathcast.sources.sinks import overwrite_partitions, read_partitioned

# Stored aggregate of one delivery: summed counts and the parts of the mean frequency.
PARTIALS_SCHEMA = StructType(
    [f for f in schemas.PATH_READS.fields if f.name not in ("frequency", "ds")]
    + [StructField("freq_sum", DoubleType()), StructField("freq_n", LongType()),
       StructField("ds", schemas.S)])


def _partials(rows: DataFrame) -> DataFrame:
    return (trim_keys(rows).groupBy(*KEY, "ds")
            .agg(F.sum("json_path_count").cast("long").alias("json_path_count"),
                 F.sum("frequency").alias("freq_sum"), F.count("frequency").alias("freq_n"))
            .select(*KEY, "json_path_count", "freq_sum", "freq_n", "ds"))


def merge_delivery(spark: SparkSession, delivery: DataFrame, delivery_id: str, table: str) -> DataFrame:
    """Merge one delivery of raw path-read rows into the cleaned table at ``table``.

    ``table/partials/delivery=<id>`` keeps the delivery's own aggregate and
    ``table/cleaned`` the merged, ``ds``-partitioned result. Returns the
    cleaned days the delivery touched.
    """
    store = f"{table}/deliveries/delivery={delivery_id}"
    overwrite_partitions(_partials(delivery), store)
    touched = sorted({d.split("=", 1)[1] for d in fs.list_dirs(spark, store) if d.startswith("ds=")})
    if not touched:
        return spark.createDataFrame([], schemas.PATH_READS)
    all_partials = (spark.read.schema(PARTIALS_SCHEMA).option("basePath", f"{table}/deliveries")
                    .parquet(f"{table}/deliveries").where(F.col("ds").isin(*touched)))
    merged = (all_partials.groupBy(*KEY, "ds")
              .agg(F.sum("json_path_count").cast("long").alias("json_path_count"),
                   F.try_divide(F.sum("freq_sum"), F.sum("freq_n")).alias("frequency"))
              .select(*KEY, "json_path_count", "frequency", "ds"))
    overwrite_partitions(merged, f"{table}/cleaned", touched)
    return read_partitioned(spark, f"{table}/cleaned", schemas.PATH_READS).where(F.col("ds").isin(*touched))


def cleaned_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged, cleaned path-read table."""
    return read_partitioned(spark, f"{table}/cleaned", schemas.PATH_READS)
