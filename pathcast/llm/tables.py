"""Shared reading and staging of tables, and passing rows through Python."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from pathcast.session import checkpoint_dir
from pathcast.sources import fs

# Removes the shuffle files of a query when it ends, instead of when the driver happens to collect its garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders staged inside each open ``passing_tables``.
_passing: list[list[str]] = []


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a reread and not a recomputation. Each call writes a new
    folder. A ``lasting`` table outlives an enclosing ``passing_tables``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/pathcast-llm/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    if _passing and not lasting:
        _passing[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are staged inside once the block ends. Its result must be staged as ``lasting``."""
    _passing.append([])
    try:
        yield
    finally:
        for path in _passing.pop():
            fs.delete_own(spark, path)


def map_rows(df: DataFrame, function: Callable, fields: str, whole: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``df.mapInPandas`` that keeps the whole numbers in the columns ``whole`` exact.

    They pass as text, since pandas turns whole numbers beside a null into
    floating point. ``fields`` names the result's columns and types.
    """
    kinds = {f.name: f.dataType for f in df.schema if f.name in whole and isinstance(f.dataType, IntegralType)}
    result = StructType.fromDDL(fields)
    passed = ", ".join(f"`{f.name}` {'string' if f.name in kinds else f.dataType.simpleString()}" for f in result)
    found = df.withColumns({c: F.col(c).cast("string") for c in kinds}).mapInPandas(function, passed)
    return found.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in result])
