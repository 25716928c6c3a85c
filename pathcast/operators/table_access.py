"""JSON-path calls credited to the tables that hold their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast import KEY
from pathcast.functions.statements import json_calls
from pathcast.functions.table_names import named_tables
from pathcast.operators.catalog import LISTED_TYPES
from pathcast.operators.joblog import one_per_job, with_column_share


def catalog_columns(catalog: DataFrame) -> DataFrame:
    """Distinct ``project_name, table_name, column`` (lower case) of all tables and views on any day.

    Null metadata and text that is no valid JSON give no columns.
    """
    meta = F.from_json("raw_meta", "columns array<struct<name string>>")
    return (catalog.where(F.col("type").isin(*LISTED_TYPES) & F.try_parse_json("raw_meta").isNotNull())
            .select("project_name", F.col("name").alias("table_name"), F.explode(meta["columns"]["name"]).alias("column"))
            .select("project_name", "table_name", F.lower("column").alias("column")).distinct())


def job_calls(statements: DataFrame) -> DataFrame:
    """``ds``, the statement's ``tables`` and its array of ``calls`` for every job; repeats with one id and day count once."""
    parsed = statements.select("job_id", "ds", F.struct(
        "project_name", "sql", named_tables("sql", "project_name").alias("tables"),
        json_calls("sql", qualified=True).alias("calls")).alias("job"))
    return one_per_job(parsed).select("ds", "job.tables", "job.calls")


def credited_calls(calls: DataFrame, catalog: DataFrame) -> DataFrame:
    """``KEY``, ``ds`` and the sum of ``n`` of all ``calls``, by the table that holds the column.

    ``calls`` has ``ds``, ``tables``, ``call`` and ``n``. A call with a qualifier
    belongs to the statement's table of that alias or name. One without belongs
    to the statement's only table, or to the only one of its tables that the
    ``catalog`` lists with such a column. Calls that fit no table or several
    have a null project and table.

    Equal calls of a day are put together before they are resolved, and only
    those that need the catalog are joined with it.
    """
    calls = calls.groupBy("ds", "tables", "call").agg(F.sum("n").alias("n"))
    asked = F.lower("call.qualifier")
    fitting = F.filter("tables", lambda t: (asked == "") | (t["alias"] == asked) | (F.lower(t["table_name"]) == asked))
    fitting = F.array_distinct(F.transform(fitting, lambda t: F.struct(
        t["project_name"].alias("project_name"), t["table_name"].alias("table_name"))))
    calls = calls.withColumn("fitting", fitting)

    unclear = (F.col("call.qualifier") == "") & (F.size("fitting") > 1)
    listed = catalog_columns(catalog).withColumnRenamed("column", "_column")
    tried = calls.where(unclear).select("ds", "tables", "call", "n", F.explode("fitting").alias("owner"))
    holds = ((F.col("owner.project_name") == F.col("project_name")) & (F.col("owner.table_name") == F.col("table_name"))
             & (F.lower("call.col_name") == F.col("_column")))
    looked_up = (tried.join(listed, holds, "left")
                 .groupBy("ds", "tables", "call", "n")
                 .agg(F.count("_column").alias("found"), F.min(F.when(F.col("_column").isNotNull(), F.col("owner"))).alias("owner"))
                 .select("ds", "call", "n", F.when(F.col("found") == 1, F.col("owner")).alias("owner")))
    known = calls.where(~unclear).select("ds", "call", "n", F.when(F.size("fitting") == 1, F.col("fitting")[0]).alias("owner"))
    return (known.union(looked_up)
            .select("ds", "n", F.col("owner.project_name").alias("project_name"), F.col("owner.table_name").alias("table_name"),
                    F.col("call.col_name").alias("col_name"), F.col("call.json_path").alias("json_path"))
            .groupBy(*KEY, "ds").agg(F.sum("n").alias("n")))


def resolved_path_access(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily calls per JSON path, credited to the table that holds the column; see ``credited_calls``.

    ``statements`` has ``job_id``, ``project_name``, ``sql`` and ``ds``.
    """
    calls = job_calls(statements).select("ds", "tables", F.explode("calls").alias("call"), F.lit(1).alias("n"))
    return with_column_share(credited_calls(calls, catalog).withColumnRenamed("n", "json_path_count"))
