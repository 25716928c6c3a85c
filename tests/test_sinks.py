"""Day-partitioned overwrite, in-place rewrites, plain tables and delimited text."""

import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pathcast import schemas
from pathcast.sources import fs
from pathcast.sources.sinks import (
    STAGING,
    REPLACEMENTS,
    append_partition,
    finish_replacement,
    materialize,
    overwrite_partitions,
    read_partitioned,
    write_delimited,
)
from pathcast.sources.text import read_delimited, read_labeled_text

SCHEMA = "v long, ds string"


def table(spark, path):
    return sorted(tuple(r) for r in read_partitioned(spark, path, spark.createDataFrame([], SCHEMA).schema).collect())


def test_rerun_replaces_named_days_and_keeps_others(spark, scratch_dir):
    t = f"{scratch_dir}/t"
    overwrite_partitions(spark.createDataFrame([(1, "d1"), (2, "d2"), (3, "d3")], SCHEMA), t, ["d1", "d2", "d3"])
    overwrite_partitions(spark.createDataFrame([(9, "d2")], SCHEMA), t, ["d1", "d2"])
    assert table(spark, t) == [(3, "d3"), (9, "d2")]
    # A day the result does not name and has no rows for stays untouched.
    overwrite_partitions(spark.createDataFrame([(7, "d4")], SCHEMA), t)
    assert table(spark, t) == [(3, "d3"), (7, "d4"), (9, "d2")]


def test_in_place_rewrite_reads_its_own_target(spark, scratch_dir):
    t = f"{scratch_dir}/t"
    overwrite_partitions(spark.createDataFrame([(1, "d1"), (1, "d1"), (2, "d2")], SCHEMA), t)
    src = read_partitioned(spark, t, spark.createDataFrame([], SCHEMA).schema, "d1", "d1")
    overwrite_partitions(src.groupBy("ds").agg(F.sum("v").alias("v")).select("v", "ds"), t, ["d1"], in_place=True)
    assert table(spark, t) == [(2, "d1"), (2, "d2")]
    assert fs.list_dirs(spark, f"{t}/{STAGING}") == []


def test_stopped_in_place_swap_is_finished_by_the_next_call(spark, scratch_dir):
    t = f"{scratch_dir}/t"
    overwrite_partitions(spark.createDataFrame([(1, "d1"), (2, "d2")], SCHEMA), t)
    # A staged result whose swap was interrupted after day d1 had been removed.
    run = f"{t}/{STAGING}/interrupted"
    spark.createDataFrame([(5, "d1"), (6, "d2")], SCHEMA).write.partitionBy("ds").parquet(run)
    fs.write_text(spark, f"{run}/_DAYS", json.dumps({"days": ["d1", "d2"]}))
    spark.createDataFrame([], "v long").write.mode("overwrite").parquet(f"{t}/ds=d1")
    overwrite_partitions(spark.createDataFrame([(8, "d3")], SCHEMA), t, in_place=True)
    assert table(spark, t) == [(5, "d1"), (6, "d2"), (8, "d3")]
    assert fs.exists(spark, f"{run}/_APPLIED")


def test_append_partition_and_declared_day_type(spark, scratch_dir):
    t = f"{scratch_dir}/t"
    append_partition(spark.createDataFrame([(1,)], "v long"), t, "20260301")
    append_partition(spark.createDataFrame([(2,)], "v long"), t, "20260301")
    df = read_partitioned(spark, t, spark.createDataFrame([], SCHEMA).schema)
    assert dict(df.dtypes)["ds"] == "string"
    assert sorted(tuple(r) for r in df.collect()) == [(1, "20260301"), (2, "20260301")]


def test_materialize_modes(spark, scratch_dir):
    t = f"{scratch_dir}/m"
    materialize(spark.createDataFrame([(1, "a")], SCHEMA), t, "error")
    with pytest.raises(Exception):
        materialize(spark.createDataFrame([(2, "a")], SCHEMA), t, "error")
    materialize(spark.createDataFrame([(2, "a")], SCHEMA), t, "ignore")
    assert [tuple(r) for r in spark.read.parquet(t).collect()] == [(1, "a")]
    # Overwrite from the target itself.
    again = materialize(spark.read.parquet(t).withColumn("v", F.col("v") + 10), t, "overwrite", in_place=True)
    assert [tuple(r) for r in again.collect()] == [(11, "a")]


def test_delimited_round_trip_without_quoting(spark, scratch_dir):
    rows = [("p@t@c@a b", 2, "20260301"), (" x,\"y\" ", 0, "20260302"), (None, 1, "20260303")]
    df = spark.createDataFrame(rows, "full_json_path string, json_path_count long, ds string")
    path = f"{scratch_dir}/lines"
    write_delimited(df.coalesce(1), path, "^^")
    text = sorted(r.value for r in spark.read.text(path).collect())
    assert text == [" x,\"y\" ^^0^^20260302", "^^1^^20260303", "p@t@c@a b^^2^^20260301"]
    back = read_delimited(spark, path, schemas.SERIES)
    assert sorted((r.full_json_path, r.json_path_count) for r in back.collect()) == [
        ("", 1), (" x,\"y\" ", 0), ("p@t@c@a b", 2)]


def test_read_delimited_rejects_wrong_field_counts_and_numbers(spark, scratch_dir):
    path = f"{scratch_dir}/bad"
    os.makedirs(path)
    with open(f"{path}/part.txt", "w") as fh:
        fh.write("a^^1^^20260301\nb^^2\n")
    with pytest.raises(PySparkException):
        read_delimited(spark, path, schemas.SERIES).select("full_json_path").collect()
    with open(f"{path}/part.txt", "w") as fh:
        fh.write("a^^x^^20260301\n")
    with pytest.raises(PySparkException):
        read_delimited(spark, path, schemas.SERIES).collect()


def test_read_labeled_text_reads_lines_and_skips_missing_classes(spark, scratch_dir):
    for label, body in (("fruit", "Apple\n\nPear\n"), ("tools", "Saw")):
        os.makedirs(f"{scratch_dir}/{label}")
        with open(f"{scratch_dir}/{label}/f.txt", "w") as fh:
            fh.write(body)
    df = read_labeled_text(spark, scratch_dir, ["fruit", "tools", "toys"])
    assert sorted(tuple(r) for r in df.collect()) == [("fruit", "\n"), ("fruit", "Apple\n"), ("fruit", "Pear\n"), ("tools", "Saw\n")]


@pytest.mark.parametrize("last", ["20260301", "20260302"])
def test_cleaning_after_a_stopped_swap_finds_every_row_at_once(spark, scratch_dir, last):
    from pathcast.plans.reads import clean_path_reads_in_place

    t = f"{scratch_dir}/reads"
    rows = [("p", "t", "c", f"k{i}", 1, 0.5, day) for i in range(5) for day in ("20260301", "20260302")]
    reads = spark.createDataFrame(rows, schemas.PATH_READS)
    overwrite_partitions(reads, t)
    # The swap stopped after it had removed a day and before it put the new one in place.
    run = f"{t}/{STAGING}/interrupted"
    reads.write.partitionBy("ds").parquet(run)
    fs.write_text(spark, f"{run}/_DAYS", json.dumps({"days": ["20260301", "20260302"]}))
    os.rename(f"{t}/ds=20260301", f"{scratch_dir}/gone")
    cleaned = clean_path_reads_in_place(spark, t, "20260301", last)
    assert cleaned.count() == (5 if last == "20260301" else 10)
    assert read_partitioned(spark, t, schemas.PATH_READS).count() == 10


def test_a_stopped_replacement_of_a_plain_table_is_finished(spark, scratch_dir):
    t = f"{scratch_dir}/m"
    materialize(spark.createDataFrame([(1, "a")], SCHEMA), t)
    # One new version was complete when its job stopped, and lost the old files; the other was not.
    spark.createDataFrame([(2, "b")], SCHEMA).write.parquet(f"{t}{REPLACEMENTS}/complete")
    spark.createDataFrame([(3, "c")], SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{t}{REPLACEMENTS}/partial")
    os.rename(t, f"{scratch_dir}/gone")
    for _ in range(2):
        finish_replacement(spark, t, spark.createDataFrame([], SCHEMA).schema)
        assert [tuple(r) for r in spark.read.parquet(t).collect()] == [(2, "b")]
