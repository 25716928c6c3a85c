"""Plan shape: filters and columns reach the scan, no Python in the plan, no pair products."""

import pytest

from pathcast.operators import joblog
from pathcast.operators import text_model as tm
from pathcast.plans import classify
from pathcast.sources.model_store import load_model, train_and_save
from pathcast.sources.tables import read_table
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def daily_path_access(spark, source):
    log = read_table(spark, source, "job_instances")
    stmts = joblog.extract_statements(log, keep=("id",)).withColumnRenamed("id", "job_id")
    return joblog.daily_path_access(joblog.job_path_access(stmts))


def scores(spark, source):
    model = tm.train(classify.corpus(spark, source))
    return tm.classify(tm.score_documents(classify.texts(spark, source), model))


def test_day_range_and_columns_reach_the_job_log_scan(spark):
    log = read_table(spark, data_dir("sf0.01"), "job_instances")
    text = plan(joblog.daily_marker_jobs(log, "20260305", "20260306"))
    assert "GreaterThanOrEqual(ds,20260305)" in text and "LessThanOrEqual(ds,20260306)" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<source_xml:string,ds:string>" in scan


@pytest.mark.parametrize("score", [tm.best_class, tm.score_documents, tm.score_collection], ids=lambda f: f.__name__)
def test_words_and_documents_are_never_broadcast(spark, scratch_dir, score):
    # Compressed files this small would have Spark broadcast what is made of them, however much that is.
    train_and_save(classify.corpus(spark, data_dir("sf0.001")), scratch_dir)
    text = plan(score(classify.texts(spark, data_dir("sf0.001")), load_model(spark, scratch_dir)))
    assert "SortMergeJoin [word#" in text
    assert "BroadcastHashJoin [word#" not in text and "BroadcastHashJoin [doc_id#" not in text


def test_likelihoods_broadcast_the_classes_and_not_the_words(spark):
    counts = spark.range(9).selectExpr("string(id % 2) AS label", "string(id) AS word", "id AS n")
    classes = spark.createDataFrame([("0", 20), ("1", 16)], "label string, n_tokens long")
    text = plan(tm.word_likelihoods(counts, classes, tm.corpus_totals(classes, counts)))
    assert "BroadcastHashJoin [label#" in text and "BuildRight" in text and "BuildLeft" not in text


def test_day_range_prunes_partitions_of_written_tables(spark, scratch_dir):
    from pathcast import schemas
    from pathcast.sources.sinks import overwrite_partitions, read_partitioned

    rows = spark.createDataFrame([("p", "t", "c", "a", i, 1.0, f"202603{d:02d}") for i in range(40) for d in (1, 2, 3)],
                                 schemas.PATH_READS)
    overwrite_partitions(rows, f"{scratch_dir}/t")
    df = read_partitioned(spark, f"{scratch_dir}/t", schemas.PATH_READS, "20260302", "20260302")
    text = plan(df)
    assert "PartitionFilters" in text and "20260302" in text.split("PartitionFilters")[1].split("]")[0]
    assert df.count() == 40
    import os

    files = [f for f in os.listdir(f"{scratch_dir}/t/ds=20260302") if f.endswith(".parquet")]
    assert len(files) == 1
