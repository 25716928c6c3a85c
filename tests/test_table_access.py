"""JSON-path calls credited to tables: hand-worked statements, and the totals of the whole log."""

import json

import pytest
from pyspark.sql import functions as F

from pathcast.functions.table_names import named_tables
from pathcast.operators.table_access import resolved_path_access
from pathcast.plans import workload
from tests.conftest import data_dir


@pytest.mark.parametrize("sql, tables", [
    ("select 1 from t", ["p.t."]),
    ("select 1 FROM `q`.`t` AS x\nLEFT JOIN u on u.a = x.a", ["q.t.x", "p.u."]),
    ("select 1 from a x, q . b y , c where x.i = y.i", ["p.a.x", "q.b.y", "p.c."]),
    ("select 'from k' -- from l\n, \"join m\" /* from n\n join o */ from t where s = 'it\\'s from z'", ["p.t."]),
    ("select 1 from (select 2 from inner_t i group by 1) s join r on s.a is distinct from r.b", ["p.inner_t.i", "p.r."]),
    ("insert overwrite table o select 1 from t union all select 2 from t", ["p.t."]),
    ("select explode(x) from unnest(y) z", []),
    ("set a = 1", []),
    ("select 1 /* from never closed", []),
])
def test_named_tables(spark, sql, tables):
    rows = spark.createDataFrame([(sql, "p")], "sql string, project string").select(F.explode(named_tables("sql", "project")).alias("t")).select("t.*")
    assert [".".join(r) for r in rows.collect()] == tables


def call(column, path="$.a", quote="'"):
    return f"get_json_object({column}, {quote}{path}{quote})"


def test_calls_go_to_the_table_that_holds_the_column(spark):
    catalog = [("p", "t", "TABLE", {"columns": [{"name": "Attrs"}, {"name": "both"}]}), ("q", "u", "VIEW", {"columns": [{"name": "props"}, {"name": "both"}]}),
               ("q", "u", "PARTITION", {"columns": [{"name": "attrs"}]})]
    rows = [(project, name, kind, json.dumps(meta), "20260301") for project, name, kind, meta in catalog]
    rows += [("p", "t", "TABLE", None, "20260308"), ("p", "t", "TABLE", '{"columns":[{"name":"props"},', "20260308")]
    joined = "from t x join q.u y on x.i = y.i"
    jobs = [
        ("1", "p", f"select {call('X.props')}, {call('u.attrs')}, {call('z.attrs')} {joined}"),
        ("2", "p", f"select {call('attrs')}, {call('PROPS')}, {call('both')}, {call('other')} {joined}"),
        ("3", "p", f"select {call('other')}, {call('other', '$.b')}, {call('other')} from t -- join q.u"),
        ("3", "p", f"select {call('other')}, {call('other', '$.b')}, {call('other')} from t -- join q.u"),
        ("4", "p", f"select {call('t.attrs')} from t a join r.t b"),
        ("5", "p", f"select {call('attrs')}"),
    ]
    found = resolved_path_access(
        spark.createDataFrame([(*job, "20260301") for job in jobs], "job_id string, project_name string, sql string, ds string"),
        spark.createDataFrame(rows, "project_name string, name string, type string, raw_meta string, ds string"),
    )
    counts = {(r["project_name"], r["table_name"], r["col_name"], r["json_path"]): (r["json_path_count"], round(r["frequency"], 3)) for r in found.collect()}
    assert counts == {
        ("p", "t", "props", "a"): (1, 1.0),
        ("q", "u", "attrs", "a"): (1, 1.0),
        ("p", "t", "attrs", "a"): (1, 1.0),
        ("q", "u", "PROPS", "a"): (1, 1.0),
        (None, None, "both", "a"): (1, 1.0),
        (None, None, "other", "a"): (1, 1.0),
        ("p", "t", "other", "a"): (2, 0.667),
        ("p", "t", "other", "b"): (1, 0.333),
        # No table x of that alias, two tables of one name, and no table at all.
        (None, None, "attrs", "a"): (3, 1.0),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_totals_equal_those_of_the_first_table(spark, scale, scratch_dir):
    sums = []
    for job in (workload.resolved_path_access, workload.daily_path_access):
        rows = job(spark, data_dir(scale), out_dir=scratch_dir)
        sums.append({r["ds"]: r["n"] for r in rows.groupBy("ds").agg(F.sum("json_path_count").alias("n")).collect()})
    assert sums[0] == sums[1] and sums[0]
    # A rerun of some days replaces only those.
    before = workload.resolved_path_access(spark, data_dir(scale), out_dir=scratch_dir).count()
    workload.resolved_path_access(spark, data_dir(scale), "20260310", "20260312", out_dir=scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/resolved_path_access").count() == before
