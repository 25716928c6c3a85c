"""Job-log operators on hand-built rows covering the edge cases of markers, statements and state."""

import pytest
from pyspark.sql import functions as F

from pathcast import schemas
from pathcast.operators import joblog
from pathcast.sources.tables import scan_days

DAY = 86400
T0 = 1772323200   # 2026-03-01 00:00:00 UTC


def xml(sql, end=";"):
    return f"<Job><SQL><Query>{sql}{end}</Query></SQL></Job>"


# Made-up job-log rows: (id, status, source_xml, ds, start_time, end_time, tasks_num, project_name)
ROWS = [
    ("j1", "5", xml("select get_json_object(p, '$.a') from t"), "20260301", T0, T0 + 5, 1, "pa"),
    ("j2", "5", xml("SELECT GET_JSON_OBJECT(p, '$.a') FROM t"), "20260301", T0, T0 + 5, 1, "pa"),
    ("j3", "5", xml("select Get_Json_Object(p, '$.a') from t"), "20260301", T0, T0 + 5, 1, "pa"),
    ("j4", "4", xml("select get_json_object(p, '$.a') from t"), "20260301", T0, T0 + 5, 1, "pa"),
    ("j5", "5", xml("select " + ", ".join(["get_json_object(p, '$.a')"] * 10) + " from t"), "20260301", T0, T0 + 9, 2, "pb"),
    ("j6", "6", xml("select " + ", ".join(["get_json_object(p, '$.a')"] * 11) + " from t"), "20260301", T0, T0 + 9, 2, "pb"),
    ("j7", "5", xml("select get_json_object(p,\n '$.m')\nfrom t\nwhere x &gt; 1"), "20260302", T0 + DAY, T0 + DAY + 3, None, "pa"),
    ("j8", "5", xml("get_json_object(p, '$.b')", end=""), "20260302", T0 + DAY, T0 + DAY + 3, None, "pa"),
    ("j9", "5", None, "20260302", T0 + DAY, T0 + DAY + 3, None, "pa"),
    ("j10", "5", "<SQL><Query>insert into a select 1;</Query></SQL><SQL><Query>drop get_json_object;</Query></SQL>",
     "20260302", T0 + DAY, T0 + DAY + 3, 1, "pa"),
    # j11 starts on the first day and is logged running, then finished on the next day.
    ("j11", "2", xml("select get_json_object(p, '$.z') from t"), "20260301", T0 + 100, None, 1, "pa"),
    ("j11", "5", xml("select get_json_object(p, '$.z') from t"), "20260302", T0 + 100, T0 + DAY + 50, 1, "pa"),
    ("j11", "5", xml("select get_json_object(p, '$.z') from t"), "20260302", T0 + 100, T0 + DAY + 50, 1, "pa"),
]


@pytest.fixture
def log(spark):
    full = [(p, i, f"name_{i}", "1234567890123456", "owner", st, tn, s, e, x, d)
            for i, st, x, d, s, e, tn, p in ROWS]
    return spark.createDataFrame(full, schemas.JOB_INSTANCES)


def test_usage_counts_only_exact_spellings_of_finished_jobs(log):
    got = {r.id: r.json_count for r in joblog.job_usage(log).collect()}
    assert got["j1"] == 1 and got["j2"] == 1 and got["j5"] == 10
    assert "j3" not in got and "j4" not in got and "j9" not in got
    assert len([r for r in joblog.job_usage(log).collect() if r.id == "j11"]) == 2


def test_heavy_jobs_need_more_than_ten_calls(log):
    assert [r.job_name for r in joblog.heavy_jobs(log, "20260301").collect()] == ["name_j6"]


def test_daily_counts(log):
    marker = {r.ds: r.n_jobs for r in joblog.daily_marker_jobs(log).collect()}
    assert marker == {"20260301": 6, "20260302": 5}
    dml = {r.ds: r.n_jobs for r in joblog.daily_dml_jobs(log).collect()}
    assert dml == {"20260301": 4, "20260302": 4}


def test_owners_are_ranked_in_several_tasks(spark):
    call = "get_json_object(p, '$.a') "
    # Made-up owners with one to seven calls each.
    rows = [("pa", f"j{i}", "n", f"{i:04}", "owner", "5", 1, T0, T0 + 5, xml(call * (1 + i % 7)), "20260301") for i in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = joblog.owner_json_usage(spark.createDataFrame(rows, schemas.JOB_INSTANCES))
        got = ranked.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = sorted(range(400), key=lambda i: (-(i % 7), i))
    assert [r.owner_kp for r in sorted(got, key=lambda r: r["rank"])] == [f"{i:04}" for i in expected]
    assert sorted(r["rank"] for r in got) == list(range(1, 401))
    assert len({r.task for r in got}) > 1


def test_statements(log):
    got = {r.id: r.sql for r in joblog.extract_statements(log, keep=("id",)).collect()}
    assert got["j1"] == "select get_json_object(p, '$.a') from t"
    assert got["j7"].startswith("select get_json_object(p,\n") and "&gt;" in got["j7"]
    assert "j8" not in got and "j9" not in got and "j3" not in got
    # The last block has no keyword, so the statement runs from the first block to the last ;</Query>.
    assert got["j10"] == "insert into a select 1;</Query></SQL><SQL><Query>drop get_json_object"
    dml = joblog.extract_statements(log, markers=None, keep=("id",))
    assert "j3" in {r.id for r in dml.collect()}
    only = joblog.filter_statements(joblog.extract_statements(log, keep=("id",)), contains="GET_JSON")
    assert [r.id for r in only.collect()] == ["j2"]


def test_per_path_counts_count_a_repeated_job_once(log):
    stmts = joblog.extract_statements(log, keep=("id",)).withColumnRenamed("id", "job_id")
    per_job = {(r.job_id, r.json_path): (r.json_path_count, r.frequency, r.table_name)
               for r in joblog.job_path_access(stmts).collect()}
    assert per_job[("j5", "a")] == (10, 1.0, "t")
    assert per_job[("j11", "z")] == (1, 1.0, "t")
    # Only spaces may separate the parts of a call, so a line break inside it does not count.
    assert ("j7", "m") not in per_job
    daily = {(r.project_name, r.json_path, r.ds): r.json_path_count
             for r in joblog.daily_path_access(joblog.job_path_access(stmts)).collect()}
    assert daily[("pa", "a", "20260301")] == 2 and daily[("pb", "a", "20260301")] == 10
    assert daily[("pa", "z", "20260302")] == 1


def test_latest_state_and_quality(log):
    latest = {r.id: r for r in joblog.latest_job_state(log).collect()}
    assert latest["j11"].status == "5" and latest["j11"].ds == "20260302"
    assert len(latest) == 11
    q = {r.ds: r for r in joblog.job_log_quality_report(log).collect()}
    assert (q["20260302"].n_rows, q["20260302"].n_exact_copies, q["20260302"].n_late,
            q["20260302"].n_seen_before, q["20260302"].n_null_xml) == (6, 1, 2, 2, 1)
    assert (q["20260301"].n_unfinished, q["20260301"].n_late) == (1, 0)


def test_scan_days(log):
    assert scan_days(log, "20260302", "20260302").count() == 6
    assert scan_days(log, cols=["id"], limit=3).columns == ["id"]
    assert scan_days(log, None, "20260301").count() == 7


def test_share_covers_all_days_of_a_job_and_equal_days_take_the_smallest_statement(spark):
    # Made-up statements: job a on two days, the second logged twice with different text.
    stmts = spark.createDataFrame([
        ("a", "pa", "select get_json_object(c, '$.x') from t", "20260301"),
        ("a", "pa", "select get_json_object(c, '$.y') from t", "20260302"),
        ("a", "pa", "select get_json_object(c, '$.z') from a", "20260302"),
    ], "job_id string, project_name string, sql string, ds string")
    got = sorted((r.ds, r.json_path, r.json_path_count, r.frequency) for r in joblog.job_path_access(stmts).collect())
    assert got == [("20260301", "x", 1, 0.5), ("20260302", "y", 1, 0.5)]


def test_co_read_paths_count_runs_not_calls(spark):
    reads = [("a", "x", "1", 5), ("a", "y", "1", 1), ("a", "x", "2", 1), ("a", "y", "2", 1), ("b", "x", "1", 1),
             ("b", "z", "1", 1), ("c", "y", "1", 9)]
    access = spark.createDataFrame([(job, "p", None, "c", path, n, ds) for job, path, ds, n in reads],
                                   "job_id string, project_name string, table_name string, col_name string, "
                                   "json_path string, json_path_count long, ds string")
    got = sorted(tuple(r)[3:] for r in joblog.co_read_paths(access).collect())
    assert got == [("x", "y", 2, 3, 3, 0.5), ("x", "z", 1, 3, 1, 1 / 3)]


def test_recurring_statements_ignore_dates_and_white_space(spark):
    texts = [("select 1 from t where ds=20260301", "1"), (" select 1\r\n from\tt where ds=2026-03-02 ", "2"),
             ("select 1 from t where ds=202603021", "2"), ("select 2", "1"), ("select 2", "1")]
    stmts = spark.createDataFrame([("p", sql, ds) for sql, ds in texts], "project_name string, sql string, ds string")
    got = [tuple(r) for r in joblog.recurring_statements(stmts).collect()]
    assert got == [("p", "select 1 from t where ds=DATE", 2, 2, "1", "2")]
