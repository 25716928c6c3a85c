"""The cache plan against trying all choices on a small log."""

import json
from itertools import combinations

import pytest

from pathcast import schemas
from pathcast.operators.cache_plan import plan_cache, running_total
from pathcast.plans import workload
from tests.conftest import data_dir


def sql(table, *calls):
    return f"select {', '.join(f'''get_json_object({c}, '$.{p}')''' for c, p in calls)} from {table}"


def meta(size, *columns):
    return json.dumps({"size": size, "columns": [{"name": c} for c in columns]})


JOBS = [
    ("1", "p", sql("t", ("a", "x"), ("a", "y"), ("a", "x")), "20260302"),
    ("2", "p", sql("t", ("a", "x"), ("b", "z")), "20260302"),
    ("3", "p", sql("t", ("b", "z")), "20260301"),
    ("4", "p", sql("u", ("c", "k"), ("c", "l"), ("c", "m"), ("c", "n")), "20260302"),
    ("5", "p", sql("gone", ("c", "k")), "20260302"),
    ("6", "p", sql("unread", ("c", "k")), "20260302"),
]
CATALOG = [
    ("p", "t", "TABLE", meta(800, "a", "b"), "20260301"), ("p", "t", "TABLE", meta(600, "a", "b"), "20260302"),
    ("p", "u", "VIEW", meta(100, "c"), "20260302"), ("p", "gone", "TABLE", meta(10, "c"), "20260301"),
    ("p", "unread", "TABLE", '{"size": 10, "col', "20260302"), ("p", "later", "TABLE", meta(10, "c"), "20260309"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(JOBS, "job_id string, project_name string, sql string, ds string"), spark.createDataFrame(CATALOG, schemas.TABLE_META))


def test_no_other_choice_of_the_same_size_saves_more(tables):
    days = ["20260301", "20260302"]
    everything = {(r["table_name"], r["json_path"]): (r["expected_parses"], r["bytes"]) for r in plan_cache(*tables, days, 10**9, 1.0).collect()}
    # The last day weighs 2/3. Job 1 is half a parse for each of x and y; z was read on both days.
    expected = {("t", "x"): (1.0, 150), ("t", "y"): (1 / 3, 150), ("t", "z"): (1.0, 300)} | {("u", p): (1 / 6, 25) for p in "klmn"}
    assert everything.keys() == expected.keys()
    for key, (parses, size) in expected.items():
        assert everything[key] == (pytest.approx(parses), size)
    for budget in (0, 30, 100, 260, 400, 600, 700):
        chosen = plan_cache(*tables, days, budget, 1.0).collect()
        size, worth = sum(r["bytes"] for r in chosen), sum(r["expected_parses"] for r in chosen)
        assert size <= budget and size == max((r["total_bytes"] for r in chosen), default=0)
        best = max(sum(everything[k][0] for k in some) for n in range(8) for some in combinations(everything, n) if sum(everything[k][1] for k in some) <= size)
        assert worth == pytest.approx(best)


def test_running_total_over_many_ranges(spark):
    rows = running_total(spark.range(5000).repartition(7), ["id"], "id", "total").collect()
    assert all(r["total"] == r["id"] * (r["id"] + 1) // 2 for r in rows) and len(rows) == 5000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_larger_cache_holds_the_smaller_one(spark, scale):
    small, large = ({tuple(r)[:4] for r in workload.plan_next_day_cache(spark, data_dir(scale), max_bytes=b).collect()} for b in (2**28, 2**30))
    assert small and small < large
