"""Comparing a Spark result with a DuckDB oracle as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("job_instances", "table_meta", "path_reads", "prediction_lines", "training_texts", "texts_to_classify")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    return (4, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(spark_rows, duck_rows, columns) -> tuple[bool, str]:
    if len(spark_rows) != len(duck_rows):
        return False, f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    def key(r):
        return tuple(_norm(v) for v in r)

    a = sorted((tuple(r) for r in spark_rows), key=key)
    b = sorted((tuple(r) for r in duck_rows), key=key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"row {i} differs in {columns}:\n spark  {x}\n duckdb {y}"
    return True, ""


def check(df, sql: str, source_dir: str):
    rows = [tuple(r) for r in df.collect()]
    con = duck(source_dir)
    expected = con.execute(sql).fetchall()
    ok, msg = same_rows(rows, expected, df.columns)
    assert ok, msg
