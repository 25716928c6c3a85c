"""Statement cutting, marker counting and call parsing against brute-force regular expressions."""

import random
import re


from pathcast.functions.markers import has_marker, marker_count
from pathcast.functions.statements import first_from_table, has_dml_block, json_calls, normalize_sql, with_statement

PIECES = ["<Query>", ";</Query>", "</Query></SQL>", "</Query>", "select", "SELECT", "insert", "INSERT",
          "Select", "x", " ", "\n", ";", "<SQL>", "get_json_object", "GET_JSON_OBJECT", "Get_Json_Object",
          "中文", "&gt;"]
KEYWORDS = ("select", "SELECT", "insert", "INSERT")


def statement(xml):
    """From the last query tag that has a keyword before the last closing tag with a semicolon."""
    end = xml.rfind(";</Query>")
    start = xml.rfind("<Query>", 0, max(end, 0))
    while start >= 0:
        body = xml[start + len("<Query>"):end]
        if any(word in body for word in KEYWORDS):
            return body
        start = xml.rfind("<Query>", 0, start)
    return ""


def has_block(xml):
    """A keyword anywhere between the first query tag and the last end of a SQL task."""
    start, end = xml.find("<Query>"), xml.rfind("</Query></SQL>")
    return start >= 0 and any(word in xml[start + len("<Query>"):max(end, 0)] for word in KEYWORDS)


def random_xml(rng, n):
    return "".join(rng.choice(PIECES) for _ in range(rng.randint(0, n)))


def test_statement_cutter_matches_a_plain_search(spark):
    rng = random.Random(7)
    texts = [random_xml(rng, 14) for _ in range(3000)] + [None, "", "<Query>select 1;</Query>"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, source_xml string")
    got = {r.i: r for r in with_statement(df).select(
        "i", "sql", has_dml_block().alias("dml"), marker_count().alias("n"), has_marker().alias("m")).collect()}
    for i, t in enumerate(texts):
        if t is None:
            assert got[i].sql is None and got[i].n == 0 and got[i].m is False
            continue
        assert got[i].sql == statement(t), t
        assert got[i].dml == has_block(t), t
        assert got[i].n == len(re.findall("get_json_object|GET_JSON_OBJECT", t)), t
        assert got[i].m == (got[i].n > 0)
    found = {r.i: r.sql for r in with_statement(df, only_found=True).collect()}
    assert found == {i: r.sql for i, r in got.items() if r.sql}


CALL = re.compile(r"(?:get_json_object|GET_JSON_OBJECT) *\( *(?:\w+\.)?(\w+) *, *(?:'\$\.([^']*)'|\"\$\.([^\"]*)\")",
                  re.ASCII)


def test_calls_and_first_table(spark):
    # Made-up statements exercising quotes, aliases, case, nesting and FROM placement.
    sqls = [
        "select get_json_object(a.props, '$.k1'), GET_JSON_OBJECT(props,\"$.k2\") from proj.tbl a",
        "SELECT get_json_object( props , '$.a.b[0]' ) FROM tbl2 WHERE x = 'a:b'",
        "select Get_Json_Object(props, '$.skip'), get_json_object(get_json_object(p, '$.in'), '$.out') from t",
        "select get_json_object(props, '$.x'), from_unixtime(ts) FrOm\n  db.t9 join u on 1=1",
        "select 1",
        "insert into x select get_json_object(p, \"$.é\") from (select * from y) z",
        "select get_json_object(p, '$.a') datafrom, get_json_object(p,'$.a') from_x",
        "select get_json_object(p,'$.') from t",
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sqls)], "i long, sql string")
    got = {r.i: r for r in df.select("i", json_calls("sql").alias("c"), first_from_table("sql").alias("t")).collect()}
    for i, s in enumerate(sqls):
        want = [(m.group(1), m.group(2) if m.group(2) is not None else m.group(3)) for m in CALL.finditer(s)]
        assert [(c.col_name, c.json_path) for c in got[i].c] == want, s
    tables = [got[i].t for i in range(len(sqls))]
    assert tables == ["tbl", "tbl2", "t", "t9", None, None, None, "t"]


def test_normalize_sql(spark):
    df = spark.createDataFrame([("a LIFECYCLE 30 b lifecycle\t7 c Lifecycle 3 d &gt; &lt; &quot; x:y",)], "sql string")
    assert df.select(normalize_sql("sql")).first()[0] == "a  b  c Lifecycle 3 d > < &quot; x_y"
