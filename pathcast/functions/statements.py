"""Cutting SQL text out of job XML, and the parts of a statement the workload needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keywords one of which must occur inside a query block for it to count as a
# statement (exact case).
DML_KEYWORDS = ("select", "SELECT", "insert", "INSERT")
QUERY_OPEN = "<Query>"
STATEMENT_CLOSE = ";</Query>"
BLOCK_CLOSE = "</Query></SQL>"


def _before_last(t: Column, delim: str) -> Column:
    """Text before the last occurrence of ``delim`` (assumes it occurs)."""
    return F.substring(t, F.lit(1), F.length(t) - F.length(F.substring_index(t, delim, -1)) - len(delim))


def with_statement(df: DataFrame, xml: str = "source_xml", out: str = "sql",
                   only_found: bool = False) -> DataFrame:
    """Adds ``out``: the job's SQL statement, ``''`` when it has none, null for null XML.

    With ``only_found`` the rows without a (non-empty) statement are dropped.

    The statement is the text strictly between the last ``<Query>`` and the
    last ``;</Query>`` of the XML, where that ``<Query>`` is the last one whose
    text up to the ``;</Query>`` still contains select, SELECT, insert or
    INSERT. A few searches find it that start from the end of the text and stop
    at the first hit, so the cost is linear in the XML, where a backtracking
    regular expression would go over tens of kilobytes again and again.

    Each step is its own column: the optimizer keeps a projection whose
    expensive result is used several times instead of inlining it, so every
    intermediate string is computed once per row.
    """
    t = F.col(xml)
    tail = F.substring_index(t, STATEMENT_CLOSE, -1)      # text after the last ;</Query>
    steps = df.withColumns({
        "_t_len": F.length(t),
        "_tail_len": F.length(tail),
    })
    body = F.when(F.col("_tail_len") < F.col("_t_len"),
                  F.substring(t, F.lit(1), F.col("_t_len") - F.col("_tail_len") - len(STATEMENT_CLOSE)))
    steps = steps.withColumn("_body", body).withColumn("_body_len", F.length("_body"))
    # Characters before the last keyword of the body, -1 when it has none.
    starts = []
    for k in DML_KEYWORDS:
        rest_len = F.length(F.substring_index(F.col("_body"), k, -1))
        starts.append(F.when(rest_len < F.col("_body_len"), F.col("_body_len") - rest_len - len(k)))
    steps = steps.withColumn("_kw", F.coalesce(F.greatest(*starts), F.lit(-1)))
    # Text after the last <Query> that ends before that keyword.
    after_open = F.substring_index(F.substring(F.col("_body"), F.lit(1), F.col("_kw")), QUERY_OPEN, -1)
    steps = steps.withColumn("_open_tail_len", F.length(after_open))
    q_end = F.col("_kw") - F.col("_open_tail_len")
    missing = F.col("_body").isNull() | (F.col("_kw") < 0) | (F.col("_open_tail_len") >= F.col("_kw"))
    text = F.substring(F.col("_body"), q_end + 1, F.col("_body_len"))
    if only_found:
        # Zero or one statement per row, emitted by an explode rather than a
        # filter: a filter on the statement would be pushed below these
        # projections with the whole expression inlined into it.
        found = F.when(missing | (q_end >= F.col("_body_len")), F.array().cast("array<string>")) \
            .otherwise(F.array(text))
        steps = steps.select(*df.columns, F.explode(found).alias(out))
    else:
        sql = F.when(t.isNull(), F.lit(None).cast("string")).when(missing, F.lit("")).otherwise(text)
        steps = steps.withColumn(out, sql)
    return steps.drop("_t_len", "_tail_len", "_body", "_body_len", "_kw", "_open_tail_len")


def has_dml_block(xml: str = "source_xml") -> Column:
    """True when the XML holds ``<Query>``, later a DML keyword, later ``</Query></SQL>``.

    The widest window is from the first ``<Query>`` to the last
    ``</Query></SQL>``, so it is enough that the first keyword after the
    first ``<Query>`` ends before the last closing tag. Only positions are
    computed, with searches that stop at their first hit; no substring is
    copied.
    """
    x = f"`{xml}`"
    body_from = f"(instr({x}, '{QUERY_OPEN}') + {len(QUERY_OPEN)})"
    close_start = f"(length({x}) - length(substring_index({x}, '{BLOCK_CLOSE}', -1)) - {len(BLOCK_CLOSE) - 1})"
    found = " OR ".join(
        f"(locate('{k}', {x}, {body_from}) BETWEEN {body_from} AND {close_start} - {len(k)})"
        for k in DML_KEYWORDS)
    return F.coalesce(F.expr(f"instr({x}, '{QUERY_OPEN}') > 0 AND ({found})"), F.lit(False))


# A JSON-path call: marker, optional spaces, "(", optional spaces, a column
# reference (identifier, optionally after one qualifier and a dot), optional
# spaces, ",", optional spaces, then a '$.' literal in single or double quotes.
CALL_PATTERN = (r"(?:get_json_object|GET_JSON_OBJECT) *\( *(?:\w+\.)?\w+ *, *"
                r"(?:'\$\.[^']*'|\"\$\.[^\"]*\")")
_CALL_COLUMN = r"\( *(?:\w+\.)?(\w+) *,"
_CALL_QUALIFIER = r"\( *(\w+)\.\w+ *,"
# The identifier after the first FROM keyword (any case).
_FIRST_FROM = r"(?i)\bfrom\b"
_FROM_IDENT = r"^\s+([\w.]+)"


def json_calls(sql="sql", qualified: bool = False) -> Column:
    """Array of ``struct(col_name, json_path)``, one per JSON-path call in the statement.

    ``col_name`` drops any qualifier; ``json_path`` is the literal after ``$.``
    up to the closing quote, unchanged. Calls whose first argument is not a
    plain column (for example nested calls) do not count. With ``qualified``
    a field ``qualifier`` holds what stands before the column's dot, or ``''``.
    """
    s = F.col(sql) if isinstance(sql, str) else sql
    matches = F.regexp_extract_all(s, F.lit(CALL_PATTERN), 0)

    def one(m):
        start = F.instr(m, "$.")
        qualifier = [F.regexp_extract(m, _CALL_QUALIFIER, 1).alias("qualifier")] if qualified else []
        return F.struct(
            *qualifier,
            F.regexp_extract(m, _CALL_COLUMN, 1).alias("col_name"),
            F.substring(m, start + 2, F.length(m) - start - 2).alias("json_path"),
        )

    return F.transform(matches, one)


def first_from_table(sql="sql") -> Column:
    """Table named after the first FROM keyword, without any ``project.`` prefix; null if none."""
    s = F.col(sql) if isinstance(sql, str) else sql
    pos = F.regexp_instr(s, F.lit(_FIRST_FROM))
    after = F.substring(s, pos + 4, F.length(s))
    ident = F.regexp_extract(after, _FROM_IDENT, 1)
    name = F.substring_index(ident, ".", -1)
    return F.when((pos > 0) & (ident != ""), name)


def normalize_sql(sql="sql") -> Column:
    """Clean a statement for a SQL parser.

    Removes ``LIFECYCLE <n>`` and then ``lifecycle <n>`` clauses (other
    spellings stay), decodes ``&gt;`` and ``&lt;``, and turns every ``:``
    into ``_``. Other escapes such as ``&quot;`` are left alone.
    """
    s = F.col(sql) if isinstance(sql, str) else sql
    s = F.regexp_replace(s, r"LIFECYCLE\s+\d+", "")
    s = F.regexp_replace(s, r"lifecycle\s+\d+", "")
    s = F.replace(s, F.lit("&gt;"), F.lit(">"))
    s = F.replace(s, F.lit("&lt;"), F.lit("<"))
    return F.replace(s, F.lit(":"), F.lit("_"))
