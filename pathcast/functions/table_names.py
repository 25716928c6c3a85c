"""The tables that a SQL statement names in its FROM and JOIN clauses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments and quoted texts, each from its opening mark on; an unclosed one goes on to the end.
_HIDDEN = (r"(?s)--[^\n]*+|/\*.*?(?:\*/|\z)"
           r"|'[^'\\]*+(?:\\.[^'\\]*+)*+(?:'|\z)|" r'"[^"\\]*+(?:\\.[^"\\]*+)*+(?:"|\z)')
# Words that may follow a table's name and are no alias of it.
_AFTER_TABLE = ("anti|as|cluster|cross|distribute|except|full|group|having|inner|insert|intersect|join|lateral|left|limit|minus"
                "|natural|on|order|partition|right|select|semi|set|sort|tablesample|union|using|where|window")
_NAME = r"(?:\w+\s*\.\s*)*[A-Za-z_]\w*"
_ALIAS = rf"(?:\s+(?:as\s+)?(?!(?:{_AFTER_TABLE})\b)[A-Za-z_]\w*)?"
_ONE = rf"{_NAME}\b(?!\s*\(){_ALIAS}"
_CLAUSE = rf"(?i)(?<!distinct\s)\b(?:from|join)\s+({_ONE}(?:\s*,\s*{_ONE})*)"


def named_tables(sql: str, project: str) -> Column:
    """Array of ``struct(project_name, table_name, alias)``, one per table that ``sql`` names after FROM or JOIN.

    Comments and quoted texts are skipped, back quotes around names are not
    part of them, and a name without a project lies in ``project``. ``alias`` is
    in lower case, or ``''``. Subqueries have no name of their own; the tables
    inside them are listed.
    """
    plain = F.replace(F.regexp_replace(sql, _HIDDEN, " "), F.lit("`"), F.lit(""))
    clauses = F.regexp_extract_all(plain, F.lit(_CLAUSE), F.lit(1))

    def table(item: Column) -> Column:
        # "a . b c" -> "a.b c": the name, then its alias.
        words = F.split(F.trim(F.regexp_replace(F.regexp_replace(item, r"\s*\.\s*", "."), r"\s+", " ")), " ")
        parts = F.split(words[0], r"\.")
        return F.struct(
            F.coalesce(F.try_element_at(parts, F.lit(-2)), F.col(project)).alias("project_name"),
            F.element_at(parts, -1).alias("table_name"),
            F.when(F.size(words) > 1, F.lower(F.element_at(words, -1))).otherwise("").alias("alias"),
        )

    return F.array_distinct(F.transform(F.flatten(F.transform(clauses, lambda c: F.split(c, ","))), table))
