"""Detecting and counting JSON-path function calls in job XML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two spellings of the JSON-path function that the workload counts;
# mixed-case spellings such as Get_Json_Object do not count.
MARKERS = ("get_json_object", "GET_JSON_OBJECT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def occurrences(text, needle: str) -> Column:
    """Non-overlapping occurrences of a literal substring (null text gives null).

    Computed as the length lost by deleting every occurrence, which stays in
    generated code and is linear in the text, unlike a regular expression.
    """
    t = _col(text)
    return ((F.length(t) - F.length(F.replace(t, F.lit(needle), F.lit("")))) / len(needle)).cast("long")


def marker_count(text="source_xml", markers: Sequence[str] = MARKERS) -> Column:
    """Number of marker occurrences in ``text``; 0 for a null text.

    Valid for markers that cannot overlap themselves or each other, which
    holds for the two exact spellings above.
    """
    total = None
    for m in markers:
        term = occurrences(text, m)
        total = term if total is None else total + term
    return F.coalesce(total, F.lit(0).cast("long"))


def has_marker(text="source_xml", markers: Sequence[str] = MARKERS) -> Column:
    """True when ``text`` contains any marker; false for a null text."""
    t = _col(text)
    cond = None
    for m in markers:
        term = t.contains(m)
        cond = term if cond is None else cond | term
    return F.coalesce(cond, F.lit(False))
