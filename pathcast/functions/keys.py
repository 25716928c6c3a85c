"""JSON-path keys: trimming, the joined ``full_json_path`` and null-safe matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast import KEY


def trimmed(c: str) -> Column:
    """Key part without leading and trailing spaces (U+0020 only; tabs stay)."""
    return F.trim(F.col(c))


def full_json_path(cols: Sequence[str] = KEY, sep: str = "@") -> Column:
    """``project@table@col@path`` of the trimmed key parts; null when any part is null."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(trimmed(c))
    return F.concat(*parts)


def key_has_null(cols: Sequence[str] = KEY) -> Column:
    cond = None
    for c in cols:
        term = F.col(c).isNull()
        cond = term if cond is None else cond | term
    return cond


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition that treats null key parts as equal to each other."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
