"""Secrets in texts, found through a trigram index of the documents."""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Patterns are read by Spark and, for their trigrams, by Python, so they use what both know.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # A whole run of hexadecimal digits either way, but shorter runs are not collected first.
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("bearer", r"(?i:bearer)\x20+([A-Za-z0-9+/_.=-]+)", 1, 20),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)
# Sets of more strings than this count as unknown text.
MAX_STRINGS = 64


def _strings(nodes) -> list[set[str] | None]:
    """A parsed pattern as a row of known string sets, with None for unknown text between."""
    out: list[set[str] | None] = []
    for op, value in nodes:
        name = str(op)
        if name == "LITERAL":
            out.append({chr(value).lower()})
        elif name == "SUBPATTERN":
            out += _strings(value[3])
        elif name == "BRANCH":
            parts = [_joined(_strings(branch)) for branch in value[1]]
            whole = all(len(part) == 1 and part[0] is not None for part in parts)
            out.append(set().union(*(part[0] for part in parts)) if whole else None)
        elif name == "MAX_REPEAT" and value[1] == 1:
            part = _joined(_strings(value[2]))
            out.append(part[0] | {""} if len(part) == 1 and part[0] is not None else None)
        elif name == "MAX_REPEAT" and value[0] > 0:
            out += [*_strings(value[2]), None]
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            out.append({chr(code).lower() for _, code in value})
        else:
            out.append(None)
    return out


def _joined(parts: list[set[str] | None]) -> list[set[str] | None]:
    """Neighbouring string sets put together."""
    out: list[set[str] | None] = []
    for part in parts:
        last = out[-1] if out else None
        if part and last and len(part) * len(last) <= MAX_STRINGS:
            out[-1] = {a + b for a, b in product(last, part)}
        else:
            out.append(part)
    return out


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Trigrams that a match's text must hold: all of the clauses, each any of its sets, a set as a whole.

    An empty query says nothing: such a rule has to scan every text.
    """
    clauses = []
    for strings in _joined(_strings(re._parser.parse(pattern))):
        if strings and min(map(len, strings)) > 2:
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            clauses.append(sorted(sorted(s) for s in sets if not any(other < s for other in sets)))
    return clauses


def postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: a row (trigram, doc_id) for each of ``trigrams`` that a document holds, in either case."""
    text = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return documents.where("doc_id is not null").select("doc_id", text.alias("low")).select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, list[list[list[str]]]]) -> DataFrame:
    """Documents whose postings meet a rule's query, with the names of those rules."""

    def met(clauses: list[list[list[str]]]) -> Column:
        def holds(trigrams: list[str]) -> Column:
            return F.size(F.array_except(F.array(*map(F.lit, trigrams)), "held")) == 0

        return reduce(Column.__and__, [reduce(Column.__or__, map(holds, sets)) for sets in clauses])

    rules = F.array_compact(F.array(*[F.when(met(clauses), F.lit(kind)) for kind, clauses in queries.items()]))
    return index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held")).select("doc_id", rules.alias("rules")).where(F.size("rules") > 0)


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule as (start, order, kind, end) in code points, from the texts between them."""
    between = F.split(text, rule.pattern, -1)
    found = F.arrays_zip(
        F.transform(between, F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.char_length).alias("value"),
    )
    kind = "struct<start:int,order:int,kind:string,end:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        end = begin + F.coalesce(match["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = match["value"] >= max(rule.least, 1)
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(found, start, step, lambda state: state["spans"])


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Find the secrets of every document by kind and place.

    Returns one row per row of ``documents``: ``doc_id`` and ``secrets``, an
    array of (start, order, kind, end) sorted by start and then by the order of
    ``rules``. Places are code points, the end exclusive; matches of one rule
    do not overlap.

    Each rule's pattern gives a Boolean query of the trigrams that every match
    holds. An inverted index of just those trigrams names the documents that
    can match, and only there is the pattern tried. Rules without such trigrams
    try every text.

    Null and empty texts have no secrets. A doc_id that comes twice is a
    candidate where either row is, and each row is searched by itself; rows
    without a doc_id are not indexed and every rule tries them.
    """
    source = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for sets in query for s in sets for t in s})
    if trigrams:
        source = source.join(candidates(postings(source, trigrams), queries), "doc_id", "left")
    else:
        source = source.withColumn("rules", F.array().cast("array<string>"))
    nothing = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    found = []
    for order, rule in enumerate(rules):
        tried = F.col("text").rlike(rule.pattern)
        if rule.kind in queries:
            tried = (F.col("doc_id").isNull() | F.array_contains("rules", rule.kind)) & tried
        found.append(F.when(tried, spans(F.col("text"), rule, order)).otherwise(nothing))
    return source.select("doc_id", F.array_sort(F.concat(*found)).alias("secrets"))


def written(secrets: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Number of base secrets by kind, a digest of their places, and all spans, per document."""
    found = find_secrets(documents)
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, r.kind)).cast("long") for r in BASE_RULES]
    counts = [(F.size("secrets") - n).alias(f"n_{r.kind}") for n, r in zip(counts, BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
