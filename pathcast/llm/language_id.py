"""Language of web pages from their text, markup, address and host together."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.llm.hashing import text_blocks
from pathcast.llm.tables import map_rows, staged

# Letter trigrams are counted in this many buckets.
BUCKETS = 1 << 15
# Neighbouring trigrams repeat each other, so a text counts as at most this many independent ones.
MAX_TRIGRAMS = 60
# Pages that a level of the host hierarchy is worth to the level below it.
WEIGHT = 5.0


def trigrams(text: bytes) -> np.ndarray:
    """Bucket of each three letters in a row, with A-Z as a-z and other ASCII signs as one space."""
    letters = np.frombuffer(text.lower(), dtype=np.uint8)
    letters = np.where((letters >= ord("a")) & (letters <= ord("z")) | (letters >= 128), letters, ord(" ")).astype(np.uint32)
    letters = letters[np.insert((letters[1:] != ord(" ")) | (letters[:-1] != ord(" ")), 0, True)] if len(letters) else letters
    mixed = (letters[:-2] * 65_537 + letters[1:-1] * 257 + letters[2:]) * np.uint32(2_654_435_769)
    return mixed >> np.uint32(17)


def trigram_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigrams of a block of texts by language."""
    for block, texts in text_blocks(batches):
        for lang, places in block.reset_index(drop=True).groupby("lang").groups.items():
            counts = np.bincount(np.concatenate([trigrams(texts[i]) for i in places]), minlength=BUCKETS)
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})


def likelihoods(batches: Iterable[pd.DataFrame], table: np.ndarray) -> Iterator[pd.DataFrame]:
    """Log-likelihood of every text in each language."""
    for block, texts in text_blocks(batches):
        out = block.drop(columns="text")
        found = [trigrams(text) for text in texts]
        out["text_score"] = [table[:, t].mean(axis=1) * min(len(t), MAX_TRIGRAMS) if len(t) else np.zeros(len(table)) for t in found]
        yield out


def visible_text(html: Column) -> Column:
    """A page's text: no scripts, styles, comments, tags or entities. What is never closed goes on to the page's end."""
    hidden = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^>]*+(?:>|\z)|&#?\w{1,10};"
    return F.regexp_replace(html, hidden, " ")


def page_languages(pages: DataFrame, documents: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Name the language of every page, with its probability.

    Returns ``page_id``, ``lang``, ``probability``, ``text_lang`` (best by text
    alone), ``declared`` (the markup's language) and ``host``.

    Letter trigrams of at most about ``max_documents`` documents of known
    language give each page's text likelihoods. The languages these favour are
    then counted per declared language, per ending of the host name and per
    host, over all pages. Bayes' rule joins the evidence: how often pages of a
    language declare and end so, times the share of languages on the host,
    which leans on that of its domain, and that on all pages, the more so the
    fewer pages it has.

    A null or empty page is judged by its address, one without an address by
    its text, and one without either by the shares of all pages. Ties go to the
    first language in alphabetical order. Without documents of known language
    the language is null. Repeated rows are judged each by itself.
    """
    known = documents.where("lang is not null and text is not null")
    share = min(1.0, max_documents / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("lang", "text")
    # One row per language and bucket: bounded by the number of languages.
    counts = sample.mapInPandas(trigram_counts, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    source = pages.select(
        "page_id",
        F.coalesce(host, F.lit("")).alias("host"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1)).alias("declared"),
        visible_text(F.coalesce("html", F.lit(""))).alias("text"),
    )
    if not langs:
        return source.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_lang"), "declared", "host")

    table = np.ones((len(langs), BUCKETS))
    table[np.searchsorted(langs, counts["lang"]), counts["bucket"]] += counts["n"]
    table = np.log(table / table.sum(axis=1, keepdims=True))
    id_type = pages.schema["page_id"].dataType.simpleString()
    fields = f"page_id {id_type}, host string, declared string, text_score array<double>"
    judged = map_rows(source, lambda batches: likelihoods(batches, table), fields, ("page_id",))
    judged = judged.withColumn("guess", F.array_position("text_score", F.array_max("text_score")).cast("int") - 1)
    judged = judged.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("ending", F.substring_index("host", ".", -1))
    judged = staged(judged, "judged")

    def votes(*keys: str) -> DataFrame:
        """Pages per favoured language, as an array in the order of ``langs``."""
        return judged.groupBy(*keys).agg(F.array(*[F.count_if(F.col("guess") == i).cast("double") for i in range(len(langs))]).alias("_".join([*keys, "votes"])))

    def leaning(own: Column, prior: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(own, prior, lambda n, p: (n + WEIGHT * p) / (total + WEIGHT))

    overall = judged.agg(F.array(*[F.count_if(F.col("guess") == i) for i in range(len(langs))])).first()[0]
    pages_by_lang = F.array(*[F.lit(float(n)) for n in overall])
    everywhere = F.array(*[F.lit((n + 1.0) / (sum(overall) + len(langs))) for n in overall])
    # How likely a page of each language is to declare, or to end, as this one does.
    evidence = {}
    for key in ("declared", "ending"):
        total = F.aggregate(f"{key}_votes", F.lit(0.0), lambda a, b: a + b)
        likely = F.zip_with(f"{key}_votes", pages_by_lang, lambda n, of: F.log((n + 0.01 * total + 0.01) / (of + 1)))
        evidence[key] = F.when(F.col(key) == "", F.transform(f"{key}_votes", lambda n: F.lit(0.0))).otherwise(likely)
    domain_share = leaning(F.col("domain_votes"), everywhere)
    hosts = votes("host", "domain").join(votes("domain"), "domain").select(
        "host", F.when(F.col("host") == "", everywhere).otherwise(leaning(F.col("host_domain_votes"), domain_share)).alias("prior")
    )
    joined = judged.join(hosts, "host").join(votes("declared"), "declared").join(votes("ending"), "ending")
    score = F.transform("prior", lambda p: F.log(p))
    for part in (F.col("text_score"), evidence["declared"], evidence["ending"]):
        score = F.zip_with(score, part, lambda a, b: a + b)
    names = F.array(*map(F.lit, langs))
    best = F.array_max("score")
    return joined.select("*", score.alias("score")).select(
        "page_id",
        names[F.array_position("score", best).cast("int") - 1].alias("lang"),
        (1 / F.aggregate("score", F.lit(0.0), lambda total, s: total + F.exp(s - best))).alias("probability"),
        names[F.col("guess")].alias("text_lang"),
        "declared",
        "host",
    )
