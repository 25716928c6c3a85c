"""Words that differ by one letter, and the common form that each is a variant of."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.llm.hashing import BASE, mixed, powers
from pathcast.llm.tables import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Longer words are compared without the trie, which would need a join for each of their letters.
TRIE_LETTERS = 40
# Marks the end of a word in the trie.
END = "$"


def word_counts(documents: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n`` for the runs of Latin letters that are long and frequent enough, with A-Z as a-z."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[A-Za-zÀ-ÿ]{{{least_letters},}}+"), F.lit(0))
    words = documents.select(F.explode(runs).alias("run")).select(F.translate("run", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def spelled(words: DataFrame) -> DataFrame:
    """Each word as a path of the trie, once forwards and once backwards, and the first place where it is edited.

    The first letter of a path tells the two tries apart.
    """
    half, size = F.floor(F.length("word") / 2).cast("int"), F.length("word")
    forward = words.select(F.concat(F.lit(">"), "word", F.lit(END)).alias("path"), half.alias("first"), size.alias("size"))
    backward = words.select(F.concat(F.lit("<"), F.reverse("word"), F.lit(END)).alias("path"), (size - half).alias("first"), size.alias("size"))
    return forward.union(backward)


def word_of(path: str):
    """The word that a whole path spells."""
    letters = F.expr(f"substring({path}, 2, length({path}) - 2)")
    return F.when(F.col(path).startswith(">"), letters).otherwise(F.reverse(letters))


def edge_table(paths: DataFrame, letters: int = 1) -> DataFrame:
    """The trie's edges: a row (node, way, letter) for each way of ``letters`` that leads on from a node.

    A node is named by the letters down to it, and ``letter`` is the last of the way.
    """
    places = paths.select("path", F.explode(F.expr(f"sequence(1, size + 2 - {letters})")).alias("depth"))
    node, way = F.expr("substring(path, 1, depth)"), F.expr(f"substring(path, depth + 1, {letters})")
    return places.select(node.alias("node"), way.alias("way")).distinct().withColumn("letter", F.substring("way", -1, 1))


def along(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Join states with the edges that take their next letter.

    A node has no more edges than there are letters, so edges spread evenly and
    each task can hold its own in a hash table.
    """
    return states.join(edges.hint("shuffle_hash"), ["node", "letter"])


def first_frontier(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """States (path, node, rest) right after an edit and the letter behind it.

    Up to the edit a word follows its own path, so its own nodes are where
    edits start. There it leaves its own next letter out, or takes another one
    in its place. Of equal letters in a row only the last is left out, as they
    give the same word.
    """
    places = paths.select("path", F.explode(F.expr("sequence(first, size - 1)")).alias("at"))
    here = places.selectExpr(
        "path", "substring(path, 1, at + 1) AS node", "substring(path, at + 2, 1) AS own", "substring(path, at + 3, 1) AS letter", "substring(path, at + 4) AS rest"
    )
    edited = along(here, edges.union(edge_table(paths, 2))).where("left(way, 1) <> own")
    return edited.select("path", F.concat("node", "way").alias("node"), "rest")


def near_short_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of words that differ by one letter, found in a trie of all words; some come twice.

    A pair has the first half of a word in common, or else the second. So each
    word is edited in its second half only, in the trie of the words and in that
    of the words spelled backwards. Then the frontier of states is joined with
    the edges level by level, each state taking the next letter of its rest.
    Few edges leave a node that deep, and most states die within a few levels.
    """
    paths = spelled(words)
    edges = staged(edge_table(paths), "trie")
    levels = [staged(first_frontier(paths, edges), "frontier")]
    while not levels[-1].isEmpty():
        states = levels[-1].where("rest <> ''").withColumn("letter", F.substring("rest", 1, 1))
        moved = along(states, edges).select("path", F.concat("node", "letter").alias("node"), F.expr("substring(rest, 2)").alias("rest"))
        levels.append(staged(moved, "frontier"))
    ends = reduce(DataFrame.union, [level.where("rest = ''") for level in levels])
    found = ends.select(word_of("path").alias("word"), word_of("node").alias("near"))
    # Words of unlike length are found from the longer one only.
    return found.union(found.where("length(word) > length(near)").select("near", "word"))


def shortened(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of each word without the letter at each place, and of the whole word (place -1)."""
    back = np.uint64(pow(int(BASE), -1, 2**64))
    for batch in batches:
        for key, word in zip(batch["key"], batch["word"]):
            letters = (np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)) * powers(len(word))
            before = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(letters, dtype=np.uint64)])
            digests = np.append(before[:-1] + (before[-1] - before[1:]) * back, before[-1])
            yield pd.DataFrame({"key": key, "digest": mixed(digests).astype(np.int64), "at": np.append(np.arange(len(word)), -1)})


def near_long_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of long words that differ by one letter.

    They are equal without the letter at one place, or one without a letter is
    the other. Only keys and digests are joined, so the rows of a word grow with its length.
    """
    keyed = words.select("word", F.xxhash64("word").alias("key"))
    rows = staged(keyed.mapInPandas(shortened, "key long, digest long, at int"), "shortened")
    parts = rows.where("at >= 0")
    replaced = parts.join(parts.withColumnRenamed("key", "other"), ["digest", "at"]).select("key", "other", "at", F.col("at").alias("other_at"))
    left_out = parts.join(rows.where("at < 0").select(F.col("key").alias("other"), "digest", F.col("at").alias("other_at")), "digest")
    pairs = replaced.union(left_out.select("key", "other", "at", "other_at")).where("key <> other").dropDuplicates(["key", "other"])
    named = pairs.join(keyed, "key").join(keyed.select(F.col("word").alias("near"), F.col("key").alias("other")), "other")
    # Equal digests are checked on the letters.
    same = "concat(left(word, at), substring(word, at + 2)) = if(other_at < 0, near, concat(left(near, other_at), substring(near, other_at + 2)))"
    named = named.where(same)
    return named.select("word", "near").union(named.where("other_at < 0").select("near", "word"))


def followed_up(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last form that one gets to.

    Each form is several times as frequent as its word, so the way is short,
    and every round doubles the part of it that is done.
    """
    links = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = staged(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(documents: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Group the words of all documents that are rare spellings of a common one.

    Words are runs of Latin letters, A-Z as a-z, of ``least_letters`` or more
    that occur ``least_count`` times or more. Two are near if one inserted,
    deleted or replaced letter tells them apart. A word's ``form`` is its most
    frequent near word (the first in code-point order of equals) if that occurs
    ``times`` as often or more, else null.

    Returns a row per word: ``word``, ``form``, ``root`` (the form of the form
    and so on, or the word itself), ``n`` (occurrences), ``n_near`` (near words)
    and ``form_n`` (occurrences of the form).

    Null and empty texts have no words; repeated rows count each time. Words of
    any length are compared. Other columns are ignored.
    """
    counts = staged(word_counts(documents, least_letters, least_count), "words")
    words = counts.select("word")
    short = near_short_words(words.where(F.length("word") <= TRIE_LETTERS))
    pairs = short.union(near_long_words(words.where(F.length("word") >= TRIE_LETTERS))).distinct()
    best = pairs.join(counts.withColumnRenamed("word", "near"), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")
    )
    common = -F.col("best.less") >= times * F.col("n")
    judged = counts.join(best, "word", "left").select(
        "word",
        F.when(common, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    judged = staged(judged, "forms")
    roots = followed_up(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
