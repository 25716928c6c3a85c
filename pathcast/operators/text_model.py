"""Multinomial word model with add-one smoothing (training, scoring, classification).

With ``n(c,w)`` the count of word ``w`` in class ``c``, ``N_c`` the tokens of
class ``c``, ``N`` all tokens and ``V`` the number of distinct words::

    prior(c)   = N_c / N                     (a share of tokens, not of texts)
    p(w | c)   = (n(c,w) + 1) / (N_c + V)    (n(c,w) = 0 for a word c never saw)
    score(d,c) = sum_w tf(d,w) * ln p(w | c) (no prior term unless asked for)

Training texts are cut into ``space`` tokens, texts to classify into
``whitespace`` tokens (see ``pathcast.functions.tokens``). A word the model
never saw still counts, with ``1 / (N_c + V)``, and ``V`` never grows.

Only the classes, which are few, are ever broadcast. Words and documents grow
with the input, and Spark takes them for as small as their compressed files, so
joins between them ask for a merge join: neither side passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcast.functions.tokens import tokens

# Scores that agree to this many places are tied: what is left is rounding noise.
TIE_PLACES = 9


@dataclass
class WordModel:
    """A trained model as three tables (all lazily defined or read from storage)."""

    classes: DataFrame       # label, n_tokens, prior
    totals: DataFrame        # total_tokens, vocab_size (one row)
    likelihoods: DataFrame   # label, word, n, p: seen (class, word) pairs only


def tokenize(df: DataFrame, text_col: str = "text", mode: str = "space") -> DataFrame:
    """One row per token, in column ``word``."""
    return df.select(*[c for c in df.columns if c != text_col],
                     F.explode(tokens(text_col, mode)).alias("word"))


def word_counts(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """``n(c,w)`` for every (label, word) seen in training, repeats included."""
    toks = corpus.select("label", F.explode(tokens(text_col, "space")).alias("word"))
    return toks.groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))


def class_token_counts(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """``N_c`` per label, including labels whose texts give no token.

    Counted per text from the size of its token array, so no token rows are
    needed.
    """
    return (corpus.groupBy("label")
            .agg(F.sum(F.size(tokens(text_col, "space"))).cast("long").alias("n_tokens")))


def vocabulary(counts: DataFrame) -> DataFrame:
    """Distinct words over all classes."""
    return counts.select("word").distinct()


def corpus_totals(classes: DataFrame, counts: DataFrame) -> DataFrame:
    """One row: ``total_tokens`` N and the exact ``vocab_size`` V."""
    total = classes.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("long")).scalar()
    return counts.agg(F.count_distinct("word").alias("vocab_size")) \
        .select(total.alias("total_tokens"), "vocab_size")


def class_priors(classes: DataFrame) -> DataFrame:
    """``N_c`` with its token-share prior ``N_c / N``; null priors when N is 0."""
    total = classes.agg(F.sum("n_tokens")).scalar()
    return classes.select("label", "n_tokens", F.try_divide(F.col("n_tokens"), total).alias("prior"))


def word_likelihoods(counts: DataFrame, classes: DataFrame, totals: DataFrame) -> DataFrame:
    """``p(w|c) = (n+1)/(N_c+V)`` for every seen (label, word) pair."""
    v = totals.select("vocab_size").scalar()
    return (counts.join(F.broadcast(classes.select("label", "n_tokens")), "label")
            .select("label", "word", "n",
                    ((F.col("n") + 1) / (F.col("n_tokens") + v)).alias("p")))


def train(corpus: DataFrame, text_col: str = "text") -> WordModel:
    """Define the model tables for a ``label, text`` corpus (nothing runs until they are used)."""
    counts = word_counts(corpus, text_col)
    classes = class_priors(class_token_counts(corpus, text_col))
    totals = corpus_totals(classes, counts)
    return WordModel(classes, totals, word_likelihoods(counts, classes, totals))


def term_frequencies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Bag of whitespace tokens per document: ``doc_id, word, tf``."""
    toks = docs.select("doc_id", F.explode(tokens(text_col, "whitespace")).alias("word"))
    return toks.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("tf"))


def _class_constants(model: WordModel, use_prior: bool) -> Column:
    """The per-class constants of the score, as an array of structs.

    A scalar subquery over the model's own tables: it runs once, and every
    document gets its class rows from a local explode. With ``use_prior``,
    classes without tokens are left out, as they can never win.
    """
    classes = model.classes
    total = classes.agg(F.sum("n_tokens")).scalar()
    v = model.totals.select("vocab_size").scalar()
    if use_prior:
        classes = classes.where("n_tokens > 0")
    constants = classes.select(
        "label", F.ln(F.col("n_tokens") + v).alias("log_den"),
        (F.ln(F.col("n_tokens") / total) if use_prior else F.lit(0.0)).alias("log_prior"))
    return constants.agg(F.collect_list(F.struct("label", "log_den", "log_prior"))).scalar()


def score_documents(docs: DataFrame, model: WordModel, use_prior: bool = False,
                    text_col: str = "text") -> DataFrame:
    """Score of every document under every class: ``doc_id, label, score``.

    Computed as ``sum over words c saw of tf*ln(n+1) - len(d)*ln(N_c+V)``
    (plus ``ln prior`` when asked), which equals the definition above: only
    (document, word) pairs the model has seen are joined, and unseen words
    enter through the document length. The parts are added as decimals, so the
    order of the words leaves no trace. Null, empty and blank texts score 0.
    """
    tf = term_frequencies(docs, text_col)
    seen = (tf.join(model.likelihoods.select("label", "word", "n").hint("merge"), "word")
            .select("doc_id", "label", (F.col("tf") * F.log(F.col("n") + 1)).cast("decimal(28,14)").alias("part")))
    seen_sum = (seen.repartition("doc_id")
                .groupBy("doc_id", "label").agg(F.sum("part").cast("double").alias("seen")))
    grid = docs.select("doc_id", F.size(tokens(text_col, "whitespace")).alias("_len"),
                       F.explode(_class_constants(model, use_prior)).alias("c"))
    grid = grid.select("doc_id", "_len", F.col("c.label").alias("label"),
                       F.col("c.log_den").alias("log_den"), F.col("c.log_prior").alias("log_prior"))
    scored = grid.join(seen_sum.hint("merge"), ["doc_id", "label"], "left")
    base = F.coalesce(F.col("seen"), F.lit(0.0)) - F.col("_len") * F.col("log_den")
    score = F.when(F.col("_len") == 0, F.lit(0.0)).otherwise(base) + F.col("log_prior")
    return scored.select("doc_id", "label", score.alias("score"))


def score_collection(lines: DataFrame, model: WordModel, text_col: str = "text") -> DataFrame:
    """Score all ``lines`` together, as one document, under every class: ``label, score, predicted``.

    The words are counted before they are joined with the model, and each class
    sums up its own, so no task holds the document. ``predicted`` is true for the
    highest score only; ties go to the smallest label. Without words all score 0.
    """
    tf = (lines.select(F.explode(tokens(text_col, "whitespace")).alias("word"))
          .groupBy("word").agg(F.count(F.lit(1)).alias("tf")))
    length = tf.agg(F.coalesce(F.sum("tf"), F.lit(0))).scalar()
    v = model.totals.select("vocab_size").scalar()
    seen = (tf.join(model.likelihoods.select("label", "word", "n").hint("merge"), "word")
            .groupBy("label").agg(F.sum((F.col("tf") * F.log(F.col("n") + 1)).cast("decimal(28,14)")).cast("double").alias("seen")))
    score = F.coalesce("seen", F.lit(0.0)) - F.when(length > 0, length * F.ln(F.col("n_tokens") + v)).otherwise(0.0)
    scored = model.classes.join(seen, "label", "left").select("label", score.alias("score"))
    # One row per class, so a single window over all of them stays small.
    order = Window.orderBy(F.round("score", TIE_PLACES).desc(), F.col("label").asc())
    return scored.select("label", "score", (F.row_number().over(order) == 1).alias("predicted"))


def classify(scores: DataFrame) -> DataFrame:
    """Highest-scoring class per document; ties go to the smallest label."""
    best = F.min_by("label", F.struct((-F.round("score", TIE_PLACES)).alias("s"), F.col("label")))
    return scores.groupBy("doc_id").agg(best.alias("predicted"), F.max("score").alias("score"))


def best_class(docs: DataFrame, model: WordModel, use_prior: bool = False, text_col: str = "text") -> DataFrame:
    """``doc_id, predicted, score`` of every document: the same as ``classify(score_documents(...))``.

    The model is turned into one row per word that holds all classes side by
    side, so a document is one row throughout instead of one per class. The
    classes, which are few, are read before that.
    """
    known = model.classes.where("n_tokens > 0") if use_prior else model.classes
    classes = known.orderBy("label").collect()
    if not classes:
        return docs.select("doc_id", F.lit(None).cast("string").alias("predicted"), F.lit(None).cast("double").alias("score")).limit(0)
    total = model.classes.agg(F.sum("n_tokens")).first()[0]
    v = model.totals.first()["vocab_size"]
    own = [F.max(F.when(F.col("label") == c["label"], F.log(F.col("n") + 1))).alias(f"_{i}") for i, c in enumerate(classes)]
    words = model.likelihoods.groupBy("word").agg(*own)
    sums = [F.sum((F.col("tf") * F.col(f"_{i}")).cast("decimal(28,14)")).cast("double").alias(f"_{i}") for i in range(len(classes))]
    seen = term_frequencies(docs, text_col).join(words.hint("merge"), "word").groupBy("doc_id").agg(*sums)
    rows = docs.select("doc_id", F.size(tokens(text_col, "whitespace")).alias("_len")).join(seen.hint("merge"), "doc_id", "left")

    def entry(i: int, label: str, n_tokens: int) -> Column:
        base = F.coalesce(f"_{i}", F.lit(0.0)) - F.col("_len") * F.ln(F.lit(n_tokens + v).cast("double"))
        score = F.when(F.col("_len") == 0, F.lit(0.0)).otherwise(base)
        if use_prior:
            score = score + F.ln(F.lit(n_tokens / total))
        return F.struct((-F.round(score, TIE_PLACES)).alias("s"), F.lit(label).alias("label"), score.alias("score"))

    scores = F.array(*[entry(i, c["label"], c["n_tokens"]) for i, c in enumerate(classes)])
    return rows.select("doc_id", scores.alias("scores")).select(
        "doc_id", F.array_min("scores")["label"].alias("predicted"), F.array_max(F.col("scores")["score"]).alias("score"))


def top_words(model: WordModel, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words per class, ties by word, with their likelihoods.

    ``row_number() <= k`` lets Spark apply the per-class limit before the
    shuffle, so even a class holding most of the vocabulary sends only its
    local top rows.
    """
    order = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = model.likelihoods.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("label", "rank", "word", "n", "p")


def approx_vocabulary_size(corpus: DataFrame, text_col: str = "text", rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct training tokens."""
    toks = corpus.select(F.explode(tokens(text_col, "space")).alias("word"))
    return toks.agg(F.approx_count_distinct("word", rsd).cast("double").alias("vocab_size_estimate"))
