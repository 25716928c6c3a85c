"""Jobs of the word model: training, model statistics, scoring and classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.operators import text_model as tm
from pathcast.session import output_root
from pathcast.sources.model_store import load_model, train_and_save
from pathcast.sources.tables import read_table
from pathcast.sources.text import read_labeled_text, read_text_lines

HOLDOUT_MODULUS = 5   # texts whose id is a multiple of this are held out for evaluation


def corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "training_texts").select("label", "text", "text_id")


def texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "texts_to_classify")


def _model_path(spark: SparkSession, source_dir: str, out_dir: str | None = None, name: str = "word_model") -> str:
    return f"{out_dir or output_root(spark, source_dir)}/{name}"


def train_text_classifier(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on the whole corpus, save the model (replacing an earlier one), return its likelihoods."""
    return train_and_save(corpus(spark, source_dir), _model_path(spark, source_dir, out_dir)).likelihoods


def _lazy_model(spark: SparkSession, source_dir: str) -> tm.WordModel:
    return tm.train(corpus(spark, source_dir))


def class_priors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and token-share prior of every class."""
    return _lazy_model(spark, source_dir).classes


def corpus_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total tokens N and exact vocabulary size V."""
    return _lazy_model(spark, source_dir).totals


def vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct training tokens over all classes."""
    return tm.vocabulary(tm.word_counts(corpus(spark, source_dir)))


def term_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bag of words of every text to classify."""
    return tm.term_frequencies(texts(spark, source_dir))


def _saved_model(spark: SparkSession, source_dir: str, out_dir: str | None) -> tm.WordModel:
    path = _model_path(spark, source_dir, out_dir)
    train_and_save(corpus(spark, source_dir), path, reuse=True)
    return load_model(spark, path)


def document_class_scores(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log-likelihood of every text to classify under every class (no prior)."""
    return tm.score_documents(texts(spark, source_dir), _saved_model(spark, source_dir, out_dir))


def classify_texts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Best class of every text under the saved model, without priors."""
    model = _saved_model(spark, source_dir, out_dir)
    return tm.best_class(texts(spark, source_dir), model)


def classify_texts_with_prior(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Best class of every text, adding the log of each class's token-share prior."""
    model = _saved_model(spark, source_dir, out_dir)
    return tm.best_class(texts(spark, source_dir), model, use_prior=True)


def _holdout_predictions(spark: SparkSession, source_dir: str, out_dir: str | None) -> DataFrame:
    rows = corpus(spark, source_dir)
    held = F.col("text_id") % HOLDOUT_MODULUS == 0
    path = _model_path(spark, source_dir, out_dir, "word_model_holdout")
    train_and_save(rows.where(~held), path, reuse=True)
    model = load_model(spark, path)
    docs = rows.where(held).select(F.col("text_id").alias("doc_id"), "text", "label")
    predicted = tm.best_class(docs.select("doc_id", "text"), model)
    return docs.select("doc_id", "label").join(predicted, "doc_id")


def classifier_holdout_accuracy(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy of the model trained on four fifths of the corpus on the held-out fifth."""
    pairs = _holdout_predictions(spark, source_dir, out_dir)
    return (pairs.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("predicted") == F.col("label")).alias("hits"))
            .withColumn("misses", F.col("n") - F.col("hits"))
            .withColumn("accuracy", F.try_divide(F.col("hits"), F.col("n"))))


def classifier_confusion_matrix(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out texts counted by true and predicted class."""
    pairs = _holdout_predictions(spark, source_dir, out_dir)
    return pairs.groupBy(F.col("label").alias("actual"), "predicted").agg(F.count(F.lit(1)).alias("n"))


def classifier_class_metrics(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per class of the held-out texts: support, predictions, precision, recall and F1.

    Every label that is a true or a predicted class of some held-out text has
    a row; ratios with a zero denominator are null.
    """
    pairs = _holdout_predictions(spark, source_dir, out_dir)
    events = (pairs.select(F.col("label").alias("cls"), F.lit(1).alias("a"), F.lit(0).alias("p"),
                           (F.col("label") == F.col("predicted")).cast("int").alias("tp"))
              .unionByName(pairs.select(F.col("predicted").alias("cls"), F.lit(0).alias("a"),
                                        F.lit(1).alias("p"), F.lit(0).alias("tp"))))
    per_class = events.groupBy(F.col("cls").alias("label")).agg(
        F.sum("a").cast("long").alias("n_actual"), F.sum("p").cast("long").alias("n_predicted"),
        F.sum("tp").cast("long").alias("true_positives"))
    precision = F.try_divide(F.col("true_positives"), F.col("n_predicted"))
    recall = F.try_divide(F.col("true_positives"), F.col("n_actual"))
    return per_class.select(
        "label", "n_actual", "n_predicted", "true_positives", precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(2 * F.col("true_positives"), F.col("n_actual") + F.col("n_predicted")).alias("f1"))


def classify_text_folder(spark: SparkSession, training_dir: str, classes: Sequence[str], text_dir: str,
                         model_dir: str) -> DataFrame:
    """Train from one folder of text files per class, then name the class of a whole folder of texts.

    ``<training_dir>/<class>`` holds a class's files; a missing folder is
    reported and left out. The model is saved under ``model_dir`` and read back,
    and the files of ``text_dir`` are scored as a single document. How lines are
    dealt to files, their names and their order make no difference.
    """
    train_and_save(read_labeled_text(spark, training_dir, classes), model_dir)
    return tm.score_collection(read_text_lines(spark, text_dir), load_model(spark, model_dir))


def top_words_per_class(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each class with their likelihoods."""
    return tm.top_words(_lazy_model(spark, source_dir), k)


def approx_vocabulary_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of distinct training tokens."""
    return tm.approx_vocabulary_size(corpus(spark, source_dir))


# DuckDB SQL stating the results of the jobs above over the source tables (as
# views named after them). Scores use the textbook form, summing
# tf * ln((n + 1) / (N_c + V)) over every (document word, class) pair.
def _model_ctes(where: str = "TRUE") -> str:
    """CTEs ``toks``, ``counts``, ``classes`` and ``v`` of the model trained on the rows ``where``."""
    return f"""
lines AS (
  SELECT label, unnest(CASE WHEN text = '' THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END) AS line
  FROM training_texts WHERE {where}),
toks AS (
  SELECT label, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM lines),
counts AS (SELECT label, word, count(*) AS n FROM toks GROUP BY ALL),
classes AS (
  SELECT l.label, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_tokens
  FROM (SELECT DISTINCT label FROM training_texts WHERE {where}) l LEFT JOIN counts c USING (label)
  GROUP BY l.label),
v AS (SELECT count(DISTINCT word) AS v FROM counts)"""


def _doc_tf_cte(docs: str) -> str:
    """CTE ``tf`` of whitespace tokens of ``docs`` (a query with ``doc_id`` and ``text``)."""
    ws = "[ \\t\\n\\x0B\\f\\r]"
    return f"""
dlines AS (
  SELECT doc_id, unnest(CASE WHEN text IS NULL OR text = '' THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END) AS line
  FROM ({docs})),
dtoks AS (
  SELECT doc_id, unnest(CASE WHEN regexp_replace(line, '{ws}+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(line, '{ws}+$', ''), '{ws}') END) AS word
  FROM dlines),
tf AS (SELECT doc_id, word, count(*) AS tf FROM dtoks GROUP BY ALL)"""


def _scores_sql(docs: str, where: str = "TRUE", prior: bool = False) -> str:
    prior_term = " + ln(c.n_tokens / (SELECT sum(n_tokens) FROM classes))" if prior else ""
    keep = "WHERE c.n_tokens > 0" if prior else ""
    return f"""
WITH {_model_ctes(where)}, {_doc_tf_cte(docs)},
s AS (SELECT tf.doc_id, c.label, sum(tf.tf * ln((coalesce(k.n, 0) + 1) / (c.n_tokens + (SELECT v FROM v)))) AS score
      FROM tf CROSS JOIN classes c LEFT JOIN counts k ON k.label = c.label AND k.word = tf.word
      GROUP BY ALL)
SELECT d.doc_id, c.label, coalesce(s.score, 0){prior_term} AS score
FROM ({docs}) d CROSS JOIN classes c LEFT JOIN s ON s.doc_id = d.doc_id AND s.label = c.label
{keep}
"""


def _best_sql(scores: str) -> str:
    return f"""
SELECT doc_id, label AS predicted, score FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, label ASC) AS rn FROM ({scores}))
WHERE rn = 1
"""


TEXTS_SQL = "SELECT doc_id, text FROM texts_to_classify"
HELD_OUT_SQL = "SELECT text_id AS doc_id, text, label FROM training_texts WHERE text_id % 5 = 0"
TRAIN_PART = "text_id % 5 <> 0"

TRAIN_TEXT_CLASSIFIER_SQL = f"""
WITH {_model_ctes()}
SELECT k.label, k.word, k.n, (k.n + 1) / (c.n_tokens + (SELECT v FROM v)) AS p
FROM counts k JOIN classes c USING (label)
"""
CLASS_PRIORS_SQL = f"""
WITH {_model_ctes()}
SELECT label, n_tokens, n_tokens / nullif(sum(n_tokens) OVER (), 0) AS prior FROM classes
"""
CORPUS_TOTALS_SQL = f"""
WITH {_model_ctes()}
SELECT CAST((SELECT sum(n_tokens) FROM classes) AS BIGINT) AS total_tokens, (SELECT v FROM v) AS vocab_size
"""
VOCABULARY_SQL = f"WITH {_model_ctes()} SELECT DISTINCT word FROM toks"
TOP_WORDS_PER_CLASS_SQL = f"""
WITH {_model_ctes()}
SELECT label, rank, word, n, p FROM (
  SELECT k.label, CAST(row_number() OVER (PARTITION BY k.label ORDER BY k.n DESC, k.word ASC) AS INTEGER) AS rank,
         k.word, k.n, (k.n + 1) / (c.n_tokens + (SELECT v FROM v)) AS p
  FROM counts k JOIN classes c USING (label))
WHERE rank <= 20
"""
TERM_FREQUENCIES_SQL = f"WITH {_doc_tf_cte(TEXTS_SQL)} SELECT doc_id, word, tf FROM tf"
DOCUMENT_CLASS_SCORES_SQL = _scores_sql(TEXTS_SQL)
CLASSIFY_TEXTS_SQL = _best_sql(_scores_sql(TEXTS_SQL))
CLASSIFY_TEXTS_WITH_PRIOR_SQL = _best_sql(_scores_sql(TEXTS_SQL, prior=True))
_HELD_OUT_PAIRS_SQL = f"""
SELECT h.label AS actual, b.predicted FROM ({HELD_OUT_SQL}) h
JOIN ({_best_sql(_scores_sql("SELECT doc_id, text FROM (" + HELD_OUT_SQL + ")", TRAIN_PART))}) b USING (doc_id)
"""
CLASSIFIER_HOLDOUT_ACCURACY_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS hits,
       count(*) - count(*) FILTER (WHERE actual = predicted) AS misses,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE actual = predicted) / count(*) END AS accuracy
FROM ({_HELD_OUT_PAIRS_SQL})
"""
CLASSIFIER_CONFUSION_MATRIX_SQL = f"""
SELECT actual, predicted, count(*) AS n FROM ({_HELD_OUT_PAIRS_SQL}) GROUP BY ALL
"""
CLASSIFIER_CLASS_METRICS_SQL = f"""
WITH p AS ({_HELD_OUT_PAIRS_SQL}),
c AS (SELECT actual AS label FROM p UNION SELECT predicted FROM p),
m AS (SELECT label,
             (SELECT count(*) FROM p WHERE actual = c.label) AS n_actual,
             (SELECT count(*) FROM p WHERE predicted = c.label) AS n_predicted,
             (SELECT count(*) FROM p WHERE actual = c.label AND predicted = c.label) AS true_positives
      FROM c)
SELECT label, n_actual, n_predicted, true_positives,
       CASE WHEN n_predicted > 0 THEN true_positives / n_predicted END AS precision,
       CASE WHEN n_actual > 0 THEN true_positives / n_actual END AS recall,
       CASE WHEN n_actual + n_predicted > 0 THEN 2 * true_positives / (n_actual + n_predicted) END AS f1
FROM m
"""
