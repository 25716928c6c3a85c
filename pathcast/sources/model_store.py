"""Saving and loading the word model as three Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pathcast import schemas
from pathcast.operators.text_model import (
    WordModel,
    class_priors,
    class_token_counts,
    corpus_totals,
    word_counts,
    word_likelihoods,
)
from pathcast.session import checkpoint_dir
from pathcast.sources import fs
from pathcast.sources.sinks import materialize


CURRENT = "_CURRENT"


def _current(spark: SparkSession, path: str) -> tuple[str, str] | None:
    """Folder and corpus fingerprint of the model in use under ``path``."""
    name, _, stamp = (fs.read_text(spark, f"{path}/{CURRENT}") or "").partition("\n")
    return (f"{path}/{name}", stamp) if name else None


def has_model(spark: SparkSession, path: str) -> bool:
    """Whether a complete model was saved under ``path``."""
    return _current(spark, path) is not None


def save_model(model: WordModel, path: str) -> WordModel:
    """Write ``classes``, ``totals`` and ``likelihoods`` as a new version under ``path``.

    The version becomes the current one only when it is complete, so readers
    see the old or the new model and never a mixture. Earlier versions stay.
    """
    version = f"version-{uuid.uuid4().hex}"
    saved = WordModel(*[materialize(getattr(model, part), f"{path}/{version}/{part}")
                        for part in ("classes", "totals", "likelihoods")])
    fs.write_text(model.classes.sparkSession, f"{path}/{CURRENT}", version)
    return saved


def _fingerprint(corpus: DataFrame) -> str | None:
    """Fingerprint of the corpus plan and its input files; None when it reads no files."""
    import hashlib
    import re

    files = corpus.inputFiles()
    if not files:
        return None
    plan = corpus._jdf.queryExecution().optimizedPlan().toString()
    plan = re.sub(r"#\d+L?", "", plan)          # expression ids differ between sessions
    return fs.fingerprint(corpus.sparkSession, files) + hashlib.sha1(plan.encode("utf-8")).hexdigest()


def train_and_save(corpus: DataFrame, path: str, text_col: str = "text", reuse: bool = False) -> WordModel:
    """Train on a ``label, text`` corpus and save the model under ``path``.

    The (label, word) counts are checkpointed to the shared checkpoint folder
    once, and each saved table is built from the ones saved before it, so
    the corpus is tokenized twice (token counts and class sizes) and never
    again for the vocabulary or the likelihoods.

    With ``reuse`` a model saved earlier from the same corpus (same input
    files, sizes and modification times, and the same plan) is loaded
    instead of trained again; otherwise the new model takes the place of an
    earlier one once it is complete.
    """
    spark = corpus.sparkSession
    stamp = _fingerprint(corpus)
    current = _current(spark, path)
    if reuse and stamp is not None and current is not None and current[1] == stamp:
        return load_model(spark, path)
    version = f"version-{uuid.uuid4().hex}"
    checkpoint_dir(spark)
    counts = word_counts(corpus, text_col).checkpoint()
    classes = materialize(class_priors(class_token_counts(corpus, text_col)), f"{path}/{version}/classes")
    totals = materialize(corpus_totals(classes, counts), f"{path}/{version}/totals")
    likelihoods = materialize(word_likelihoods(counts, classes, totals), f"{path}/{version}/likelihoods")
    fs.write_text(spark, f"{path}/{CURRENT}", f"{version}\n{stamp or ''}")
    return WordModel(classes, totals, likelihoods)


def load_model(spark: SparkSession, path: str, classes: Sequence[str] | None = None) -> WordModel:
    """Read a saved model; ``classes`` restricts it to some labels while ``V`` stays as trained."""
    current = _current(spark, path)
    if current is None:
        raise FileNotFoundError(f"no complete model under {path}")
    path = current[0]
    c = spark.read.schema(schemas.MODEL_CLASSES).parquet(f"{path}/classes")
    t = spark.read.schema(schemas.MODEL_TOTALS).parquet(f"{path}/totals")
    lk = spark.read.schema(schemas.MODEL_LIKELIHOODS).parquet(f"{path}/likelihoods")
    if classes is not None:
        c = c.where(c.label.isin(*classes))
        lk = lk.where(lk.label.isin(*classes))
    return WordModel(c, t, lk)
