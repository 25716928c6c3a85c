"""Text inputs: a labelled corpus in one folder per class, and separator-joined records."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pathcast.sources import fs

log = logging.getLogger(__name__)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``text`` rows: each line of the files in ``folder``, with a line feed at its end."""
    return spark.read.text(folder).select(F.concat("value", F.lit("\n")).alias("text"))


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line`` rows of the text files in ``folder``; only a line feed ends a line."""
    return spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def read_labeled_text(spark: SparkSession, parent: str, classes: Sequence[str]) -> DataFrame:
    """``label, text`` rows: one row per line in the files of ``<parent>/<class>``, labelled by the class.

    Each line keeps an end, so the tokenizer sees it as it stands in the file,
    empty ones included, and a large file is read in several tasks. A missing
    class folder is reported and skipped.
    """
    frames = []
    for label in classes:
        folder = f"{parent.rstrip('/')}/{label}"
        if not fs.exists(spark, folder):
            log.warning("class folder %s does not exist; skipped", folder)
            continue
        frames.append(read_text_lines(spark, folder).select(F.lit(label).alias("label"), "text"))
    if not frames:
        return spark.createDataFrame([], "label string, text string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "^^") -> DataFrame:
    """Typed rows from lines of ``sep``-joined fields.

    Every line must have exactly as many fields as ``schema``; a line with
    another count, or a field that does not convert to its type, fails the
    job (ANSI casts), rather than being read as nulls.
    """
    import re

    n = len(schema.fields)
    parts = F.split(F.col("value"), re.escape(sep), -1)
    checked = spark.read.text(path).select(parts.alias("_f")).where(
        F.assert_true(F.size("_f") == n, F.lit(f"a line does not have {n} fields")).isNull())
    return checked.select(*[F.col("_f")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
