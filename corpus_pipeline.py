"""Cleaning and packing of a document corpus, stage by stage.

Every stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.llm.contamination import contaminated_documents
from pathcast.llm.ngram_join import similar_documents
from pathcast.llm.packing import pack_documents
from pathcast.llm.pseudonyms import pseudonymized
from pathcast.llm.tables import passing_tables, read_table, staged
from pathcast.llm.toxicity import toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are not predicted toxic."""
    scored = toxicity_scores(docs, read_table(spark, sf_dir, "labels"), keep=tuple(docs.columns))
    return scored.where("predicted = 0").select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row in ``_row``: its place in the files it is read from.

    Documents that don't come straight from files are written first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = staged(docs, "documents")
    files = docs.select(F.col("_metadata.file_path").alias("_file")).distinct().coalesce(1)
    files = staged(files.withColumn("_first", F.monotonically_increasing_id() * 2**40), "files")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    return placed.join(F.broadcast(files), "_file").select(*docs.columns, (F.col("_first") + F.col("_index")).alias("_row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of similar ones, that with the smallest doc_id.

    Each row is a document of its own, also where rows share a doc_id or have none.
    """
    rows = numbered(docs)
    with passing_tables(spark):
        groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text")).where("n_links > 0")
        members = rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "class_id"), "_row")
        members = staged(members, "members")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
        kept = members.groupBy("class_id").agg(first).select("first._row")
        others = staged(members.join(kept, "_row", "left_anti").select("_row"), "repeated", lasting=True)
    # The number of repeated documents grows with the corpus, so they are never broadcast.
    return rows.join(others.hint("merge"), "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that do not quote benchmark items for a twentieth of their words."""
    found = contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"), keep=tuple(docs.columns))
    return found.where("not contaminated").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data; every document stays."""
    return pseudonymized(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
