"""Jobs that apply the text operators to the tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.llm.contamination import contaminated_documents
from pathcast.llm.conversation_repair import repair_report
from pathcast.llm.embedding_links import similar_vectors
from pathcast.llm.language_id import page_languages
from pathcast.llm.ngram_join import similar_documents
from pathcast.llm.packing import pack_documents
from pathcast.llm.pseudonyms import pseudonymized
from pathcast.llm.quality_votes import quality_scores
from pathcast.llm.repeated_spans import without_repeats
from pathcast.llm.secret_scan import secret_report
from pathcast.llm.spelling_variants import spelling_variants
from pathcast.llm.tables import read_table
from pathcast.llm.token_counts import section_token_counts
from pathcast.llm.toxicity import toxicity_scores


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calibrated toxicity score of every document."""
    return toxicity_scores(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, by the votes of its nearest labelled neighbours."""
    return quality_scores(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def word_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    """The common form of every word that is a rare spelling of one."""
    return spelling_variants(read_table(spark, source_dir, "documents"))


def conversation_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Faults of every conversation and its cheapest repair."""
    return repair_report(read_table(spark, source_dir, "conversations"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document cut and packed into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of similar documents, by word five-grams at 0.8."""
    return similar_documents(read_table(spark, source_dir, "documents"))


def section_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_token_counts(read_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is quoted from benchmark items, and from which."""
    found = contaminated_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def secret_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kinds and places of the secrets in every document."""
    return secret_report(read_table(spark, source_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonymized(read_table(spark, source_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's near-duplicate links and group."""
    return similar_vectors(read_table(spark, source_dir, "embeddings"))


def repeated_text_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur twice."""
    return without_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def page_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every web page, from its text, markup, address and host."""
    return page_languages(read_table(spark, source_dir, "pages"), read_table(spark, source_dir, "documents"))
