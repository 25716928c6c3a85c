"""Declared schemas of the tables this library reads and writes.

Every reader passes one of these to ``spark.read.schema(...)`` so that no job
depends on schema inference, and the day column ``ds`` always stays a string
(partition discovery would otherwise turn ``ds=20260301`` into an integer).
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, D, I = StringType(), LongType(), DoubleType(), IntegerType()

# Raw job log: one row per job-instance snapshot, partitioned by log day.
JOB_INSTANCES = _schema(
    ("project_name", S), ("id", S), ("job_name", S), ("owner_kp", S), ("owner_name", S),
    ("status", S), ("tasks_num", L), ("start_time", L), ("end_time", L), ("source_xml", S),
    ("ds", S),
)

# Job log rows that call the JSON-path function, plus their call count.
JOB_USAGE = _schema(*[(f.name, f.dataType) for f in JOB_INSTANCES.fields[:-1]],
                    ("json_count", L), ("ds", S))

# Catalog snapshot: one row per table, view or partition per snapshot day.
TABLE_META = _schema(("project_name", S), ("name", S), ("type", S), ("raw_meta", S), ("ds", S))

# Columns of the catalog's tables.
TABLE_COLUMNS = _schema(
    ("ds", S), ("project_name", S), ("table_name", S), ("position", I), ("is_partition_key", BooleanType()),
    ("col_name", S), ("col_type", S), ("col_comment", S),
)

# Daily read counts per JSON path.
PATH_READS = _schema(
    ("project_name", S), ("table_name", S), ("col_name", S), ("json_path", S),
    ("json_path_count", L), ("frequency", D), ("ds", S),
)

# Per-job variant of the daily read counts.
JOB_PATH_ACCESS = _schema(("job_id", S), *[(f.name, f.dataType) for f in PATH_READS.fields])

# SQL statements cut out of the job XML.
STATEMENTS = _schema(("project_name", S), ("sql", S), ("ds", S))

# Statements that keep the id of the job they came from.
JOB_STATEMENTS = _schema(("job_id", S), ("project_name", S), ("sql", S), ("ds", S))

# Raw lines of forecaster output files.
PREDICTION_LINES = _schema(("file_name", S), ("line_no", L), ("line", S))

# Labelled training corpus and texts to classify.
TRAINING_TEXTS = _schema(("text_id", L), ("label", S), ("text", S))
TEXTS_TO_CLASSIFY = _schema(("doc_id", L), ("text", S))

# Daily series handed to a forecaster, and binary labels.
SERIES = _schema(("full_json_path", S), ("json_path_count", L), ("ds", S))
LABELS = _schema(("full_json_path", S), ("label", I))

# Saved word model.
MODEL_CLASSES = _schema(("label", S), ("n_tokens", L), ("prior", D))
MODEL_TOTALS = _schema(("total_tokens", L), ("vocab_size", L))
MODEL_LIKELIHOODS = _schema(("label", S), ("word", S), ("n", L), ("p", D))

# Counts and results of the deliveries that a growing word model has learned.
LOADED_WORDS = _schema(("label", S), ("word", S), ("n", L), ("load", I))
LOADED_CLASSES = _schema(("label", S), ("n_tokens", L), ("load", I))
LOAD_RESULTS = _schema(("load", I), ("n_texts", L), ("n_right", L), ("accuracy", D), ("total_tokens", L), ("vocab_size", L))

TABLES = {
    "job_instances": JOB_INSTANCES,
    "table_meta": TABLE_META,
    "path_reads": PATH_READS,
    "prediction_lines": PREDICTION_LINES,
    "training_texts": TRAINING_TEXTS,
    "texts_to_classify": TEXTS_TO_CLASSIFY,
}
