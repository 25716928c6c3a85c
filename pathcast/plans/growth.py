"""A word model that grows with its corpus: every delivery tests the model first and is learned after that."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast import schemas
from pathcast.operators import text_model as tm
from pathcast.plans.classify import corpus
from pathcast.session import output_root
from pathcast.sources import fs
from pathcast.sources.model_store import save_model
from pathcast.sources.sinks import append_load, read_loads


def stored_model(spark: SparkSession, root: str, before: int | None = None) -> tm.WordModel:
    """The model of the stored deliveries, or of those numbered below ``before``, from their word counts.

    The classes, which are few, and the totals are read at once; the likelihoods are not.
    """
    earlier = F.lit(True) if before is None else F.col("load") < before
    counts = (read_loads(spark, f"{root}/words", schemas.LOADED_WORDS).where(earlier)
              .groupBy("label", "word").agg(F.sum("n").alias("n")))
    classes = tm.class_priors(read_loads(spark, f"{root}/sizes", schemas.LOADED_CLASSES).where(earlier)
                              .groupBy("label").agg(F.sum("n_tokens").alias("n_tokens")))
    classes = spark.createDataFrame(classes.collect(), schemas.MODEL_CLASSES)
    totals = spark.createDataFrame(tm.corpus_totals(classes, counts).collect(), schemas.MODEL_TOTALS)
    return tm.WordModel(classes, totals, tm.word_likelihoods(counts, classes, totals))


def learn_delivery(texts: DataFrame, delivery: int, root: str) -> None:
    """Classify the labelled ``texts`` of a delivery with what came before it, then add them to corpus and model.

    ``texts`` has ``text_id`` (unique), ``label`` and ``text``. Under ``root``,
    ``corpus`` keeps the texts of each delivery, ``words`` and ``sizes`` its
    counts, ``progress`` its result and ``model`` the model of all deliveries.
    Only the new texts are tokenized: the counts of earlier ones are added up.
    A delivery that comes again replaces its own rows, so that it changes
    nothing, and the model changes over only when the new one is complete.
    """
    spark = texts.sparkSession
    append_load(texts.select(*schemas.TRAINING_TEXTS.names), f"{root}/corpus", delivery)
    texts = spark.read.schema(schemas.TRAINING_TEXTS).parquet(f"{root}/corpus/load={delivery}")
    append_load(tm.word_counts(texts), f"{root}/words", delivery)
    append_load(tm.class_token_counts(texts), f"{root}/sizes", delivery)

    known = stored_model(spark, root, before=delivery)
    docs = texts.select(F.col("text_id").alias("doc_id"), "text")
    tested = texts.join(tm.best_class(docs, known).select(F.col("doc_id").alias("text_id"), "predicted"), "text_id", "left")
    taught = F.lit(known.totals.first()["total_tokens"] > 0)
    right = F.when(taught, F.count_if(F.col("predicted").eqNullSafe(F.col("label"))))
    grown = stored_model(spark, root, before=delivery + 1)
    progress = (tested.agg(F.count(F.lit(1)).alias("n_texts"), right.alias("n_right")).where("n_texts > 0")
                .withColumn("accuracy", F.col("n_right") / F.col("n_texts")).crossJoin(grown.totals))
    append_load(progress, f"{root}/progress", delivery)
    later = any(int(name.removeprefix("load=")) > delivery for name in fs.list_dirs(spark, f"{root}/words"))
    save_model(stored_model(spark, root) if later else grown, f"{root}/model")


def grow_text_classifier(spark: SparkSession, source_dir: str, n_deliveries: int = 10,
                         out_dir: str | None = None) -> DataFrame:
    """Accuracy on each delivery of the training texts before learning it, and the size of the corpus after.

    A text belongs to the delivery ``text_id`` modulo ``n_deliveries``. Deliveries
    without texts have no row; ``n_right`` and ``accuracy`` are null as long as
    nothing has been learned.
    """
    root = f"{out_dir or output_root(spark, source_dir)}/growing_classifier"
    for delivery in range(n_deliveries):
        part = F.pmod("text_id", F.lit(n_deliveries)) == delivery
        learn_delivery(corpus(spark, source_dir).where(part), delivery, root)
    return read_loads(spark, f"{root}/progress", schemas.LOAD_RESULTS).withColumnRenamed("load", "delivery")
