"""A logistic model of whether a JSON path is worth caching on the next day, learned from daily series."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.functions.days import day_array, days_between
from pathcast.operators.evaluate import COUNT, MIN_CACHE_COUNT

# Days before the forecast day that the model looks at: four weeks.
HISTORY_DAYS = 28
MAX_ITERATIONS = 50


def daily_labels(series: DataFrame, start: str, end: str, min_count: int = MIN_CACHE_COUNT) -> DataFrame:
    """One row per path: ``labels``, for each day from start to end 1.0 if it was read ``min_count`` times, else 0.0.

    ``series`` has ``full_json_path``, ``json_path_count`` and ``ds``. A path's
    array is as long as the period, whatever the number of its rows.
    """
    totals = series.where("full_json_path is not null").groupBy("full_json_path", "ds").agg(F.sum(COUNT).alias("reads"))
    read = totals.groupBy("full_json_path").agg(
        F.collect_set(F.when(F.col("reads") >= min_count, F.col("ds"))).alias("days"))
    labels = F.transform(day_array(start, end), lambda day: F.array_contains("days", day).cast("double"))
    return read.select("full_json_path", labels.alias("labels"))


def _described(rows: DataFrame, day: Column) -> DataFrame:
    """Add what is known before the day at index ``day``: the last two labels and the shares of recent days."""
    recent = F.slice("labels", day - HISTORY_DAYS + 1, F.lit(HISTORY_DAYS))

    def share(ages: range) -> Column:
        total = F.lit(0.0)
        for age in ages:
            total = total + F.get("recent", F.lit(HISTORY_DAYS - age))
        return total / len(ages)

    parts = [share(range(1, 2)), share(range(2, 3)), share(range(1, 8)), share(range(1, HISTORY_DAYS + 1)),
             share(range(7, HISTORY_DAYS + 1, 7))]
    return rows.withColumn("recent", recent).withColumn("features", array_to_vector(F.array(*parts)))


def train_forecaster(labels: DataFrame, start: str, end: str) -> LogisticRegressionModel | None:
    """Learn from every path and day that has four weeks of history; None without such rows."""
    n_days = len(days_between(start, end))
    if n_days <= HISTORY_DAYS or labels.isEmpty():
        return None
    days = F.explode(F.sequence(F.lit(HISTORY_DAYS), F.lit(n_days - 1)))
    examples = _described(labels.select("labels", days.alias("day")), F.col("day"))
    examples = examples.select("features", F.get("labels", F.col("day")).alias("label"))
    model = LogisticRegression(maxIter=MAX_ITERATIONS).fit(examples)
    # The training summary holds the session, which cannot go to the tasks once a job has observed a table.
    model._java_obj.setSummary(labels.sparkSession.sparkContext._jvm.scala.Option.empty())
    return model


def forecast(model: LogisticRegressionModel, labels: DataFrame, start: str, end: str) -> DataFrame:
    """``full_json_path, predicted`` for the day after ``end``: 1 from a probability of one half, else 0."""
    rows = _described(labels, F.lit(len(days_between(start, end))))
    likely = F.round(vector_to_array("probability")[1], 9) >= 0.5
    return model.transform(rows).select("full_json_path", likely.cast("int").alias("predicted"))
