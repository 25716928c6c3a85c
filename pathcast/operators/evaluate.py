"""Worth-caching labels, forecast scoring and label statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast import KEY
from pathcast.functions.days import day_array, next_day, previous_day
from pathcast.functions.keys import full_json_path, key_has_null
from pathcast.sources.tables import in_days

COUNT = "json_path_count"
MIN_CACHE_COUNT = 2   # a path is worth caching on a day it is read at least twice


def cache_labels(series: DataFrame, min_count: int = MIN_CACHE_COUNT) -> DataFrame:
    """Adds ``label`` = 1 when the day's count is at least ``min_count``."""
    return series.withColumn("label", (F.col(COUNT) >= min_count).cast("int"))


def holdout_split(series: DataFrame, end: str, min_count: int = MIN_CACHE_COUNT):
    """Split a series at ``end``: earlier days are history, ``end`` becomes labels."""
    history = series.where(F.col("ds") < end)
    labels = cache_labels(series.where(F.col("ds") == end), min_count).select("full_json_path", "label")
    return history, labels


def prediction_accuracy(actual: DataFrame, predicted: DataFrame, keys: Sequence[str],
                        strict: bool = True) -> DataFrame:
    """Hits, misses and accuracy of predicted against actual labels joined by key.

    With ``strict`` a key that is missing on either side, or repeated, makes
    the result fail instead of being silently skipped. Empty input gives a
    null accuracy. The checks are aggregates over the full outer join, so
    the optimizer cannot narrow the join before they are evaluated.
    """
    a = actual.select(*keys, F.col("label").alias("actual"), F.lit(1).alias("_a"))
    p = predicted.select(*keys, F.col("label").alias("predicted"), F.lit(1).alias("_p"))
    joined = a.join(p, list(keys), "full_outer")
    both = F.col("_a").isNotNull() & F.col("_p").isNotNull()
    stats = joined.agg(
        F.count_if(both).alias("n"),
        F.count_if(both & (F.col("actual") == F.col("predicted"))).alias("hits"),
        F.count_if(~both).alias("_unmatched"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).alias("_repeated"))
    n = F.col("n")
    if strict:
        bad = (F.col("_unmatched") > 0) | (F.col("_repeated") > 0)
        n = F.when(bad, F.raise_error(F.lit("actual and predicted keys differ or repeat"))).otherwise(n)
    return stats.select(n.cast("long").alias("n"), "hits", (F.col("n") - F.col("hits")).alias("misses"),
                        F.try_divide(F.col("hits"), F.col("n")).alias("accuracy"))


def label_balance(labels: DataFrame, label_col: str = "label") -> DataFrame:
    """Counts and share of positive (worth caching) labels."""
    return (labels.agg(F.count_if(F.col(label_col) == 1).alias("n_cacheable"),
                       F.count_if(F.col(label_col) != 1).alias("n_not_cacheable"))
            .withColumn("cacheable_ratio",
                        F.try_divide(F.col("n_cacheable"), F.col("n_cacheable") + F.col("n_not_cacheable"))))


def daily_path_totals(clean: DataFrame, start: str, end: str) -> DataFrame:
    """Per ``full_json_path`` and day: summed counts of keys without null parts."""
    return (clean.where(in_days(start, end) & ~key_has_null())
            .groupBy(full_json_path().alias("full_json_path"), "ds")
            .agg(F.sum(COUNT).cast("long").alias(COUNT)))


def previous_day_forecast_accuracy(clean: DataFrame, start: str, end: str,
                                   min_count: int = MIN_CACHE_COUNT) -> DataFrame:
    """Accuracy, day by day, of predicting each key's label from its previous day's label.

    The universe is every key without null parts read in the span; missing
    key-days count 0. Only positive key-days are materialised: on day d the
    misses are the keys whose label flips, |P(d)| + |P(d-1)| - 2|P(d) and P(d-1)|,
    so the work is proportional to the positive rows, not keys x days.
    """
    rows = clean.where(in_days(start, end) & ~key_has_null())
    universe = rows.select(*KEY).distinct().agg(F.count(F.lit(1))).scalar()
    positive = rows.where(F.col(COUNT) >= min_count).select(*KEY, "ds")
    # Each positive key-day contributes to its own day and to the next one.
    prev_day = Window.partitionBy(*KEY).orderBy("ds")
    marked = positive.withColumn("_prev", F.lag("ds").over(prev_day))
    both = F.col("_prev") == previous_day("ds")
    events = (marked.select("ds", F.lit(1).alias("pos_today"), F.lit(0).alias("pos_yesterday"),
                            F.when(both, 1).otherwise(0).alias("pos_both"))
              .unionByName(positive.select(next_day("ds").alias("ds"), F.lit(0).alias("pos_today"),
                                           F.lit(1).alias("pos_yesterday"), F.lit(0).alias("pos_both"))))
    per_day = events.groupBy("ds").agg(F.sum("pos_today").alias("p_today"),
                                       F.sum("pos_yesterday").alias("p_yesterday"),
                                       F.sum("pos_both").alias("p_both"))
    days = rows.sparkSession.range(1).select(F.explode(day_array(start, end)).alias("ds")) \
        .where(F.col("ds") > start)
    flips = F.col("p_today") + F.col("p_yesterday") - 2 * F.col("p_both")
    # The universe size is a scalar subquery; it is projected once and reused.
    counted = (days.join(per_day, "ds", "left").na.fill(0, ["p_today", "p_yesterday", "p_both"])
               .select("ds", universe.alias("n"), flips.alias("_flips"), "p_today"))
    return counted.select("ds", "n", (F.col("n") - F.col("_flips")).alias("hits"),
                          F.try_divide(F.col("n") - F.col("_flips"), F.col("n")).alias("accuracy"),
                          F.col("p_today").cast("long").alias("n_cacheable"))


def label_stability(clean: DataFrame, start: str, end: str, min_count: int = MIN_CACHE_COUNT) -> DataFrame:
    """Per path: days worth caching, label changes between consecutive days, first positive day.

    Days without reads count 0. Changes are counted at the edges of each run
    of consecutive positive days inside the span, from the positive days alone.
    """
    daily = daily_path_totals(clean, start, end)
    pos = F.col(COUNT) >= min_count
    ordered = Window.partitionBy("full_json_path").orderBy("ds")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(1, Window.unboundedFollowing)
    marked = daily.select(
        "full_json_path", "ds", pos.alias("pos"),
        F.last(F.when(pos, F.col("ds")), ignorenulls=True).over(before).alias("_prev"),
        F.first(F.when(pos, F.col("ds")), ignorenulls=True).over(after).alias("_next"))
    run_start = F.col("pos") & (F.col("_prev").isNull() | (F.col("_prev") != previous_day("ds")))
    run_end = F.col("pos") & (F.col("_next").isNull() | (F.col("_next") != next_day("ds")))
    return (marked.groupBy("full_json_path")
            .agg(F.count_if("pos").alias("n_positive"),
                 (F.count_if(run_start & (F.col("ds") > start))
                  + F.count_if(run_end & (F.col("ds") < end))).alias("n_flips"),
                 F.min(F.when(F.col("pos"), F.col("ds"))).alias("first_positive_ds")))


def cacheable_path_candidates(clean: DataFrame, start: str, end: str, min_days: int,
                              min_count: int = MIN_CACHE_COUNT) -> DataFrame:
    """Paths read at least ``min_count`` times on at least ``min_days`` days of the window."""
    daily = daily_path_totals(clean, start, end)
    return (daily.groupBy("full_json_path")
            .agg(F.count_if(F.col(COUNT) >= min_count).alias("n_positive_days"),
                 F.sum(COUNT).cast("long").alias("total_reads"))
            .where(F.col("n_positive_days") >= min_days))


def parse_prediction_lines(lines: DataFrame):
    """Split raw ``path^^label`` lines into valid prediction rows and quarantined lines.

    One trailing carriage return is dropped, then the line is split at every
    ``^^`` keeping empty fields. Valid: exactly two fields, a non-empty path
    and a label of exactly ``0`` or ``1``. Returns ``(valid, quarantine)``;
    ``quarantine`` keeps ``file_name``, ``line_no``, ``line`` and a ``reason``.
    """
    body = F.regexp_replace("line", r"\r\z", "")
    parts = F.split(body, r"\^\^", -1)
    with_parts = lines.select("file_name", "line_no", "line", parts.alias("_f"))
    n = F.size("_f")
    path, label = F.col("_f")[0], F.try_element_at("_f", F.lit(2))
    reason = (F.when(n != 2, F.lit("field_count"))
              .when(path == "", F.lit("empty_path"))
              .when(~label.isin("0", "1"), F.lit("bad_label")))
    flagged = with_parts.withColumn("reason", reason)
    valid = flagged.where(F.col("reason").isNull()).select(
        "file_name", "line_no", path.alias("full_json_path"), label.cast("int").alias("label"),
        F.regexp_extract("file_name", r"predict_(\d{8})", 1).alias("ds"))
    quarantine = flagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return valid, quarantine


def prediction_file_counts(lines: DataFrame) -> DataFrame:
    """Valid and quarantined lines per forecaster file."""
    valid, quarantine = parse_prediction_lines(lines)
    return (valid.select("file_name", F.lit(1).alias("v"), F.lit(0).alias("q"))
            .unionByName(quarantine.select("file_name", F.lit(0).alias("v"), F.lit(1).alias("q")))
            .groupBy("file_name").agg(F.sum("v").alias("n_valid"), F.sum("q").alias("n_quarantined")))


def compare_predictions(valid: DataFrame, clean: DataFrame, known_start: str, known_end: str,
                        min_count: int = MIN_CACHE_COUNT):
    """Predictions paired with the actual label of their day.

    A (day, path) predicted with conflicting labels is left out; repeats with
    one label count once. A prediction is compared when its path was read in
    ``known_start..known_end`` or on the forecast day itself. Returns
    ``(compared, unmatched, conflicting)``; ``compared`` has ``ds``,
    ``full_json_path``, ``predicted`` and ``actual``.
    """
    per_key = (valid.groupBy("ds", "full_json_path")
               .agg(F.min("label").alias("lo"), F.max("label").alias("hi")))
    conflicting = per_key.where(F.col("lo") != F.col("hi")).select("ds", "full_json_path")
    single = per_key.where(F.col("lo") == F.col("hi")).select(
        "ds", "full_json_path", F.col("lo").alias("predicted"))
    fjp = full_json_path()
    actual = (clean.where(fjp.isNotNull())
              .groupBy(fjp.alias("full_json_path"), "ds").agg(F.sum(COUNT).alias("_count")))
    known = (clean.where(in_days(known_start, known_end) & fjp.isNotNull())
             .select(fjp.alias("full_json_path")).distinct().withColumn("_known", F.lit(True)))
    joined = (single.join(actual, ["full_json_path", "ds"], "left")
              .join(known, ["full_json_path"], "left"))
    is_compared = F.coalesce(F.col("_known"), F.lit(False)) | F.col("_count").isNotNull()
    compared = joined.where(is_compared).select(
        "ds", "full_json_path", "predicted",
        (F.coalesce(F.col("_count"), F.lit(0)) >= min_count).cast("int").alias("actual"))
    unmatched = joined.where(~is_compared).select("ds", "full_json_path", "predicted")
    return compared, unmatched, conflicting


def actual_counts(clean: DataFrame, days: Sequence[str], known_start: str, known_end: str) -> DataFrame:
    """``full_json_path, json_path_count, ds``: on each of ``days``, every path read then or in the known period.

    Paths that were not read that day have a count of 0.
    """
    reads = clean.where(full_json_path().isNotNull()).select(full_json_path().alias("full_json_path"), F.col(COUNT), "ds")
    known = (reads.where(in_days(known_start, known_end)).select("full_json_path").distinct()
             .select("full_json_path", F.lit(0).cast("long").alias(COUNT), F.explode(F.array(*map(F.lit, days))).alias("ds")))
    return (known.unionByName(reads.where(F.col("ds").isin(*days)))
            .groupBy("full_json_path", "ds").agg(F.sum(COUNT).alias(COUNT)).select("full_json_path", COUNT, "ds"))


def score_prediction_files(lines: DataFrame, actual: DataFrame, min_count: int = MIN_CACHE_COUNT) -> DataFrame:
    """Score each forecaster file against the actual counts, with every line accounted for.

    ``lines`` has ``file_name`` and ``line``, ``actual`` is like ``actual_counts``.
    A line is malformed; or conflicting, if the file gives its path both labels;
    or repeated, for all but one line of a path; or unmatched, if ``actual`` has
    no such path and day; or else compared. Lines are counted per path first, so
    their order does not matter and a file may be of any size.
    """
    valid, quarantine = parse_prediction_lines(lines.withColumn("line_no", F.lit(None).cast("long")))
    paths = (valid.groupBy("file_name", "ds", "full_json_path")
             .agg(F.count(F.lit(1)).alias("lines"), F.min("label").alias("lo"), F.max("label").alias("hi"))
             .join(actual.select("full_json_path", "ds", (F.col(COUNT) >= min_count).cast("int").alias("actual")),
                   ["full_json_path", "ds"], "left"))
    agreed = F.col("lo") == F.col("hi")
    counted = paths.select(
        "file_name", "lines", F.lit(0).alias("malformed"), F.when(agreed, 0).otherwise(F.col("lines")).alias("conflicting"),
        F.when(agreed, F.col("lines") - 1).otherwise(0).alias("repeated"),
        (agreed & F.col("actual").isNull()).cast("int").alias("unmatched"),
        (agreed & F.col("actual").isNotNull()).cast("int").alias("compared"),
        (agreed & F.coalesce(F.col("actual") == F.col("lo"), F.lit(False))).cast("int").alias("hit"))
    none = [F.lit(0).alias(c) for c in ("conflicting", "repeated", "unmatched", "compared", "hit")]
    broken = quarantine.select("file_name", F.lit(1).alias("lines"), F.lit(1).alias("malformed"), *none)
    names = {"lines": "n_lines", "malformed": "n_malformed", "conflicting": "n_conflicting", "repeated": "n_repeated",
             "unmatched": "n_unmatched", "compared": "n", "hit": "hits"}
    return (counted.unionByName(broken).groupBy("file_name")
            .agg(*[F.sum(c).cast("long").alias(name) for c, name in names.items()])
            .withColumn("accuracy", F.try_divide("hits", "n")))


def accuracy_by(compared: DataFrame, *group: str) -> DataFrame:
    """n, hits, misses, accuracy and label balance of compared predictions per group.

    Rows whose ``actual`` is null were not compared: they keep their group, but do not count.
    """
    return (compared.groupBy(*group)
            .agg(F.count("actual").alias("n"),
                 F.count_if(F.col("predicted") == F.col("actual")).alias("hits"),
                 F.count_if(F.col("actual") == 1).alias("n_cacheable"))
            .withColumn("misses", F.col("n") - F.col("hits"))
            .withColumn("accuracy", F.try_divide(F.col("hits"), F.col("n")))
            .withColumn("n_not_cacheable", F.col("n") - F.col("n_cacheable"))
            .withColumn("cacheable_ratio", F.try_divide(F.col("n_cacheable"), F.col("n"))))


def cache_read_coverage(valid: DataFrame, clean: DataFrame, min_count: int = MIN_CACHE_COUNT) -> DataFrame:
    """Share of each forecast day's reads that a cache of the paths predicted 1 would have served.

    ``valid`` holds typed predictions; a path also predicted 0 on the day is
    not cached. ``n_unread`` are cached paths nobody read and ``missed_reads``
    the reads of uncached paths worth caching. Every day with a prediction has
    a row; reads of keys with a null part count in the total only.
    """
    cached = valid.groupBy("ds", "full_json_path").agg((F.min("label") == 1).alias("cached"))
    reads = (clean.join(valid.select("ds").distinct(), "ds", "left_semi")
             .groupBy(full_json_path().alias("full_json_path"), "ds").agg(F.sum(COUNT).alias("reads")))
    is_cached, n_reads = F.coalesce("cached", F.lit(False)), F.coalesce("reads", F.lit(0))
    missed = ~is_cached & (n_reads >= min_count) & F.col("full_json_path").isNotNull()
    return (cached.join(reads, ["full_json_path", "ds"], "full_outer")
            .groupBy("ds")
            .agg(F.count_if(is_cached).alias("n_cached"),
                 F.count_if(is_cached & (n_reads == 0)).alias("n_unread"),
                 F.sum(n_reads).alias("total_reads"),
                 F.sum(F.when(is_cached, n_reads).otherwise(0)).alias("served_reads"),
                 F.sum(F.when(missed, n_reads).otherwise(0)).alias("missed_reads"))
            .withColumn("coverage", F.try_divide("served_reads", "total_reads")))


def forecast_labels(clean: DataFrame, start: str, end: str, half_life_days: float = 7.0,
                    min_count: int = MIN_CACHE_COUNT) -> DataFrame:
    """Forecast each path's worth-caching label for the day after ``end``.

    The score is the exponentially weighted share of positive days in
    ``start..end`` (a day is positive when the path was read at least
    ``min_count`` times; unread days count as negative), with weight
    ``0.5 ** (age / half_life_days)`` where ``end`` has age 0. The label is 1
    when the score reaches one half. Only read path-days are touched, and
    the weights' total is a constant of the window.
    """
    from pathcast.functions.days import days_between

    n_days = len(days_between(start, end))
    total_weight = sum(0.5 ** (age / half_life_days) for age in range(n_days))
    daily = daily_path_totals(clean, start, end)
    age = F.datediff(F.to_date(F.lit(end), "yyyyMMdd"), F.to_date("ds", "yyyyMMdd"))
    weight = F.pow(F.lit(0.5), age / F.lit(half_life_days))
    positive = F.col(COUNT) >= min_count
    return (daily.groupBy("full_json_path")
            .agg((F.sum(F.when(positive, weight).otherwise(0.0)) / total_weight).alias("score"))
            .select("full_json_path", next_day(F.lit(end)).alias("ds"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("label")))


def forecast_holdout_accuracy(clean: DataFrame, start: str, end: str, half_life_days: float = 7.0,
                              min_count: int = MIN_CACHE_COUNT) -> DataFrame:
    """Accuracy of ``forecast_labels`` on the day after ``end``, beside the previous-day baseline.

    The compared paths are those the forecast covers (read in the window);
    a path not read on the forecast day has actual label 0. The baseline
    predicts each path's label on ``end`` itself.
    """
    from datetime import timedelta

    from pathcast.functions.days import check_day

    target = (check_day(end) + timedelta(days=1)).strftime("%Y%m%d")
    forecast = forecast_labels(clean, start, end, half_life_days, min_count)
    day_after = daily_path_totals(clean, target, target) \
        .select("full_json_path", (F.col(COUNT) >= min_count).cast("int").alias("actual"))
    last_day = daily_path_totals(clean, end, end) \
        .select("full_json_path", (F.col(COUNT) >= min_count).cast("int").alias("baseline"))
    joined = (forecast.join(day_after, "full_json_path", "left").join(last_day, "full_json_path", "left")
              .na.fill(0, ["actual", "baseline"]))
    return (joined.groupBy("ds")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("label") == F.col("actual")).alias("hits"),
                 F.count_if(F.col("baseline") == F.col("actual")).alias("baseline_hits"),
                 F.count_if(F.col("actual") == 1).alias("n_cacheable"))
            .withColumn("accuracy", F.try_divide(F.col("hits"), F.col("n")))
            .withColumn("baseline_accuracy", F.try_divide(F.col("baseline_hits"), F.col("n"))))
