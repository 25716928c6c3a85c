"""Approximate profiles of very large read tables: one pass, bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast import KEY
from pathcast.functions.keys import full_json_path

COUNT = "json_path_count"


def approx_daily_distinct_paths(trimmed_reads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per day (null parts compare equal)."""
    return (trimmed_reads.groupBy("ds")
            .agg(F.approx_count_distinct(F.struct(*KEY), rsd).cast("double").alias("est_paths")))


def approx_path_count_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day, p50, p90 and p99 of per-path counts; each is a value that occurs that day.

    ``percentile_approx`` keeps a mergeable summary per day, so the rank error
    is at most ``n / accuracy`` however large the day is.
    """
    q = F.percentile_approx(COUNT, [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy("ds").agg(q.alias("_q"))
            .select("ds", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_top_paths(clean: DataFrame, report_share: float = 0.004) -> DataFrame:
    """Paths whose share of all reads is at least ``report_share``, with their read totals.

    Per-path totals come from one aggregation with map-side combining; the
    grand total is a scalar subquery over the same aggregate, which Spark
    plans as a reuse of its exchange, so the large table is read once. The
    totals are exact, which is within any error bound; the default share sits
    between 0.25% (never reported) and 0.5% (always reported).
    """
    fjp = full_json_path()
    totals = (clean.where(fjp.isNotNull()).groupBy(fjp.alias("full_json_path"))
              .agg(F.sum(COUNT).alias("t")))
    grand = totals.agg(F.sum("t")).scalar()
    return totals.where(F.col("t") >= grand * report_share) \
        .select("full_json_path", F.col("t").cast("double").alias("est_reads"))
