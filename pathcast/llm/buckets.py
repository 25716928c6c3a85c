"""Hash buckets of a similarity search, cut into tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_tasks(places: DataFrame, block_size: int) -> DataFrame:
    """Deal the members of every bucket that holds two or more nodes to tasks.

    ``places`` has a row (node, size, band, hash) for each bucket (band, hash)
    that a node is in. Of buckets with the same members only the first is kept,
    as it shows the same pairs. A bucket larger than ``block_size`` is cut into
    blocks, and each block and each two blocks become a task: no task grows
    with the bucket.

    Returns (node, band, hash, side, split, bucket): rows of one task share
    ``bucket``, and where ``split`` is set only pairs of unlike ``side`` are due.
    """
    buckets = places.groupBy("band", "hash").agg(
        F.count("*").alias("members"),
        F.sum("size").alias("size"),
        F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"),
    )
    buckets = (
        buckets.where("members > 1")
        .groupBy("members", "who", "size")
        .agg(F.min(F.struct("band", "hash")).alias("first"))
        .select("first.*", F.ceil(F.col("size") / block_size).cast("int").alias("blocks"))
    )
    side = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    return (
        places.join(buckets, ["band", "hash"])
        .select("node", "band", "hash", "blocks", side.alias("side"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node",
            "band",
            "hash",
            "side",
            (F.col("side") != F.col("other")).alias("split"),
            F.xxhash64("band", "hash", F.least("side", "other"), F.greatest("side", "other")).alias("bucket"),
        )
    )
