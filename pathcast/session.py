"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings this library relies on: adaptive execution re-plans joins and
# aggregations from runtime sizes (broadcast only what turned out small, split
# skewed partitions), and all day arithmetic happens in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "pathcast.output.dir"
# Version of the layout of written tables and streaming checkpoints; a change
# of layout gets a fresh folder instead of resuming from incompatible state.
LAYOUT_VERSION = "v5"


def build_session(master: str | None = None, app_name: str = "pathcast", **conf) -> SparkSession:
    """Create or reuse a session with the settings above (plus ``conf`` overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a shared file system that
    every executor sees). Only a local-mode session without it gets a private
    folder of its own, so that tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # The context checkpoints into a per-session subfolder of it; tables
        # and stream checkpoints go to the configured folder itself, so a
        # later session finds them and resumes.
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="pathcast-checkpoints-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def output_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Folder under which jobs write their result tables.

    ``pathcast.output.dir`` wins when set; otherwise a ``pathcast-tables``
    folder beside the checkpoints. Tables derived from different source folders
    get different subfolders, so runs over different inputs never mix, and
    every layout version has its own folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        base = checkpoint_dir(spark)
        root = base.rstrip("/") + "/pathcast-tables"
    root = f"{root.rstrip('/')}/{LAYOUT_VERSION}"
    if source_dir is not None:
        tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        root = f"{root}/src-{tag}"
    return root
