"""Session settings and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: AQE re-plans joins and coalesces
# partitions at run time, skewed joins are split, timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "storepulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, stores and stream state.

    It is the one that ``spark.checkpoint.dir`` names, or else the one given
    to ``SparkContext.setCheckpointDir``. On a cluster one of them must be set,
    since every executor has to reach it; in local mode a fresh temporary
    folder is taken when neither is.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not root and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="storepulse-checkpoints-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/storepulse/{purpose}-{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Write a small intermediate table once under the checkpoint folder and
    read it back: the lineage is cut and the table is computed exactly once
    (a reliable RDD checkpoint would compute it twice)."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
