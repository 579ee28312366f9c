"""A stored summary table updated by merges, with a log of what was merged.

Without a transactional table format, each merge writes a new version
directory ``v<N>`` holding the full summary (``summary/``) and one row for
each batch merged so far (``tags/``: its tag, its number, and how many keys it
inserted and updated). A version is complete
once its ``tags/_SUCCESS`` exists; readers take the highest complete one.
Writing version N+1 never touches version N, so a failed merge leaves the
previous state readable, and re-running a merge for the same version number
rewrites the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.sources.paths import hadoop_path


BATCH_DDL = "tag string, batch bigint, inserted bigint, updated bigint"


def _version_dir(store_dir: str, version: int) -> str:
    return f"{store_dir.rstrip('/')}/v{version:010d}"


def latest_version(spark: SparkSession, store_dir: str) -> int | None:
    """Highest complete version number, or None for an empty store."""
    hpath, fs = hadoop_path(spark, store_dir)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    best = None
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (name.startswith("v") and name[1:].isdigit()):
            continue
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "tags/_SUCCESS")
        if fs.exists(marker):
            number = int(name[1:])
            best = number if best is None or number > best else best
    return best


def next_version(spark: SparkSession, store_dir: str) -> int:
    """Number that the next merge writes."""
    version = latest_version(spark, store_dir)
    return 0 if version is None else version + 1


def read_summary(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The current summary, or None for an empty store."""
    version = latest_version(spark, store_dir)
    if version is None:
        return None
    return spark.read.parquet(f"{_version_dir(store_dir, version)}/summary")


def read_version(spark: SparkSession, store_dir: str, version: int) -> DataFrame:
    """The summary as of one version that is known to be complete."""
    return spark.read.parquet(f"{_version_dir(store_dir, version)}/summary")


def merged_batches(spark: SparkSession, store_dir: str) -> DataFrame:
    """(tag, batch, inserted, updated) of every batch merged into the current version."""
    version = latest_version(spark, store_dir)
    if version is None:
        return spark.createDataFrame([], BATCH_DDL)
    return spark.read.schema(BATCH_DDL).parquet(f"{_version_dir(store_dir, version)}/tags")


def merged_tags(spark: SparkSession, store_dir: str) -> set[str]:
    """Tags merged into the current version (one short string a batch)."""
    return {r["tag"] for r in merged_batches(spark, store_dir).select("tag").collect()}


def commit(spark: SparkSession, store_dir: str, summary: DataFrame, tags: DataFrame,
           version: int) -> None:
    """Write ``summary`` and the ``tags`` table as version ``version``; tags last."""
    target = _version_dir(store_dir, version)
    summary.write.mode("overwrite").parquet(f"{target}/summary")
    tags.coalesce(1).write.mode("overwrite").parquet(f"{target}/tags")


def merge_into(spark: SparkSession, store_dir: str, batch_summary: DataFrame, batches: DataFrame | None = None,
               merge=None, version: int | None = None) -> int:
    """Merge ``batch_summary`` into the store and record its ``batches``.

    ``merge`` turns the union of the current summary and the batch summary
    into the new summary (a ``groupBy`` of sums). ``version`` defaults to
    the next number; a stream passes its batch id, which already makes a
    re-run batch rewrite its own version, and records no batches. Returns the
    version written.
    """
    if version is None:
        version = next_version(spark, store_dir)
    added = spark.createDataFrame([], BATCH_DDL) if batches is None else batches
    if version > 0:
        previous = _version_dir(store_dir, version - 1)
        current = spark.read.parquet(f"{previous}/summary")
        tags = spark.read.schema(BATCH_DDL).parquet(f"{previous}/tags").unionByName(added)
        combined = current.unionByName(batch_summary.select(*current.columns))
    else:
        tags = added
        combined = batch_summary
    commit(spark, store_dir, merge(combined), tags, version)
    return version


def drop_version(spark: SparkSession, store_dir: str, version: int) -> None:
    """Delete one version directory. Callers pass only versions they wrote
    themselves in the same run."""
    hpath, fs = hadoop_path(spark, _version_dir(store_dir, version))
    if fs.exists(hpath):
        fs.delete(hpath, True)


def replace_version(spark: SparkSession, store_dir: str, summary: DataFrame, version: int) -> None:
    """Write ``summary`` as version ``version`` with no tags (a stream's
    full result for one batch)."""
    commit(spark, store_dir, summary, spark.createDataFrame([], BATCH_DDL), version)


class RunVersions:
    """Versions written by one running stream; all but the newest two are
    removed as new ones land, so the store's listing stays short. Versions
    from earlier runs are left alone."""

    def __init__(self, spark: SparkSession, store_dir: str, keep: int = 2):
        self.spark, self.store_dir, self.keep = spark, store_dir, keep
        self.written: list[int] = []

    def check(self, version: int) -> None:
        """Refuse a run whose first version lies behind the store's: readers would never see it."""
        if not self.written and (latest_version(self.spark, self.store_dir) or 0) > version:
            raise ValueError(f"{self.store_dir} holds the state of another checkpoint; start with a new folder")

    def wrote(self, version: int) -> None:
        if version not in self.written:
            self.written.append(version)
        while len(self.written) > self.keep:
            drop_version(self.spark, self.store_dir, self.written.pop(0))
