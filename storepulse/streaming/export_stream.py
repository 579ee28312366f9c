"""Landing-folder streams: category and sentiment reports, and ingestion.

Each micro-batch holds the lines of newly landed files. ``foreachBatch``
handles it as a static DataFrame: rejected lines are numbered and written,
and the batch's mergeable state (counts and exact sums) is merged into a
stored summary whose version number is the batch id. Re-running a batch
after a failure rewrites the same version from the same inputs, so results
are exactly-once. Late files simply arrive in a later batch and count in
full; the final state does not depend on arrival order or batching.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.operators import lines as line_ops
from storepulse.operators.reviews import passes_thresholds, with_mean_polarity
from storepulse.plans import upserts
from storepulse.plans.jobs import rejected_lines
from storepulse.sources import summary_store
from storepulse.sources.export_folder import LINE_BREAK, line_text, relative_file_name
from storepulse.sources.paths import path_exists

# The file source ignores files modified longer than this before the newest
# one, and forgets having read them. The limit lies beyond any modification
# time, so every file is read, once, however old it is.
MAX_FILE_AGE = "1000000d"


def export_line_stream(spark: SparkSession, landing_dir: str,
                       max_files_per_trigger: int | None = None,
                       max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Streaming (file_name, value, block_start) of files under ``landing_dir``."""
    reader = (spark.readStream.option("recursiveFileLookup", "true").option("lineSep", LINE_BREAK)
              .option("maxFileAge", max_file_age))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(landing_dir).select(
        relative_file_name(spark, landing_dir).alias("file_name"), line_text(),
        F.col("_metadata.file_block_start").alias("block_start"))


def _with_row_ids(batch: DataFrame) -> DataFrame:
    return batch.withColumn("row_id", F.monotonically_increasing_id())


# Trigger interval of a continuously running stream.
TRIGGER_INTERVAL = "30 seconds"


def _start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool,
           name: str | None, interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    """Start ``handler`` per micro-batch: once over what has landed
    (``available_now``) or every ``interval``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _write_rejects(lines: DataFrame, state_dir: str, batch_id: int) -> None:
    rejected_lines(lines).write.mode("overwrite").parquet(
        f"{state_dir.rstrip('/')}/rejects/batch_id={batch_id}")


def _summary_handler(spark: SparkSession, state_dir: str, state, merge):
    store = f"{state_dir.rstrip('/')}/summary"
    versions = summary_store.RunVersions(spark, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions.check(batch_id)
        lines = _with_row_ids(batch).persist()
        try:
            _write_rejects(lines, state_dir, batch_id)
            summary_store.merge_into(spark, store, state(lines), merge=merge, version=batch_id)
            versions.wrote(batch_id)
        finally:
            lines.unpersist()
    return handle


def _current_state(spark: SparkSession, state_dir: str, state) -> DataFrame:
    """The stored summary; that of no lines before the first batch."""
    stored = summary_store.read_summary(spark, f"{state_dir.rstrip('/')}/summary")
    return state(spark.createDataFrame([], "file_name string, value string")) if stored is None else stored


def start_category_report_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                                 checkpoint_dir: str, available_now: bool = True,
                                 max_files_per_trigger: int | None = None,
                                 name: str | None = None) -> StreamingQuery:
    """Keep the category price summary current as export files land."""
    handler = _summary_handler(spark, state_dir, upserts.category_state, upserts.merge_category_state)
    return _start(export_line_stream(spark, landing_dir, max_files_per_trigger), handler,
                  checkpoint_dir, available_now, name)


def current_category_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """(category, free_apps, paid_apps, avg_paid_price) as of the last batch."""
    state = _current_state(spark, state_dir, upserts.category_state)
    return upserts.category_view(state).select("category", "free_apps", "paid_apps", "avg_paid_price")


def start_sentiment_report_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                                  checkpoint_dir: str, available_now: bool = True,
                                  max_files_per_trigger: int | None = None,
                                  name: str | None = None) -> StreamingQuery:
    """Keep per-app review state (with each app's category) current as app
    and review export files land in one folder."""
    handler = _summary_handler(spark, state_dir, upserts.review_state, upserts.merge_review_state)
    return _start(export_line_stream(spark, landing_dir, max_files_per_trigger), handler,
                  checkpoint_dir, available_now, name)


def current_sentiment_report(spark: SparkSession, state_dir: str, min_reviews: int = 50,
                             min_polarity: str | Decimal = "0.3") -> DataFrame:
    """(app, category, valid_reviews, avg_polarity) as of the last batch."""
    state = _current_state(spark, state_dir, upserts.review_state)
    passing = state.filter(F.col("category").isNotNull()
                           & passes_thresholds(min_reviews, min_polarity))
    return with_mean_polarity(passing).select("app", "category", "valid_reviews", "avg_polarity")


INGESTED_TABLES = ("apps", "reviews", "rejects")


def start_ingest_stream(spark: SparkSession, landing_dir: str, tables_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Append each batch's app lines, review lines and rejects to three
    parquet tables, each row with its source ``file_name``. A batch writes
    its own ``batch_id=`` partition, so a re-run batch replaces itself."""
    root = tables_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _with_row_ids(batch).persist()
        try:
            keyed = lines.select("file_name", "value")
            line_ops.ingest_app_lines(keyed).write.mode("overwrite").parquet(
                f"{root}/apps/batch_id={batch_id}")
            line_ops.ingest_review_lines(keyed).write.mode("overwrite").parquet(
                f"{root}/reviews/batch_id={batch_id}")
            rejected_lines(lines).write.mode("overwrite").parquet(
                f"{root}/rejects/batch_id={batch_id}")
        finally:
            lines.unpersist()

    return _start(export_line_stream(spark, landing_dir, max_files_per_trigger), handle,
                  checkpoint_dir, available_now, name)


def ingested_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(written_table, row_count) of the ingested tables."""
    root = tables_dir.rstrip("/")

    def rows(table: str) -> DataFrame:
        path = f"{root}/{table}"
        return spark.read.parquet(path) if path_exists(spark, path) else spark.range(0)

    parts = [rows(t).groupBy().count().select(
        F.lit(t).alias("written_table"), F.col("count").alias("row_count")) for t in INGESTED_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
