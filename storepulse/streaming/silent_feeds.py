"""Alerts for feeds that stop landing files.

Of each feed the stream keeps the runs of time in which it was never silent for
long. A batch adds its landings to them, whatever their order. An alert is
raised in the first batch in which another feed's files show that the silence
has lasted too long, and closed in the batch in which the feed's files return.

Runs are stored under the batch's number, and so are the alerts that the batch
raised or closed. A batch that is run again after a failure writes the same
ones again, so none is lost and none is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.operators.landing import landing_runs, merge_runs, silences
from storepulse.schemas import EXPORT_LINE_SCHEMA
from storepulse.sources import summary_store
from storepulse.sources.paths import path_exists
from storepulse.streaming.export_stream import MAX_FILE_AGE, _start

WEEK_S = 7 * 24 * 3600
RUN_DDL = "feed string, run_start timestamp, run_end timestamp"
ALERT_DDL = "event string, feed string, silent_from timestamp, silent_until timestamp"


def _store(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/runs"


def _alerts_dir(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/alerts"


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Silences that began or ended between two states, as ``raised`` and ``closed`` alerts."""
    known = before.select(F.col("feed").alias("of"), F.col("silent_from").alias("since"), F.col("silent_until").isNull().alias("open"))
    same = after["feed"].eqNullSafe(known["of"]) & (after["silent_from"] == known["since"])
    event = (F.when(F.col("silent_until").isNull() & F.col("open").isNull(), "raised")
             .when(F.col("silent_until").isNotNull() & F.coalesce("open", F.lit(True)), "closed"))
    return after.join(known, same, "left").select(event.alias("event"), "feed", "silent_from", "silent_until").where("event is not null")


def start_silent_feed_stream(spark: SparkSession, source: str, state_dir: str, checkpoint_dir: str,
                             max_silence_s: int = WEEK_S, available_now: bool = True,
                             max_files_per_trigger: int | None = None, name: str | None = None) -> StreamingQuery:
    """Watch the landings (file_name, arrived_at) in parquet files that keep coming to the folder ``source``."""
    schema = [f for f in EXPORT_LINE_SCHEMA if f.name in ("file_name", "arrived_at")]
    reader = spark.readStream.schema(type(EXPORT_LINE_SCHEMA)(schema)).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    store = _store(state_dir)
    versions = summary_store.RunVersions(spark, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions.check(batch_id)
        before = summary_store.read_version(spark, store, batch_id - 1) if batch_id else spark.createDataFrame([], RUN_DDL)
        summary_store.merge_into(spark, store, landing_runs(batch.where("arrived_at is not null"), max_silence_s),
                                 merge=lambda runs: merge_runs(runs, max_silence_s), version=batch_id)
        after = summary_store.read_version(spark, store, batch_id)
        _changes(silences(before, max_silence_s), silences(after, max_silence_s)).write.mode("overwrite").parquet(
            f"{_alerts_dir(state_dir)}/batch_id={batch_id}")
        versions.wrote(batch_id)

    return _start(reader.parquet(source), handle, checkpoint_dir, available_now, name)


def current_silences(spark: SparkSession, state_dir: str, max_silence_s: int = WEEK_S) -> DataFrame:
    """(feed, silent_from, silent_until) of all silences; ``silent_until`` is NULL while one lasts."""
    runs = summary_store.read_summary(spark, _store(state_dir))
    return silences(spark.createDataFrame([], RUN_DDL) if runs is None else runs, max_silence_s)


def raised_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """(event, feed, silent_from, silent_until, batch_id): every alert raised or closed so far."""
    if not path_exists(spark, _alerts_dir(state_dir)):
        return spark.createDataFrame([], f"{ALERT_DDL}, batch_id bigint")
    return spark.read.schema(f"{ALERT_DDL}, batch_id bigint").parquet(_alerts_dir(state_dir))
