"""Flight-batch streams: weighted mean delays and late shares kept current.

The aggregation is Spark's stateful streaming aggregation: its state is the
exact sums of :mod:`storepulse.operators.flights`, checkpointed with the
source offsets, so a restart neither loses nor recounts a row. Each batch
emits the full aggregated table (one row per airport or airline-year, a
bounded set), and ``foreachBatch`` turns the sums into the report and
stores it as a new report version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storepulse.operators import flights as flight_ops
from storepulse.sources import summary_store
from storepulse.streaming.export_stream import MAX_FILE_AGE, TRIGGER_INTERVAL
from storepulse.schemas import FLIGHT_SCHEMA


def flight_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming flight batches from parquet files at ``source`` (a folder or
    a glob pattern), read with their declared types."""
    reader = spark.readStream.schema(FLIGHT_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(sums: DataFrame, finish, report_dir: str, checkpoint_dir: str,
           available_now: bool, name: str | None) -> StreamingQuery:
    spark = sums.sparkSession
    versions = summary_store.RunVersions(spark, report_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch is the whole aggregated table; it becomes the report
        # version of this batch id, visible once complete.
        versions.check(batch_id)
        summary_store.replace_version(spark, report_dir, finish(batch), batch_id)
        versions.wrote(batch_id)

    writer = (sums.writeStream.outputMode("complete").foreachBatch(handle)
              .option("checkpointLocation", checkpoint_dir))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=TRIGGER_INTERVAL)
    return writer.start()


def start_airport_delay_stream(spark: SparkSession, source: str, report_dir: str,
                               checkpoint_dir: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None,
                               name: str | None = None) -> StreamingQuery:
    """Keep (airport, avg_arrival_delay, avg_departure_delay) current in the
    store at ``report_dir`` (read it with :func:`current_report`)."""
    sums = flight_ops.delay_sums(flight_stream(spark, source, max_files_per_trigger))
    return _start(sums, flight_ops.finish_delays, report_dir, checkpoint_dir, available_now, name)


def start_late_airline_stream(spark: SparkSession, source: str, report_dir: str,
                              checkpoint_dir: str, min_pct: int = 50, available_now: bool = True,
                              max_files_per_trigger: int | None = None,
                              name: str | None = None) -> StreamingQuery:
    """Keep (airline, year, late_pct) of airline-years at or above ``min_pct``
    current in the store at ``report_dir``; an airline-year leaves when its
    share drops below."""
    sums = flight_ops.late_sums(flight_stream(spark, source, max_files_per_trigger))
    return _start(sums, lambda s: flight_ops.finish_late(s, min_pct), report_dir, checkpoint_dir,
                  available_now, name)


def current_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The report as of the last completed batch."""
    return summary_store.read_summary(spark, report_dir)
