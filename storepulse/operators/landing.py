"""Watching the landing feed: late files and rejected lines per day.

Late files and rejects are per-file or per-line projections followed by one
small aggregation over the landed-lines table (file_name, line_no, value,
arrived_at) after copies are removed; repeated landings are counted from
the copies themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from storepulse.operators.lines import reject_malformed_lines

# Folders of a landing path that may be dates: landing/<yyyy-MM-dd>/.../<file>.
_DATE_FOLDER = r"(?:^|/)(\d{4}-\d{2}-\d{2})(?=/)"


def _utc_date(ts):
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def export_date(file_name: str) -> Column:
    """The real date that names a folder in a landed file's path, the innermost of several; NULL if there is none."""
    dates = F.transform(F.regexp_extract_all(file_name, F.lit(_DATE_FOLDER), F.lit(1)), lambda d: F.try_to_date(d, "yyyy-MM-dd"))
    return F.get(F.reverse(F.array_compact(dates)), F.lit(0))


def late_landed_files(lines: DataFrame, min_days: int = 2) -> DataFrame:
    """(file_name, export_date, arrived_at, days_late) for files whose UTC
    arrival date is at least ``min_days`` after the export date in their
    path. Files without a date in their path are not reported."""
    files = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    dated = files.select("file_name", export_date("file_name").alias("export_date"), "arrived_at")
    late = dated.withColumn("days_late", F.datediff(_utc_date(F.col("arrived_at")), F.col("export_date")))
    return late.filter(F.col("days_late") >= min_days).select(
        "file_name", "export_date", "arrived_at", F.col("days_late").cast("int").alias("days_late"))


def rejects_by_reason(lines: DataFrame) -> DataFrame:
    """(landing_day, reason, rejected_lines): per UTC landing day, how many
    non-header lines were set aside as blank or of the wrong width."""
    rejected = reject_malformed_lines(lines)
    return rejected.groupBy(_utc_date(F.col("arrived_at")).alias("landing_day"), "reason").agg(
        F.count(F.lit(1)).alias("rejected_lines"))


def duplicate_landings(lines: DataFrame) -> DataFrame:
    """(file_name, landings, lines) for files that landed more than once:
    ``landings`` is how often its most repeated line appears, ``lines`` its
    distinct line count. Counting per (file, line) is a hash aggregate,
    partial in every task, so a large file never sits in one group."""
    per_line = lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    per_file = per_line.groupBy("file_name").agg(
        F.max("copies").alias("landings"), F.count(F.lit(1)).alias("lines"))
    return per_file.filter(F.col("landings") > 1)


def landing_runs(landings: DataFrame, max_silence_s: int) -> DataFrame:
    """(feed, run_start, run_end): spans of time in which each feed was never
    silent for more than ``max_silence_s`` seconds.

    A file's feed is the part of its name before the first ``_``. Landings are
    first reduced to their earliest and latest in each period of that length,
    between which there can't be a silence.
    """
    name = F.substring_index("file_name", "/", -1)
    period = F.floor(F.unix_seconds("arrived_at") / max_silence_s)
    spans = landings.groupBy(F.substring_index(name, "_", 1).alias("feed"), period.alias("period")).agg(
        F.min("arrived_at").alias("run_start"), F.max("arrived_at").alias("run_end"))
    return merge_runs(spans.drop("period"), max_silence_s)


def merge_runs(runs: DataFrame, max_silence_s: int) -> DataFrame:
    """Runs joined wherever no silence lies between them. However landings are
    split into runs and in whatever order they are merged, the result is the same."""
    by_start = Window.partitionBy("feed").orderBy("run_start", "run_end")
    reached = F.max("run_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("reached").isNull() | (F.unix_micros("run_start") - F.unix_micros("reached") > max_silence_s * 1_000_000)
    numbered = runs.withColumn("reached", reached).withColumn("run", F.count_if(opens).over(by_start))
    return numbered.groupBy("feed", "run").agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end")).drop("run")


def silences(runs: DataFrame, max_silence_s: int) -> DataFrame:
    """(feed, silent_from, silent_until) between a feed's runs. The last run is
    followed by one that still lasts if any feed has landed so much later."""
    latest = runs.agg(F.max("run_end").alias("latest"))
    next_start = F.lead("run_start").over(Window.partitionBy("feed").orderBy("run_start"))
    lasting = F.unix_micros("latest") - F.unix_micros("run_end") > max_silence_s * 1_000_000
    return (runs.withColumn("silent_until", next_start).join(F.broadcast(latest))  # one row
            .where(F.col("silent_until").isNotNull() | lasting)
            .select("feed", F.col("run_end").alias("silent_from"), "silent_until"))
