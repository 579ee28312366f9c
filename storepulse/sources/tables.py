"""Parquet tables of exported fields, flight batches and landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from storepulse.schemas import APP_SCHEMA, EXPORT_LINE_SCHEMA, FLIGHT_SCHEMA, REVIEW_SCHEMA
from storepulse.session import materialize

# Declared schemas of the known tables: read with them, never inferred.
TABLE_SCHEMAS = {
    "store_apps": APP_SCHEMA,
    "app_reviews": REVIEW_SCHEMA,
    "flight_stats": FLIGHT_SCHEMA,
    "export_lines": EXPORT_LINE_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def flagged_files(lines: DataFrame) -> DataFrame:
    """``file_key`` (xxhash64 of file_name) of every file with a repeated
    (file_name, line_no). Only the 16-byte key of each line is shuffled; a
    hash shared by two files can only flag an extra file, never miss one."""
    keys = lines.select(F.xxhash64("file_name").alias("file_key"), "line_no")
    repeated = keys.groupBy("file_key", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    return repeated.filter(F.col("copies") > 1).select("file_key").distinct()


def without_copies(lines: DataFrame, collapse) -> DataFrame:
    """Apply ``collapse`` (a deduplicating aggregation) only where copies can be.

    Files with a repeated line are flagged first, in a table written at once.
    Spark joins it by its measured size: while it is small, lines of other
    files pass through without a shuffle.
    """
    flags = materialize(flagged_files(lines), "flagged-files")
    file_key = F.xxhash64("file_name")
    clean = lines.join(flags, file_key == flags["file_key"], "left_anti")
    return clean.unionByName(collapse(lines.join(flags, file_key == flags["file_key"], "left_semi")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no) of a landed-lines table.

    A file that landed twice appears twice with identical rows; it counts
    once. Rows equal in (file_name, line_no) are whole copies, so a
    ``distinct`` over the selected columns is exact; it runs only on the
    lines of files that hold copies (see :func:`without_copies`).
    """
    return without_copies(lines, lambda df: df.distinct())


def first_landed_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, value, arrived_at), one row per line, with the
    line's first arrival: a file landing again adds nothing, whenever it
    lands. ``min`` of a timestamp keeps the collapse a hash aggregate."""
    picked = lines.select("file_name", "line_no", "value", "arrived_at")
    return without_copies(picked, lambda df: df.groupBy("file_name", "line_no", "value").agg(
        F.min("arrived_at").alias("arrived_at")))
