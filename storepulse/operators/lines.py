"""Export lines: header removal, routing by field count, rejects, parsing.

A mixed export folder holds app lines (13 fields) and review lines (5
fields); file names do not decide the kind, the field count does. Headers
are recognised by the whole line, wherever they occur. Everything is a
per-line expression, so these steps are narrow and fuse into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storepulse.functions import csv_field_count, parse_csv_fields, trim_control
from storepulse.operators.catalogue import TRIMMED_APP_COLUMNS
from storepulse.schemas import (
    APP_COLUMNS,
    APP_DDL,
    APP_WIDTH,
    HEADERS,
    REVIEW_COLUMNS,
    REVIEW_DDL,
    REVIEW_WIDTH,
)

KIND_APP, KIND_REVIEW, KIND_REJECT = "app", "review", "reject"


def drop_header_lines(lines: DataFrame, headers=HEADERS) -> DataFrame:
    """Lines that equal neither header text exactly (case and spaces count)."""
    return lines.filter(~F.col("value").isin(*headers))


def with_width(lines: DataFrame) -> DataFrame:
    """Add ``width``: one plus the commas outside double-quoted parts."""
    return lines.withColumn("width", csv_field_count("value").cast("int"))


def route_lines_by_width(lines: DataFrame) -> DataFrame:
    """Non-header lines with ``width`` and ``kind`` (app, review or reject)."""
    routed = with_width(drop_header_lines(lines))
    kind = (F.when(F.col("width") == APP_WIDTH, F.lit(KIND_APP))
            .when(F.col("width") == REVIEW_WIDTH, F.lit(KIND_REVIEW))
            .otherwise(F.lit(KIND_REJECT)))
    return routed.withColumn("kind", kind)


def reject_reason(value_col: str = "value"):
    """``blank`` for an empty or all-control line, otherwise ``width``."""
    return F.when(trim_control(value_col) == "", F.lit("blank")).otherwise(F.lit("width"))


def reject_malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines whose width is neither 13 nor 5, with ``reason``."""
    rejected = with_width(drop_header_lines(lines)).filter(
        ~F.col("width").isin(APP_WIDTH, REVIEW_WIDTH))
    return rejected.withColumn("reason", reject_reason()).drop("width")


def set_aside_app_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines as in :func:`reject_malformed_lines`, and app lines
    without an app name (reason ``nameless``)."""
    routed = with_width(drop_header_lines(lines))
    app = F.when(F.col("width") == APP_WIDTH, F.coalesce(trim_control(parse_csv_fields("value", APP_DDL)["app"]), F.lit("")))
    reason = F.when(~F.col("width").isin(APP_WIDTH, REVIEW_WIDTH), reject_reason()).when(app == "", F.lit("nameless"))
    return routed.withColumn("reason", reason).where("reason is not null").drop("width")


def _parse(lines: DataFrame, width: int, ddl: str, columns, trimmed) -> DataFrame:
    keep = [c for c in lines.columns if c not in ("value", "width", "kind")]
    picked = with_width(drop_header_lines(lines)).filter(F.col("width") == width)
    parsed = picked.select(*keep, parse_csv_fields("value", ddl).alias("f"))
    fields = [trim_control(F.col(f"f.{c}")).alias(c) if c in trimmed else F.col(f"f.{c}").alias(c)
              for c in columns]
    return parsed.select(*keep, *fields)


def ingest_app_lines(lines: DataFrame) -> DataFrame:
    """App lines parsed into the 13 catalogue columns, app, category and type
    trimmed (empty fields are NULL; a trimmed field never becomes NULL)."""
    return _parse(lines, APP_WIDTH, APP_DDL, APP_COLUMNS, TRIMMED_APP_COLUMNS)


def ingest_review_lines(lines: DataFrame) -> DataFrame:
    """Review lines parsed into the 5 review columns, app trimmed; ``nan``
    stays text."""
    return _parse(lines, REVIEW_WIDTH, REVIEW_DDL, REVIEW_COLUMNS, ("app",))
