"""Whole jobs over a landing folder of CSV exports and over flight batches.

A landing folder holds app exports and review exports, in any number and
size of files and subfolders; a line's field count decides its kind, never
the file name. Each job:

* reads every file with Spark's splittable text source,
* drops header lines wherever they occur,
* sets malformed lines aside (file, line number, line, reason) in a rejects
  table next to the report,
* computes its report with one partial-then-final aggregation per key,
* writes ``key<TAB>value`` UTF-8 lines ordered by key bytes across part
  files. An existing output path is an error unless ``replace=True``; a
  replaced path may not overlap the input.

Each job returns the written lines as a DataFrame with column ``line``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, functions as F

from storepulse.functions import csv_line
from storepulse.operators import flights as flight_ops
from storepulse.operators import lines as line_ops
from storepulse.operators import category_standing, listing_history, pricing, review_campaigns, sentiment, text_reports
from storepulse.operators.reviews import review_totals
from storepulse.schemas import APP_COLUMNS, APP_HEADER, FLIGHT_SCHEMA, REVIEW_COLUMNS, REVIEW_HEADER
from storepulse.session import materialize
from storepulse.sources import number_lines, read_export_folder, read_report_lines, write_report
from storepulse.sources.paths import path_exists
from storepulse.sources.reports import check_output_path, write_with_header


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, value): every line of every file under ``folder``, file
    names relative to it. Blank lines are rows."""
    return read_export_folder(spark, folder, positions=False)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, value, reason) for non-header lines whose width
    is neither 13 nor 5."""
    return number_lines(lines, line_ops.reject_malformed_lines(lines)).select("file_name", "line_no", "value", "reason")


def write_rejects(lines: DataFrame, path: str, replace: bool = False) -> None:
    """Write the rejected lines of a folder read as parquet at ``path``."""
    rejected_lines(lines).write.mode("overwrite" if replace else "errorifexists").parquet(path)


def _rejects_path(output_dir: str, rejects_dir: str | None) -> str:
    return rejects_dir or f"{output_dir.rstrip('/')}_rejects"


def _check_outputs(spark: SparkSession, input_dir: str, output_dir: str, rejects_dir: str | None,
             replace: bool):
    rejects = _rejects_path(output_dir, rejects_dir)
    check_output_path(spark, rejects, [output_dir])
    for path in (output_dir, rejects):
        if replace:
            check_output_path(spark, path, [input_dir])
        elif path_exists(spark, path):
            # Checked before anything is written, so a refused job writes nothing.
            raise FileExistsError(f"output path {path!r} already exists")
    return rejects


def app_lines_of(lines: DataFrame) -> DataFrame:
    """App lines of a folder read, parsed into the 13 catalogue columns."""
    return line_ops.ingest_app_lines(lines.select("file_name", "value")).select(*APP_COLUMNS)


def review_lines_of(lines: DataFrame) -> DataFrame:
    """Review lines of a folder read, parsed into the 5 review columns."""
    return line_ops.ingest_review_lines(lines.select("file_name", "value")).select(*REVIEW_COLUMNS)


def category_price_job(spark: SparkSession, input_dir: str, output_dir: str,
                       rejects_dir: str | None = None, unknown_type: str = "free",
                       replace: bool = False) -> DataFrame:
    """Category price report of the app lines under ``input_dir``, written as
    text at ``output_dir``. Parsed fields are already trimmed."""
    rejects = _check_outputs(spark, input_dir, output_dir, rejects_dir, replace)
    lines = read_export_folder(spark, input_dir, positions=False)
    report = pricing.category_price_report(app_lines_of(lines), unknown_type=unknown_type, trim=False)
    write_report(text_reports.category_price_text(report), output_dir, replace=replace,
                 input_paths=[input_dir])
    write_rejects(read_export_folder(spark, input_dir), rejects, replace=replace)
    return read_report_lines(spark, output_dir)


def sentiment_job(spark: SparkSession, input_dir: str, output_dir: str,
                  rejects_dir: str | None = None, content_rating: str = "Everyone",
                  min_reviews: int = 50, min_polarity: str | Decimal = "0.3",
                  valid_by: str = "polarity", threshold_on: str = "exact",
                  replace: bool = False) -> DataFrame:
    """App sentiment report of one folder mixing app and review exports,
    split by field count, written as text at ``output_dir``.

    Each line becomes at most one additive contribution row, so the folder
    is scanned once for the report and grouped once by app; no join."""
    rejects = _check_outputs(spark, input_dir, output_dir, rejects_dir, replace)
    lines = read_export_folder(spark, input_dir, positions=False)
    contributions = sentiment.line_contributions(lines.select("value"), content_rating, valid_by)
    report = sentiment.sentiment_report_from_contributions(
        contributions, min_reviews=min_reviews, min_polarity=min_polarity, threshold_on=threshold_on)
    write_report(text_reports.app_sentiment_text(report), output_dir, replace=replace,
                 input_paths=[input_dir])
    write_rejects(read_export_folder(spark, input_dir), rejects, replace=replace)
    return read_report_lines(spark, output_dir)


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Flight batches as parquet with their declared types."""
    return spark.read.schema(FLIGHT_SCHEMA).parquet(path)


def airport_delay_job(spark: SparkSession, flights_path: str, output_dir: str,
                      replace: bool = False) -> DataFrame:
    """Per-airport weighted mean arrival and departure delays as text lines."""
    report = flight_ops.airport_delay_report(read_flights(spark, flights_path))
    write_report(text_reports.airport_delay_text(report), output_dir, replace=replace,
                 input_paths=[flights_path])
    return read_report_lines(spark, output_dir)


def late_airline_job(spark: SparkSession, flights_path: str, output_dir: str,
                     min_pct: int = 50, replace: bool = False) -> DataFrame:
    """Airline-year late percentages of at least ``min_pct`` as text lines."""
    report = flight_ops.late_airline_report(read_flights(spark, flights_path), min_pct)
    write_report(text_reports.late_airline_text(report), output_dir, replace=replace,
                 input_paths=[flights_path])
    return read_report_lines(spark, output_dir)


def current_catalogue_job(spark: SparkSession, input_dir: str, output_dir: str,
                          rejects_dir: str | None = None, replace: bool = False) -> DataFrame:
    """One current, typed listing per app of the exports under ``input_dir``,
    written as parquet at ``output_dir`` and read back. Malformed lines and
    app lines without a name go to the rejects table."""
    rejects = _check_outputs(spark, input_dir, output_dir, rejects_dir, replace)
    mode = "overwrite" if replace else "errorifexists"
    lines = read_export_folder(spark, input_dir)
    # The place of a line in its file, without counting the lines before it.
    catalogue = listing_history.current_catalogue(line_ops.ingest_app_lines(lines), ("block_start", "row_id"))
    catalogue.write.mode(mode).parquet(output_dir)
    aside = number_lines(lines, line_ops.set_aside_app_lines(lines))
    aside.select("file_name", "line_no", "value", "reason").write.mode(mode).parquet(rejects)
    return spark.read.parquet(output_dir)


def category_sentiment_history_job(spark: SparkSession, input_dir: str, output_dir: str,
                                   rejects_dir: str | None = None, replace: bool = False) -> DataFrame:
    """Each category's review sentiment month by month, with every review under
    the category that its app had when it was exported. Written as parquet at
    ``output_dir`` and read back; malformed lines go to the rejects table."""
    rejects = _check_outputs(spark, input_dir, output_dir, rejects_dir, replace)
    lines = read_export_folder(spark, input_dir)
    versions = listing_history.catalogue_history(line_ops.ingest_app_lines(lines), ("block_start", "row_id"))
    reviews = line_ops.ingest_review_lines(lines.select("file_name", "value"))
    history = category_standing.category_sentiment_history(reviews, versions)
    history.write.mode("overwrite" if replace else "errorifexists").parquet(output_dir)
    write_rejects(lines, rejects, replace=replace)
    return spark.read.parquet(output_dir)


def app_scorecard_job(spark: SparkSession, input_dir: str, output_dir: str,
                      rejects_dir: str | None = None, replace: bool = False) -> DataFrame:
    """How each app's installs, stars and review sentiment stand within its
    category, written as parquet at ``output_dir`` and read back. Malformed
    lines and app lines without a name go to the rejects table."""
    rejects = _check_outputs(spark, input_dir, output_dir, rejects_dir, replace)
    mode = "overwrite" if replace else "errorifexists"
    lines = read_export_folder(spark, input_dir)
    catalogue = listing_history.current_catalogue(line_ops.ingest_app_lines(lines), ("block_start", "row_id"))
    totals = review_totals(line_ops.ingest_review_lines(lines.select("file_name", "value")), trim=False)
    category_standing.app_scorecard(catalogue, totals).write.mode(mode).parquet(output_dir)
    aside = number_lines(lines, line_ops.set_aside_app_lines(lines))
    aside.select("file_name", "line_no", "value", "reason").write.mode(mode).parquet(rejects)
    return spark.read.parquet(output_dir)


def csv_export_job(spark: SparkSession, apps: DataFrame, reviews: DataFrame, output_dir: str) -> DataFrame:
    """Write both tables as CSV files that the folder jobs can read back.

    The files lie in ``apps`` and ``reviews`` under ``output_dir``, which must
    not exist; each starts with its header line. Returns (kind, line), one row
    for each row of the tables.
    """
    root = output_dir.rstrip("/")
    if path_exists(spark, root):
        raise FileExistsError(f"output path {root!r} already exists")
    app_lines = apps.select(csv_line(*APP_COLUMNS).alias("line"))
    review_lines = reviews.select(csv_line(*REVIEW_COLUMNS).alias("line"))
    write_with_header(app_lines, APP_HEADER, f"{root}/apps")
    write_with_header(review_lines, REVIEW_HEADER, f"{root}/reviews")
    return app_lines.select(F.lit("app").alias("kind"), "line").unionAll(
        review_lines.select(F.lit("review").alias("kind"), "line"))


def review_campaigns_job(spark: SparkSession, reviews: DataFrame, output_dir: str) -> DataFrame:
    """Write the reviews outside campaigns of near-identical ones as parquet.

    They lie in ``reviews`` under ``output_dir``, which must not exist, with the
    columns that the sentiment reports read. The campaigns lie in ``campaigns``
    beside them and are returned.
    """
    root = output_dir.rstrip("/")
    if path_exists(spark, root):
        raise FileExistsError(f"output path {root!r} already exists")
    reviews = review_campaigns.keyed_reviews(reviews)
    texts = materialize(review_campaigns.campaign_texts(reviews), "campaign-texts")
    review_campaigns.outside_campaigns(reviews, texts).write.parquet(f"{root}/reviews")
    review_campaigns.campaign_report(reviews, texts).write.parquet(f"{root}/campaigns")
    return spark.read.parquet(f"{root}/campaigns")


STAGED_TABLES = ("apps", "reviews", "rejects")


def stage_export_lines(spark: SparkSession, input_dir: str, output_dir: str,
                       replace: bool = False) -> DataFrame:
    """Stage a landing folder into three parquet tables under ``output_dir``.

    ``apps`` holds every app line as the 13 catalogue columns, ``reviews``
    every review line as the 5 review columns (strings, app, category and
    type trimmed); ``rejects`` holds every
    malformed line with file name, line number, line and reason. Header lines
    go nowhere. Returns (written_table, row_count) read back from the tables.
    """
    root = output_dir.rstrip("/")
    if replace:
        check_output_path(spark, root, [input_dir])
    elif path_exists(spark, root):
        raise FileExistsError(f"output path {root!r} already exists")
    mode = "overwrite" if replace else "errorifexists"
    keyed = read_export_folder(spark, input_dir, positions=False)
    line_ops.ingest_app_lines(keyed).drop("file_name").write.mode(mode).parquet(f"{root}/apps")
    line_ops.ingest_review_lines(keyed).drop("file_name").write.mode(mode).parquet(f"{root}/reviews")
    rejected_lines(read_export_folder(spark, input_dir)).write.mode(mode).parquet(f"{root}/rejects")
    return staged_counts(spark, root)


def read_staged(spark: SparkSession, staged_dir: str) -> tuple[DataFrame, DataFrame]:
    """The staged (apps, reviews) tables in the catalogue and review column
    layouts, keys already trimmed: inputs for the report operators (pass
    ``trim=False``) that read only the columns each report needs."""
    root = staged_dir.rstrip("/")
    return (spark.read.parquet(f"{root}/apps").select(*APP_COLUMNS),
            spark.read.parquet(f"{root}/reviews").select(*REVIEW_COLUMNS))


def staged_counts(spark: SparkSession, root: str) -> DataFrame:
    """(written_table, row_count) of the staged tables under ``root``."""
    parts = [spark.read.parquet(f"{root}/{name}").groupBy().count()
             .select(F.lit(name).alias("written_table"), F.col("count").alias("row_count"))
             for name in STAGED_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
