"""Reports over the exported tables.

Each function takes ``(spark, tables_dir)``, reads the parquet tables it
needs from ``tables_dir`` (``store_apps``, ``app_reviews``,
``export_lines``, ``flight_stats``) with their declared schemas, and
returns the report as a DataFrame. Reports over landed lines first look for
files that landed twice, which starts a Spark job at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.functions import trim_control
from storepulse.operators import catalogue, category_reach, delay_patterns, fair_delays, flights, landing, lines, listing_history, name_matching
from storepulse.operators import pricing, review_insights, reviews, sentiment, summaries, text_reports
from storepulse.operators.complaint_phrases import complaint_phrases as typical_phrases
from storepulse.plans import jobs, upserts
from storepulse.session import materialize, scratch_path
from storepulse.sources import distinct_lines, first_landed_lines, read_table
from storepulse.streaming import flight_stream


def _apps(spark, d):
    return read_table(spark, d, "store_apps")


def _reviews(spark, d):
    return read_table(spark, d, "app_reviews")


def _flights(spark, d):
    return read_table(spark, d, "flight_stats")


def _lines(spark, d):
    """Landed lines, one row per (file_name, line_no): copies of a file that
    landed twice count once."""
    return distinct_lines(read_table(spark, d, "export_lines").select("file_name", "line_no", "value"))


# Catalogue and pricing.

def typed_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.typed_apps(_apps(spark, tables_dir))


def everyone_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.everyone_apps(_apps(spark, tables_dir))


def category_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.category_per_app(_apps(spark, tables_dir))


def count_by_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.count_by_pricing(_apps(spark, tables_dir))


def mean_paid_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.mean_paid_price(_apps(spark, tables_dir))


def category_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.category_price_report(_apps(spark, tables_dir))


def category_price_report_drop_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.category_price_report(_apps(spark, tables_dir), unknown_type="drop")


def category_price_report_untrimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.category_price_report(_apps(spark, tables_dir), trim=False)


def category_price_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_reports.sort_report(text_reports.category_price_text(category_price_report(spark, tables_dir)))


# Reviews and sentiment.

def typed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.typed_reviews(_reviews(spark, tables_dir))


def valid_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.valid_reviews(_reviews(spark, tables_dir))


def valid_reviews_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.valid_reviews(_reviews(spark, tables_dir), valid_by="label")


def review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.review_stats(_reviews(spark, tables_dir))


def well_reviewed_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.well_reviewed_apps(_reviews(spark, tables_dir))


def join_apps_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = reviews.review_totals(_reviews(spark, tables_dir))
    categories = sentiment.qualifying_categories(_apps(spark, tables_dir))
    return sentiment.join_apps_reviews(totals, categories)


def app_review_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.app_review_contributions(_apps(spark, tables_dir), _reviews(spark, tables_dir))


def app_sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.app_sentiment_report(_apps(spark, tables_dir), _reviews(spark, tables_dir))


def app_sentiment_report_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.app_sentiment_report(_apps(spark, tables_dir), _reviews(spark, tables_dir),
                                          threshold_on="rounded")


def app_sentiment_report_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.app_sentiment_report(_apps(spark, tables_dir), _reviews(spark, tables_dir),
                                          valid_by="label")


def app_sentiment_report_label_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.app_sentiment_report(_apps(spark, tables_dir), _reviews(spark, tables_dir),
                                          valid_by="label", threshold_on="rounded")


def app_sentiment_report_untrimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.app_sentiment_report(_apps(spark, tables_dir), _reviews(spark, tables_dir),
                                          trim=False)


def app_sentiment_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_reports.sort_report(text_reports.app_sentiment_text(app_sentiment_report(spark, tables_dir)))


def reconcile_review_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_insights.reconcile_review_apps(_apps(spark, tables_dir), _reviews(spark, tables_dir))


def misspelt_review_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    lost = reconcile_review_apps(spark, tables_dir).where("catalogue_app is null")
    names = _apps(spark, tables_dir).select(trim_control("app").alias("listed"))
    return name_matching.misspelt_review_apps(lost, names)


def complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_insights.complaint_words(_apps(spark, tables_dir), _reviews(spark, tables_dir))


def complaint_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typical_phrases(_apps(spark, tables_dir), _reviews(spark, tables_dir))


def rating_sentiment_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_insights.rating_sentiment_agreement(_apps(spark, tables_dir), _reviews(spark, tables_dir))


def predict_review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_insights.predict_review_sentiment(_reviews(spark, tables_dir))


def csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write catalogue and reviews as CSV files; return their lines."""
    return jobs.csv_export_job(spark, _apps(spark, tables_dir), _reviews(spark, tables_dir),
                               scratch_path(spark, "csv-export"))


def review_campaigns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reviews outside campaigns; return the campaigns."""
    return jobs.review_campaigns_job(spark, _reviews(spark, tables_dir), scratch_path(spark, "review-campaigns"))


# Flights.

def airport_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights.airport_delay_trend(_flights(spark, tables_dir))


def airport_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_patterns.airport_delay_percentiles(_flights(spark, tables_dir))


def airport_delay_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_patterns.airport_delay_shifts(airport_delay_trend(spark, tables_dir))


def fair_airport_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fair_delays.fair_airport_delays(_flights(spark, tables_dir))


def airport_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights.airport_delay_report(_flights(spark, tables_dir))


def late_airline_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights.late_airline_report(_flights(spark, tables_dir))


def airport_delay_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_reports.sort_report(text_reports.airport_delay_text(airport_delay_report(spark, tables_dir)))


def late_airline_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_reports.sort_report(text_reports.late_airline_text(late_airline_report(spark, tables_dir)))


# Landed export lines.

def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.drop_header_lines(_lines(spark, tables_dir))


def route_lines_by_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.route_lines_by_width(_lines(spark, tables_dir)).select(
        "file_name", "line_no", "width", "kind")


def reject_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.reject_malformed_lines(_lines(spark, tables_dir)).select(
        "file_name", "line_no", "value", "reason")


def ingest_app_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.ingest_app_lines(_lines(spark, tables_dir))


def ingest_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.ingest_review_lines(_lines(spark, tables_dir))


def catalogue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies of a line can't change which of a day's lines is the last.
    landed = read_table(spark, tables_dir, "export_lines").select("file_name", "line_no", "value")
    return listing_history.catalogue_history(lines.ingest_app_lines(landed))


def category_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct apps per category and month, from stored sketches of every export day."""
    # Copies of a line change no sketch.
    landed = read_table(spark, tables_dir, "export_lines").select("file_name", "value")
    return category_reach.category_growth(materialize(category_reach.sketch_days(lines.ingest_app_lines(landed)), "listed-apps"))


def category_summary_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.category_summary_by_file(ingest_app_lines(spark, tables_dir))


def merge_category_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.merge_category_summaries(category_summary_by_file(spark, tables_dir))


def review_summary_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.review_summary_by_file(ingest_review_lines(spark, tables_dir))


def merge_review_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies of an app line can't change an app's least category.
    landed = read_table(spark, tables_dir, "export_lines").select("value")
    return summaries.merge_review_summaries(review_summary_by_file(spark, tables_dir), lines.ingest_app_lines(landed))


# Jobs that write their results under the session's checkpoint folder.

def airport_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the airport delay report as text; return the written lines."""
    return jobs.airport_delay_job(spark, f"{tables_dir}/flight_stats.parquet",
                                  scratch_path(spark, "airport-delay-report"))


def late_airline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the late airline report as text; return the written lines."""
    return jobs.late_airline_job(spark, f"{tables_dir}/flight_stats.parquet",
                                 scratch_path(spark, "late-airline-report"))


def _landed_lines(spark, d):
    return first_landed_lines(read_table(spark, d, "export_lines"))


def _upsert_by_day(spark, tables_dir, upsert, read, empty):
    """Merge the oldest landing day, then every day (the oldest is skipped as
    already merged), then the oldest again (a no-op), into a new store. Every
    day is a batch of its own."""
    lines = _landed_lines(spark, tables_dir)
    store = scratch_path(spark, "summary-store")
    days = upserts.landed_days(lines)
    if not days:
        return empty(lines)
    upsert(spark, lines, store, days[:1])
    upsert(spark, lines, store, days)
    upsert(spark, lines, store, days[:1])
    return read(spark, store)


def upsert_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-category price summary after merging every landing day."""
    return _upsert_by_day(spark, tables_dir, upserts.upsert_category_days,
                          upserts.read_category_summary,
                          lambda lines: upserts.category_view(upserts.category_state(lines)))


def upsert_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-app review summary after merging every landing day."""
    return _upsert_by_day(spark, tables_dir, upserts.upsert_review_days,
                          upserts.read_review_summary,
                          lambda lines: upserts.review_view(upserts.review_state(lines)))


def _flight_source(tables_dir: str) -> str:
    # A one-name glob: the streaming file source needs a folder or a pattern.
    return f"{tables_dir.rstrip('/')}/flight_stat[s].parquet"


def streaming_airport_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the airport delay stream over the flight batches until caught up;
    return the stored report."""
    report = scratch_path(spark, "airport-delay-stream")
    query = flight_stream.start_airport_delay_stream(
        spark, _flight_source(tables_dir), report, report + "-checkpoint")
    query.awaitTermination()
    return flight_stream.current_report(spark, report)


def streaming_late_airline_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the late airline stream over the flight batches until caught up;
    return the stored report."""
    report = scratch_path(spark, "late-airline-stream")
    query = flight_stream.start_late_airline_stream(
        spark, _flight_source(tables_dir), report, report + "-checkpoint")
    query.awaitTermination()
    return flight_stream.current_report(spark, report)


# Watching the landing feed.

def late_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landing two or more days after their export date."""
    # Copies of a line can't change its file's first arrival.
    return landing.late_landed_files(read_table(spark, tables_dir, "export_lines"))


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected export lines per landing day and reason."""
    return landing.rejects_by_reason(_landed_lines(spark, tables_dir))


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed more than once, with their landing count."""
    lines = read_table(spark, tables_dir, "export_lines").select("file_name", "line_no")
    return landing.duplicate_landings(lines)
