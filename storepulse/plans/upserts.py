"""Stored summaries kept current by merging each day's landed files.

Landed lines are batched by the UTC day of ``arrived_at``. Each batch is
summarised on its own (counts and exact sums per key) and merged into the
stored summary by key, oldest day first: existing keys add up, new keys are
inserted, means are recomputed from the sums. Every day is recorded as a batch
of its own, with its number and how many keys it inserted and updated, so a
day already merged is skipped. The lines of all days that are due are read in
one pass, however many days there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from storepulse.operators import lines as line_ops
from storepulse.operators.pricing import finish_pricing, pricing_measures
from storepulse.operators.reviews import with_mean_polarity
from storepulse.operators.summaries import priced_app_lines, review_summary_by_file
from storepulse.schemas import POLARITY_SUM_TYPE, PRICE_SUM_TYPE
from storepulse.session import materialize
from storepulse.sources import summary_store

CATEGORY_COLUMNS = ("category", "free_apps", "paid_apps", "priced_apps", "price_sum", "avg_paid_price")
REVIEW_COLUMNS = ("app", "category", "valid_reviews", "polarity_sum", "avg_polarity")


def landing_day(lines: DataFrame) -> DataFrame:
    """Add ``day``: the UTC date of ``arrived_at`` as ``yyyy-MM-dd``."""
    return lines.withColumn(
        "day", F.date_format(F.to_utc_timestamp(F.col("arrived_at"), F.current_timezone()), "yyyy-MM-dd"))


def landed_days(lines: DataFrame) -> list[str]:
    """Distinct landing days, oldest first: one short string per day."""
    return [r["day"] for r in landing_day(lines).select("day").distinct().orderBy("day").collect()]


# Category pricing state.

def category_state(lines: DataFrame, *batch: str) -> DataFrame:
    """Mergeable pricing state per category (and per value of the columns ``batch``) of some lines."""
    app_lines = line_ops.ingest_app_lines(lines.select(*batch, "file_name", "value"))
    return priced_app_lines(app_lines).groupBy(*batch, "category").agg(*pricing_measures())


def merge_category_state(states: DataFrame) -> DataFrame:
    """Sum pricing states by category."""
    return states.groupBy("category").agg(
        F.sum("free_apps").alias("free_apps"), F.sum("paid_apps").alias("paid_apps"),
        F.sum("priced_apps").alias("priced_apps"),
        F.sum("price_sum").cast(PRICE_SUM_TYPE).alias("price_sum"))


def category_view(state: DataFrame) -> DataFrame:
    """The stored category state with ``avg_paid_price``."""
    return finish_pricing(state).select(*CATEGORY_COLUMNS)


# Per-app review state. Apps seen only in app lines are kept for their
# category; the view shows apps that have review lines.

def review_state(lines: DataFrame, *batch: str, content_rating: str = "Everyone") -> DataFrame:
    """Mergeable per-app state of some lines (and per value of the columns
    ``batch``): review lines, valid count, polarity sum and least qualifying category."""
    keyed = lines.select(*batch, "file_name", "value")
    reviews = review_summary_by_file(line_ops.ingest_review_lines(keyed), keys=(*batch, "app")).select(
        *batch, "app", F.lit(1).cast("bigint").alias("review_groups"), "valid_reviews", "polarity_sum",
        F.lit(None).cast("string").alias("category"))
    apps = (line_ops.ingest_app_lines(keyed)
            .filter(F.col("app").isNotNull() & (F.col("content_rating") == F.lit(content_rating))
                    & F.col("category").isNotNull() & (F.col("category") != ""))
            .select(*batch, "app", F.lit(0).cast("bigint").alias("review_groups"),
                    F.lit(0).cast("bigint").alias("valid_reviews"),
                    F.lit(0).cast(POLARITY_SUM_TYPE).alias("polarity_sum"), "category"))
    return merge_review_state(reviews.unionByName(apps), *batch)


def merge_review_state(states: DataFrame, *batch: str) -> DataFrame:
    """Sum per-app states; keep the least category seen."""
    return states.groupBy(*batch, "app").agg(
        F.min("category").alias("category"),
        F.sum("review_groups").alias("review_groups"),
        F.sum("valid_reviews").alias("valid_reviews"),
        F.sum("polarity_sum").cast(POLARITY_SUM_TYPE).alias("polarity_sum"))


def review_view(state: DataFrame) -> DataFrame:
    """Apps with review lines, with ``avg_polarity`` recomputed."""
    return with_mean_polarity(state.filter(F.col("review_groups") > 0)).select(*REVIEW_COLUMNS)


def _batches(spark: SparkSession, store_dir: str, by_day: DataFrame, key: str, pending: list[str], merged: int) -> DataFrame:
    """A record for each day of ``pending``: a key counts as inserted on the first day that has it."""
    keys = by_day.select("day", key)
    stored = summary_store.read_summary(spark, store_dir)
    if stored is not None:
        keys = keys.unionByName(stored.select(F.lit("").alias("day"), key))  # before any day
    first = F.min("day").over(Window.partitionBy(key))
    counts = keys.select("day", (first == F.col("day")).alias("new")).groupBy("day").agg(
        F.count_if("new").alias("inserted"), F.count_if(~F.col("new")).alias("updated"))
    days = spark.createDataFrame([(day, merged + n) for n, day in enumerate(pending, 1)], "day string, batch bigint")
    return days.join(counts, "day", "left").select(
        F.col("day").alias("tag"), "batch", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "updated")])


def merge_days(spark: SparkSession, lines: DataFrame, store_dir: str, days, state, merge, key: str) -> bool:
    """Merge the landed lines of ``days`` not merged yet into the store, a batch for each day.

    Returns True when a new version was written, False when every day was
    already merged.
    """
    merged = summary_store.merged_tags(spark, store_dir)
    pending = sorted(set(days) - merged)
    if not pending:
        return False
    # A range on arrived_at reaches the scan (row groups outside it are
    # skipped); the exact day test follows.
    first = F.lit(f"{pending[0]}T00:00:00Z").cast("timestamp")
    after = F.lit(f"{pending[-1]}T00:00:00Z").cast("timestamp") + F.expr("INTERVAL 1 DAY")
    in_range = (F.col("arrived_at") >= first) & (F.col("arrived_at") < after)
    due = landing_day(lines.filter(in_range)).filter(F.col("day").isin(pending))
    by_day = materialize(state(due, "day"), "day-summaries")
    batches = _batches(spark, store_dir, by_day, key, pending, len(merged))
    summary_store.merge_into(spark, store_dir, by_day, batches, merge)
    return True


def upsert_category_days(spark: SparkSession, lines: DataFrame, store_dir: str, days) -> bool:
    """Merge the given landing days into the stored category summary."""
    return merge_days(spark, lines, store_dir, days, category_state, merge_category_state, "category")


def upsert_review_days(spark: SparkSession, lines: DataFrame, store_dir: str, days) -> bool:
    """Merge the given landing days into the stored per-app review summary."""
    return merge_days(spark, lines, store_dir, days, review_state, merge_review_state, "app")


def read_category_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    return category_view(summary_store.read_summary(spark, store_dir))


def read_review_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    return review_view(summary_store.read_summary(spark, store_dir))
