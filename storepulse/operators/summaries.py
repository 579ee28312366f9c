"""Mergeable summaries per export file, and their merges.

A summary holds counts and exact sums, never means, so summaries of any
split of the input (files, days, micro-batches) add up to the one-pass
result. Merging is a ``unionByName`` plus a ``groupBy`` of sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storepulse.operators.catalogue import category_per_app, with_pricing
from storepulse.operators.pricing import finish_pricing, pricing_measures
from storepulse.operators.reviews import review_is_valid, with_mean_polarity
from storepulse.functions import parse_polarity
from storepulse.schemas import POLARITY_SUM_TYPE, PRICE_SUM_TYPE


def priced_app_lines(app_lines: DataFrame) -> DataFrame:
    """Parsed, trimmed app lines plus ``is_paid`` and ``price_amount``."""
    return with_pricing(app_lines)


def category_summary_by_file(app_lines: DataFrame) -> DataFrame:
    """(file_name, category, free_apps, paid_apps, priced_apps, price_sum)
    from parsed, trimmed app lines."""
    return priced_app_lines(app_lines).groupBy("file_name", "category").agg(*pricing_measures())


def merge_category_summaries(summaries: DataFrame, keys=("category",)) -> DataFrame:
    """Totals per key over any number of summaries, plus ``avg_paid_price``."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("free_apps").alias("free_apps"),
        F.sum("paid_apps").alias("paid_apps"),
        F.sum("priced_apps").alias("priced_apps"),
        F.sum("price_sum").cast(PRICE_SUM_TYPE).alias("price_sum"))
    return finish_pricing(merged)


def review_summary_by_file(review_lines: DataFrame, valid_by: str = "polarity", keys=("file_name", "app")) -> DataFrame:
    """(file_name, app, valid_reviews, polarity_sum) per file and trimmed app
    (or other ``keys``) among its review lines; 0 and 0 when none is valid."""
    df = review_lines.withColumn("polarity", parse_polarity("sentiment_polarity"))
    valid = review_is_valid(valid_by)
    return df.groupBy(*keys).agg(
        F.count_if(valid).alias("valid_reviews"),
        F.coalesce(F.sum(F.when(valid, F.col("polarity"))),
                   F.lit(0)).cast(POLARITY_SUM_TYPE).alias("polarity_sum"))


def merge_review_totals(summaries: DataFrame) -> DataFrame:
    """Per app: summed valid_reviews and polarity_sum of many summaries."""
    return summaries.groupBy("app").agg(
        F.sum("valid_reviews").alias("valid_reviews"),
        F.sum("polarity_sum").cast(POLARITY_SUM_TYPE).alias("polarity_sum"))


def merge_review_summaries(summaries: DataFrame, app_lines: DataFrame,
                           content_rating: str = "Everyone") -> DataFrame:
    """(app, category, valid_reviews, polarity_sum, avg_polarity) per app
    with review lines; category is the least non-empty one among its app
    lines rated exactly ``content_rating``, else NULL."""
    totals = merge_review_totals(summaries)
    categories = category_per_app(app_lines, trim=False, content_rating=content_rating)
    joined = totals.join(categories, "app", "left")
    return with_mean_polarity(joined).select(
        "app", "category", "valid_reviews", "polarity_sum", "avg_polarity")
