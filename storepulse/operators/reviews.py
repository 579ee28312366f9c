"""Review cleaning and per-app review totals.

A review is valid when its polarity text, trimmed, reads as a decimal below
10 in magnitude. ``valid_by='label'`` also requires a sentiment label other
than exactly ``nan`` (a NULL label passes).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from storepulse.functions import parse_polarity, rounded_mean, trim_control
from storepulse.schemas import POLARITY_SUM_TYPE, REVIEW_COLUMNS

VALID_BY_CHOICES = ("polarity", "label")


def review_is_valid(valid_by: str = "polarity") -> Column:
    """Validity of a review row holding ``polarity`` (parsed) and ``sentiment``."""
    if valid_by not in VALID_BY_CHOICES:
        raise ValueError(f"valid_by must be one of {VALID_BY_CHOICES}")
    valid = F.col("polarity").isNotNull()
    if valid_by == "label":
        valid = valid & ~F.col("sentiment").eqNullSafe(F.lit("nan"))
    return valid


def typed_reviews(reviews: DataFrame, trim: bool = True) -> DataFrame:
    """The 5 review columns (app trimmed) plus ``polarity`` decimal(21,20),
    NULL unless valid, and ``is_valid``, never NULL. The label plays no part."""
    df = reviews.select(*REVIEW_COLUMNS)
    if trim:
        df = df.withColumn("app", trim_control("app"))
    return df.withColumn("polarity", parse_polarity("sentiment_polarity")).withColumn(
        "is_valid", F.col("polarity").isNotNull())


def valid_reviews(reviews: DataFrame, valid_by: str = "polarity") -> DataFrame:
    """Valid reviews, the 5 columns unchanged, plus their ``polarity``."""
    df = reviews.select(*REVIEW_COLUMNS).withColumn(
        "polarity", parse_polarity("sentiment_polarity"))
    return df.filter(review_is_valid(valid_by))


def review_totals(reviews: DataFrame, valid_by: str = "polarity", trim: bool = True) -> DataFrame:
    """(app, valid_reviews, polarity_sum) per app with a valid review.

    Invalid reviews are filtered before the shuffle, and the count and sum
    aggregate partially in each task, so an app holding a large share of
    all reviews still sends one row per task.
    """
    app = trim_control("app") if trim else F.col("app")
    df = reviews.select(app.alias("app"), "sentiment",
                        parse_polarity("sentiment_polarity").alias("polarity"))
    return df.filter(review_is_valid(valid_by)).groupBy("app").agg(
        F.count(F.lit(1)).alias("valid_reviews"),
        F.sum("polarity").cast(POLARITY_SUM_TYPE).alias("polarity_sum"))


def with_mean_polarity(totals: DataFrame) -> DataFrame:
    """Add ``avg_polarity``: the exact mean rounded half away from zero to 2
    places, as a double."""
    return totals.withColumn(
        "avg_polarity", rounded_mean("polarity_sum", "valid_reviews").cast("double"))


def review_stats(reviews: DataFrame, valid_by: str = "polarity", trim: bool = True) -> DataFrame:
    """(app, valid_reviews, polarity_sum, avg_polarity), no thresholds."""
    return with_mean_polarity(review_totals(reviews, valid_by, trim))


THRESHOLD_CHOICES = ("exact", "rounded")


def passes_thresholds(min_reviews: int = 50, min_polarity: str | Decimal = "0.3",
                      threshold_on: str = "exact") -> Column:
    """Both bounds inclusive. ``exact`` compares the unrounded mean
    (``polarity_sum >= min_polarity * valid_reviews``, in decimals);
    ``rounded`` compares the mean rounded to 2 places, so 0.295 passes."""
    if threshold_on not in THRESHOLD_CHOICES:
        raise ValueError(f"threshold_on must be one of {THRESHOLD_CHOICES}")
    bound = F.lit(Decimal(str(min_polarity)))
    enough = F.col("valid_reviews") >= F.lit(int(min_reviews))
    if threshold_on == "exact":
        high = F.col("polarity_sum") >= bound * F.col("valid_reviews")
    else:
        high = rounded_mean("polarity_sum", "valid_reviews") >= bound
    return enough & high


def well_reviewed_apps(reviews: DataFrame, min_reviews: int = 50,
                       min_polarity: str | Decimal = "0.3") -> DataFrame:
    """(app, valid_reviews, avg_polarity) for apps passing both thresholds,
    from reviews alone; catalogue presence plays no part."""
    totals = review_totals(reviews).filter(passes_thresholds(min_reviews, min_polarity))
    return with_mean_polarity(totals).select("app", "valid_reviews", "avg_polarity")
