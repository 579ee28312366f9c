"""Catalogue (store_apps) cleaning: trimmed keys, pricing class, price amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storepulse.functions import parse_price, trim_control
from storepulse.schemas import APP_COLUMNS

# Columns that are keys or labels and are trimmed at ingestion.
TRIMMED_APP_COLUMNS = ("app", "category", "type")


def trim_columns(df: DataFrame, columns) -> DataFrame:
    """Trim U+0000..U+0020 from both ends of ``columns``; NULL stays NULL."""
    return df.withColumns({c: trim_control(c) for c in columns})


def with_pricing(listings: DataFrame) -> DataFrame:
    """Add ``is_paid`` (type exactly ``Paid``; never NULL) and
    ``price_amount`` (the parsed price of a paid listing, else NULL)."""
    is_paid = F.coalesce(F.col("type") == F.lit("Paid"), F.lit(False))
    return listings.withColumn("is_paid", is_paid).withColumn(
        "price_amount", F.when(F.col("is_paid"), parse_price("price")))


def typed_apps(apps: DataFrame, trim: bool = True) -> DataFrame:
    """All 13 catalogue columns plus ``is_paid`` and ``price_amount``.

    With ``trim`` the app, category and type are trimmed first. A listing is
    paid when its type is exactly ``Paid``; every other type (``Free``,
    ``NaN``, ``paid``, NULL) is free, and ``is_paid`` is never NULL.
    ``price_amount`` is the parsed price of a paid listing, NULL when the
    price does not parse and for free listings.
    """
    df = apps.select(*APP_COLUMNS)
    if trim:
        df = trim_columns(df, TRIMMED_APP_COLUMNS)
    return with_pricing(df)


def everyone_apps(apps: DataFrame, content_rating: str = "Everyone") -> DataFrame:
    """Listings whose content rating equals ``content_rating`` exactly: no
    trimming, case-sensitive, no prefix match."""
    return apps.filter(F.col("content_rating") == F.lit(content_rating))


def category_per_app(apps: DataFrame, trim: bool = True,
                     content_rating: str | None = None) -> DataFrame:
    """One (app, category) per app: the least non-empty category by code points.

    Rows with NULL or empty category are ignored. With ``content_rating``
    only listings of exactly that rating count. Deduplication happens here,
    so joining the result never multiplies rows of repeated listings.
    """
    df = apps.select("app", "category", "content_rating")
    if content_rating is not None:
        df = everyone_apps(df, content_rating)
    if trim:
        df = trim_columns(df, ("app", "category"))
    return (df.filter(F.col("category").isNotNull() & (F.col("category") != ""))
              .groupBy("app").agg(F.min("category").alias("category")))
