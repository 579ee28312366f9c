"""What dated exports say about a listing: its current state and its history.

Both take parsed app lines with their ``file_name`` and the columns that order
the lines of one file. The order in which files landed, and files landing
again, change nothing: the export date in a file's path decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from storepulse.functions import trim_control
from storepulse.operators.catalogue import with_pricing
from storepulse.operators.landing import export_date

VERSIONED_COLUMNS = ("category", "type", "price", "content_rating")


def parse_rating(rating: Column | str) -> Column:
    """Star rating text (``4``, ``4.1``) as a decimal from 1 to 5, else NULL."""
    text = trim_control(rating)
    number = F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?$"), text.try_cast("decimal(21,20)"))
    return F.when(number.between(1, 5), number)


def parse_count(count: Column | str) -> Column:
    """Count text (``12``, ``10,000+``) as a bigint: commas and a final ``+`` are ignored."""
    digits = F.regexp_replace(F.replace(trim_control(count), F.lit(","), F.lit("")), r"\+$", "")
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))


def parse_long_date(date: Column | str) -> Column:
    """A date like ``January 7, 2018``; NULL if there is no such day."""
    return F.try_to_date(trim_control(date), "MMMM d, yyyy")


def named(listings: DataFrame) -> DataFrame:
    """Listings with an app name."""
    return listings.where(F.col("app") != "")


def current_catalogue(listings: DataFrame, line_order: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """One typed listing per app: its last line in the latest export that lists it.

    Lines rank by export date (files without one are the oldest), then file
    name, then ``line_order``. Each task sends one line per app to the shuffle.
    """
    kept = ("category", "rating", "reviews", "installs", "type", "price", "content_rating", "genres", "last_updated")
    latest = named(listings).groupBy("app").agg(
        F.max(F.struct(export_date("file_name").alias("export_date"), "file_name", *line_order, *kept)).alias("line"))
    return with_pricing(latest.select("app", "line.*")).select(
        "app", "category", parse_rating("rating").cast("double").alias("rating"),
        parse_count("reviews").alias("reviews"), parse_count("installs").alias("installs"),
        "is_paid", "price_amount", "content_rating", "genres",
        parse_long_date("last_updated").alias("last_updated"), "export_date")


def catalogue_history(listings: DataFrame, line_order: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Versions of each app's category, type, price and content rating.

    An app has one state for each export date that lists it; equal states in a
    row are one version, valid from its first date until the next version's
    (NULL: still valid). Exports are partial, so an app missing from one keeps
    its version. A window holds one row per app and export date.
    """
    states = (named(listings).select("app", export_date("file_name").alias("valid_from"),
                                     F.struct("file_name", *line_order, *VERSIONED_COLUMNS).alias("line"))
              .where(F.col("valid_from").isNotNull())
              .groupBy("app", "valid_from").agg(F.max("line").alias("line"))
              .select("app", "valid_from", F.struct(*[f"line.{c}" for c in VERSIONED_COLUMNS]).alias("state")))
    by_date = Window.partitionBy("app").orderBy("valid_from")
    # The first state follows NULL, which equals no state, even one of four NULLs.
    changes = states.withColumn("before", F.lag("state").over(by_date)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select("app", "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"), "state.*")
