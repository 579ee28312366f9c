"""Categories over time, and where each app stands within its category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from storepulse.functions import parse_polarity
from storepulse.operators.landing import export_date
from storepulse.operators.reviews import with_mean_polarity
from storepulse.schemas import POLARITY_SUM_TYPE


def category_sentiment_history(reviews: DataFrame, versions: DataFrame) -> DataFrame:
    """Review sentiment by month and by the category that the app had at the time.

    ``reviews`` are parsed review lines with their ``file_name``, whose export
    date is the review's; ``versions`` is the catalogue's history. A review
    older than its app's first version takes that one's category. Reviews are
    summed up by app and date first. These sums and the versions then follow
    one another by date, and each sum takes the last version before it, so
    reviews and versions are never paired up.
    """
    dated = reviews.select("app", export_date("file_name").alias("day"), parse_polarity("sentiment_polarity").alias("polarity"))
    sums = dated.where("day is not null and polarity is not null").groupBy("app", "day").agg(
        F.count("polarity").alias("valid_reviews"), F.sum("polarity").cast(POLARITY_SUM_TYPE).alias("polarity_sum"))
    # A version is a struct, so that one without a category is still a version.
    events = sums.unionByName(versions.select("app", F.col("valid_from").alias("day"), F.struct("category").alias("version")),
                              allowMissingColumns=True)
    by_day = Window.partitionBy("app").orderBy("day")
    latest = F.last("version", ignorenulls=True).over(by_day)
    first = F.first("version", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = events.withColumn("category", F.nullif(F.coalesce(latest, first)["category"], F.lit(""))).where("valid_reviews is not null")

    measures = (F.sum("valid_reviews").alias("valid_reviews"), F.sum("polarity_sum").cast(POLARITY_SUM_TYPE).alias("polarity_sum"))
    per_app = placed.groupBy(F.trunc("day", "month").alias("month"), "category", "app").agg(*measures)
    totals = per_app.groupBy("month", "category").agg(F.count("app").alias("apps"), *measures)
    return with_mean_polarity(totals).select("month", "category", "apps", "valid_reviews", "avg_polarity")


def with_standing(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the share of the other rows of the same ``category`` whose ``value`` is lower.

    Only rows with a category and a value count and are compared; others get
    NULL, as does a row without others. Rows are counted by value first, then
    values by ranges, so that no window holds more than a range's values.
    """
    compared = rows.where(F.col(value).isNotNull() & (F.col("category") != ""))
    number = F.col("value").cast("double")
    # Rises with the value; some 1,000 ranges for each factor of e.
    span = F.floor(F.signum(number) * F.log1p(F.abs(number)) * 1000)
    values = compared.groupBy("category", F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n")).withColumn("span", span)
    before = (Window.unboundedPreceding, -1)
    spans = values.groupBy("category", "span").agg(F.sum("n").alias("n")).select(
        "category", "span", F.sum("n").over(Window.partitionBy("category")).alias("all"),
        F.coalesce(F.sum("n").over(Window.partitionBy("category").orderBy("span").rowsBetween(*before)), F.lit(0)).alias("below"))
    inside = F.coalesce(F.sum("n").over(Window.partitionBy("category", "span").orderBy("value").rowsBetween(*before)), F.lit(0))
    placed = values.withColumn("inside", inside).join(spans, ["category", "span"]).select(
        F.col("category").alias("of"), "value", F.try_divide(F.col("below") + F.col("inside"), F.col("all") - 1).alias(name))
    same = (rows["category"] == placed["of"]) & (rows[value] == placed["value"])
    return rows.join(placed, same, "left").drop("of", "value")


def app_scorecard(catalogue: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per app of the current ``catalogue``: its installs, stars and
    review sentiment, and how each stands among the other apps of its category.
    ``totals`` has the valid reviews and their polarity sum by app."""
    reviews = totals.select(F.col("app").alias("reviewed"), "valid_reviews", "polarity_sum",
                            (F.col("polarity_sum") / F.col("valid_reviews")).alias("polarity"))
    rows = (catalogue.select("app", "category", "installs", "rating").join(reviews, F.col("app") == F.col("reviewed"), "left")
            .withColumn("valid_reviews", F.coalesce("valid_reviews", F.lit(0))))
    for value in ("installs", "rating", "polarity"):
        rows = with_standing(rows, value, f"{value}_standing")
    return with_mean_polarity(rows).select("app", "category", "installs", "rating", "valid_reviews", "avg_polarity",
                                           "installs_standing", "rating_standing", "polarity_standing")
