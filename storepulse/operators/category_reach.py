"""How many distinct apps each category lists over any span of days.

Distinct counts don't add up: an app listed on two days counts once over both.
So every export day leaves one sketch per category, which can be stored and
merged with those of any other days without reading the listings again. A
sketch of up to ``2 ** SKETCH_BITS`` apps counts exactly; a larger one is off by
less than one in a hundred as a rule, and never takes more than 128 KB.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from storepulse.operators.landing import export_date

SKETCH_BITS = 14


def sketch_days(listings: DataFrame) -> DataFrame:
    """(category, day, apps): a sketch of the apps that the exports of each day list per category.

    ``listings`` are parsed app lines with their ``file_name``. Lines without a
    name, a category or a date in their path are left out; repeated ones change
    nothing. Sketches are built in every task before the shuffle, so that a
    large category sends one row per day and task.
    """
    dated = listings.select("category", export_date("file_name").alias("day"), "app").where("category <> '' and app <> '' and day is not null")
    return dated.groupBy("category", "day").agg(F.theta_sketch_agg("app", SKETCH_BITS).alias("apps"))


def apps_between(sketches: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """(category, apps): distinct apps listed from day ``first`` to day ``last``, both included.

    ``sketches`` may come from several runs and hold a day more than once.
    """
    merged = sketches.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("category").agg(F.theta_union_agg("apps", SKETCH_BITS).alias("apps"))
    return merged.select("category", F.theta_sketch_estimate("apps").alias("apps"))


def category_growth(sketches: DataFrame) -> DataFrame:
    """(category, month, apps, new_apps, apps_to_date) for every month in which a category is listed.

    ``new_apps`` were in the category in no month before; ``apps_to_date`` were in it by the month's end.
    """
    months = sketches.groupBy("category", F.trunc("day", "month").alias("month")).agg(F.theta_union_agg("apps", SKETCH_BITS).alias("held"))
    # One small row per month and category.
    past = Window.partitionBy("category").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    first = F.row_number().over(Window.partitionBy("category").orderBy("month")) == 1

    def count(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch)

    return (months.withColumn("first", first).withColumn("before", F.when(~F.col("first"), F.theta_union_agg("held", SKETCH_BITS).over(past)))
            .select("category", "month", count(F.col("held")).alias("apps"),
                    F.when(F.col("first"), count(F.col("held"))).otherwise(count(F.theta_difference("held", "before"))).alias("new_apps"),
                    F.when(F.col("first"), count(F.col("held"))).otherwise(count(F.theta_union("held", "before", SKETCH_BITS))).alias("apps_to_date")))
