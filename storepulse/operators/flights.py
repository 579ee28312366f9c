"""Flight punctuality: weighted mean delays per airport, late share per airline-year.

State is exact sums (delay-minutes as decimals, flight counts as integers);
each report aggregates once with partial aggregation, so a dominant airport
or airline costs one row per task in the shuffle. The final quotient is the
double nearest to the exact ratio, computed on the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from storepulse.functions import nearest_double

# flights * avg_delay stays exact: decimal(19,0) * decimal(18,8) = decimal(38,8).
_FLIGHTS_DEC = T.DecimalType(19, 0)
_WEIGHTED_SUM = T.DecimalType(38, 8)
_COUNT_SUM = T.DecimalType(38, 0)


def delay_sums(flights: DataFrame) -> DataFrame:
    """Per airport: exact weighted delay and flight sums for arrivals (``A``)
    and departures (``D``), over rows with non-NULL flights and avg_delay.
    Direction is matched exactly, so ``a`` and NULL count in neither."""
    usable = F.col("flights").isNotNull() & F.col("avg_delay").isNotNull()
    weighted = F.col("flights").cast(_FLIGHTS_DEC) * F.col("avg_delay")

    def part(direction: str):
        hit = usable & (F.col("direction") == F.lit(direction))
        return (F.sum(F.when(hit, weighted)).cast(_WEIGHTED_SUM),
                F.sum(F.when(hit, F.col("flights").cast(_FLIGHTS_DEC))).cast(_COUNT_SUM))

    a_delay, a_flights = part("A")
    d_delay, d_flights = part("D")
    return flights.groupBy("airport").agg(
        a_delay.alias("arrival_delay_sum"), a_flights.alias("arrival_flights"),
        d_delay.alias("departure_delay_sum"), d_flights.alias("departure_flights"))


def finish_delays(sums: DataFrame) -> DataFrame:
    """Weighted means from delay sums; NULL when no flights."""
    return sums.select(
        "airport",
        nearest_double("arrival_delay_sum", "arrival_flights").alias("avg_arrival_delay"),
        nearest_double("departure_delay_sum", "departure_flights").alias("avg_departure_delay"))


def airport_delay_report(flights: DataFrame) -> DataFrame:
    """(airport, avg_arrival_delay, avg_departure_delay), one row per airport
    as written; repeated batches all count."""
    return finish_delays(delay_sums(flights))


def late_sums(flights: DataFrame) -> DataFrame:
    """Per airline and year: exact late and flight sums over rows with both
    counts non-NULL, any direction."""
    usable = flights.filter(F.col("flights").isNotNull() & F.col("late_flights").isNotNull())
    return usable.groupBy("airline", "year").agg(
        F.sum(F.col("late_flights").cast(_FLIGHTS_DEC)).cast(_COUNT_SUM).alias("late_flights"),
        F.sum(F.col("flights").cast(_FLIGHTS_DEC)).cast(_COUNT_SUM).alias("flights"))


def finish_late(sums: DataFrame, min_pct: int = 50) -> DataFrame:
    """Keep airline-years whose late share is at least ``min_pct`` percent,
    compared exactly in integers, with ``late_pct`` as the nearest double."""
    kept = sums.filter((F.col("flights") > 0)
                       & (F.col("late_flights") * F.lit(100) >= F.col("flights") * F.lit(min_pct)))
    return kept.select(
        "airline", "year",
        nearest_double(F.col("late_flights") * F.lit(100), F.col("flights")).alias("late_pct"))


def late_airline_report(flights: DataFrame, min_pct: int = 50) -> DataFrame:
    """(airline, year, late_pct) with late_pct = 100 * late / flights at least
    ``min_pct``; airlines as written (a trailing space makes another airline).
    Values above 100 occur when late counts exceed flights and are kept."""
    return finish_late(late_sums(flights), min_pct)


def airport_delay_trend(flights: DataFrame) -> DataFrame:
    """Each airport's mean delay by month, over the year up to it and over the year before that.

    Arrivals (``A``) and departures (``D``) are apart. Months without flights
    give no row but take their place in the year. Only the monthly sums go
    through windows.
    """
    usable = flights.where(F.col("direction").isin("A", "D") & F.col("month").between(1, 12)
                           & F.col("flights").isNotNull() & F.col("avg_delay").isNotNull())
    count = F.col("flights").cast(_FLIGHTS_DEC)
    months = usable.groupBy("airport", "direction", "year", "month").agg(
        F.sum(count * F.col("avg_delay")).cast(_WEIGHTED_SUM).alias("delay"), F.sum(count).cast(_COUNT_SUM).alias("n"))
    by_month = Window.partitionBy("airport", "direction").orderBy(F.col("year") * 12 + F.col("month"))

    def mean_over(first: int, last: int):
        span = by_month.rangeBetween(first, last)
        return nearest_double(F.sum("delay").over(span), F.sum("n").over(span))

    return months.select("airport", "direction", "year", "month", nearest_double("delay", "n").alias("month_delay"),
                         mean_over(-11, 0).alias("year_delay"), mean_over(-23, -12).alias("previous_year_delay"))
