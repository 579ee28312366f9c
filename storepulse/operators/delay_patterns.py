"""What mean delays hide: their spread over flights, and lasting shifts.

Both work on flight batches. A batch's flights are taken to have its mean
delay; arrivals (``A``) and departures (``D``) are apart.
"""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

PERCENTS = (50, 90, 99)

#: Widths of the value ranges in which a percentile is looked for, in units of
#: the last of 8 decimal places. Each holds at most a million of the next.
RANGES = (10**12, 10**6, 1)
_UNITS = 10**8
_SUM = "decimal(38,0)"


def _range_start(width: int) -> Column:
    """The start of the range of ``width`` units that a delay lies in."""
    return F.col("delay") - F.pmod(F.col("delay"), F.lit(width))


def airport_delay_percentiles(flights: DataFrame, percents: tuple[int, ...] = PERCENTS) -> DataFrame:
    """Per airport and direction the delays that ``percents`` of its flights don't exceed.

    A percentile is found by narrowing: flights are summed up by wide ranges of
    delays, then by narrower ones inside the range that holds the percentile,
    and at last by single delays. So neither a shuffle nor a window ever holds
    the batches of an airport, only sums, and all comparisons are exact.
    """
    keys = ("airport", "direction")
    batches = flights.where(F.col("direction").isin("A", "D") & (F.col("flights") > 0) & F.col("avg_delay").isNotNull()).select(
        *keys, F.col("flights").cast(_SUM).alias("n"), (F.col("avg_delay") * _UNITS).cast("bigint").alias("delay"))
    # What is known of each percentile: where the range that holds it starts, and the flights before that.
    found = batches.groupBy(*keys).agg(F.sum("n").cast(_SUM).alias("total")).select(
        *keys, "total", F.explode(F.lit(list(percents))).alias("percent"), F.lit(0).cast(_SUM).alias("before"), F.lit(0).alias("start"))
    outer = F.lit(0)  # at first all delays lie in one range
    for width in RANGES:
        known = found.select(F.struct(*keys, "start").alias("range"), "total", "percent", "before")
        inside = batches.withColumn("range", F.struct(*keys, outer.alias("start"))).join(known.select("range").distinct(), "range", "left_semi")
        sums = inside.groupBy("range", _range_start(width).alias("start")).agg(F.sum("n").cast(_SUM).alias("n"))
        reached = F.col("before") + F.sum("n").over(Window.partitionBy("range", "percent").orderBy("start"))
        share = F.col("total") * F.col("percent")
        found = (sums.join(known, "range").withColumn("reached", reached.cast(_SUM))
                 .where((F.col("reached") * 100 >= share) & ((F.col("reached") - F.col("n")) * 100 < share))
                 .select(*[F.col("range")[k].alias(k) for k in keys], "total", "percent",
                         (F.col("reached") - F.col("n")).cast(_SUM).alias("before"), "start"))
        outer = _range_start(width)
    delay = (F.col("start").cast("decimal(19,0)") / F.lit(_UNITS)).cast("decimal(18,8)")
    return found.groupBy(*keys).agg(F.first("total").cast("bigint").alias("flights"),
                                    *[F.max(F.when(F.col("percent") == p, delay)).alias(f"p{p}_delay") for p in percents])


def stretches(values: list[float], penalty: float = 3.0) -> list[int]:
    """Where the stretches of a series begin that explain it at the least cost.

    The cost is the squared distance of all values from their stretch's mean,
    and for each stretch ``penalty`` times half the mean squared step between
    neighbours times the logarithm of the series' length. Fractions keep equal
    costs equal; of those the fewest stretches win, then the earliest cuts.
    """
    exact, n = [Fraction(v) for v in values], len(values)
    if n < 2:
        return [0] * n
    jumps = sum((b - a)**2 for a, b in zip(exact, exact[1:])) / (n - 1)
    price = Fraction(penalty) * jumps / 2 * Fraction(math.log(n))
    sums, squares = [Fraction(0)], [Fraction(0)]
    for v in exact:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    best = [(Fraction(0), 0, ())]
    for end in range(1, n + 1):
        best.append(min(
            (cost + squares[end] - squares[start] - (sums[end] - sums[start])**2 / (end - start) + price, count + 1, (*cuts, start))
            for start, (cost, count, cuts) in enumerate(best)))
    return list(best[n][2])


SHIFT_DDL = ("airport string, direction string, from_year int, from_month int, to_year int, to_month int, "
             "delay double, change double")


def _shifts(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values(["year", "month"])
    delays, rows, before = months["month_delay"].tolist(), [], None
    begins = stretches(delays)
    for first, end in zip(begins, [*begins[1:], len(delays)]):
        mean = float(sum(map(Fraction, delays[first:end])) / (end - first))
        head, tail = months.iloc[first], months.iloc[end - 1]
        rows.append((head["airport"], head["direction"], head["year"], head["month"], tail["year"], tail["month"],
                     mean, None if before is None else mean - before))
        before = mean
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SHIFT_DDL.split(", ")]).astype({"change": "float64"})


def airport_delay_shifts(trend: DataFrame) -> DataFrame:
    """The stretches of months between lasting shifts of an airport's delays.

    ``trend`` has an airport's mean delay by month (``month_delay``). A task
    holds one airport's months, however many flights they stand for.
    """
    months = trend.where("month_delay is not null").select("airport", "direction", "year", "month", "month_delay")
    return months.groupBy("airport", "direction").applyInPandas(_shifts, SHIFT_DDL)
