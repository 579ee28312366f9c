"""Exact number parsing and rounding.

Prices and polarities arrive as text. They are read as decimals, never as
doubles: ``'nan'`` would cast to a double NaN, and ``NaN >= 0.3`` is true in
Spark, so a single bad review could admit an app. Means are kept as exact
sums and counts until the very end and rounded once, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

from storepulse.functions.text import as_column, trim_control
from storepulse.schemas import POLARITY_TYPE, PRICE_TYPE


def parse_price(price: Column | str) -> Column:
    """Price text to ``decimal(12,2)``: every ``$`` removed, trimmed, rounded
    half away from zero. Signs and exponents are accepted; anything else
    (``1,99``, ``NaN``, NULL) gives NULL."""
    cleaned = trim_control(F.replace(as_column(price), F.lit("$"), F.lit("")))
    return cleaned.try_cast(PRICE_TYPE)


# First characters a decimal number can start with.
_NUMBER_STARTS = tuple("0123456789+-.")


def parse_polarity(polarity: Column | str) -> Column:
    """Polarity text to ``decimal(21,20)``, or NULL when it is not a number
    below 10 in magnitude (``nan``, ``NaN``, ``-``, NULL).

    About a third of reviews carry ``nan``; text that cannot start a number
    is turned away before the cast, whose failure path is far slower.
    """
    text = trim_control(as_column(polarity))
    return F.when(F.substring(text, 1, 1).isin(*_NUMBER_STARTS), text.try_cast(POLARITY_TYPE))


# Type in which a total and its rounding bounds are compared: Spark would
# otherwise widen both to a type of fewer places and round the total.
_EXACT_COMPARE = T.DecimalType(38, 20)


def rounded_mean(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places.

    Spark divides decimals to a bounded scale, rounding half up, so rounding
    that quotient again could round twice. The candidate is therefore checked
    exactly against ``count``: with ``c`` the candidate and ``h`` half a unit,
    the mean rounds to ``c`` iff ``(c - h) * count <= total < (c + h) * count``
    (mirrored for negative totals); otherwise it moves one unit. Totals need
    at most 20 places and 18 integer digits. NULL when the count is zero or
    NULL.
    """
    total, count = as_column(total), as_column(count)
    quotient = F.try_divide(total, count)
    candidate = F.round(quotient, scale)
    half = F.lit(Decimal(5).scaleb(-(scale + 1)))
    unit = F.lit(Decimal(1).scaleb(-scale))
    exact = total.cast(_EXACT_COMPARE)
    lower = ((candidate - half) * count).cast(_EXACT_COMPARE)
    upper = ((candidate + half) * count).cast(_EXACT_COMPARE)
    rounded = (
        F.when((exact >= 0) & (exact < lower), candidate - unit)
        .when((exact >= 0) & (exact >= upper), candidate + unit)
        .when((exact < 0) & (exact <= lower), candidate - unit)
        .when((exact < 0) & (exact > upper), candidate + unit)
        .otherwise(candidate)
    )
    return F.when(count > 0, rounded.cast(T.DecimalType(38, scale)))


@F.pandas_udf(T.DoubleType())
def _nearest_double_udf(numerator: pd.Series, denominator: pd.Series) -> pd.Series:
    out = []
    for n, d in zip(numerator, denominator):
        if n is None or d is None or pd.isna(n) or pd.isna(d) or d == 0:
            out.append(None)
        else:
            out.append(float(Fraction(Decimal(n)) / Fraction(Decimal(d))))
    return pd.Series(out, dtype="float64")


def nearest_double(numerator: Column | str, denominator: Column | str) -> Column:
    """The double nearest to the exact quotient of two exact decimal sums.

    Spark's decimal division keeps a bounded number of digits, and dividing
    two doubles rounds three times, so either can land one ulp off. The exact
    rational is rounded once in Python. The numerator may have up to 8
    decimal places (delay-minute sums), the denominator none (counts). Use it
    only on aggregated rows, where the row count is that of the report, not
    of the input.
    """
    return _nearest_double_udf(
        as_column(numerator).cast(T.DecimalType(38, 8)),
        as_column(denominator).cast(T.DecimalType(38, 0)),
    )
