"""Column functions against brute-force Python versions."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import types as T

from storepulse.functions import (
    csv_field_count,
    parse_polarity,
    parse_price,
    rounded_mean,
    trim_control,
)
from storepulse.functions.text import CONTROL_CHARS


def _round_half_away(total: Decimal, count: int, places: int = 2):
    if count == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 100
        return (total / count).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _check_means(spark, pairs, dtype):
    df = spark.createDataFrame([(t, n) for t, n in pairs],
                               T.StructType([T.StructField("t", dtype), T.StructField("n", T.LongType())]))
    got = [r[0] for r in df.select(rounded_mean("t", "n")).collect()]
    want = [_round_half_away(t, n) for t, n in pairs]
    assert got == want


def test_rounded_mean_ties_and_near_ties(spark):
    # Quotients just below a rounding tie beyond the 20th place, where a
    # bounded-scale division rounds up into the tie before the final rounding.
    near = Decimal("91499999999999999999") / Decimal(10) ** 20
    pairs = [
        (near, 3), (-near, 3), (Decimal("0.915"), 3), (Decimal("-0.915"), 3),
        (Decimal("0.125"), 1), (Decimal("-0.125"), 1), (Decimal("0"), 5), (Decimal("1"), 0),
        (Decimal("0.29999999999999999999"), 1), (Decimal("14.99999999999999999999"), 50),
    ]
    _check_means(spark, pairs, T.DecimalType(38, 20))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**22, 10**22), st.integers(0, 10**6)), min_size=1, max_size=40))
def test_rounded_mean_matches_decimal_polarity(spark, raw):
    pairs = [(Decimal(t).scaleb(-20), n) for t, n in raw]
    _check_means(spark, pairs, T.DecimalType(38, 20))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(0, 10**5)), min_size=1, max_size=40))
def test_rounded_mean_matches_decimal_price(spark, raw):
    pairs = [(Decimal(t).scaleb(-2), n) for t, n in raw]
    _check_means(spark, pairs, T.DecimalType(22, 2))


def _fields_brute(line: str) -> int:
    count, inside, i = 1, False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            if inside:
                inside = False
            elif '"' in line[i + 1:]:
                inside = True
        elif ch == "," and not inside:
            count += 1
        i += 1
    return count


def test_csv_field_count_quotes_pair_from_left(spark):
    rng = random.Random(3)
    lines = ["", "a", "a,b", '"a,b",c', '"a ""b"", c",d', 'x"y,z', '"unclosed,a,b', '"",""', ',,,']
    lines += ["".join(rng.choice('ab,," ') for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    got = [r[0] for r in df.select(csv_field_count("value")).collect()]
    assert got == [_fields_brute(s) for s in lines]


def test_trim_control_keeps_no_break_space(spark):
    rows = [("\t\x00 App  \x1f",), (" x",), ("   ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(trim_control("s")).collect()]
    assert got == ["App ", " x", "", None]
    assert CONTROL_CHARS == "".join(chr(c) for c in range(33))


def test_parse_price_and_polarity(spark):
    rows = [("$4.99", "0.25"), ("4,99", "nan"), (" $1.005 ", "5.551115123125783e-17"),
            ("1e1", "-0.3111111111111111"), (None, "NaN"), ("$$2", "-"), ("-$3.5", " 0.5\t"),
            ("abc", "10"), ("2.675", "-9.99999999999999999999")]
    df = spark.createDataFrame(rows, "p string, q string")
    got = df.select(parse_price("p"), parse_polarity("q")).collect()
    assert [r[0] for r in got] == [Decimal("4.99"), None, Decimal("1.01"), Decimal("10.00"), None,
                                   Decimal("2.00"), Decimal("-3.50"), None, Decimal("2.68")]
    assert [r[1] for r in got] == [Decimal("0.25"), None, Decimal("5.551E-17"),
                                   Decimal("-0.3111111111111111"), None, None, Decimal("0.5"), None,
                                   Decimal("-9.99999999999999999999")]


def test_no_python_in_table_report_plans(spark, data_root):
    from storepulse.plans import tables
    for name in ("category_price_report", "app_sentiment_report", "review_stats",
                 "merge_category_summaries", "ingest_app_lines"):
        plan = getattr(tables, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, name
        assert "HashAggregate" in plan or "SortAggregate" in plan or name == "ingest_app_lines"
