"""Name matching, delay patterns, category history and standings on small made-up rows."""

import datetime
from decimal import Decimal
from fractions import Fraction
import itertools
import math
import random

import pytest

from storepulse.operators import category_standing, delay_patterns, name_matching
from storepulse.plans import jobs
from storepulse.schemas import APP_HEADER, FLIGHT_SCHEMA


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_closest_names_equal_comparing_all_pairs(spark):
    random_ = random.Random(6)
    listed = {"".join(random_.choice("abé2") for _ in range(n)) for n in range(3, 16) for _ in range(12)} | {"", "a"}

    def misspelt(name):
        letters = list(name)
        for _ in range(random_.randrange(4)):
            at = random_.randrange(len(letters) + 1)
            letters[at:at + random_.randrange(2)] = random_.choice(["", "x", "2", "bé"])
        return "".join(letters)

    wanted = {misspelt(name) for name in sorted(listed)} | {""}
    expected = set()
    for name in wanted:
        allowed = 2 if len(name) >= 10 else 1 if len(name) >= 5 else -1
        digits = lambda s: [c for c in s if c.isdigit()]
        near = [(_distance(name, other), other) for other in listed if digits(name) == digits(other)]
        near = [x for x in near if x[0] <= allowed]
        expected |= {(name, other, edits) for edits, other in near if edits == min(near)[0]}
    found = name_matching.closest_names(spark.createDataFrame([(x,) for x in sorted(wanted)], "wanted string"),
                                        spark.createDataFrame([(x,) for x in sorted(listed)], "listed string"))
    assert {(r.wanted, r.listed, r.edits) for r in found.collect()} == expected and len(expected) > 50


def test_misspelt_names_give_the_least_listing(spark):
    lost = spark.createDataFrame([("Photo  Editr", 3, 1), ("Photo Editor 2", 1, 0), ("Notes", 5, 5), ("Foto", 2, 2), (None, 9, 9)],
                                 "app string, reviews long, valid_reviews long")
    names = [("Photo Editor",), ("PHOTO EDITOR",), ("Photo Edits",), ("Photo Editor 3",), ("Noted",), ("Votes",), ("Fotos",), (None,)]
    found = name_matching.misspelt_review_apps(lost, spark.createDataFrame(names * 2, "listed string"))
    assert sorted(map(tuple, found.collect())) == [
        ("Notes", 5, 5, "Noted", 1, 2), ("Photo  Editr", 3, 1, "PHOTO EDITOR", 1, 3)]


def _flights(spark, rows):
    return spark.createDataFrame([("X", "a", 2018, 1, d, n, delay and Decimal(delay), 0) for d, n, delay in rows], FLIGHT_SCHEMA)


def test_percentiles_are_delays_that_occur(spark):
    rows = [("A", 49, "-9999999999.99999999"), ("A", 1, "0.00000001"), ("A", 40, "0.00000002"), ("A", 9, "12345"), ("A", 1, "9999999999.99999999"),
            ("D", 5, "-0.5"), ("D", 0, "7"), ("D", None, "8"), ("D", 3, None), ("a", 5, "1"), (None, 5, "1")]
    found = delay_patterns.airport_delay_percentiles(_flights(spark, rows)).orderBy("direction").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("A", 100, Decimal("0.00000001"), Decimal("0.00000002"), Decimal("12345")), ("D", 5, *[Decimal("-0.5")] * 3)]
    assert delay_patterns.airport_delay_percentiles(_flights(spark, rows[6:])).count() == 0


def _cost(values, cuts):
    steps = sum((Fraction(b) - Fraction(a))**2 for a, b in zip(values, values[1:])) / (len(values) - 1)
    parts = [[Fraction(v) for v in values[a:b]] for a, b in zip(cuts, [*cuts[1:], len(values)])]
    spread = sum(sum((v - sum(p) / len(p))**2 for v in p) for p in parts)
    return spread + len(parts) * Fraction(3) * steps / 2 * Fraction(math.log(len(values)))


@pytest.mark.parametrize("values", [[1.0, 1.1, 0.9, 1.0, 9.0, 9.1, 8.9, 9.0], [5.0] * 7, [1.0, 2.0], [0.1, 0.3, 0.2, 7.5, 0.2, 0.1, 0.3], [4.0]])
def test_stretches_cost_least(values):
    if len(values) > 1:
        every = [(0, *c) for n in range(len(values)) for c in itertools.combinations(range(1, len(values)), n)]
        assert delay_patterns.stretches(values) == list(min(every, key=lambda c: (_cost(values, c), len(c), c)))
    assert delay_patterns.stretches([v + 64 for v in values]) == delay_patterns.stretches(values)


def test_shifts_name_their_months(spark):
    months = [(2017, 11, 1.0), (2017, 12, 1.5), (2018, 1, None), (2018, 2, 1.0), (2018, 3, 1.5), (2018, 4, 30.0), (2018, 5, 30.5), (2018, 6, 30.0)]
    trend = spark.createDataFrame([("X", "A", *m) for m in reversed(months)] + [("Y", "D", 2018, 1, 2.0), ("Z", "D", 2018, 1, None)],
                                  "airport string, direction string, year int, month int, month_delay double")
    found = sorted(map(tuple, delay_patterns.airport_delay_shifts(trend).collect()))
    assert found == [("X", "A", 2017, 11, 2018, 3, 1.25, None), ("X", "A", 2018, 4, 2018, 6, pytest.approx(90.5 / 3), pytest.approx(90.5 / 3 - 1.25)),
                     ("Y", "D", 2018, 1, 2018, 1, 2.0, None)]


def _write(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in lines), encoding="utf-8")


def _app(name, category, rating="4", installs="10+"):
    return f"{name},{category},{rating},1,1M,{installs},Free,0,Everyone,T,x,1,4"


def test_reviews_count_under_the_category_of_their_time(spark, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    _write(folder / "2018-02-01/a.csv", APP_HEADER, _app("Alpha", "OLD"), _app("Blank", ""), "x,y")
    _write(folder / "2018-03-10/a.csv", _app("Alpha", "NEW"))
    _write(folder / "2018-01-05/r.csv", "Alpha,early,Positive,0.5,1")
    _write(folder / "2018-03-09/r.csv", "Alpha,before the change,Positive,0.25,1", "Alpha,,nan,nan,nan", " Alpha ,again,Positive,0.26,1")
    _write(folder / "2018-03-10/eu/r.csv", "Alpha,that day,Positive,1,1", "Blank,x,Positive,0,1", "Nobody,x,Positive,-1,1", ",x,Positive,-1,1")
    _write(folder / "undated/r.csv", "Alpha,x,Positive,1,1")
    found = jobs.category_sentiment_history_job(spark, str(folder), out)
    assert {tuple(r) for r in found.collect()} == {
        (datetime.date(2018, 1, 1), "OLD", 1, 1, 0.5), (datetime.date(2018, 3, 1), "OLD", 1, 2, 0.26),
        (datetime.date(2018, 3, 1), "NEW", 1, 1, 1.0), (datetime.date(2018, 3, 1), None, 2, 3, -0.67)}
    assert [tuple(r) for r in spark.read.parquet(out + "_rejects").collect()] == [("2018-02-01/a.csv", 4, "x,y", "width")]
    with pytest.raises(FileExistsError):
        jobs.category_sentiment_history_job(spark, str(folder), out)


def test_scorecard_compares_apps_of_a_category(spark, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    _write(folder / "2018-02-01/a.csv", _app("A", "X", "4.5", "100+"), _app("B", "X", "3", "10+"), _app("C", "X", "NaN", "10+"),
           _app("D", "Y", "5", "1+"), _app("E", "", "5", "1+"), _app("", "X"))
    _write(folder / "2018-02-01/r.csv", "A,x,Positive,0.5,1", "B,x,Positive,0.5,1", "B,x,Positive,0.5,1", "Q,x,Positive,1,1")
    found = {r.app: tuple(r)[4:] for r in jobs.app_scorecard_job(spark, str(folder), out).collect()}
    assert found == {"A": (1, 0.5, 1.0, 1.0, 0.0), "B": (2, 0.5, 0.0, 0.0, 0.0), "C": (0, None, 0.0, None, None),
                     "D": (0, None, None, None, None), "E": (0, None, None, None, None)}
    assert [r.reason for r in spark.read.parquet(out + "_rejects").collect()] == ["nameless"]


def test_standings_are_shares_of_lower_values(spark):
    random_ = random.Random(2)
    rows = [(i, random_.choice(["X", "Y"]), random_.choice([None, -3.5, -0.0001, 0.0, 0.0001, 0.00011, 2.0, 2.0001, 1e9, 1e9 + 1])) for i in range(90)]
    found = category_standing.with_standing(spark.createDataFrame(rows, "id int, category string, v double"), "v", "standing").collect()
    for r in found:
        others = [v for i, c, v in rows if c == r.category and i != r.id and v is not None]
        assert r.standing == (None if r.v is None else sum(v < r.v for v in others) / len(others))
    assert len(found) == len(rows)
