"""Review campaigns and fair airport delays against plain versions, on rows made up for the tests."""
from decimal import Decimal
import random
import re

import numpy as np
import pytest

from storepulse.operators import fair_delays
from storepulse.plans import jobs
from storepulse.schemas import FLIGHT_SCHEMA

REVIEW_DDL = "app string, translated_review string, sentiment string, sentiment_polarity string, sentiment_subjectivity string"


def _made_up_reviews():
    """Originals, edited copies of copies, and texts that only share a long opening."""
    random_ = random.Random(4)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "r", "st", "ve", "x", "pp")]
    texts = [[random_.choice(vocabulary) for _ in range(random_.choice([9, 10, 14, 30, 60]))] for _ in range(12)]
    for _ in range(150):
        copy = list(random_.choice(texts))
        for _ in range(random_.randrange(3)):
            copy[random_.randrange(len(copy))] = random_.choice(vocabulary)
        texts.append(copy)
    opening = [random_.choice(vocabulary) for _ in range(12)]
    texts += [opening + [random_.choice(vocabulary) for _ in range(12)] for _ in range(20)] + [["so"] * 12] * 5
    rows = [(random_.choice(["A", " A", "B", "C"]), random_.choice([" ", ", ", " - "]).join(t).capitalize(), "Positive",
             random_.choice(["0.5", "nan", "-0.25", None]), "1") for t in texts]
    return rows + rows[:9] + [("A", t, "nan", "0.1", "nan") for t in (None, "nan", "", "very good") for _ in range(6)]


def _plain_campaigns(rows):
    def runs(text):
        words = re.findall(r"[^\W\d_]+", (text or "").lower())
        return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} if text != "nan" and len(words) >= 10 else None

    sets, group = [runs(r[1]) for r in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and group[i] != group[j] and 5 * len(a & sets[j]) >= 4 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    members = {}
    for row, g in zip(rows, group):
        members.setdefault(g, []).append(row)
    return [m for m in members.values() if len(m) >= 5]


def test_no_reviews_give_no_campaigns(spark, tmp_path):
    assert jobs.review_campaigns_job(spark, spark.createDataFrame([], REVIEW_DDL), str(tmp_path / "out")).count() == 0
    assert spark.read.parquet(str(tmp_path / "out/reviews")).count() == 0


def _flights(spark, rows):
    return spark.createDataFrame([(p, l, 2018, 1, d, n, delay and Decimal(delay), 0) for p, l, d, n, delay in rows], FLIGHT_SCHEMA)


def test_fair_delays_are_the_airports_own(spark):
    # Delay is 10 at X and 20 at Y; airline q adds 6 and r takes 2 away.
    rows = [("X", "q", "A", 10, "16"), ("X", "r", "A", 10, "8"), ("Y", "q", "A", 10, "26"), ("Y", "r", "A", 50, "18"),
            ("Z", "s", "A", 3, "1"), ("Z", "t", "A", 1, "5"), ("X", "q", "D", 2, "7"),
            ("X", "q", "A", 0, "99"), ("X", "q", "A", None, "99"), ("X", "q", "A", 5, None), ("X", "q", "a", 5, "99"), ("X", "q", None, 5, "99")]
    found = {(r.airport, r.direction): tuple(r)[2:] for r in fair_delays.fair_airport_delays(_flights(spark, rows)).collect()}
    assert found == {("X", "A"): (20, 12.0, pytest.approx(10)), ("Y", "A"): (60, pytest.approx(116 / 6), pytest.approx(20)),
                     ("Z", "A"): (4, 2.0, pytest.approx(2)), ("X", "D"): (2, 7.0, pytest.approx(7))}
    assert fair_delays.fair_airport_delays(_flights(spark, rows[7:])).count() == 0


@pytest.mark.parametrize("airports, airlines", [(4, 9), (9, 4)])
def test_fair_delays_equal_plain_least_squares(spark, airports, airlines):
    random_ = random.Random(airports)
    rows = [(f"P{p}", f"L{l}", "D", random_.randrange(1, 900), str(random_.randrange(-900, 9000) / 100))
            for p in range(airports) for l in range(airlines) if l == 0 or random_.random() < 0.6 for _ in range(2)]
    places, lines = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.array([[r[0] == p for p in places] + [r[1] == l for l in lines] for r in rows], float)
    weight, delay = np.array([r[3] for r in rows], float), np.array([float(r[4]) for r in rows])
    terms = np.linalg.lstsq(design * np.sqrt(weight)[:, None], delay * np.sqrt(weight), rcond=None)[0]
    level = np.average(design[:, len(places):] @ terms[len(places):], weights=weight)
    found = {r.airport: r.fair_delay for r in fair_delays.fair_airport_delays(_flights(spark, rows)).collect()}
    assert found == {p: pytest.approx(t + level) for p, t in zip(places, terms)}
