"""Distinct apps over spans of days, and phrases of complaints, on small made-up rows."""
import datetime
import random

from storepulse.operators.category_reach import apps_between, category_growth, sketch_days

LISTING = "category string, file_name string, app string"


def test_stored_sketches_count_apps_once_over_any_days(spark):
    rows = [("A", "in/2018-01-30/a.csv", "x"), ("A", "in/2018-01-31/a.csv", "x"), ("A", "in/2018-02-01/a.csv", "x"), ("A", "in/2018-02-01/a.csv", "y"),
            ("A", "in/2018-04-01/a.csv", "z"), ("B", "in/2018-02-01/b.csv", "x"), ("A", "in/undated.csv", "u"), ("", "in/2018-02-01/b.csv", "v"),
            (None, "in/2018-02-01/b.csv", "v"), ("B", "in/2018-02-01/b.csv", None)]
    sketches = sketch_days(spark.createDataFrame(rows * 2, LISTING))
    twice = sketches.unionByName(sketches)  # the same days stored by two runs

    def between(first, last):
        return dict(apps_between(twice, datetime.date(*first), datetime.date(*last)).collect())

    assert between((2018, 1, 30), (2018, 2, 1)) == {"A": 2, "B": 1}
    assert between((2018, 1, 1), (2018, 1, 31)) == {"A": 1}
    assert between((2019, 1, 1), (2019, 1, 31)) == {}
    got = [(r[0], r[1].month, *r[2:]) for r in category_growth(twice).orderBy("category", "month").collect()]
    assert got == [("A", 1, 1, 1, 1), ("A", 2, 2, 1, 2), ("A", 4, 1, 1, 3), ("B", 2, 1, 1, 1)]


def test_large_sketches_stay_close(spark):
    day = "concat('in/2018-0', 1 + id % 3, '-01/a.csv')"
    many = spark.range(150_000).selectExpr("'A' as category", f"{day} as file_name", "cast(id % 100000 as string) as app")
    apps = apps_between(sketch_days(many), datetime.date(2018, 1, 1), datetime.date(2018, 3, 1)).first().apps
    assert abs(apps - 100_000) < 4_000
