"""Listing history, CSV export and review insights on small made-up rows."""

import os

import pytest

from storepulse.operators import listing_history
from storepulse.plans import jobs
from storepulse.schemas import APP_COLUMNS, APP_HEADER, APP_SCHEMA, REVIEW_COLUMNS, REVIEW_HEADER, REVIEW_SCHEMA


def _apps(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in APP_COLUMNS) for r in rows], APP_SCHEMA)


def _reviews(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in REVIEW_COLUMNS) for r in rows], REVIEW_SCHEMA)


def _listing(category="TOOLS", app="Alpha", rating="4.1", reviews="1,000", installs="10,000+", kind="Paid",
             price="$1.99", updated='"May 1, 2018"'):
    return f'{app},{category},{rating},"{reviews}",1M,"{installs}",{kind},{price},Everyone,Tools,{updated},1.0,4.0'


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_current_catalogue_takes_the_last_line_of_the_latest_export(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write(f"{folder}/2018-05-02/a.csv", [APP_HEADER, _listing("OLDER"), _listing("LAST", app=" Alpha ")])
    _write(f"{folder}/2018-05-01/z.csv", [_listing("EARLY"), _listing(app=""), "", "x,y"])
    _write(f"{folder}/undated/z.csv", [_listing("UNDATED"),
                                       _listing(app="Beta", rating="206", reviews="3.5M", updated='"February 30, 2018"')])
    got = {r.app: r.asDict() for r in jobs.current_catalogue_job(spark, folder, out).collect()}
    assert set(got) == {"Alpha", "Beta"}
    alpha, beta = got["Alpha"], got["Beta"]
    assert (alpha["category"], str(alpha["export_date"]), str(alpha["last_updated"])) == ("LAST", "2018-05-02", "2018-05-01")
    assert (alpha["rating"], alpha["reviews"], alpha["installs"], str(alpha["price_amount"])) == (4.1, 1000, 10000, "1.99")
    assert [beta[c] for c in ("rating", "reviews", "last_updated", "export_date")] == [None] * 4
    aside = spark.read.parquet(out + "_rejects").orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.reason) for r in aside] == [
        ("2018-05-01/z.csv", 2, "nameless"), ("2018-05-01/z.csv", 3, "blank"), ("2018-05-01/z.csv", 4, "width")]
    with pytest.raises(FileExistsError):
        jobs.current_catalogue_job(spark, folder, out)
    assert jobs.current_catalogue_job(spark, folder, out, replace=True).count() == 2


def test_history_opens_a_version_at_each_change(spark):
    days = [("2018-01-01", "A"), ("2018-01-02", "A"), ("2018-01-04", None), ("2018-01-05", None), ("2018-01-09", "A")]
    rows = [("Alpha", f"in/{day}/f.csv", 1, category, "Free", "0", "Teen") for day, category in days]
    rows += [("Alpha", "in/2018-01-09/e.csv", 9, "EARLIER FILE", "Free", "0", "Teen"), ("Alpha", "in/f.csv", 1, "X", "Free", "0", "Teen"),
             ("", "in/2018-01-01/f.csv", 2, "X", "Free", "0", "Teen"), ("Bare", "in/2018-01-01/f.csv", 3, None, None, None, None)]
    listings = spark.createDataFrame(rows * 2, "app string, file_name string, line_no long, category string, type string, "
                                               "price string, content_rating string")
    got = listing_history.catalogue_history(listings).orderBy("app", "valid_from").collect()
    assert [(r.app, str(r.valid_from), str(r.valid_to), r.category) for r in got] == [
        ("Alpha", "2018-01-01", "2018-01-04", "A"), ("Alpha", "2018-01-04", "2018-01-09", None),
        ("Alpha", "2018-01-09", "None", "A"), ("Bare", "2018-01-01", "None", None)]


def test_exported_files_read_back_as_the_tables(spark, tmp_path):
    apps = _apps(spark, [{"app": 'Say "hi", now', "category": "TOOLS", "price": ""}, {"app": "Two\r\nlines\nof\rtext"}] * 3)
    reviews = _reviews(spark, [{"app": "Alpha", "translated_review": 'good, "really" 👍', "sentiment": "nan"}])
    out = str(tmp_path / "csv")
    lines = jobs.csv_export_job(spark, apps.repartition(2), reviews, out)
    assert lines.where("kind = 'app'").distinct().count() == 2
    files = [os.path.join(d, f) for d, _, names in os.walk(out) for f in names if f.startswith("part-")]
    assert len(files) >= 4
    for path in files:
        with open(path, encoding="utf-8", newline="") as fh:
            text = fh.read()
        assert text.split("\n")[0] == (APP_HEADER if "/apps/" in path else REVIEW_HEADER)
        assert text.endswith("\n") and "\r" not in text
    staged = str(tmp_path / "staged")
    counts = {r.written_table: r.row_count for r in jobs.stage_export_lines(spark, out, staged).collect()}
    assert counts == {"apps": 6, "reviews": 1, "rejects": 0}
    back_apps, back_reviews = jobs.read_staged(spark, staged)
    assert {(r.app, r.category, r.price) for r in back_apps.collect()} == {
        ('Say "hi", now', "TOOLS", None), ("Two lines of text", None, None)}
    assert back_reviews.collect() == reviews.collect()
    with pytest.raises(FileExistsError):
        jobs.csv_export_job(spark, apps, reviews, out)
