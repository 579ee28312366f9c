"""Tables written as standard CSV and read back through the export jobs."""

import os

import pytest
from pyspark.sql import functions as F

from storepulse.functions import trim_control
from storepulse.plans import jobs
from storepulse.schemas import APP_COLUMNS, APP_HEADER, REVIEW_COLUMNS, REVIEW_HEADER
from storepulse.sources import read_table
from tests.helpers import rows_of

CSV_WRITE = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}


def _as_read_back(df, trimmed):
    """What a CSV round trip keeps: empty text becomes NULL, keys trimmed."""
    cols = []
    for c in df.columns:
        v = F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c))
        cols.append((trim_control(v) if c in trimmed else v).alias(c))
    return df.select(*cols)


@pytest.mark.parametrize("files", [1, 5])
def test_tables_round_trip_through_a_landing_folder(spark, data_root, tmp_path, files):
    d = f"{data_root}/odd"
    apps = read_table(spark, d, "store_apps")
    revs = read_table(spark, d, "app_reviews")
    landing = str(tmp_path / "landing")
    # Export header names, so every part file starts with a real header line.
    apps.toDF(*APP_HEADER.split(",")).repartition(files).write.options(**CSV_WRITE).csv(f"{landing}/apps")
    revs.toDF(*REVIEW_HEADER.split(",")).repartition(files).write.options(**CSV_WRITE).csv(
        f"{landing}/day/reviews")
    # Made-up damaged lines: blank, cut short, one field too many, and a
    # header repeated mid-file.
    with open(os.path.join(landing, "damaged.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join([
            "App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity",
            "", "Cut,short", "A,b,c,d,e,f", " \t ",
            "App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity"]) + "\n")
    staged = str(tmp_path / "staged")
    counts = {r.written_table: r.row_count for r in jobs.stage_export_lines(spark, landing, staged).collect()}
    got_apps = spark.read.parquet(f"{staged}/apps").select(*APP_COLUMNS)
    got_revs = spark.read.parquet(f"{staged}/reviews").select(*REVIEW_COLUMNS)
    want_apps = _as_read_back(apps, ("app", "category", "type"))
    want_revs = _as_read_back(revs, ("app",))
    assert rows_of(got_apps) == rows_of(want_apps)
    assert rows_of(got_revs) == rows_of(want_revs)
    rejects = spark.read.parquet(f"{staged}/rejects").filter(F.col("file_name") == "damaged.csv")
    assert sorted((r.line_no, r.reason) for r in rejects.collect()) == [
        (2, "blank"), (3, "width"), (4, "width"), (5, "blank")]
    assert counts["apps"] == apps.count() and counts["reviews"] == revs.count()
