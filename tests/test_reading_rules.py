"""Order of text reports, one quoting rule, nameless apps, and streams of old files."""

import os

import pytest
from pyspark.sql import functions as F

from storepulse.functions import csv_field_count, parse_csv_fields
from storepulse.plans import tables
from storepulse.schemas import FLIGHT_SCHEMA
from storepulse.streaming import flight_stream


@pytest.mark.parametrize("report", [tables.category_price_text, tables.app_sentiment_text,
                                    tables.airport_delay_text, tables.late_airline_text])
def test_text_reports_are_in_key_order(spark, data_root, report):
    keys = [r.key.encode() for r in report(spark, f"{data_root}/sf0.01").collect()]
    assert keys and keys == sorted(keys)


@pytest.mark.parametrize("line, fields", [
    ('A 5" x, y 6" z,CAT,1', ['A 5" x, y 6" z', "CAT", "1"]),
    ('App, "a,b",Positive', ["App", ' "a,b"', "Positive"]),
    ('"say ""hi"", now",,""', ['say "hi", now', None, None]),
    ('one",two', ['one"', "two"]),
    ("", [None]),
])
def test_a_line_has_as_many_fields_as_it_counts(spark, line, fields):
    df = spark.createDataFrame([(line,)], "value string")
    ddl = ", ".join(f"f{i} string" for i in range(len(fields)))
    row = df.select(csv_field_count("value").alias("n"), parse_csv_fields("value", ddl).alias("f")).first()
    assert row.n == len(fields) and list(row.f) == fields


def test_flight_stream_reads_old_files_after_a_restart(spark, tmp_path):
    source, report = str(tmp_path / "in"), str(tmp_path / "report")
    os.makedirs(source)

    def land(name, delay, modified=None):
        rows = [("AAA", "X", 2018, 1, "A", 10, None, 1)]
        df = spark.createDataFrame(rows, FLIGHT_SCHEMA).withColumn("avg_delay", F.lit(delay).cast("decimal(18,8)"))
        df.toPandas().to_parquet(f"{source}/{name}", index=False)
        if modified is not None:
            os.utime(f"{source}/{name}", (modified, modified))

    def run():
        flight_stream.start_airport_delay_stream(spark, source, report, report + "-checkpoint").awaitTermination()
        return flight_stream.current_report(spark, report).first().avg_arrival_delay

    land("new.parquet", 10)
    assert run() == 10
    land("old.parquet", 20, modified=86_400)  # from 1970
    assert run() == 15
    land("newer.parquet", 30)
    assert run() == 20
