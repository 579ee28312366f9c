"""Stored summaries merged by day, and streams, against the batch reports."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from storepulse.plans import tables, upserts
from storepulse.sources import first_landed_lines, read_table, summary_store
from storepulse.streaming import export_stream, flight_stream, silent_feeds
from tests.helpers import rows_of


def _landed(spark, d):
    return first_landed_lines(read_table(spark, d, "export_lines"))


def test_upsert_day_by_day_equals_merge_and_skips_repeats(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    lines = _landed(spark, d)
    days = upserts.landed_days(lines)
    store = str(tmp_path / "cat")
    for day in days:
        assert upserts.upsert_category_days(spark, lines, store, [day])
    version = summary_store.latest_version(spark, store)
    assert not upserts.upsert_category_days(spark, lines, store, days[:3])
    assert summary_store.latest_version(spark, store) == version
    assert summary_store.merged_tags(spark, store) == set(days)
    got = upserts.read_category_summary(spark, store)
    assert rows_of(got) == rows_of(tables.merge_category_summaries(spark, d))


def test_every_landing_day_is_a_batch(spark, tmp_path):
    def line(day, category):
        return "f.csv", 1, f"App,{category},4,1,1M,1+,Free,0,Everyone,T,x,1,4", f"2018-05-{day:02} 10:00:00"

    landed = [line(3, "B"), line(1, "A"), line(3, "A"), line(4, "A"), line(9, "C"), ("f.csv", 1, "", "2018-05-05 01:00:00")]
    lines = spark.createDataFrame(landed, "file_name string, line_no long, value string, arrived_at string").withColumn(
        "arrived_at", F.to_timestamp("arrived_at"))
    store = str(tmp_path / "cat")
    upserts.upsert_category_days(spark, lines, store, upserts.landed_days(lines)[:2])
    upserts.upsert_category_days(spark, lines, store, upserts.landed_days(lines))
    assert sorted(map(tuple, summary_store.merged_batches(spark, store).collect())) == [
        ("2018-05-01", 1, 1, 0), ("2018-05-03", 2, 1, 1), ("2018-05-04", 3, 0, 1), ("2018-05-05", 4, 0, 0), ("2018-05-09", 5, 1, 0)]
    assert {r.category: r.free_apps for r in upserts.read_category_summary(spark, store).collect()} == {"A": 3, "B": 1, "C": 1}


def test_a_copy_landing_later_adds_nothing(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    raw = read_table(spark, d, "export_lines")
    # The same lines landing again 40 days later, as a re-sent file would.
    again = raw.withColumn("arrived_at", F.col("arrived_at") + F.expr("INTERVAL 40 DAYS"))
    lines = first_landed_lines(raw.unionByName(again))
    store = str(tmp_path / "cat")
    upserts.upsert_category_days(spark, lines, store, upserts.landed_days(lines))
    assert rows_of(upserts.read_category_summary(spark, store)) == rows_of(tables.merge_category_summaries(spark, d))


def test_review_upsert_in_two_batches_equals_merge(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    lines = _landed(spark, d)
    days = upserts.landed_days(lines)
    store = str(tmp_path / "rev")
    upserts.upsert_review_days(spark, lines, store, days[len(days) // 2:])
    upserts.upsert_review_days(spark, lines, store, days)
    assert rows_of(upserts.read_review_summary(spark, store)) == rows_of(tables.merge_review_summaries(spark, d))


def _write_landing(spark, d, root):
    """Write each distinct landed file under ``root``; return names in
    arrival order."""
    rows = _landed(spark, d).orderBy("file_name", "line_no").collect()
    files, arrival = {}, {}
    for r in rows:
        files.setdefault(r.file_name, []).append(r.value)
        arrival[r.file_name] = r.arrived_at
    for name, values in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(values) + "\n")
    return sorted(files, key=lambda n: (arrival[n], n))


def _land(src, dst, names):
    for name in names:
        target = os.path.join(dst, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        shutil.copyfile(os.path.join(src, name), target)


@pytest.mark.parametrize("which", ["category", "sentiment", "ingest"])
def test_export_streams_restart_and_match_batch(spark, data_root, tmp_path, which):
    d = f"{data_root}/sf0.001"
    source = str(tmp_path / "all")
    names = _write_landing(spark, d, source)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    checkpoint = str(tmp_path / "checkpoint")
    os.makedirs(landing)
    start = {"category": export_stream.start_category_report_stream,
             "sentiment": export_stream.start_sentiment_report_stream,
             "ingest": export_stream.start_ingest_stream}[which]
    third = len(names) // 3
    # Late files: the newest third lands first, the rest after a restart,
    # with one file landing again under the same name.
    _land(source, landing, names[-third:])
    start(spark, landing, state, checkpoint, max_files_per_trigger=4).awaitTermination()
    _land(source, landing, names[:-third] + names[-1:])
    start(spark, landing, state, checkpoint, max_files_per_trigger=7).awaitTermination()
    if which == "category":
        got = export_stream.current_category_report(spark, state)
        want = tables.merge_category_summaries(spark, d).select(
            "category", "free_apps", "paid_apps", "avg_paid_price")
    elif which == "sentiment":
        got = export_stream.current_sentiment_report(spark, state, min_reviews=5, min_polarity="0.1")
        merged = tables.merge_review_summaries(spark, d)
        want = merged.filter(F.col("category").isNotNull() & (F.col("valid_reviews") >= 5)
                             & (F.col("polarity_sum") >= F.lit(0.1).cast("decimal(2,1)") * F.col("valid_reviews"))
                             ).select("app", "category", "valid_reviews", "avg_polarity")
        assert want.count() > 0
    else:
        got = export_stream.ingested_counts(spark, state)
        counts = tables.route_lines_by_width(spark, d).groupBy("kind").count().collect()
        names_of = {"app": "apps", "review": "reviews", "reject": "rejects"}
        want = spark.createDataFrame([(names_of[r.kind], r["count"]) for r in counts],
                                     "written_table string, row_count long")
    assert rows_of(got) == rows_of(want)


def test_flight_streams_match_batch(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    flights = read_table(spark, d, "flight_stats")
    source = str(tmp_path / "batches")
    flights.repartition(6).write.parquet(source)
    report = str(tmp_path / "delay")
    flight_stream.start_airport_delay_stream(spark, source, report, report + "-ck",
                                             max_files_per_trigger=2).awaitTermination()
    assert rows_of(flight_stream.current_report(spark, report)) == rows_of(tables.airport_delay_report(spark, d))
    late = str(tmp_path / "late")
    flight_stream.start_late_airline_stream(spark, source, late, late + "-ck",
                                            max_files_per_trigger=2).awaitTermination()
    assert rows_of(flight_stream.current_report(spark, late)) == rows_of(tables.late_airline_report(spark, d))
    kept = [p for p in os.listdir(late) if p.startswith("v")]
    assert 1 <= len(kept) <= 2


def test_export_streams_without_files_give_empty_reports(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for name, start, read in [
            ("category", export_stream.start_category_report_stream, export_stream.current_category_report),
            ("sentiment", export_stream.start_sentiment_report_stream, export_stream.current_sentiment_report)]:
        state = str(tmp_path / name)
        start(spark, landing, state, state + "-checkpoint").awaitTermination()
        assert read(spark, state).count() == 0
    assert [r.row_count for r in export_stream.ingested_counts(spark, str(tmp_path / "none")).collect()] == [0, 0, 0]


def test_a_new_checkpoint_needs_a_new_state_folder(spark, tmp_path):
    versions = summary_store.RunVersions(spark, str(tmp_path))
    versions.check(0)
    for number in (0, 1):
        summary_store.replace_version(spark, str(tmp_path), spark.range(1), number)
    versions.check(1)  # a batch run again after a failure
    with pytest.raises(ValueError, match="another checkpoint"):
        versions.check(0)


def test_silent_feeds_raise_and_close_alerts(spark, tmp_path):
    source, state, checkpoint = (str(tmp_path / name) for name in ("in", "state", "checkpoint"))

    def land(*rows):
        times = spark.createDataFrame(rows, "file_name string, arrived_at string").withColumn("arrived_at", F.to_timestamp("arrived_at"))
        times.coalesce(1).write.mode("append").parquet(source)
        silent_feeds.start_silent_feed_stream(spark, source, state, checkpoint).awaitTermination()
        found = silent_feeds.current_silences(spark, state).collect()
        return {(r.feed, str(r.silent_from)[5:16], r.silent_until and str(r.silent_until)[5:16]) for r in found}

    assert land(("a/apps_1.csv", "2018-05-01 10:00"), ("a/reviews_1.csv", "2018-05-01 10:00"), ("a/reviews_2.csv", "2018-05-08 10:00")) == set()
    assert land(("a/reviews_3.csv", "2018-05-08 10:01")) == {("apps", "05-01 10:00", None)}
    assert land(("b_c/other", "2018-05-09 10:00"), ("a/reviews_3.csv", "2018-05-30 10:00")) == {
        ("apps", "05-01 10:00", None), ("reviews", "05-08 10:01", "05-30 10:00"), ("other", "05-09 10:00", None)}
    # One feed returns; files that land out of order split or shorten a silence.
    assert land(("a/apps_2.csv", "2018-05-29 10:00"), ("a/reviews_9.csv", "2018-05-16 10:00")) == {
        ("apps", "05-01 10:00", "05-29 10:00"), ("reviews", "05-08 10:01", "05-16 10:00"), ("reviews", "05-16 10:00", "05-30 10:00"),
        ("other", "05-09 10:00", None)}
    alerts = silent_feeds.raised_alerts(spark, state).where("feed = 'apps'").orderBy("batch_id").collect()
    assert [(r.event, r.batch_id) for r in alerts] == [("raised", 1), ("closed", 3)]
