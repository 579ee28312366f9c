"""Physical plans: pruned scans, filters at the scan, partial aggregation
before every exchange, no exchange between the aggregated join sides, and
Python only after aggregation."""

import re

import pytest

from storepulse.plans import tables


@pytest.fixture(scope="module")
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


def test_sentiment_report_plan(spark, data_root, no_broadcast):
    plan = _plan(tables.app_sentiment_report(spark, f"{data_root}/sf0.01"))
    schemas = _read_schemas(plan)
    assert "struct<app:string,sentiment_polarity:string>" in schemas
    assert "struct<app:string,category:string,content_rating:string>" in schemas
    assert "partial_count" in plan and "partial_sum" in plan and "partial_min" in plan
    assert "SortMergeJoin" in plan
    # Two exchanges, one per aggregation; the join reuses their partitioning.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan


def test_category_report_reads_three_columns(spark, data_root):
    plan = _plan(tables.category_price_report(spark, f"{data_root}/sf0.01"))
    assert _read_schemas(plan) == ["struct<category:string,type:string,price:string>"]
    assert "partial_count" in plan and "partial_sum" in plan


def test_everyone_filter_reaches_the_scan(spark, data_root):
    plan = _plan(tables.everyone_apps(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(content_rating), EqualTo(content_rating,Everyone)]" in plan


def test_flight_report_runs_python_after_aggregation(spark, data_root):
    plan = _plan(tables.airport_delay_report(spark, f"{data_root}/sf0.01"))
    python_at = plan.index("ArrowEvalPython")
    assert plan.index("HashAggregate") > python_at  # printed top-down: Python sits above
    assert "partial_sum" in plan


def test_landed_line_dedupe_is_a_hash_aggregate(spark, data_root):
    plan = _plan(tables.drop_header_lines(spark, f"{data_root}/sf0.01"))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert "Not(In(value" in plan  # the header test reaches the scan
