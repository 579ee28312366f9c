"""Every table report equals its SQL statement run by DuckDB on the same files."""

import pytest

from storepulse.plans import tables as plans
from storepulse.plans.sql import report_sql
from tests.helpers import diff, duckdb_rows, rows_of

SQL = report_sql()
SCALES = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    df = getattr(plans, name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, SQL[name])
    assert df.columns == cols
    got = rows_of(df)
    assert got == expected, diff(got, expected)
