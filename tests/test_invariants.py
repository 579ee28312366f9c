"""Laws the reports obey: duplication, merging, join-free form, partitioning."""

from storepulse.operators import lines as line_ops
from storepulse.sources import distinct_lines, read_table
from tests.helpers import rows_of


def test_landed_copies_count_once(spark, data_root):
    lines = read_table(spark, f"{data_root}/odd", "export_lines").select("file_name", "line_no", "value")
    once = rows_of(line_ops.route_lines_by_width(distinct_lines(lines)))
    twice = rows_of(line_ops.route_lines_by_width(distinct_lines(lines.unionByName(lines))))
    assert once == twice


def test_copies_of_some_files_are_removed(spark, data_root):
    lines = read_table(spark, f"{data_root}/odd", "export_lines").select("file_name", "line_no", "value")
    doubled = lines.unionByName(lines.limit(500))
    assert rows_of(distinct_lines(doubled)) == rows_of(doubled.distinct())
