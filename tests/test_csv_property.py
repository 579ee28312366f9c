"""Any field values written by a standard CSV writer parse back exactly."""

import csv
import io

from hypothesis import given, settings, strategies as st

from storepulse.operators.lines import ingest_app_lines, ingest_review_lines, route_lines_by_width
from storepulse.schemas import APP_COLUMNS, REVIEW_COLUMNS

CTL = "".join(chr(i) for i in range(33))

field = st.text(alphabet=st.sampled_from(list('ab ,"\t') + ["é", "😀", " ", "x"]), max_size=12)


def _line(values, quote_all):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
               lineterminator="\n").writerow(values)
    return buf.getvalue()[:-1]


def _expected(values, columns, trimmed):
    out = []
    for name, v in zip(columns, values):
        v = None if v == "" else v
        if v is not None and name in trimmed:
            v = v.strip(CTL)
        out.append(v)
    return tuple(out)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.lists(field, min_size=13, max_size=13),
                          st.lists(field, min_size=5, max_size=5), st.booleans()),
                min_size=1, max_size=30))
def test_written_fields_parse_back(spark, rows):
    lines, want_apps, want_reviews = [], [], []
    for n, (app, review, quote_all) in enumerate(rows):
        lines.append(("f.csv", 2 * n + 1, _line(app, quote_all)))
        lines.append(("f.csv", 2 * n + 2, _line(review, quote_all)))
        want_apps.append(_expected(app, APP_COLUMNS, ("app", "category", "type")))
        want_reviews.append(_expected(review, REVIEW_COLUMNS, ("app",)))
    df = spark.createDataFrame(lines, "file_name string, line_no long, value string")
    kinds = {r.line_no: r.kind for r in route_lines_by_width(df).collect()}
    assert all(kinds[2 * n + 1] == "app" and kinds[2 * n + 2] == "review" for n in range(len(rows)))
    apps = [tuple(r[c] for c in APP_COLUMNS) for r in ingest_app_lines(df).orderBy("line_no").collect()]
    reviews = [tuple(r[c] for c in REVIEW_COLUMNS) for r in ingest_review_lines(df).orderBy("line_no").collect()]
    assert apps == want_apps
    assert reviews == want_reviews
