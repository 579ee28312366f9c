"""Folder jobs on small hand-built export folders with odd rows.

The app and review lines below are made up for the tests: they exercise
quoting, repeated listings, unknown types, a data row named like the
header, a shifted line, an empty last field and label/polarity conflicts.
"""

import os
import subprocess
import sys

import pytest

from storepulse.operators import landing
from storepulse.plans import jobs

APP_HEADER = ("App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,"
              "Last Updated,Current Ver,Android Ver")
REVIEW_HEADER = "App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity"

APP_LINES = [
    'Alpha,TOOLS,4.1,10,1M,"1,000+",Free,0,Everyone,Tools,"May 1, 2018",1.0,4.0 and up',
    'Alpha,TOOLS,4.1,10,1M,"1,000+",Free,0,Everyone,Tools,"May 1, 2018",1.0,4.0 and up',
    '"Beta, ""Pro""",TOOLS,4.5,20,2M,500+,Paid,$0.99,Everyone,Tools,"May 2, 2018",1.0,4.0 and up',
    'Gamma,TOOLS,3.9,30,3M,100+,Paid,$1.50,Teen,Tools,"May 3, 2018",1.0,4.0 and up',
    'Delta,BEAUTY,NaN,0,4M,0,NaN,0,Everyone,Beauty,"May 4, 2018",1.0,4.0 and up',
    'Epsilon,BEAUTY,4.0,5,5M,10+,Free,0,Everyone,Beauty,"May 5, 2018",1.0,4.0 and up',
    'Zeta,GAME,4.2,6,6M,10+,Paid,$2.00,Everyone 10+,Puzzle,"May 6, 2018",1.0,4.0 and up',
    'App,GAME,4.3,7,7M,10+,Free,0,Everyone,Puzzle,"May 7, 2018",1.0,4.0 and up',
    'Shifted,1.9,19,3M,"1,000+",Free,0,Everyone,,"May 8, 2018",1.0,4.0 and up',
    'Eta,GAME,4.4,8,8M,10+,Free,0,Everyone,Puzzle,"May 9, 2018",1.0,',
    'Theta,TOOLS,4.6,9,9M,10+,Free,0,Everyone,Tools,"May 10, 2018",1.0,4.0 and up',
    'Iota,TOOLS,4.7,9,9M,10+,Free,0,Everyone,Tools,"May 11, 2018",1.0,4.0 and up',
]

REVIEW_GROUPS = [
    ("Alpha", 50, "Positive", "0.5"), ("Alpha", 5, "nan", "nan"),
    ('"Beta, ""Pro"""', 60, "Positive", "0.375"), ("Gamma", 60, "Positive", "0.5"),
    ("Delta", 49, "Positive", "0.5"), ("Delta", 10, "nan", "nan"),
    ("Epsilon", 50, "Positive", "0.296875"), ("Zeta", 60, "Positive", "0.5"),
    ("Eta", 50, "Positive", "0.5"), ("Theta", 50, "nan", "0.5"),
    ("Iota", 50, "Positive", "0.3"), ("Orphan", 60, "Positive", "0.5"),
]


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def _review_lines():
    return [f'{app},"ok, ""fine""",{label},{pol},0.5'
            for app, n, label, pol in REVIEW_GROUPS for _ in range(n)]


@pytest.fixture()
def edge_folder(tmp_path):
    folder = tmp_path / "landing"
    _write(str(folder / "2018-05-01" / "apps.csv"), [APP_HEADER] + APP_LINES)
    _write(str(folder / "2018-05-02" / "reviews.csv"), [REVIEW_HEADER] + _review_lines())
    return str(folder)


def _lines(df):
    return [r["line"] for r in df.collect()]


def _written(path):
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    text = "".join(open(os.path.join(path, p), encoding="utf-8").read() for p in parts)
    return text.split("\n")[:-1] if text else []


def test_category_job_default(spark, edge_folder, tmp_path):
    out = str(tmp_path / "category")
    got = _lines(jobs.category_price_job(spark, edge_folder, out))
    expected = ["BEAUTY\t2, 0, 0.00", "GAME\t2, 1, 2.00", "TOOLS\t4, 2, 1.25"]
    assert sorted(got) == expected
    assert _written(out) == expected  # sorted by key bytes across part files
    rejects = spark.read.parquet(out + "_rejects").collect()
    assert [(r.file_name, r.line_no, r.reason) for r in rejects] == [("2018-05-01/apps.csv", 10, "width")]


def test_category_job_drop_unknown(spark, edge_folder, tmp_path):
    got = _lines(jobs.category_price_job(spark, edge_folder, str(tmp_path / "c"), unknown_type="drop"))
    assert sorted(got) == ["BEAUTY\t1, 0, 0.00", "GAME\t2, 1, 2.00", "TOOLS\t4, 2, 1.25"]


SENTIMENT_DEFAULT = [
    '"Beta, ""Pro"""\tTOOLS, 60, 0.38',
    "Alpha\tTOOLS, 50, 0.50",
    "Eta\tGAME, 50, 0.50",
    "Iota\tTOOLS, 50, 0.30",
    "Theta\tTOOLS, 50, 0.50",
]


def test_sentiment_job_default(spark, edge_folder, tmp_path):
    out = str(tmp_path / "sentiment")
    assert sorted(_lines(jobs.sentiment_job(spark, edge_folder, out))) == SENTIMENT_DEFAULT
    assert _written(out) == SENTIMENT_DEFAULT


def test_sentiment_job_options(spark, edge_folder, tmp_path):
    rounded = _lines(jobs.sentiment_job(spark, edge_folder, str(tmp_path / "r"), threshold_on="rounded"))
    assert sorted(rounded) == sorted(SENTIMENT_DEFAULT + ["Epsilon\tBEAUTY, 50, 0.30"])
    by_label = _lines(jobs.sentiment_job(spark, edge_folder, str(tmp_path / "l"), valid_by="label"))
    assert sorted(by_label) == [x for x in SENTIMENT_DEFAULT if not x.startswith("Theta")]


def test_existing_output_fails_and_replace_reruns(spark, edge_folder, tmp_path):
    out = str(tmp_path / "again")
    first = _lines(jobs.category_price_job(spark, edge_folder, out))
    with pytest.raises(FileExistsError):
        jobs.category_price_job(spark, edge_folder, out)
    fresh = str(tmp_path / "fresh")
    os.makedirs(fresh + "_rejects")
    with pytest.raises(FileExistsError):
        jobs.category_price_job(spark, edge_folder, fresh)
    assert not os.path.exists(fresh)
    again = _lines(jobs.category_price_job(spark, edge_folder, out, replace=True))
    assert sorted(again) == sorted(first)
    assert _written(out) == sorted(first)


def test_replace_refuses_overlap_with_input(spark, edge_folder):
    before = sorted(os.listdir(edge_folder))
    for target in (edge_folder, os.path.join(edge_folder, "2018-05-01")):
        with pytest.raises(ValueError):
            jobs.category_price_job(spark, edge_folder, target, replace=True)
    assert sorted(os.listdir(edge_folder)) == before


def test_odd_lines_and_headerless_shard(spark, tmp_path):
    folder = str(tmp_path / "odd")
    # A shard with no header, padded keys, a $-less price, an unparseable
    # price, a blank line, a repeated header mid-file and a non-ASCII name.
    _write(os.path.join(folder, "a.csv"), [
        ' \tKappa ,\tTOOLS , 4.0,1,1M,1+, Paid,2.50,Everyone,Tools,"May 1, 2018",1.0,4.0 and up',
        'Lambda,TOOLS,4.0,1,1M,1+,Paid,"1,99",Everyone,Tools,"May 1, 2018",1.0,4.0 and up',
        "",
        APP_HEADER,
        'Mü ñame,TOOLS,4.0,1,1M,1+,paid,$9,Everyone,Tools,"May 1, 2018",1.0,4.0 and up',
    ])
    _write(os.path.join(folder, "sub", "b.csv"), [REVIEW_HEADER, "Kappa,x,Positive,NaN,0.5",
                                                  "Kappa ,x,Positive,0.5,0.5", "too,few"])
    staged = {r.written_table: r.row_count for r in
              jobs.stage_export_lines(spark, folder, str(tmp_path / "staged")).collect()}
    assert staged == {"apps": 3, "reviews": 2, "rejects": 2}
    apps = spark.read.parquet(str(tmp_path / "staged" / "apps")).orderBy("app").collect()
    assert [(a.app, a.category, a.type, a.price) for a in apps] == [
        ("Kappa", "TOOLS", "Paid", "2.50"), ("Lambda", "TOOLS", "Paid", "1,99"),
        ("Mü ñame", "TOOLS", "paid", "$9")]
    rejects = spark.read.parquet(str(tmp_path / "staged" / "rejects")).orderBy("file_name").collect()
    assert [(r.file_name, r.line_no, r.value, r.reason) for r in rejects] == [
        ("a.csv", 3, "", "blank"), ("sub/b.csv", 4, "too,few", "width")]
    got = _lines(jobs.category_price_job(spark, folder, str(tmp_path / "c")))
    assert got == ["TOOLS\t1, 2, 2.50"]


def test_read_export_lines_keeps_blank_lines(spark, tmp_path):
    folder = str(tmp_path / "r")
    _write(os.path.join(folder, "x", "a.csv"), ["a", "", "c"])
    _write(os.path.join(folder, "b.csv"), ["d"])
    _write(os.path.join(folder, "sub dir", "é+1%20 x.csv"), ["e"])
    got = sorted(tuple(r) for r in jobs.read_export_lines(spark, folder).collect())
    assert got == [("b.csv", "d"), ("sub dir/é+1%20 x.csv", "e"),
                   ("x/a.csv", ""), ("x/a.csv", "a"), ("x/a.csv", "c")]


def test_only_line_feeds_end_lines(spark, tmp_path):
    _write(str(tmp_path / "in" / "f.csv"), ["one\r", "t\rwo", "\r", "three\r\r"])
    got = jobs.read_export_lines(spark, str(tmp_path / "in")).collect()
    assert [r.value for r in got] == ["one", "t\rwo", "", "three\r"]


@pytest.mark.parametrize("name", ["_b.csv", "_sub/c.csv", "sub/_d.csv"])
def test_files_that_spark_leaves_out_are_an_error(spark, tmp_path, name):
    _write(str(tmp_path / "in" / "a.csv"), ["a"])
    _write(str(tmp_path / "in" / ".unfinished.csv"), ["b"])
    assert jobs.read_export_lines(spark, str(tmp_path / "in")).count() == 1
    _write(str(tmp_path / "in" / name), ["c"])
    with pytest.raises(ValueError, match="rename"):
        jobs.read_export_lines(spark, str(tmp_path / "in"))


def test_rejects_never_replace_the_report(spark, edge_folder, tmp_path):
    out = str(tmp_path / "out")
    with pytest.raises(ValueError, match="overlaps"):
        jobs.category_price_job(spark, edge_folder, out, rejects_dir=out, replace=True)


def test_empty_folder_gives_empty_reports(spark, tmp_path):
    folder = str(tmp_path / "empty")
    os.makedirs(folder)
    assert jobs.category_price_job(spark, folder, str(tmp_path / "c")).count() == 0
    assert jobs.sentiment_job(spark, folder, str(tmp_path / "s")).count() == 0
    assert _written(str(tmp_path / "c")) == []
    staged = {r.written_table: r.row_count for r in
              jobs.stage_export_lines(spark, folder, str(tmp_path / "staged")).collect()}
    assert staged == {"apps": 0, "reviews": 0, "rejects": 0}


def test_job_runs_on_a_plain_installation(tmp_path):
    """A fresh process without any Spark settings runs a job with two paths."""
    folder, out = tmp_path / "in", tmp_path / "out"
    folder.mkdir()
    (tmp_path / "conf").mkdir()
    (folder / "a.csv").write_text("App,TOOLS,4,1,1M,1+,Free,0,Everyone,T,x,1,4\n")
    code = ("import sys; from storepulse.session import build_session, materialize; from storepulse.plans import jobs;"
            "spark = build_session('local[2]'); jobs.category_price_job(spark, *sys.argv[1:]); materialize(spark.range(3), 'numbers')")
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", code, str(folder), str(out)], env=env, check=True, timeout=120)
    assert "".join(p.read_text() for p in out.glob("part-*")) == "TOOLS\t1, 0, 0.00\n"


def test_date_folders_anywhere_in_a_path(spark):
    paths = {"landing/2018-05-01/a.csv": "2018-05-01", "landing/2018-05-01/eu/a.csv": "2018-05-01", "2018-05-01/2018-05-02/a.csv": "2018-05-02",
             "2018-05-01/2018-13-01/a.csv": "2018-05-01", "x/2018-02-30/a.csv": None, "x/2018-05-01.csv": None, "x2018-05-01/a.csv": None}
    rows = spark.createDataFrame([(p,) for p in paths], "file_name string").select("file_name", landing.export_date("file_name").alias("d"))
    assert {r.file_name: r.d and str(r.d) for r in rows.collect()} == paths
