"""CSV exports held as lines, stored reports, and the report table."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from readykit.operators.batch import CsvBatch
from readykit.plans import saved
from readykit.sources import csv_export as csv
from readykit.sources.report_store import read_reports, write_reports
from readykit.sources.tables import read_table


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


FILES = {
    "exports/good.csv": [
        "id,amount,flag,note,when",
        '1,2.5,True,"a, b",2026-01-01',
        '2,NA,False,"say ""hi""",2026-01-02',
        "3,4,true,,2026-01-03",
        "4,1e3,FALSE,plain",
    ],
    "exports/long.csv": ["a,b", "1,2", "1,2,3"],
}


def test_csv_cells_quotes_tokens_and_short_lines(spark):
    cells, status = csv.csv_cells(_lines(spark, FILES))
    rejected = {r["file_name"]: r["rejected"] for r in status.collect()}
    assert rejected == {"exports/good.csv": False, "exports/long.csv": True}
    got = {(r["line_no"], r["column_name"]): r["value"] for r in cells.collect()}
    assert got[(2, "note")] == "a, b"
    assert got[(3, "note")] == 'say "hi"'
    assert got[(3, "amount")] is None and got[(4, "note")] is None
    assert got[(5, "when")] is None  # short line: missing trailing field
    assert {r["file_name"] for r in cells.collect()} == {"exports/good.csv"}


def test_csv_column_types(spark):
    cells, _status = csv.csv_cells(_lines(spark, FILES))
    types = {r["column_name"]: (r["spark_type"], r["n_values"]) for r in csv.column_types(cells).collect()}
    assert types == {"id": ("bigint", 4), "amount": ("double", 3), "flag": ("boolean", 4),
                     "note": ("string", 3), "when": ("string", 3)}


def test_csv_batch_profile_and_assess(spark):
    batch = CsvBatch(_lines(spark, FILES))
    prof = {r["column_name"]: r for r in batch.column_profile().collect()}
    assert prof["amount"]["mean"] == pytest.approx(round((2.5 + 4 + 1000) / 3, 4))
    assert prof["amount"]["n_missing"] == 1 and prof["amount"]["pct_missing"] == 25.0
    assert prof["id"]["inferred_type"] == "id" and prof["flag"]["inferred_type"] == "boolean"
    assert {r["dataset_name"] for r in batch.column_profile().collect()} == {"good"}
    rows = {r["dataset_name"]: r for r in batch.assess().collect()}
    assert rows["long"]["status"] == "rejected" and rows["long"]["n_rows"] is None
    assert rows["good"]["status"] == "ok" and rows["good"]["n_rows"] == 4 and rows["good"]["n_cols"] == 5
    assert rows["good"]["has_missing_data"] is True


def test_report_table_rerun_replaces_only_its_run(spark):
    folder = tempfile.mkdtemp(prefix="readykit-reports-")
    rows = spark.createDataFrame([("t1", 1.0), ("t2", 2.0)], "dataset_name string, score double")
    write_reports(rows, folder, "run_a")
    write_reports(rows, folder, "run_b")
    write_reports(rows.withColumn("score", F.lit(9.0)), folder, "run_a")
    back = read_reports(spark, folder, rows)
    got = sorted((r["dataset_name"], r["run_id"], r["score"]) for r in back.collect())
    assert got == [("t1", "run_a", 9.0), ("t1", "run_b", 1.0), ("t2", "run_a", 9.0), ("t2", "run_b", 2.0)]
    assert os.path.isdir(os.path.join(folder, "dataset_name=t1", "run_id=run_a"))


def test_saved_reports_on_odd_tables(spark, odd_dir):
    reports = read_table(spark, odd_dir, "saved_reports")
    requests = read_table(spark, odd_dir, "plan_requests")
    pdf = reports.toPandas()
    read = saved.report_read(reports)
    assert read.count() == pdf["report_id"].nunique()
    latest = {r["dataset_name"]: r for r in saved.latest_reports(reports).collect()}
    firsts = pdf.drop_duplicates("report_id").sort_values(["created_at", "report_id"]).groupby("dataset_name").tail(1)
    for _, r in firsts.iterrows():
        assert latest[r["dataset_name"]]["latest_report_id"] == r["report_id"]
    valid = saved.validate_requests(requests, reports)
    known = set(pdf["report_id"].dropna())
    rq = requests.toPandas().drop_duplicates("request_id")
    assert valid.count() == int(rq["report_id"].isin(known).sum())
    for r in valid.collect():
        assert r["approach"] in ("A", "B", "C")
        assert r["rejected"] == sorted(r["rejected"], key=["handle_missing", "handle_outliers", "handle_skewness",
                                                             "handle_imbalance", "handle_multicollinearity",
                                                             "scaling", "encoding"].index)


def test_csv_quotes_inside_a_field_are_text(spark):
    """Stray quotes, control characters and long quoted fields; the lines are made up for the test."""
    long = "x," * 20_000
    lines = {
        'a,5" pipe,x': ["a", '5" pipe', "x"], 'a\x1fb,c': ["a\x1fb", "c"], '"a,""b""",,"",': ['a,"b"', "", "", ""], '"open,b': ['"open', "b"],
        '"a"b,c"': ['"a"b', 'c"'], "": [""], f'"{long}",1': [long, "1"], '"""",","': ['"', ","]}
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    assert [r["fields"] for r in csv.split_lines(df).orderBy("line_no").collect()] == list(lines.values())
