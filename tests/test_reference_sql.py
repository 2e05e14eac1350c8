"""Queries against their DuckDB reference SQL on the same Parquet tables."""

import datetime
import math
import os

import duckdb
import pytest

from readykit.jobs import describe, prepare, profiling, reports

CASES = {
    "table_overview": (profiling.table_overview, profiling.TABLE_OVERVIEW_SQL),
    "duplicate_count": (profiling.duplicate_count, profiling.DUPLICATE_COUNT_SQL),
    "column_missing": (profiling.column_missing, profiling.COLUMN_MISSING_SQL),
    "column_distinct": (profiling.column_distinct, profiling.COLUMN_DISTINCT_SQL),
    "median_quartiles": (profiling.median_quartiles, profiling.MEDIAN_QUARTILES_SQL),
    "class_distribution": (describe.class_distribution, describe.CLASS_DISTRIBUTION_SQL),
    "missing_patterns": (describe.missing_patterns, describe.MISSING_PATTERNS_SQL),
    "report_read": (reports.report_read, reports.REPORT_READ_SQL),
    "replan_saved_reports": (reports.replan_saved_reports, reports.REPLAN_SAVED_REPORTS_SQL),
    "latest_reports": (reports.latest_reports, reports.LATEST_REPORTS_SQL),
    "class_weight": (prepare.class_weight, prepare.CLASS_WEIGHT_SQL),
    "drop_missing": (prepare.drop_missing, prepare.DROP_MISSING_SQL),
    "encode_ordinal": (prepare.encode_ordinal, prepare.ENCODE_ORDINAL_SQL),
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("observations", "saved_reports", "plan_requests", "panel_readings"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data}/{table}.parquet')")
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    expected_rows = _rows(expected.fetchall())
    got = job(spark, data)
    assert got.columns == names
    assert _rows(got.collect()) == expected_rows
