"""Every ready-to-run job on the odd copy of the tables (NULLs, repeated
rows and keys): it runs and returns the documented columns."""

import pytest

from readykit.jobs import describe, exports, prepare, profiling, reports, stream, verdicts

JOBS = {
    "table_overview": (profiling.table_overview, ["n_rows", "n_cols", "n_missing_cells", "pct_missing_cells"]),
    "column_profile": (describe.column_profile, None),
    "assess_table": (verdicts.assess_table, None),
    "validate_plan": (verdicts.validate_plan, None),
    "histogram": (describe.histogram, ["column_name", "bin", "bin_lo", "bin_hi", "count"]),
    "association_matrix": (describe.association_matrix, ["col_a", "col_b", "method", "value"]),
    "pair_density": (describe.pair_density, ["col_a", "col_b", "bin_a", "bin_b", "count"]),
    "describe_extended": (describe.describe_extended, None),
    "csv_assess": (exports.csv_assess, None),
    "validate_plan_requests": (reports.validate_plan_requests, None),
    "yeo_johnson": (prepare.yeo_johnson, None),
    "encode_target": (prepare.encode_target, ["obs_id", "city", "label", "encoding"]),
    "drop_vif": (prepare.drop_vif, ["column_name", "kept", "drop_round", "vif_at_drop"]),
    "daily_missing_trend": (stream.daily_missing_trend, ["day", "column_name", "n_rows", "n_missing", "pct_missing"]),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_tables(spark, odd_dir, name):
    job, columns = JOBS[name]
    df = job(spark, odd_dir)
    assert df.collect(), "the odd tables have rows for every job"
    if columns is not None:
        assert df.columns == columns


def test_assess_on_odd_tables_counts_every_row(spark, odd_dir):
    from readykit.sources.tables import read_table

    n = read_table(spark, odd_dir, "observations").count()
    row = verdicts.assess_table(spark, odd_dir).first()
    assert row["n_rows"] == n and row["n_cols"] == 20
