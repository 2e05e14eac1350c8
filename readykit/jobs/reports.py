"""Jobs over the report table: store this run's verdicts, and read, replan,
validate and summarise stored reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readykit.jobs.common import (
    OBSERVATIONS, OBSERVATIONS_KEY, OBSERVATIONS_TARGET, PANEL, PANEL_KEY, PANEL_TARGET, observations_profile, panel_profile,
)
from readykit.plans import saved
from readykit.plans import verdict as V
from readykit.sources.report_store import default_report_dir, read_reports, write_reports
from readykit.sources.tables import read_table

DEFAULT_RUN_ID = "20260630_000000"

# Reference SQL (DuckDB, tables as views under their names).
_FLAGS = ("has_missing_data, has_high_cardinality, has_skewed_features, has_outliers, "
          "has_class_imbalance, has_multicollinearity")
_N_ISSUES = ("(has_missing_data::INT + has_high_cardinality::INT + has_skewed_features::INT + has_outliers::INT"
             " + has_class_imbalance::INT + has_multicollinearity::INT)")

REPORT_READ_SQL = f"""
SELECT report_id, dataset_name, run_id, created_at, target_column, n_rows, n_cols, pct_missing_cells,
       duplicate_rows, {_FLAGS}, target_type, coalesce(len(columns), 0)::INT AS n_profiles
FROM (SELECT DISTINCT ON (report_id) * FROM saved_reports)
"""

_APPROACH = f"CASE WHEN {_N_ISSUES} = 0 THEN 'A' WHEN {_N_ISSUES} <= 2 THEN 'B' ELSE 'C' END"


def _rule_plan_sql(approach: str) -> str:
    return f"""CASE WHEN has_missing_data THEN (CASE WHEN n_rows > 500 THEN 'knn' ELSE 'median' END) ELSE 'none' END
         AS handle_missing,
       CASE WHEN has_outliers THEN (CASE WHEN {approach} = 'B' THEN 'winsorize' ELSE 'isolation_forest' END)
            ELSE 'none' END AS handle_outliers,
       CASE WHEN has_skewed_features THEN 'yeo_johnson' ELSE 'none' END AS handle_skewness,
       CASE WHEN has_class_imbalance THEN (CASE WHEN n_rows > 200 THEN 'smote' ELSE 'class_weight' END)
            ELSE 'none' END AS handle_imbalance,
       CASE WHEN has_multicollinearity THEN 'drop_vif' ELSE 'none' END AS handle_multicollinearity,
       CASE WHEN has_outliers THEN 'robust' ELSE 'standard' END AS scaling,
       'onehot' AS encoding"""


REPLAN_SAVED_REPORTS_SQL = f"""
SELECT report_id, dataset_name, {_N_ISSUES}::INT AS n_issues,
       greatest(0, 100 - 15 * has_missing_data::INT - 15 * has_class_imbalance::INT - 10 * has_outliers::INT
                - 10 * has_skewed_features::INT - 10 * has_high_cardinality::INT
                - 10 * has_multicollinearity::INT - CASE WHEN duplicate_rows > 0 THEN 5 ELSE 0 END)::DOUBLE
         AS data_quality_score,
       {_APPROACH} AS recommended_approach,
       {_rule_plan_sql(_APPROACH)}
FROM (SELECT DISTINCT ON (report_id) * FROM saved_reports)
"""

LATEST_REPORTS_SQL = f"""
SELECT dataset_name, count(DISTINCT report_id)::BIGINT AS n_runs, min(created_at) AS first_created,
       max(created_at) AS last_created,
       arg_max(report_id, (created_at, report_id)) AS latest_report_id,
       arg_max(run_id, (created_at, report_id)) AS latest_run_id,
       arg_max(n_rows, (created_at, report_id)) AS latest_n_rows,
       arg_max({_N_ISSUES}, (created_at, report_id))::INT AS latest_flag_count
FROM (SELECT DISTINCT ON (report_id) * FROM saved_reports)
GROUP BY dataset_name
"""


def report_write(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID,
                 report_dir: str | None = None) -> DataFrame:
    """Profile observations (target label) and panel_readings (target grade) and
    store one report row per table under ``run_id``.

    Rerunning the same run id replaces that run's partitions only, so a rerun
    or a restart after a failure never duplicates rows.
    """
    report_dir = os.path.join(report_dir or default_report_dir(spark), "assessments")
    rows = V.assess(observations_profile(spark, data_dir, OBSERVATIONS_TARGET), OBSERVATIONS).unionByName(
        V.assess(panel_profile(spark, data_dir, PANEL_TARGET), PANEL))
    write_reports(rows, report_dir, run_id)
    back = read_reports(spark, report_dir, rows)
    return back.where((F.col("run_id") == run_id) & F.col("dataset_name").isin(OBSERVATIONS, PANEL)).select(
        "dataset_name", "run_id", "n_rows", "n_cols", "data_quality_score", "recommended_approach")


def report_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved.report_read(read_table(spark, data_dir, "saved_reports"))


def replan_saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved.replan(read_table(spark, data_dir, "saved_reports"))


def validate_plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved.validate_requests(read_table(spark, data_dir, "plan_requests"),
                                   read_table(spark, data_dir, "saved_reports"))


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved.latest_reports(read_table(spark, data_dir, "saved_reports"))


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved.quality_history(read_table(spark, data_dir, "saved_reports"))


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved.profile_drift(read_table(spark, data_dir, "saved_reports"))


def stored_profile_report(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, report_dir: str | None = None) -> DataFrame:
    """Store the full profiles of observations and panel_readings as reports of one run,
    and return them as read back: a row per column, with the score and approach that
    planning from the stored report gives.

    A rerun of a run id replaces its reports and leaves all others.
    """
    folder = os.path.join(report_dir or default_report_dir(spark), "profiles")
    now = F.current_timestamp()
    reports = saved.full_report(observations_profile(spark, data_dir, OBSERVATIONS_TARGET), OBSERVATIONS, run_id, now, OBSERVATIONS_KEY).unionByName(
        saved.full_report(panel_profile(spark, data_dir, PANEL_TARGET), PANEL, run_id, now, PANEL_KEY))
    write_reports(reports, folder, run_id)
    back = read_reports(spark, folder, reports.drop("run_id"))
    return saved.report_columns(back.where((F.col("run_id") == run_id) & F.col("dataset_name").isin(OBSERVATIONS, PANEL)))
