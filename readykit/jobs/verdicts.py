"""Verdict jobs: flags, score, approach and plan for the modelling table, and
the same verdict for a set of shared tables in one run."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readykit.jobs.common import (
    OBSERVATIONS, OBSERVATIONS_TARGET, PANEL, PANEL_TARGET, observations_profile,
)
from readykit.operators.profile import TableProfile
from readykit.plans import verdict as V
from readykit.sources.report_store import append_assessment, default_report_dir, run_stamp
from readykit.sources.tables import FLAG_COLUMNS, read_table


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.quality_flags(observations_profile(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.quality_score(observations_profile(spark, data_dir))


def issue_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.issue_list(observations_profile(spark, data_dir))


def recommend_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.recommend_approach(observations_profile(spark, data_dir))


def recommend_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.recommend_plan(observations_profile(spark, data_dir))


def validate_plan(spark: SparkSession, data_dir: str, approach: str | None = None,
                  choices: dict[str, str] | None = None) -> DataFrame:
    """The rule plan merged with a caller's choices (none by default)."""
    return V.validate_plan(observations_profile(spark, data_dir), approach, choices)


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imbalance of the class label of observations and of the grade of panel_readings."""
    rows = []
    for name, target in ((OBSERVATIONS, OBSERVATIONS_TARGET), (PANEL, PANEL_TARGET)):
        # only the target column is reshaped and counted
        p = TableProfile(read_table(spark, data_dir, name).select(target), target)
        rows.append(V.class_imbalance(p, target).select(
            F.lit(name).alias("table_name"), F.lit(target).alias("target_column"),
            "n_classes", "rarest_share", "has_class_imbalance"))
    return rows[0].unionByName(rows[1])


def assess_table(spark: SparkSession, data_dir: str, report_dir: str | None = None,
                 run_id: str | None = None) -> DataFrame:
    """Is observations ready for modelling?  One verdict row, also appended to
    the report table (partitioned by dataset_name and run_id)."""
    p = observations_profile(spark, data_dir)
    row = V.assess(p, OBSERVATIONS)
    folder = os.path.join(report_dir or default_report_dir(spark), "assessments")
    return append_assessment(row, folder, run_id or run_stamp(), [OBSERVATIONS])


# Shared tables and the target each is assessed with ('' for none).
WAREHOUSE_TABLES = [
    ("lineitem", "l_returnflag"),
    ("customer", ""),
    ("events", ""),
    ("events", "event_type"),
    ("labels", "toxic"),
]


def assess_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of several shared tables, each with its own optional target, in one run.

    Each table's profile is independent, so the profiles are built from a few
    driver threads at once and Spark schedules their jobs side by side.
    """
    def one(item):
        name, target = item
        p = TableProfile(read_table(spark, data_dir, name), target or None)
        return V.assess(p, name).select(
            F.lit(name).alias("table_name"), F.lit(target).alias("target_column"), "n_rows",
            *FLAG_COLUMNS, "data_quality_score", "recommended_approach").cache()

    with ThreadPoolExecutor(max_workers=len(WAREHOUSE_TABLES)) as pool:
        parts = list(pool.map(lambda item: _materialised(one(item)), WAREHOUSE_TABLES))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _materialised(df: DataFrame) -> DataFrame:
    """Run a small cached result now (from the calling thread) and return it."""
    df.count()
    return df


# Tables and targets whose features are assessed without the target.
FEATURE_TABLES = [(OBSERVATIONS, OBSERVATIONS_TARGET), (PANEL, PANEL_TARGET), ("events", "value")]


def assess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are the features of each table ready for modelling, whatever its target looks like?"""
    def one(item):
        name, target = item
        row = V.assess_features(read_table(spark, data_dir, name), target)
        return _materialised(row.select(F.lit(name).alias("table_name"), "*").cache())

    with ThreadPoolExecutor(max_workers=len(FEATURE_TABLES)) as pool:  # one table's small steps leave cores to the others
        rows = list(pool.map(one, FEATURE_TABLES))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
