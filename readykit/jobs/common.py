"""Shared pieces of the ready-to-run jobs: which table, key and target each
job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readykit.operators.profile import TableProfile
from readykit.sources.tables import read_table

# The modelling table and its keys.
OBSERVATIONS = "observations"
OBSERVATIONS_KEY = "obs_id"
OBSERVATIONS_TARGET = "label"
OBSERVATIONS_REGRESSION_TARGET = "spend_next"

# The wide lab table and its keys.
PANEL = "panel_readings"
PANEL_KEY = "sample_id"
PANEL_TARGET = "grade"

# Features the single-table transforms work on.
OBSERVATION_FEATURES = ["age", "income", "score", "tenure_months", "visits", "ratio", "feature_x", "feature_y"]


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBSERVATIONS)


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PANEL)


def observations_profile(spark: SparkSession, data_dir: str, target: str | None = OBSERVATIONS_TARGET) -> TableProfile:
    return TableProfile(observations(spark, data_dir), target)


def numbers_profile(spark: SparkSession, data_dir: str) -> TableProfile:
    """The numeric columns of the modelling table alone."""
    return observations_profile(spark, data_dir).numeric_part


def panel_profile(spark: SparkSession, data_dir: str, target: str | None = PANEL_TARGET) -> TableProfile:
    return TableProfile(panel(spark, data_dir), target)
