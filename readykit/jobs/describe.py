"""Description jobs: distributions, normality, correlation and deeper
analyses of the modelling table and of the wide lab table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readykit.functions.columns import FLOATING, INTEGRAL
from readykit.jobs.common import (
    OBSERVATIONS_KEY, OBSERVATIONS_REGRESSION_TARGET, OBSERVATIONS_TARGET, PANEL_KEY, numbers_profile,
    observations, observations_profile, panel, panel_profile,
)
from readykit.operators import correlation as corr
from readykit.operators import deep
from readykit.operators import distributions as dist
from readykit.operators import normality as norm
from readykit.operators.profile import TableProfile
from readykit.plans import verdict as V
from readykit.sources.tables import OBSERVATIONS_SCHEMA


# Reference SQL (DuckDB, tables as views under their names).
CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT label::VARCHAR AS class_value, count(*)::BIGINT AS count
           FROM observations WHERE label IS NOT NULL GROUP BY label),
     p AS (SELECT class_value, count, round(100.0 * count / sum(count) OVER (), 1) AS pct FROM c)
SELECT class_value, count, pct, (pct = min(pct) OVER () AND min(pct) OVER () < 20) AS is_rarest FROM p
"""

MISSING_PATTERNS_SQL = (
    "SELECT pattern, n_missing_cols, count(*)::BIGINT AS count FROM (SELECT concat_ws(',', "
    + ", ".join(
        f"CASE WHEN {'(' + f.name + ' IS NULL OR isnan(' + f.name + '::VARCHAR::DOUBLE))' if f.dataType.typeName() in ('double', 'float') else f.name + ' IS NULL'} "
        f"THEN '{f.name}' END" for f in OBSERVATIONS_SCHEMA.fields)
    + ") AS pattern, ("
    + " + ".join(
        f"({'(' + f.name + ' IS NULL OR isnan(' + f.name + '::VARCHAR::DOUBLE))' if f.dataType.typeName() in ('double', 'float') else f.name + ' IS NULL'})::INT"
        for f in OBSERVATIONS_SCHEMA.fields)
    + ")::INT AS n_missing_cols FROM observations) GROUP BY pattern, n_missing_cols"
)


def _numeric_columns(p: TableProfile) -> list[str]:
    return [i.name for i in p.infos if i.kind in (INTEGRAL, FLOATING)]


# ---- distributions of observations
def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.histogram(numbers_profile(spark, data_dir))


def kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.kde_curve(numbers_profile(spark, data_dir))


def approx_kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.approx_kde_curve(numbers_profile(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.box_stats(numbers_profile(spark, data_dir))


def distribution_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    p = observations_profile(spark, data_dir)
    return dist.distribution_bands(p, norm.normality_verdict(p, OBSERVATIONS_KEY))


def missing_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.missing_severity(observations_profile(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TableProfile(observations(spark, data_dir).select(OBSERVATIONS_TARGET), OBSERVATIONS_TARGET)
    return dist.class_distribution(p, OBSERVATIONS_TARGET)


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TableProfile(observations(spark, data_dir).select(OBSERVATIONS_REGRESSION_TARGET), OBSERVATIONS_REGRESSION_TARGET)
    return dist.target_histogram(p, OBSERVATIONS_REGRESSION_TARGET)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm.column_profile(observations_profile(spark, data_dir), OBSERVATIONS_KEY)


# ---- normality of observations
def normality_shapiro(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm.normality_shapiro(observations_profile(spark, data_dir), OBSERVATIONS_KEY)


def normality_k2(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm.normality_k2(numbers_profile(spark, data_dir))


def normality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm.normality_verdict(observations_profile(spark, data_dir), OBSERVATIONS_KEY)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return deep.zscore_outliers(numbers_profile(spark, data_dir))


# ---- correlation of panel_readings
def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = panel(spark, data_dir)
    p = TableProfile(df, materialize=False)
    return corr.pearson_matrix(df, _numeric_columns(p))


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = panel(spark, data_dir)
    p = TableProfile(df, materialize=False)
    return corr.spearman_matrix(df, _numeric_columns(p))


def multicollinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    df = panel(spark, data_dir)
    p = TableProfile(df, materialize=False)
    return corr.multicollinearity(df, _numeric_columns(p))


def strong_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel_profile(spark, data_dir)
    return corr.strong_pairs(p.df, p.columns_typed("numeric_continuous", "numeric_discrete"))


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return deep.pair_density(panel_profile(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    return deep.sample_rows(panel(spark, data_dir), PANEL_KEY, k, seed)


# ---- deeper analyses of observations
def describe_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    return deep.describe_extended(observations_profile(spark, data_dir))


def association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return deep.association_matrix(observations_profile(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return deep.missing_patterns(observations_profile(spark, data_dir))


def missing_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    p = observations_profile(spark, data_dir)
    return corr.missing_correlation(p.df)


def column_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = observations_profile(spark, data_dir)
    return deep.column_alerts(p, _numeric_columns(p), V.class_imbalance(p, OBSERVATIONS_TARGET))
