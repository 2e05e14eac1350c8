"""Profiling jobs over the modelling table ``observations`` (target ``label``).

Each function takes a session and the folder holding the tables and
returns a small result DataFrame; nothing runs until it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readykit.functions.missing import normalize_missing as _normalize
from readykit.jobs.common import (
    OBSERVATIONS_KEY, OBSERVATIONS_REGRESSION_TARGET, OBSERVATIONS_TARGET, numbers_profile, observations,
    observations_profile,
)
from readykit.operators import profile as prof
from readykit.operators.profile import TableProfile
from readykit.sources.tables import OBSERVATIONS_SCHEMA

# Reference SQL (DuckDB, tables as views under their names) for the jobs whose
# result SQL can state.  NaN counts as missing in the float and double columns.
_COLUMNS = [(f.name, f.dataType.typeName() in ("double", "float")) for f in OBSERVATIONS_SCHEMA.fields]


def _missing(name: str, floating: bool) -> str:
    # The text round trip keeps DuckDB from deciding isnan() from Parquet
    # min/max statistics, which leave NaN out.
    return f"({name} IS NULL OR isnan({name}::VARCHAR::DOUBLE))" if floating else f"({name} IS NULL)"


def _present(name: str, floating: bool) -> str:
    return f"CASE WHEN NOT {_missing(name, floating)} THEN {name} END"


TABLE_OVERVIEW_SQL = (
    "SELECT n_rows, 20 AS n_cols, n_missing_cells, "
    "CASE WHEN n_rows > 0 THEN round(100.0 * n_missing_cells / (n_rows * 20), 2) END AS pct_missing_cells "
    "FROM (SELECT count(*)::BIGINT AS n_rows, ("
    + " + ".join(f"count(*) FILTER (WHERE {_missing(n, fl)})" for n, fl in _COLUMNS)
    + ")::BIGINT AS n_missing_cells FROM observations)"
)

DUPLICATE_COUNT_SQL = (
    "SELECT ((SELECT count(*) FROM observations) - "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM observations)))::BIGINT AS duplicate_rows"
)

COLUMN_MISSING_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {_missing(n, fl)})::BIGINT AS n_missing, "
    f"round(100.0 * count(*) FILTER (WHERE {_missing(n, fl)}) / count(*), 2) AS pct_missing FROM observations"
    for n, fl in _COLUMNS
)

COLUMN_DISTINCT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(DISTINCT {_present(n, fl)})::BIGINT AS n_unique FROM observations"
    for n, fl in _COLUMNS
)

_NUMERIC = [(f.name, f.dataType.typeName() in ("double", "float")) for f in OBSERVATIONS_SCHEMA.fields
            if f.dataType.typeName() in ("double", "float", "integer", "long")]

MEDIAN_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count({_present(n, fl)})::BIGINT AS n, "
    f"quantile_cont({_present(n, fl)}::DOUBLE, 0.25) AS q1, "
    f"round(quantile_cont({_present(n, fl)}::DOUBLE, 0.5), 4) AS median, "
    f"quantile_cont({_present(n, fl)}::DOUBLE, 0.75) AS q3 FROM observations"
    for n, fl in _NUMERIC
)


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table with NaN turned into NULL in its float and double columns."""
    return _normalize(observations(spark, data_dir))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.table_overview(observations_profile(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.duplicate_count(observations(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.duplicate_groups(observations(spark, data_dir))


def size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.size_estimate(observations_profile(spark, data_dir))


def column_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.column_missing(observations_profile(spark, data_dir))


def column_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.column_distinct(observations_profile(spark, data_dir))


def cardinality_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.cardinality_level(observations_profile(spark, data_dir))


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.infer_types(observations_profile(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.numeric_summary(numbers_profile(spark, data_dir))


def median_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.median_quartiles(numbers_profile(spark, data_dir))


def skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.skew_kurtosis(numbers_profile(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_values(observations_profile(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.iqr_outliers(numbers_profile(spark, data_dir))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.outlier_rows(observations_profile(spark, data_dir), OBSERVATIONS_KEY)


def numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.numeric_values(numbers_profile(spark, data_dir))


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.select_by_type(observations_profile(spark, data_dir))


def approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_distinct(TableProfile(observations(spark, data_dir), materialize=False))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_quartiles(TableProfile(observations(spark, data_dir), materialize=False))


def target_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task type of both candidate targets: the class label and the later spend."""
    p = TableProfile(observations(spark, data_dir).select(OBSERVATIONS_TARGET, OBSERVATIONS_REGRESSION_TARGET))
    return prof.target_type_of(p, OBSERVATIONS_TARGET).unionByName(
        prof.target_type_of(p, OBSERVATIONS_REGRESSION_TARGET))
