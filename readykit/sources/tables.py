"""Parquet tables with declared schemas.

Profiling results depend on column types, so the project's own tables are
read with the schema they are declared to have instead of whatever a writer
happened to store (naive timestamps, for example, are read as timestamps).
Other tables are read with the schema stored in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()

OBSERVATIONS_SCHEMA = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("recorded_at", _TS),
    T.StructField("loaded_at", _TS),
    T.StructField("age", T.DoubleType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("tenure_months", T.IntegerType()),
    T.StructField("visits", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("is_member", T.BooleanType()),
    T.StructField("currency", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("ratio", T.FloatType()),
    T.StructField("feature_x", T.DoubleType()),
    T.StructField("feature_y", T.DoubleType()),
    T.StructField("spend_next", T.DoubleType()),
    T.StructField("label", T.LongType()),
])

PANEL_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("batch_code", T.StringType()),
        T.StructField("measured_at", _TS),
    ]
    + [T.StructField(f"assay_{i:02d}", T.DoubleType()) for i in range(1, 21)]
    + [
        T.StructField("assay_01_copy", T.DoubleType()),
        T.StructField("ratio_a", T.DoubleType()),
        T.StructField("ratio_b", T.DoubleType()),
        T.StructField("flat_level", T.DoubleType()),
        T.StructField("grade", T.IntegerType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

_PROFILE_STRUCT = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("dtype", T.StringType()),
    T.StructField("inferred_type", T.StringType()),
    T.StructField("n_missing", T.LongType()),
    T.StructField("pct_missing", T.DoubleType()),
    T.StructField("n_unique", T.LongType()),
    T.StructField("cardinality_level", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("median", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("skewness", T.DoubleType()),
    T.StructField("kurtosis", T.DoubleType()),
    T.StructField("is_normal", T.BooleanType()),
    T.StructField("normality_p_value", T.DoubleType()),
    T.StructField("has_outliers", T.BooleanType()),
    T.StructField("outlier_count", T.LongType()),
    T.StructField("top_values", T.ArrayType(T.StructType([
        T.StructField("value", T.StringType()),
        T.StructField("share", T.DoubleType()),
    ]))),
])

FLAG_COLUMNS = [
    "has_missing_data",
    "has_high_cardinality",
    "has_skewed_features",
    "has_outliers",
    "has_class_imbalance",
    "has_multicollinearity",
]

SAVED_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("dataset_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("created_at", _TS),
        T.StructField("target_column", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_cols", T.IntegerType()),
        T.StructField("n_missing_cells", T.LongType()),
        T.StructField("pct_missing_cells", T.DoubleType()),
        T.StructField("duplicate_rows", T.LongType()),
        T.StructField("memory_usage_mb", T.DoubleType()),
        T.StructField("columns", T.ArrayType(_PROFILE_STRUCT)),
        T.StructField("correlations", T.ArrayType(T.StructType([
            T.StructField("col_a", T.StringType()),
            T.StructField("col_b", T.StringType()),
            T.StructField("r", T.DoubleType()),
        ]))),
    ]
    + [T.StructField(name, T.BooleanType()) for name in FLAG_COLUMNS]
    + [T.StructField("target_type", T.StringType())]
)

PLAN_SLOTS = [
    "handle_missing",
    "handle_outliers",
    "handle_skewness",
    "handle_imbalance",
    "handle_multicollinearity",
    "scaling",
    "encoding",
]

PLAN_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("report_id", T.LongType()),
        T.StructField("requested_at", _TS),
        T.StructField("requested_by", T.StringType()),
        T.StructField("approach", T.StringType()),
    ]
    + [T.StructField(slot, T.StringType()) for slot in PLAN_SLOTS]
)

DECLARED_SCHEMAS = {
    "observations": OBSERVATIONS_SCHEMA,
    "panel_readings": PANEL_READINGS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "saved_reports": SAVED_REPORTS_SCHEMA,
    "plan_requests": PLAN_REQUESTS_SCHEMA,
}


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read ``<table_dir>/<name>.parquet``, with its declared schema when it has one."""
    reader = spark.read
    schema = DECLARED_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(table_dir, name))
