"""The report table: one row per profiled data set and run.

Rows are written partitioned by ``dataset_name`` and ``run_id`` with dynamic
partition overwrite, so rerunning a run (or restarting it after a failure)
replaces that run's partition and leaves every other run untouched.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readykit.session import checkpoint_dir

REPORT_DIR_SETTING = "readykit.report.dir"


def run_stamp(now: _dt.datetime | None = None) -> str:
    """A run id 'YYYYMMDD_HHMMSS' (UTC)."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%d_%H%M%S")


def default_report_dir(spark: SparkSession) -> str:
    """``readykit.report.dir`` if set, else a 'reports' folder beside the shared checkpoints."""
    configured = spark.conf.get(REPORT_DIR_SETTING, None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "reports")


def write_reports(rows: DataFrame, report_dir: str, run_id: str) -> None:
    """Write ``rows`` (one per data set, with a ``dataset_name`` column) as run ``run_id``."""
    out = rows.withColumn("run_id", F.lit(run_id)).withColumn("stored_at", F.current_timestamp())
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset_name", "run_id")
        .parquet(report_dir)
    )


def read_reports(spark: SparkSession, report_dir: str, like: DataFrame) -> DataFrame:
    """Read the report table back with the schema of ``like`` plus run columns."""
    schema = T.StructType(list(like.schema.fields) + [
        T.StructField("stored_at", T.TimestampType()), T.StructField("run_id", T.StringType())])
    return spark.read.schema(schema).parquet(report_dir)


def append_assessment(row: DataFrame, report_dir: str, run_id: str, dataset_names: list[str]) -> DataFrame:
    """Store assessment rows for ``run_id`` and return them as stored."""
    write_reports(row, report_dir, run_id)
    back = read_reports(row.sparkSession, report_dir, row)
    return back.where(F.col("run_id") == run_id).where(F.col("dataset_name").isin(dataset_names)).select(*row.columns)
