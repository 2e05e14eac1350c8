"""Jobs over raw CSV exports stored as lines (table ``csv_lines``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readykit.operators.batch import CsvBatch
from readykit.sources import csv_export as csv
from readykit.sources.report_store import default_report_dir, read_reports, run_stamp, write_reports
from readykit.sources.tables import read_table

CSV_LINES = "csv_lines"


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accepted file, data line and header field, missing tokens as NULL."""
    cells, _status = csv.csv_cells(read_table(spark, data_dir, CSV_LINES))
    return cells


def csv_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files set aside because a data line has more fields than the header."""
    _cells, status = csv.csv_cells(read_table(spark, data_dir, CSV_LINES))
    return status.where("rejected").select("file_name", "n_lines")


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, _status = csv.csv_cells(read_table(spark, data_dir, CSV_LINES))
    return csv.column_types(cells)


def csv_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return CsvBatch(read_table(spark, data_dir, CSV_LINES)).column_profile()


def csv_assess(spark: SparkSession, data_dir: str, report_dir: str | None = None,
               run_id: str | None = None) -> DataFrame:
    """Verdict and rule plan of every export; each file's row is also saved as
    its run state in the report table (partition dataset_name / run_id)."""
    result = CsvBatch(read_table(spark, data_dir, CSV_LINES)).assess()
    folder = os.path.join(report_dir or default_report_dir(spark), "csv_exports")
    run_id = run_id or run_stamp()
    write_reports(result, folder, run_id)
    stored = read_reports(spark, folder, result)
    return stored.where(F.col("run_id") == run_id).select(*result.columns)
