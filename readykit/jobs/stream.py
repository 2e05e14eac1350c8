"""Streaming jobs over the modelling table's arriving files."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from readykit.jobs.common import OBSERVATIONS
from readykit.session import checkpoint_dir
from readykit.sources.tables import OBSERVATIONS_SCHEMA
from readykit.streaming import profile_stream as ps

STREAMS_SETTING = "readykit.streams.dir"


def _arrivals(data_dir: str, name: str) -> str:
    """A file-source glob for the table's files: ``<dir>/<name>.parquet`` as it
    grows, or further files ``<name>*.parquet`` landing beside it."""
    return os.path.join(data_dir, f"{name}*.parquet")


def _folders(spark: SparkSession, source: str, name: str) -> tuple[str, str]:
    base = spark.conf.get(STREAMS_SETTING, None) or os.path.join(checkpoint_dir(spark), "streams")
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return ps.stream_folders(base, f"{name}-{tag}")


def stream_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-column profile of observations as its files arrive."""
    source = _arrivals(data_dir, OBSERVATIONS)
    output, checkpoint = _folders(spark, source, "column_profile")
    return ps.running_column_profile(spark, source, OBSERVATIONS_SCHEMA, output, checkpoint)


def daily_missing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per event day and column of arriving observations."""
    source = _arrivals(data_dir, OBSERVATIONS)
    output, checkpoint = _folders(spark, source, "daily_missing")
    return ps.daily_missing_trend(spark, source, OBSERVATIONS_SCHEMA, "recorded_at", output, checkpoint)
