"""Running profiles of a table whose rows arrive as files.

Both jobs are Structured Streaming queries over a file source:

* ``running_column_profile`` keeps, per column, the rows seen, missing
  values, sum, count, minimum and maximum as streaming aggregation state,
  and rewrites the (small) complete result after each micro-batch.
* ``daily_missing_trend`` groups rows by the UTC day of their event time
  with a 21-day watermark, so rows arriving up to three weeks late still
  count in their own day, and replaces only the days a micro-batch touched.

Progress and state live in a checkpoint folder, so a stopped job resumes
where it stopped without counting a file twice or skipping one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readykit.functions.columns import FLOATING, INTEGRAL, col, column_infos, round_half_up

LATE_DAYS = 21


def _long_cells(df: DataFrame, skip=()) -> DataFrame:
    """(column_name, missing, x) per cell: NaN and NULL are missing, numbers as doubles."""
    cells = []
    for info in column_infos(df):
        if info.name in skip:
            continue
        c = col(info.name)
        missing = (c.isNull() | F.isnan(c)) if info.kind == FLOATING else c.isNull()
        x = F.when(~missing, c.cast("double")) if info.kind in (INTEGRAL, FLOATING) else F.lit(None).cast("double")
        cells.append(F.struct(F.lit(info.name).alias("column_name"), missing.alias("missing"), x.alias("x")))
    return F.inline(F.array(*cells))


def running_profile_frame(stream: DataFrame) -> DataFrame:
    """The streaming aggregation behind the running profile."""
    cells = stream.select(_long_cells(stream))
    return cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("missing").cast("long")).alias("n_missing"),
        F.sum("x").alias("_sum"),
        F.count("x").alias("_n"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )


def finish_running_profile(agg: DataFrame) -> DataFrame:
    mean = F.try_divide(F.col("_sum"), F.col("_n"))
    return agg.select(
        "column_name", F.col("n_rows").cast("long").alias("n_rows"), F.col("n_missing").cast("long").alias("n_missing"),
        F.when(~F.isnan(mean), mean).alias("mean"), "min", "max")


def running_column_profile(spark: SparkSession, source: str, schema: T.StructType, output: str,
                           checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every file that has arrived under ``source`` and return the profile so far."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    agg = running_profile_frame(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        finish_running_profile(batch).write.mode("overwrite").parquet(output)

    query = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output)


def daily_missing_frame(stream: DataFrame, event_time: str, late_days: int = LATE_DAYS) -> DataFrame:
    rows = stream.where(col(event_time).isNotNull()).withWatermark(event_time, f"{late_days} days")
    cells = rows.select(F.window(col(event_time), "1 day").alias("w"), _long_cells(stream, skip=(event_time,)))
    return cells.groupBy("w", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("missing").cast("long")).alias("n_missing"))


def daily_missing_trend(spark: SparkSession, source: str, schema: T.StructType, event_time: str, output: str,
                        checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Missing share per event day and column, counting late rows in their own day."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    agg = daily_missing_frame(reader.parquet(source), event_time)

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            F.to_date(F.to_utc_timestamp(F.col("w.start"), F.current_timezone())).alias("day"), "column_name",
            F.col("n_rows").cast("long").alias("n_rows"), F.col("n_missing").cast("long").alias("n_missing"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(output))

    query = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = spark.read.schema("column_name string, n_rows bigint, n_missing bigint, day date").parquet(output)
    return stored.select(
        "day", "column_name", "n_rows", "n_missing",
        round_half_up(100.0 * F.col("n_missing") / F.col("n_rows"), 2).alias("pct_missing"))


def stream_folders(base: str, name: str) -> tuple[str, str]:
    """(output, checkpoint) folders of a named streaming job under ``base``."""
    return os.path.join(base, name, "output"), os.path.join(base, name, "checkpoint")
