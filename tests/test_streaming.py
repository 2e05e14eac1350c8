"""Running profiles over arriving files: equal to the batch figures, and a
restart counts nothing twice."""

import os
import tempfile

import pandas as pd
import pytest

from readykit.sources.tables import OBSERVATIONS_SCHEMA, read_table
from readykit.streaming import profile_stream as ps


def test_running_profile_resumes_without_double_counting(spark, small_dir):
    obs = read_table(spark, small_dir, "observations")
    pdf = obs.toPandas()
    root = tempfile.mkdtemp(prefix="readykit-stream-")
    source = os.path.join(root, "in")
    out, ckpt = ps.stream_folders(root, "profile")
    ordered = obs.orderBy("loaded_at", "obs_id")
    middle = pdf["loaded_at"].sort_values().iloc[len(pdf) // 2]
    parts = ordered.withColumn("_half", ordered["loaded_at"] > middle)
    parts.where("not _half").drop("_half").write.parquet(os.path.join(source, "part1"))
    ps.running_column_profile(spark, os.path.join(source, "*"), OBSERVATIONS_SCHEMA, out, ckpt, files_per_batch=1)
    parts.where("_half").drop("_half").write.parquet(os.path.join(source, "part2"))
    got = ps.running_column_profile(spark, os.path.join(source, "*"), OBSERVATIONS_SCHEMA, out, ckpt, files_per_batch=1)
    again = ps.running_column_profile(spark, os.path.join(source, "*"), OBSERVATIONS_SCHEMA, out, ckpt)
    rows = {r["column_name"]: r for r in got.collect()}
    assert {r["column_name"]: r["n_rows"] for r in again.collect()} == {c: len(pdf) for c in pdf.columns}
    age = pdf["age"].where(~pdf["age"].isna())
    assert rows["age"]["n_rows"] == len(pdf)
    assert rows["age"]["n_missing"] == int(pdf["age"].isna().sum())
    assert rows["age"]["mean"] == pytest.approx(age.mean())
    assert rows["city"]["mean"] is None and rows["city"]["n_missing"] == int(pdf["city"].isna().sum())


def test_daily_missing_trend_counts_late_rows_in_their_day(spark, small_dir):
    obs = read_table(spark, small_dir, "observations")
    pdf = obs.toPandas()
    root = tempfile.mkdtemp(prefix="readykit-stream-")
    source = os.path.join(root, "in")
    obs.write.parquet(os.path.join(source, "all"))
    out, ckpt = ps.stream_folders(root, "daily")
    got = ps.daily_missing_trend(spark, os.path.join(source, "*"), OBSERVATIONS_SCHEMA, "recorded_at", out, ckpt)
    rows = {(str(r["day"]), r["column_name"]): r for r in got.collect()}
    dated = pdf[pdf["recorded_at"].notna()].copy()
    dated["day"] = pd.to_datetime(dated["recorded_at"]).dt.date.astype(str)
    per_day = dated.groupby("day")
    for day, group in list(per_day)[:5]:
        r = rows[(day, "age")]
        assert r["n_rows"] == len(group)
        assert r["n_missing"] == int(group["age"].isna().sum())
    assert len({c for _d, c in rows}) == 19
