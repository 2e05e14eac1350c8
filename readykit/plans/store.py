"""Fitted plans on storage, so that later runs prepare new rows without fitting again.

A plan is a table of steps with their parameters as JSON.  Level tables of encoders
can be large, so they are Parquet tables of their own.  Saving adds a version and
never touches earlier ones.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from readykit.operators import encoders as enc
from readykit.operators.linear import Components
from readykit.operators.prep import Fitted
from readykit.plans.apply import PreparedPlan
from readykit.session import checkpoint_dir

PLAN_DIR_SETTING = "readykit.plans.dir"
STEPS = "version string, step int, kind string, parameters string"


def default_plan_dir(spark: SparkSession) -> str:
    """``readykit.plans.dir`` if set, else a 'plans' folder beside the shared checkpoints."""
    return spark.conf.get(PLAN_DIR_SETTING, None) or f"{checkpoint_dir(spark)}/plans"


def _parameters(fitted) -> tuple[dict | list, object]:
    """What JSON can hold of a fitted step, and its level table, if it has one."""
    if isinstance(fitted, Fitted):
        return {"kind": fitted.kind, "params": fitted.params}, None
    if isinstance(fitted, Components):
        return vars(fitted) | {"loadings": fitted.loadings.tolist()}, None
    if isinstance(fitted, (enc.OrdinalLevels, enc.TargetEncoding)):
        return {k: v for k, v in vars(fitted).items() if k != "levels"}, fitted.levels
    return (vars(fitted) if isinstance(fitted, enc.OneHotLevels) else list(fitted)), None


def _fitted(kind: str, values, levels):
    """The fitted step that `_parameters` took apart; levels() reads its level table."""
    if kind == "columns":
        return Fitted(**values)
    if kind == "pca":
        return Components(**values | {"loadings": np.array(values["loadings"])})
    if kind in ("onehot", "indicator"):
        return enc.OneHotLevels(**values)
    if kind == "ordinal":
        return enc.OrdinalLevels(**values, levels=levels())
    if kind == "target":
        return enc.TargetEncoding(**values, levels=levels())
    return values


def save_plan(spark: SparkSession, plan: PreparedPlan, folder: str) -> str:
    """Store a fitted plan under `folder` and return the name of its version."""
    now = spark.range(1).select(F.date_format(F.current_timestamp(), "yyyyMMdd_HHmmss_SSSSSS")).first()[0]
    version = f"{now}_{uuid.uuid4().hex[:8]}"
    rows = [(version, -1, "features", json.dumps(plan.features))]
    for number, (kind, fitted) in enumerate(plan.steps):
        values, levels = _parameters(fitted)
        if levels is not None:
            levels.write.parquet(f"{folder}/levels/{version}-{number}")
        rows.append((version, number, kind, json.dumps(values)))
    spark.createDataFrame(rows, STEPS).coalesce(1).write.mode("append").parquet(f"{folder}/steps")
    return version


def load_plan(spark: SparkSession, folder: str, version: str | None = None) -> PreparedPlan:
    """Read a stored plan back: the named version, or the latest."""
    steps = spark.read.schema(STEPS).parquet(f"{folder}/steps")
    version = version or steps.agg(F.max("version")).first()[0]
    rows = steps.where(F.col("version") == version).orderBy("step").collect()
    if not rows:
        raise ValueError(f"no plan {version!r} in {folder}")
    read = lambda number: lambda: spark.read.parquet(f"{folder}/levels/{version}-{number}")
    return PreparedPlan(json.loads(rows[0]["parameters"]), [
        (r["kind"], _fitted(r["kind"], json.loads(r["parameters"]), read(r["step"]))) for r in rows[1:]])


def stored(spark: SparkSession, plan: PreparedPlan, name: str) -> PreparedPlan:
    """Store a plan under its name in the default folder, and return it as read back."""
    folder = f"{default_plan_dir(spark)}/{name}"
    return load_plan(spark, folder, save_plan(spark, plan, folder))
