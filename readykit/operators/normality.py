"""Normality tests of the semantically numeric columns.

Shapiro-Wilk runs on a repeatable sample of at most 500 values per column:
the values of the rows that come first by (key, value).  The sample is a
per-column top-k, which Spark plans as a partial limit before the shuffle,
and each column's bounded sample is tested in one grouped pandas call.
D'Agostino-Pearson K2 needs only counts and moments, so it runs on the
whole column from the profile's aggregates.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readykit.functions.columns import col, numeric_value, round_half_up
from readykit.functions.shapiro import shapiro_wilk
from readykit.functions.stats import chi2_two_df_tail, dagostino_k2
from readykit.operators.profile import SEMANTIC_NUMERIC, TableProfile

SAMPLE_SIZE = 500
ALPHA = 0.05
MIN_N = 8

_SW_SCHEMA = "column_name string, n_used bigint, w double, p_value double"


def _shapiro_group(pdf: pd.DataFrame) -> pd.DataFrame:
    values = pdf["x"].sort_values().to_numpy(dtype="float64")
    w, p = shapiro_wilk(values)
    return pd.DataFrame({
        "column_name": [pdf["column_name"].iloc[0]],
        "n_used": [len(values)],
        "w": [w],
        "p_value": [None if p is None else round(p, 6)],
    })


def shapiro_sample(p: TableProfile, key: str | None) -> DataFrame:
    """(column_name, x): per numeric column, the values of the first 500 rows by (key, value).

    Without a key, rows are ordered by a hash of the whole row, which does
    not depend on partitioning or row order.
    """
    order_key = col(key) if key else F.xxhash64(*[col(c) for c in p.raw.columns])
    cells = [
        F.struct(F.lit(i.name).alias("column_name"), numeric_value(i).alias("x"))
        for i in p.numeric_infos
    ]
    long = p.df.select(order_key.alias("_k"), F.inline(F.array(*cells))).where(F.col("x").isNotNull())
    w = Window.partitionBy("column_name").orderBy("_k", "x")
    return long.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= SAMPLE_SIZE).select(
        "column_name", "x")


def normality_shapiro(p: TableProfile, key: str | None = None) -> DataFrame:
    sem = p.semantic_numeric.select("column_name")
    sample = shapiro_sample(p, key).join(F.broadcast(sem), "column_name")
    tested = sample.groupBy("column_name").applyInPandas(_shapiro_group, _SW_SCHEMA)
    return sem.join(tested, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n_used"), F.lit(0)).cast("long").alias("n_used"),
        "w", "p_value",
        (F.col("p_value") > ALPHA).alias("is_normal"),
    )


def normality_k2(p: TableProfile) -> DataFrame:
    f = p.semantic_numeric
    defined = (F.col("n") >= MIN_N) & (F.col("min") != F.col("max")) & (F.col("n_inf") == 0)
    k2 = dagostino_k2(F.col("n"), F.col("g1"), F.col("g2"))
    out = f.select("column_name", "n", F.when(defined, k2).alias("k2"))
    pv = round_half_up(chi2_two_df_tail(F.col("k2")), 6)
    return out.select("column_name", "n", "k2", pv.alias("p_value"), (pv > ALPHA).alias("is_normal"))


def normality_verdict(p: TableProfile, key: str | None = None) -> DataFrame:
    """is_normal and p-value as stored in a profile.

    NULL for fewer than 8 values or a constant column; otherwise the
    Shapiro-Wilk verdict; when that is undefined, abs(skewness) < 0.5
    with no p-value.
    """
    f = p.semantic_numeric.select("column_name", "n", "min", "max", "skewness")
    sw = normality_shapiro(p, key).select("column_name", F.col("p_value").alias("_p"))
    skew = round_half_up(F.col("skewness"), 4)
    undefined = (F.col("n") < MIN_N) | (F.col("min") == F.col("max")) | F.col("min").isNull()
    return f.join(sw, "column_name", "left").select(
        "column_name",
        F.when(undefined, F.lit(None).cast("boolean"))
        .when(F.col("_p").isNotNull(), F.col("_p") > ALPHA)
        .otherwise(F.abs(skew) < 0.5).alias("is_normal"),
        F.when(undefined, F.lit(None).cast("double")).otherwise(F.col("_p")).alias("normality_p_value"),
    )


def column_profile(p: TableProfile, key: str | None = None) -> DataFrame:
    """One full profile record per column: type, missingness, distinct count,
    cardinality, statistics, normality, outliers and top values.

    Statistics are filled for semantically numeric columns only, top values
    for every other column.
    """
    t = p.types
    semantic = F.col("inferred_type").isin(*SEMANTIC_NUMERIC)
    verdict = normality_verdict(p, key)
    fences = p.fences.select("column_name", "median", "outlier_count")
    tops = p.top_values.groupBy("column_name").agg(
        F.sort_array(F.collect_list(F.struct("rank", "value", "share"))).alias("_tops"))
    joined = (
        t.join(verdict, "column_name", "left")
        .join(fences, "column_name", "left")
        .join(tops, "column_name", "left")
    )

    def num(c):
        return F.when(semantic, c)

    return joined.orderBy("position").select(
        "column_name", "dtype", "inferred_type", "n_missing",
        F.when(F.col("n_rows") > 0, round_half_up(100.0 * F.col("n_missing") / F.col("n_rows"), 2))
        .alias("pct_missing"),
        "n_unique", "cardinality_level",
        num(round_half_up(F.col("mean"), 4)).alias("mean"),
        num(round_half_up(F.col("std"), 4)).alias("std"),
        num(round_half_up(F.col("median"), 4)).alias("median"),
        num(round_half_up(F.col("min"), 4)).alias("min"),
        num(round_half_up(F.col("max"), 4)).alias("max"),
        num(round_half_up(F.col("skewness"), 4)).alias("skewness"),
        num(round_half_up(F.col("kurtosis"), 4)).alias("kurtosis"),
        num(F.col("is_normal")).alias("is_normal"),
        num(F.col("normality_p_value")).alias("normality_p_value"),
        num(F.coalesce(F.col("outlier_count"), F.lit(0)) > 0).alias("has_outliers"),
        num(F.coalesce(F.col("outlier_count"), F.lit(0))).cast("long").alias("outlier_count"),
        F.when(~semantic, F.transform(
            F.coalesce(F.col("_tops"), F.array().cast("array<struct<rank:int,value:string,share:double>>")),
            lambda e: F.struct(e["value"].alias("value"), e["share"].alias("share")))).alias("top_values"),
    )
