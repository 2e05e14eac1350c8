"""Preparation jobs: each fits one transform on the modelling table (or the
lab table) and applies it to the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readykit.functions.columns import col
from readykit.jobs.common import (
    OBSERVATION_FEATURES, OBSERVATIONS_KEY, OBSERVATIONS_TARGET, PANEL_KEY, PANEL_TARGET, observations,
    observations_profile, panel,
)
from readykit.operators import encoders as enc
from readykit.operators import isolation, linear, neighbors, prep
from readykit.plans import apply as plan_apply
from readykit.plans import store
from readykit.plans import verdict as V
from readykit.session import cut_lineage
from readykit.sources.tables import FLAG_COLUMNS, PLAN_SLOTS


# Reference SQL (DuckDB, tables as views under their names).
CLASS_WEIGHT_SQL = """
WITH c AS (SELECT label, count(*) AS cnt FROM observations WHERE label IS NOT NULL GROUP BY label),
     t AS (SELECT sum(cnt) AS n, count(*) AS k FROM c)
SELECT o.obs_id, o.label, CASE WHEN o.label IS NULL THEN NULL ELSE t.n / (t.k * c.cnt) END AS weight
FROM observations o LEFT JOIN c ON o.label = c.label CROSS JOIN t
"""

DROP_MISSING_SQL = (
    "SELECT * FROM observations WHERE "
    + " AND ".join(
        f"NOT ({f} IS NULL OR isnan({f}::VARCHAR::DOUBLE))" if f in ("age", "income", "score", "ratio", "feature_x", "feature_y")
        else f"{f} IS NOT NULL"
        for f in ["age", "income", "score", "tenure_months", "visits", "ratio", "feature_x", "feature_y"])
)

ENCODE_ORDINAL_SQL = """
SELECT o.obs_id, o.segment, (l.idx - 1)::INT AS segment_index
FROM observations o
LEFT JOIN (SELECT segment AS level, dense_rank() OVER (ORDER BY segment) AS idx
           FROM (SELECT DISTINCT segment FROM observations WHERE segment IS NOT NULL)) l
  ON o.segment = l.level
"""


def _stored(spark: SparkSession, name: str, kind: str, fitted):
    """Keep the fitted values as a plan of one step, for later tables, and return them as read back."""
    return store.stored(spark, plan_apply.PreparedPlan(OBSERVATION_FEATURES, [(kind, fitted)]), name).steps[0][1]


def _fit_apply(spark: SparkSession, data_dir: str, fit) -> DataFrame:
    """Fit a transform, store its values under its name, and apply the stored values."""
    df = observations(spark, data_dir)
    fitted = _stored(spark, fit.__name__.removeprefix("fit_"), "columns", fit(df, OBSERVATION_FEATURES))
    return fitted.transform(df, keep=[OBSERVATIONS_KEY])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_apply(spark, data_dir, prep.fit_impute_median)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_apply(spark, data_dir, prep.fit_impute_mean)


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_apply(spark, data_dir, prep.fit_winsorize)


def iqr_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_apply(spark, data_dir, prep.fit_iqr_clip)


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_apply(spark, data_dir, prep.fit_log)


def sqrt_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_apply(spark, data_dir, prep.fit_sqrt)


def boxcox(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_apply(spark, data_dir, prep.fit_boxcox)


def yeo_johnson(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_apply(spark, data_dir, prep.fit_yeo_johnson)


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_apply(spark, data_dir, prep.fit_scale_standard)


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_apply(spark, data_dir, prep.fit_scale_robust)


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_apply(spark, data_dir, prep.fit_scale_minmax)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.drop_missing(observations(spark, data_dir), OBSERVATION_FEATURES)


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    df = observations(spark, data_dir)
    weights = prep.class_weights(df, OBSERVATIONS_TARGET)
    return prep.apply_class_weights(df, OBSERVATIONS_TARGET, weights, [OBSERVATIONS_KEY, OBSERVATIONS_TARGET])


def undersample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return enc.undersample(panel(spark, data_dir), PANEL_TARGET, PANEL_KEY, seed)


def encode_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    df = observations(spark, data_dir)
    return _stored(spark, "onehot", "onehot", enc.fit_onehot(df, "city")).indicator(df, keep=[OBSERVATIONS_KEY])


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    df = observations(spark, data_dir)
    levels = _stored(spark, "ordinal", "ordinal", enc.fit_ordinal(df, "segment"))
    return levels.transform(df, keep=[OBSERVATIONS_KEY], out="segment_index")


def encode_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """City encoded by its smoothed label mean, out of fold (fold = obs_id mod 5); the
    means over all folds are stored for later tables."""
    df = observations(spark, data_dir)
    _stored(spark, "target", "target", enc.fit_target_encoding(df, "city", OBSERVATIONS_TARGET))
    return enc.target_encode_out_of_fold(
        df, "city", OBSERVATIONS_TARGET, F.pmod(F.col(OBSERVATIONS_KEY), F.lit(5)),
        keep=[OBSERVATIONS_KEY, "city", OBSERVATIONS_TARGET])


# Features of the lab table in table order.
PANEL_FEATURES = [f"assay_{i:02d}" for i in range(1, 21)] + ["assay_01_copy", "ratio_a", "ratio_b", "flat_level"]


def drop_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lab features survive variance-inflation pruning, and when the others were dropped."""
    return linear.drop_vif(panel(spark, data_dir), PANEL_FEATURES)


def pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of the principal components that hold 95% of the variance of
    the standardised, median-filled double features of the lab table."""
    df = panel(spark, data_dir)
    features = [f for f in PANEL_FEATURES if f != "flat_level"]
    medians = prep.fit_impute_median(df, features)
    fills = {f: medians.params[f]["fill"] for f in features}
    return linear.fit_pca(df, features, fills).frame(spark)


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of observations with its isolation-forest score (100 trees of 256
    rows), and whether that is above 0.6, to compare the forest with known outliers."""
    obs = observations(spark, data_dir)
    numbers = obs.select(OBSERVATIONS_KEY, *[
        F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")).alias(f) for f in OBSERVATION_FEATURES])
    forest = _forest(numbers)
    return forest.score(numbers, numbers.columns).withColumn(
        "is_outlier", F.col("anomaly_score") > isolation.THRESHOLD)


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training rows of observations kept by an isolation forest, with their score."""
    obs = observations(spark, data_dir)
    return _forest(obs).score(obs, obs.columns).where(F.col("anomaly_score") <= isolation.THRESHOLD)


def _forest(df: DataFrame) -> isolation.Forest:
    medians = prep.fit_impute_median(df, OBSERVATION_FEATURES).params
    fills = {f: medians[f]["fill"] if medians[f]["fill"] is not None and abs(medians[f]["fill"]) != float("inf") else 0.0
             for f in OBSERVATION_FEATURES}
    return isolation.fit_forest(df, OBSERVATIONS_KEY, OBSERVATION_FEATURES, fills)


SMOTE_FEATURES = [f"assay_{i:02d}" for i in range(1, 21)]


def smote(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Lab rows with synthetic rows added until every grade has as many rows as
    the largest; gaps in the assays are filled with each assay's median first."""
    df = panel(spark, data_dir)
    filled = prep.fit_impute_median(df, SMOTE_FEATURES).transform(df, keep=[PANEL_KEY, PANEL_TARGET])
    return neighbors.smote(filled, PANEL_KEY, PANEL_TARGET, SMOTE_FEATURES, seed=seed)


def apply_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table prepared by its own rule plan: the verdict's seven
    slots fitted on the table and applied in order (missing, outliers,
    skewness, multicollinearity, scaling, imbalance, encoding of city)."""
    p = observations_profile(spark, data_dir, OBSERVATIONS_TARGET)
    row = V.assess(p, "observations").select(*PLAN_SLOTS).first().asDict()
    prepared, _fitted = plan_apply.fit_plan(
        observations(spark, data_dir), row, OBSERVATIONS_KEY, OBSERVATIONS_TARGET, OBSERVATION_FEATURES, ["city"])
    rest = [col(c) for c in prepared.columns if c not in (OBSERVATIONS_KEY, OBSERVATIONS_TARGET)]
    return prepared.select(OBSERVATIONS_KEY, OBSERVATIONS_TARGET, *rest)


KNN_FEATURES = ["age", "income", "score", "tenure_months", "visits", "feature_x", "feature_y"]


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in seven features of observations filled with the mean of the five
    nearest donor rows (standardised features both rows have)."""
    return neighbors.impute_knn(observations(spark, data_dir), KNN_FEATURES, keep=[OBSERVATIONS_KEY],
                                key=OBSERVATIONS_KEY)


#: Rows loaded before this time are the past that preparation is fitted on.
FIRST_NEW_LOAD = "2026-05-01 00:00:00"
ROBUST_STEPS = {"handle_missing": "median", "handle_outliers": "winsorize", "handle_skewness": "yeo_johnson",
                "scaling": "robust", "encoding": "none"}


def prepare_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly loaded rows of observations, prepared by a plan fitted on the rows before them.

    The plan (median, winsorising, Yeo-Johnson, robust scaling, indicator of city) is
    stored and read back, so a later run can prepare further rows without fitting.
    """
    rows = observations(spark, data_dir)
    is_past = F.coalesce(F.col("loaded_at") < F.lit(FIRST_NEW_LOAD).cast(rows.schema["loaded_at"].dataType), F.lit(False))
    past = rows.where(is_past).select(OBSERVATIONS_KEY, *OBSERVATION_FEATURES, "city")
    _, plan = plan_apply.fit_plan(past, ROBUST_STEPS, OBSERVATIONS_KEY, None, OBSERVATION_FEATURES)
    plan.steps.append(("indicator", enc.fit_onehot(past, "city")))
    later = rows.where(~is_past).select(OBSERVATIONS_KEY, *OBSERVATION_FEATURES, "city")
    return store.stored(spark, plan, "new_rows").transform(later).drop("city")


def plan_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality flags of the lab table before and after a robust plan (median,
    winsorising, Yeo-Johnson, VIF pruning, robust scaling): what it clears, and what remains."""
    before = panel(spark, data_dir)
    after, _ = plan_apply.fit_plan(before, ROBUST_STEPS | {"handle_multicollinearity": "drop_vif"}, PANEL_KEY, PANEL_TARGET, PANEL_FEATURES)
    rows = [
        V.assess_features(df, PANEL_TARGET).select(
            F.lit(stage).alias("stage"), "n_rows", (F.col("n_features") + 1).alias("n_cols"), *FLAG_COLUMNS,
            "data_quality_score", "recommended_approach")
        for stage, df in (("before", before), ("after", cut_lineage(after)))]
    return rows[0].unionByName(rows[1])
