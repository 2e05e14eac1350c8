"""Stored plans prepare later rows like the fitted ones, and stored reports plan like fresh ones.  The rows are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from readykit.jobs import prepare, reports, verdicts
from readykit.operators import encoders as enc
from readykit.plans import store
from readykit.plans import verdict as V
from readykit.plans.apply import fit_plan

FEATURES = ["a", "b", "c"]


def table(spark, seed, n=300, empty=False):
    rng = random.Random(seed)
    gap = lambda v: None if rng.random() < 0.1 else v
    rows = [(i, gap(rng.gauss(0, 1)), gap(rng.expovariate(1)), None if empty else gap(rng.random()), gap(rng.choice("uvw")), int(rng.random() < 0.4))
            for i in range(n)]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, city string, y int")


@pytest.mark.parametrize("encoding", ["onehot", "ordinal", "target"])
@pytest.mark.parametrize("collinear", ["pca", "drop_vif"])
def test_a_reloaded_plan_gives_the_same_rows(spark, tmp_path, encoding, collinear):
    plan = {"handle_missing": "mean", "handle_outliers": "iqr_clip", "handle_skewness": "yeo_johnson", "handle_multicollinearity": collinear,
            "scaling": "minmax", "encoding": encoding}
    _, fitted = fit_plan(table(spark, 1), plan, "id", "y", FEATURES, ["city"])
    first = store.save_plan(spark, fitted, str(tmp_path))
    store.save_plan(spark, fit_plan(table(spark, 2), {"scaling": "none", "encoding": "none"}, "id", "y", FEATURES)[1], str(tmp_path))
    later = table(spark, 3)
    rows = lambda plan: plan.transform(later).orderBy("id").collect()
    assert rows(store.load_plan(spark, str(tmp_path), first)) == rows(fitted)
    assert store.load_plan(spark, str(tmp_path)).steps == []  # the latest


def test_a_feature_without_past_values_stays_empty(spark, tmp_path):
    _, fitted = fit_plan(table(spark, 1, empty=True), prepare.ROBUST_STEPS, "id", None, FEATURES)
    store.save_plan(spark, fitted, str(tmp_path))
    later = store.load_plan(spark, str(tmp_path)).transform(table(spark, 2))
    assert later.agg(F.count("a"), F.count("c")).first() == (300, 0)


def test_new_rows_depend_on_past_rows_only(spark, small_dir):
    """The whole chain, computed anew with NumPy."""
    rows = spark.read.parquet(f"{small_dir}/observations.parquet").toPandas()
    past = rows.loaded_at < np.datetime64(prepare.FIRST_NEW_LOAD)
    got = prepare.prepare_new_rows(spark, small_dir).toPandas()
    assert sorted(got.obs_id) == sorted(rows.obs_id[~past])
    for name in ("age", "visits"):
        old, new = rows[name][past].astype(float), rows[name][~past].astype(float)
        median = old.median()
        old, new = old.fillna(median), new.fillna(median)
        low, high = old.quantile([0.05, 0.95])
        old, new = old.clip(low, high), new.clip(low, high)

        def power(x, k):
            up, down = np.maximum(x, 0), np.maximum(-x, 0)
            positive = np.log1p(up) if k == 0 else ((1 + up) ** k - 1) / k
            negative = np.log1p(down) if k == 2 else ((1 + down) ** (2 - k) - 1) / (2 - k)
            return np.where(x >= 0, positive, -negative)

        grid = [round(-2 + 0.1 * i, 1) for i in range(41)]
        likelihood = [-len(old) / 2 * np.log(np.var(power(old, k))) + (k - 1) * (np.sign(old) * np.log1p(abs(old))).sum() for k in grid]
        k = grid[int(np.argmax(likelihood))]
        old, new = power(old, k), power(new, k)
        q1, q2, q3 = np.quantile(old, [0.25, 0.5, 0.75])
        assert np.allclose(np.sort(got[name]), np.sort((new - q2) / (q3 - q1)))


def test_target_values_do_not_change_the_feature_flags(spark):
    df = table(spark, 5)
    flags = ["has_missing_data", "has_high_cardinality", "has_skewed_features", "has_outliers", "has_multicollinearity"]
    plain, rare = (V.assess_features(d, "y").first() for d in (df, df.withColumn("y", (F.col("id") == 7).cast("int") * 1000)))
    assert [plain[f] for f in flags] == [rare[f] for f in flags]
    assert (plain["has_class_imbalance"], rare["has_class_imbalance"], rare["n_features"]) == (False, True, 5)


def test_stored_profiles_plan_like_fresh_ones(spark, small_dir, tmp_path):
    run = lambda: reports.stored_profile_report(spark, small_dir, "20260101_000000", str(tmp_path)).collect()
    run()
    rows = run()  # the rerun replaces the reports
    fresh = verdicts.assess_table(spark, small_dir, str(tmp_path)).first()
    own = sorted((r for r in rows if r["dataset_name"] == "observations"), key=lambda r: r["position"])
    assert len(rows) == 20 + 28 and [r["position"] for r in own] == list(range(1, 21))
    assert {(r["n_rows"], r["data_quality_score"], r["recommended_approach"]) for r in own} == {
        (fresh["n_rows"], fresh["data_quality_score"], fresh["recommended_approach"])}
    assert {r["column_name"]: r["max_abs_r"] for r in rows}["assay_01_copy"] == 1.0


def test_indicator_names_unseen_levels(spark):
    levels = enc.OneHotLevels("city", ["u"])
    names = table(spark, 1).select("city", levels.name_of_level().alias("name")).distinct().collect()
    assert {tuple(r) for r in names} == {(None, None), ("u", "city=u"), ("v", "city=__other__"), ("w", "city=__other__")}
