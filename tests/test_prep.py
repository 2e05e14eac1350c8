"""Preprocessing transforms against NumPy, and encoders and rebalancing
against brute force."""

import math

import numpy as np
import pandas as pd
import pytest

from readykit.operators import encoders as enc
from readykit.operators import prep


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(8)
    n = 240
    a = rng.exponential(5.0, n)
    b = rng.normal(-2, 3, n)
    a[::9] = np.nan
    rows = [(i, None if np.isnan(x) else float(x), float(y)) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "id bigint, a double, b double")
    return df, pd.DataFrame({"id": range(n), "a": a, "b": b})


def _col(df, name):
    return np.array([r[name] for r in df.orderBy("id").collect()], dtype=float)


def test_impute_median_and_refit_free_apply(spark, table):
    df, pdf = table
    fitted = prep.fit_impute_median(df, ["a", "b"])
    out = fitted.transform(df, keep=["id"])
    med = pdf["a"].median()
    assert np.allclose(_col(out, "a"), pdf["a"].fillna(med).to_numpy())
    again = prep.Fitted.from_json(fitted.to_json()).transform(df, keep=["id"])
    assert np.allclose(_col(again, "a"), _col(out, "a"))


def test_winsorize_and_iqr_clip(spark, table):
    df, pdf = table
    w = prep.fit_winsorize(df, ["a"]).transform(df, keep=["id"])
    lo, hi = pdf["a"].quantile([0.05, 0.95])
    assert np.allclose(_col(w, "a"), pdf["a"].clip(lo, hi).to_numpy(), equal_nan=True)
    c = prep.fit_iqr_clip(df, ["b"]).transform(df, keep=["id"])
    q1, q3 = pdf["b"].quantile([0.25, 0.75])
    assert np.allclose(_col(c, "b"), pdf["b"].clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)).to_numpy())


def test_log_sqrt_and_scalers(spark, table):
    df, pdf = table
    b = pdf["b"].to_numpy()
    assert np.allclose(_col(prep.fit_log(df, ["b"]).transform(df, keep=["id"]), "b"), np.log1p(b - min(0, b.min())))
    assert np.allclose(_col(prep.fit_sqrt(df, ["b"]).transform(df, keep=["id"]), "b"), np.sqrt(b - min(0, b.min())))
    std = _col(prep.fit_scale_standard(df, ["b"]).transform(df, keep=["id"]), "b")
    assert np.allclose(std, (b - b.mean()) / b.std(ddof=1))
    mm = _col(prep.fit_scale_minmax(df, ["b"]).transform(df, keep=["id"]), "b")
    assert np.allclose(mm, (b - b.min()) / (b.max() - b.min()))
    rb = _col(prep.fit_scale_robust(df, ["b"]).transform(df, keep=["id"]), "b")
    q1, med, q3 = np.quantile(b, [0.25, 0.5, 0.75])
    assert np.allclose(rb, (b - med) / (q3 - q1))


def _brute_lambda(x, kind):
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        return _brute_lambda_inner(x, kind)


def _brute_lambda_inner(x, kind):
    best = None
    for lam in [round(-2 + 0.1 * i, 1) for i in range(41)]:
        if kind == "boxcox":
            y = np.log(x) if lam == 0 else (x ** lam - 1) / lam
            j = np.log(x).sum()
        else:
            pos = np.log1p(x) if lam == 0 else ((1 + x) ** lam - 1) / lam
            neg = -np.log1p(-x) if lam == 2 else -((1 - x) ** (2 - lam) - 1) / (2 - lam)
            y = np.where(x >= 0, pos, neg)
            j = (np.sign(x) * np.log1p(np.abs(x))).sum()
        llf = -(len(x) / 2) * math.log(y.var()) + (lam - 1) * j
        if best is None or llf > best[1]:
            best = (lam, llf)
    return best[0]


def test_power_transform_lambdas(spark, table):
    df, pdf = table
    bc = prep.fit_boxcox(df, ["a", "b"])
    assert bc.params["a"]["lambda"] == pytest.approx(_brute_lambda(pdf["a"].dropna().to_numpy(), "boxcox"))
    assert bc.params["b"]["lambda"] is None  # negative values: left unchanged
    yj = prep.fit_yeo_johnson(df, ["b"])
    assert yj.params["b"]["lambda"] == pytest.approx(_brute_lambda(pdf["b"].to_numpy(), "yeo_johnson"))


def test_class_weights_sum_to_n(spark):
    rows = [(i, i % 3 if i % 10 else None) for i in range(90)]
    df = spark.createDataFrame(rows, "id bigint, y int")
    out = prep.apply_class_weights(df, "y", prep.class_weights(df, "y"), ["id", "y"])
    got = out.collect()
    labelled = [r for r in got if r["y"] is not None]
    assert sum(r["weight"] for r in labelled) == pytest.approx(len(labelled))
    assert all(r["weight"] is None for r in got if r["y"] is None)


def test_undersample_is_exact_and_repeatable(spark):
    rows = [(i, 0 if i % 10 < 7 else (1 if i % 10 < 9 else 2)) for i in range(500)] + [(999, None)]
    df = spark.createDataFrame(rows, "sid bigint, g int")
    out = enc.undersample(df, "g", "sid", seed=3)
    counts = {r["g"]: r["count"] for r in out.groupBy("g").count().collect()}
    assert counts == {0: 50, 1: 50, 2: 50}
    again = enc.undersample(df.repartition(7), "g", "sid", seed=3)
    assert sorted(r["sid"] for r in out.collect()) == sorted(r["sid"] for r in again.collect())
    other = enc.undersample(df, "g", "sid", seed=4)
    assert sorted(r["sid"] for r in out.collect()) != sorted(r["sid"] for r in other.collect())


def test_encoders(spark):
    rows = [(i, ["b", "a", "c", "a ", "", None][i % 6], i % 2 if i % 7 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "id bigint, s string, y bigint")
    onehot = enc.fit_onehot(df, "s", max_levels=2)
    assert onehot.levels == ["", "a"]
    ind = {r["id"]: r["indicator"] for r in onehot.indicator(df, keep=["id"]).collect()}
    assert ind[0] == "s=__other__" and ind[1] == "s=a" and ind[4] == "s=" and ind[5] is None
    ordinal = enc.fit_ordinal(df, "s")
    idx = {r["s"]: r["s_index"] for r in ordinal.transform(df, keep=["id"]).collect()}
    assert idx == {"": 0, "a": 1, "a ": 2, "b": 3, "c": 4, None: None}
    unseen = spark.createDataFrame([(1, "zz")], "id bigint, s string")
    assert ordinal.transform(unseen, keep=["id"]).first()["s_index"] == -1


def test_out_of_fold_target_encoding_matches_brute_force(spark):
    rows = [(i, ["x", "y", None][i % 3], (i * 7) % 3 % 2 if i % 5 else None) for i in range(90)]
    df = spark.createDataFrame(rows, "id bigint, c string, y bigint")
    from pyspark.sql import functions as F

    got = {r["id"]: r["encoding"] for r in enc.target_encode_out_of_fold(
        df, "c", "y", F.pmod(F.col("id"), F.lit(5)), keep=["id"]).collect()}
    for i, c, _y in rows:
        others = [(cc, yy) for j, cc, yy in rows if j % 5 != i % 5 and yy is not None]
        g = sum(yy for _cc, yy in others) / len(others)
        same = [yy for cc, yy in others if cc == c]
        assert got[i] == pytest.approx((sum(same) + 10 * g) / (len(same) + 10))


def test_plan_scores_rows_with_the_isolation_forest_once(spark):
    from readykit.plans.apply import fit_plan

    df = spark.range(400).selectExpr("id", "cast(id % 20 as double) a", "if(id = 7, 1e6, cast(id % 13 as double)) b")
    prepared, _ = fit_plan(df, {"handle_outliers": "isolation_forest", "scaling": "standard"}, "id", None, ["a", "b"])
    plan = prepared._jdf.queryExecution().toString()
    assert "ArrowEvalPython" not in plan and "Join" not in plan
    assert 7 not in {r["id"] for r in prepared.collect()}
