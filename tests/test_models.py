"""Isolation forest, VIF pruning, PCA and whole-plan application: invariants
and brute-force checks on small tables built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from readykit.operators import linear
from readykit.plans import apply as plan_apply


def test_drop_vif_matches_numpy_inverse(spark):
    rng = np.random.default_rng(5)
    n = 400
    a = rng.normal(size=n)
    b = rng.normal(size=n)
    c = a + b + rng.normal(scale=0.05, size=n)
    d = rng.normal(size=n)
    rows = [(float(w), float(x), float(y), float(z), 3.0, float(w)) for w, x, y, z in zip(a, b, c, d)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, flat double, a_copy double")
    got = {r["column_name"]: r for r in linear.drop_vif(df, ["a", "b", "c", "d", "flat", "a_copy"]).collect()}
    assert got["a_copy"]["drop_round"] == 1 and got["a_copy"]["vif_at_drop"] == float("inf")
    assert got["flat"]["kept"] and got["d"]["kept"]
    vif = np.diag(np.linalg.inv(np.corrcoef(np.vstack([a, b, c, d]))))
    assert not got["c"]["kept"] and got["c"]["drop_round"] == 2
    assert got["c"]["vif_at_drop"] == pytest.approx(vif.max(), rel=1e-6)


def test_pca_components_are_unit_and_uncorrelated(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(500, 2))
    x = np.hstack([base, base @ [[1.0], [0.5]] + rng.normal(scale=0.1, size=(500, 1)), rng.normal(size=(500, 1))])
    rows = [tuple(map(float, r)) for r in x]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    comps = linear.fit_pca(df, ["a", "b", "c", "d"], {"a": 0.0, "b": 0.0, "c": 0.0, "d": 0.0})
    assert np.allclose((comps.loadings ** 2).sum(axis=1), 1.0)
    assert sum(comps.explained) >= 0.95 and len(comps.explained) == 3
    eig = np.sort(np.linalg.eigvalsh(np.corrcoef(x.T)))[::-1]
    assert comps.explained[0] == pytest.approx(eig[0] / eig.sum())
    scores = np.array([[r["pc1"], r["pc2"], r["pc3"]] for r in comps.scores(df).collect()])
    corr = np.corrcoef(scores.T)
    assert np.allclose(corr - np.diag(np.diag(corr)), 0.0, atol=1e-8)


def test_plan_applies_every_slot_in_order(spark):
    rng = np.random.default_rng(2)
    n = 300
    rows = []
    for i in range(n):
        v = rng.lognormal(size=2)
        rows.append((i, None if i % 9 == 0 else float(v[0]), float(v[1]), ["x", "y", "z"][i % 3],
                     1 if i % 10 == 0 else 0))
    df = spark.createDataFrame(rows, "id bigint, a double, b double, kind string, y bigint")
    plan = {"handle_missing": "median", "handle_outliers": "winsorize", "handle_skewness": "yeo_johnson",
            "handle_imbalance": "class_weight", "handle_multicollinearity": "none", "scaling": "standard",
            "encoding": "onehot"}
    train, fitted = plan_apply.fit_plan(df, plan, "id", "y", ["a", "b"], ["kind"])
    rows_out = train.collect()
    assert len(rows_out) == n
    assert all(r["a"] is not None for r in rows_out)
    a = np.array([r["a"] for r in rows_out])
    assert abs(a.mean()) < 1e-9 and a.std(ddof=1) == pytest.approx(1.0)
    assert sum(r["weight"] for r in rows_out) == pytest.approx(n)
    assert {"kind=x", "kind=y", "kind=z"} <= set(train.columns)
    other = fitted.transform(df.limit(5))
    assert other.count() == 5 and "kind=x" in other.columns
    assert other.where(F.col("a").isNull()).count() == 0
