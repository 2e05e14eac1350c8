"""Histogram, density curves, box numbers and class distribution against
brute-force NumPy on small tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from readykit.functions.shapiro import shapiro_wilk
from readykit.operators import distributions as dist
from readykit.operators import normality as norm
from readykit.operators.profile import TableProfile


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(21)
    x = np.round(rng.lognormal(1.0, 0.8, 400), 3)
    rows = [(i, float(v)) for i, v in enumerate(x)] + [(400, None), (401, 7.5), (402, 7.5)]
    df = spark.createDataFrame(rows, "id bigint, v double")
    return TableProfile(df), np.append(x, [7.5, 7.5])


def test_histogram_counts_sum_to_n_and_match_formula(skewed):
    p, x = skewed
    hist = dist.histogram(p).where(F.col("column_name") == "v").orderBy("bin").collect()
    assert len(hist) == 30 and sum(r["count"] for r in hist) == len(x)
    lo, hi = x.min(), x.max()
    bins = np.minimum(np.floor(30 * (x - lo) / (hi - lo)) + 1, 30).astype(int)
    assert [r["count"] for r in hist] == [int((bins == b).sum()) for b in range(1, 31)]
    assert hist[-1]["bin_hi"] == pytest.approx(hi)


def test_kde_matches_brute_force(skewed):
    p, x = skewed
    curve = dist.kde_curve(p).where(F.col("column_name") == "v").orderBy("k").collect()
    n, s = len(x), x.std(ddof=1)
    h = s * n ** -0.2
    grid = np.array([x.min() + k * (x.max() - x.min()) / 199 for k in range(200)])
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    tallest = max(r["count"] for r in dist.histogram(p).where(F.col("column_name") == "v").collect())
    y = dens * tallest / dens.max()
    assert np.allclose([r["density"] for r in curve], dens, rtol=1e-9)
    assert np.allclose([r["y"] for r in curve], y, rtol=1e-9)
    approx = dist.approx_kde_curve(p).where(F.col("column_name") == "v").orderBy("k").collect()
    assert max(abs(a["y"] - b) for a, b in zip(approx, y)) <= 0.01 * tallest
    assert [a["x"] for a in approx] == [c["x"] for c in curve]


def test_box_stats(skewed):
    p, x = skewed
    row = dist.box_stats(p).where(F.col("column_name") == "v").first()
    q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert row["q1"] == pytest.approx(q1) and row["q3"] == pytest.approx(q3) and row["median"] == pytest.approx(med)
    assert row["lower_whisker"] == pytest.approx(x[x >= lo].min())
    assert row["upper_whisker"] == pytest.approx(x[x <= hi].max())
    assert row["outlier_count"] == int(((x < lo) | (x > hi)).sum())


def test_class_distribution_marks_rarest(spark):
    rows = [(0,)] * 80 + [(1,)] * 15 + [(2,)] * 5 + [(None,)] * 3
    p = TableProfile(spark.createDataFrame(rows, "t int"), "t")
    got = {r["class_value"]: (r["count"], r["pct"], r["is_rarest"]) for r in dist.class_distribution(p, "t").collect()}
    assert got == {"0": (80, 80.0, False), "1": (15, 15.0, False), "2": (5, 5.0, True)}


def test_missing_severity_bands(spark):
    rows = [(None if i < 30 else 1.0, None if i < 10 else "a", 1) for i in range(100)]
    p = TableProfile(spark.createDataFrame(rows, "a double, b string, c int"))
    got = {r["column_name"]: r["band"] for r in dist.missing_severity(p).collect()}
    assert got == {"a": "high", "b": "medium"}


def test_shapiro_rejection_rate_on_normal_samples():
    rng = np.random.default_rng(99)
    for n in (8, 11, 12, 50, 500):
        rejected = sum(shapiro_wilk(np.sort(rng.normal(size=n)))[1] <= 0.05 for _ in range(400))
        assert 0.02 <= rejected / 400 <= 0.09


def test_shapiro_on_skewed_and_constant_samples():
    rng = np.random.default_rng(1)
    w, p = shapiro_wilk(np.sort(rng.exponential(size=200)))
    assert p < 1e-6 and 0 < w < 1
    assert shapiro_wilk(np.ones(20)) == (None, None)
    assert shapiro_wilk(np.arange(7.0)) == (None, None)


def test_normality_verdict_uses_sample_of_first_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(i, float(v)) for i, v in enumerate(rng.normal(size=800))] + [(900, 1.0)] * 3
    p = TableProfile(spark.createDataFrame(rows, "id bigint, v double"))
    sw = norm.normality_shapiro(p, "id").where(F.col("column_name") == "v").first()
    first = np.sort(np.array([v for _i, v in rows[:500]]))
    w, pv = shapiro_wilk(first)
    assert sw["n_used"] == 500 and sw["w"] == pytest.approx(w) and sw["p_value"] == pytest.approx(round(pv, 6))
    k2 = norm.normality_k2(p).where(F.col("column_name") == "v").first()
    assert k2["n"] == 803 and k2["k2"] >= 0 and k2["is_normal"] is (k2["p_value"] > 0.05)
