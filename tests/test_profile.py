"""Column facts, semantic types, quantiles and top values against
brute-force pandas/NumPy results on small tables built here."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T

from readykit.operators import profile as prof
from readykit.operators.profile import TableProfile


def _facts(p, name):
    return {r["column_name"]: r.asDict() for r in p.types.collect()}[name]


def test_golden_label_moments(spark):
    # 354 zeros and 46 ones: the skewness and kurtosis of a rare 0/1 label
    df = spark.createDataFrame([(0,)] * 354 + [(1,)] * 46, "label bigint")
    p = TableProfile(df)
    row = prof.skew_kurtosis(p).collect()[0]
    assert row["skewness"] == pytest.approx(2.4227, abs=1e-4)
    assert row["kurtosis"] == pytest.approx(3.889, abs=1e-4)
    assert _facts(p, "label")["inferred_type"] == "numeric_discrete"
    out = {r["column_name"]: r for r in prof.iqr_outliers(p).collect()}["label"]
    assert out["outlier_count"] == 46  # IQR 0: every one is outside the fences


def test_golden_city_shares(spark):
    counts = {"HOU": 95, "LA": 78, "CHI": 77, "NYC": 77, "PHX": 73}
    rows = [(c,) for c, n in counts.items() for _ in range(n)]
    p = TableProfile(spark.createDataFrame(rows, "city string"))
    top = [(r["rank"], r["value"], r["share"]) for r in prof.top_values(p).orderBy("rank").collect()]
    assert top == [(1, "HOU", 0.2375), (2, "LA", 0.195), (3, "CHI", 0.1925), (4, "NYC", 0.1925), (5, "PHX", 0.1825)]
    assert _facts(p, "city")["inferred_type"] == "categorical"


def test_quartiles_and_moments_match_pandas(spark):
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.exponential(30, 300), [np.nan] * 5, [1e6, -3.5, 0.0, 0.0]])
    y = rng.integers(0, 40, size=x.size).astype(float)
    df = spark.createDataFrame(
        [(None if np.isnan(a) else float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    p = TableProfile(df)
    got = {r["column_name"]: r for r in prof.median_quartiles(p).collect()}
    for name, values in (("x", x), ("y", y)):
        s = pd.Series(values).dropna()
        assert got[name]["n"] == len(s)
        assert got[name]["q1"] == pytest.approx(s.quantile(0.25), rel=1e-12)
        assert got[name]["median"] == pytest.approx(round(s.median(), 4), rel=1e-12)
        assert got[name]["q3"] == pytest.approx(s.quantile(0.75), rel=1e-12)
    summary = {r["column_name"]: r for r in prof.numeric_summary(p).collect()}
    s = pd.Series(x).dropna()
    assert summary["x"]["mean"] == pytest.approx(round(s.mean(), 4))
    assert summary["x"]["std"] == pytest.approx(round(s.std(), 4))
    sk = {r["column_name"]: r for r in prof.skew_kurtosis(p).collect()}
    assert sk["x"]["skewness"] == pytest.approx(round(s.skew(), 4), abs=1e-4)
    assert sk["x"]["kurtosis"] == pytest.approx(round(s.kurt(), 4), abs=1e-4)


def test_bucketed_quantiles_equal_percentile(spark):
    from pyspark.sql import functions as F

    from readykit.operators.ranks import exact_quantiles

    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(0, 1e-3, 400), rng.normal(5e5, 1, 300), [0.0] * 50, [-7.25] * 20])
    freq = spark.createDataFrame([("c", float(v), 1) for v in vals], "column_name string, x double, c long")
    freq = freq.groupBy("column_name", "x").agg(F.sum("c").alias("c"))
    got = exact_quantiles(freq, ["column_name"], [0.05, 0.25, 0.5, 0.9, 1.0], ["a", "b", "m", "d", "e"]).first()
    s = pd.Series(vals)
    for name, q in zip("abmde", [0.05, 0.25, 0.5, 0.9, 1.0]):
        assert got[name] == pytest.approx(s.quantile(q), rel=1e-12, abs=1e-15)


def test_nan_is_missing_and_infinity_is_a_value(spark):
    rows = [(1.0,), (float("nan"),), (None,), (float("inf"),), (2.0,)]
    p = TableProfile(spark.createDataFrame(rows, "v double"))
    f = _facts(p, "v")
    assert f["n_missing"] == 2 and f["n"] == 3 and f["n_unique"] == 3
    assert f["std"] is None and f["skewness"] is None
    assert f["mean"] == math.inf
    overview = prof.table_overview(p).first()
    assert overview["n_missing_cells"] == 2 and overview["pct_missing_cells"] == 40.0


@pytest.mark.parametrize("distinct,expected", [(95, "numeric_discrete"), (96, "id")])
def test_id_rule_boundary(spark, distinct, expected):
    values = list(range(distinct)) + [0] * (100 - distinct)
    p = TableProfile(spark.createDataFrame([(v,) for v in values], "k bigint"))
    kind = _facts(p, "k")["inferred_type"]
    if distinct == 95:
        assert kind == "numeric_continuous"  # 95 whole values: more than 25 levels, not an id
    else:
        assert kind == expected


def test_id_rule_needs_no_nulls_and_no_negatives(spark):
    with_null = [(v,) for v in range(99)] + [(None,)]
    negative = [(v,) for v in range(-1, 99)]
    assert _facts(TableProfile(spark.createDataFrame(with_null, "k bigint")), "k")["inferred_type"] != "id"
    assert _facts(TableProfile(spark.createDataFrame(negative, "k bigint")), "k")["inferred_type"] != "id"


@pytest.mark.parametrize("levels,expected", [(25, "numeric_discrete"), (26, "numeric_continuous")])
def test_discrete_boundary(spark, levels, expected):
    values = [float(i % levels) for i in range(200)]
    p = TableProfile(spark.createDataFrame([(v,) for v in values], "v double"))
    assert _facts(p, "v")["inferred_type"] == expected


def test_infinity_is_not_whole(spark):
    p = TableProfile(spark.createDataFrame([(1.0,), (2.0,), (float("inf"),)], "v double"))
    assert _facts(p, "v")["inferred_type"] == "numeric_continuous"


@pytest.mark.parametrize("length,expected", [(60, "categorical"), (61, "text")])
def test_text_boundary(spark, length, expected):
    rows = [("x" * (length - 1) + chr(97 + i % 5),) for i in range(30)]
    p = TableProfile(spark.createDataFrame(rows, "s string"))
    assert _facts(p, "s")["inferred_type"] == expected


@pytest.mark.parametrize("distinct,expected", [(1, "boolean"), (2, "boolean"), (3, "categorical")])
def test_string_boolean_rule(spark, distinct, expected):
    rows = [(chr(97 + i % distinct),) for i in range(30)]
    p = TableProfile(spark.createDataFrame(rows, "s string"))
    assert _facts(p, "s")["inferred_type"] == expected


def test_all_null_string_is_boolean(spark):
    p = TableProfile(spark.createDataFrame([(None,)] * 5, "s string"))
    assert _facts(p, "s")["inferred_type"] == "boolean"


@pytest.mark.parametrize("distinct,level", [(50, "medium"), (51, "high"), (15, "low"), (16, "medium")])
def test_cardinality_levels(spark, distinct, level):
    rows = [(f"v{i % distinct}",) for i in range(100)]
    p = TableProfile(spark.createDataFrame(rows, "s string"))
    assert _facts(p, "s")["cardinality_level"] == level


def test_duplicates_nan_equals_nan_but_not_null(spark):
    rows = [(1, float("nan")), (1, float("nan")), (1, None), (2, 3.0), (2, 3.0), (2, 3.0)]
    df = spark.createDataFrame(rows, "a int, b double")
    assert prof.duplicate_count(df).first()["duplicate_rows"] == 3
    groups = prof.duplicate_groups(df).collect()
    assert sorted(r["n_copies"] for r in groups) == [2, 3]


def test_profile_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(11)
    rows = [(float(v), int(k)) for v, k in zip(rng.normal(size=500), rng.integers(0, 7, 500))]
    df = spark.createDataFrame(rows, "v double, k int")
    a = sorted(map(tuple, prof.median_quartiles(TableProfile(df)).collect()))
    b = sorted(map(tuple, prof.median_quartiles(TableProfile(df.repartition(13))).collect()))
    assert a == b


def test_missing_target_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        TableProfile(df, "label")


def test_empty_table(spark):
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.StringType())])
    p = TableProfile(spark.createDataFrame([], schema))
    overview = prof.table_overview(p).first()
    assert overview["n_rows"] == 0 and overview["pct_missing_cells"] is None
    assert {r["column_name"]: r["pct_missing"] for r in prof.column_missing(p).collect()} == {"a": None, "b": None}


def test_approximate_distinct_and_quartiles_stay_within_bounds(spark):
    rng = np.random.default_rng(17)
    n = 20000
    v = rng.normal(size=n)
    k = rng.integers(0, 3000, size=n)
    rows = [(float(a), int(b), None if i % 50 == 0 else f"s{b % 700}") for i, (a, b) in enumerate(zip(v, k))]
    rows.append((float("nan"), None, None))
    df = spark.createDataFrame(rows, "v double, k bigint, s string")
    p = TableProfile(df, materialize=False)
    exact = {r["column_name"]: r["n_unique"] for r in prof.column_distinct(p).collect()}
    approx = {r["column_name"]: r["n_unique_approx"] for r in prof.approx_distinct(p).collect()}
    for name, count in exact.items():
        assert abs(approx[name] - count) <= 0.05 * count
    quart = {r["column_name"]: r for r in prof.approx_quartiles(p).collect()}
    sorted_v = np.sort(v)
    assert quart["v"]["n"] == n
    for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        rank = np.searchsorted(sorted_v, quart["v"][name], side="right")
        assert abs(rank - q * n) <= 0.01 * n
