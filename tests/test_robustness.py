"""Rows that once broke a job: extreme values, long lines, small and complete tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from readykit.operators import correlation
from readykit.plans.apply import fit_plan
from readykit.sources import csv_export
from readykit.functions.lookup import join_lookup


@pytest.mark.parametrize("extreme", [1e8, float("inf")])
def test_extreme_value_outside_a_pair_leaves_its_correlation(spark, extreme):
    rng = np.random.default_rng(0)
    a = rng.normal(size=200)
    b = a + 0.5 * rng.normal(size=200)
    rows = [(float(x), float(y)) for x, y in zip(a, b)] + [(extreme, None)]
    r = correlation.pearson_long(spark.createDataFrame(rows, "a double, b double"), ["a", "b"])
    found = {(x["col_a"], x["col_b"]): x["r"] for x in r.collect()}
    assert found["a", "b"] == pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-9)


def test_line_with_many_quoted_fields_is_split(spark):
    fields = ['"a,b"', '"say ""hi"", then go"', '""', "", "plain"] * 10_000
    lines = spark.createDataFrame([("x.csv", 1, ",".join(fields))], "file_name string, line_no long, line string")
    got = csv_export.split_lines(lines).first()["fields"]
    assert got == ["a,b", 'say "hi", then go', "", "", "plain"] * 10_000


def test_plan_keeps_unlabelled_rows_and_fills_later_tables(spark):
    rng = np.random.default_rng(2)
    rows = [(i, float(rng.normal()) if i % 9 else None, float(rng.normal()), "xy"[i % 2],
             None if i % 20 == 0 else int(i % 10 == 1)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c string, y int")
    plan = {"handle_missing": "knn", "handle_imbalance": "smote", "encoding": "ordinal", "scaling": "standard"}
    prepared, fitted = fit_plan(df, plan, "id", "y", ["a", "b"], ["c"])
    out = prepared.toPandas()
    assert out["y"].isna().sum() == 10 and (out["y"] == 0).sum() == (out["y"] == 1).sum()
    assert out.notna().drop(columns="y").all().all()
    later = fitted.transform(df.withColumn("a", F.lit(None).cast("double"))).toPandas()
    assert later["a"].notna().all()


@pytest.mark.parametrize("limit", [0, 100])
def test_lookup_join_is_the_same_broadcast_or_spread(spark, limit):
    table = spark.createDataFrame([(1, "a")] * 50 + [(2, "b"), (None, "c")], "k int, v string")
    lookup = spark.createDataFrame([(1, 10), (3, 30)], "k int, w int")
    out = join_lookup(table, lookup, ["k"], broadcast_rows=limit)
    assert sorted(map(str, out.collect())) == sorted(map(str, table.join(lookup, "k", "left").collect()))
