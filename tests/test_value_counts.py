"""Counting long texts by short keys, and quantiles of values that lie close together."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from readykit.functions.columns import WHOLE_TEXT
from readykit.operators import distributions, profile
from readykit.operators.deep import describe_extended
from readykit.operators.profile import TableProfile
from readykit.operators.ranks import exact_quantiles
from readykit.plans.verdict import quality_flags

HEAD = "the same beginning of every long text here, "  # longer than the readable part of a key


def _texts():
    long = [HEAD + "x" * n + end for n, end in [(60, "b"), (60, "a"), (50, "é"), (70, ""), (45, "z"), (61, "q"), (3000, "")]]
    at_limit = ["y" * (WHOLE_TEXT - 1), "y" * WHOLE_TEXT, "y" * (WHOLE_TEXT + 1)]
    return long[:1] * 4 + long[1:] * 2 + at_limit * 2 + [HEAD[:20]] * 2 + ["", "", None]


def test_top_values_of_long_texts(spark):
    texts = _texts()
    df = spark.createDataFrame([(t, [t or "none"]) for t in texts], "t string, l array<string>")
    p = TableProfile(df)
    got = {(r["column_name"], r["rank"]): (r["value"], r["count"]) for r in profile.top_values(p).collect()}
    counts = Counter(t for t in texts if t is not None)
    expected = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:5]
    assert [got["t", k] for k in range(1, 6)] == expected
    assert got["l", 1] == (f'["{expected[0][0]}"]', 4)
    distinct = {r["column_name"]: r["n_unique"] for r in profile.column_distinct(p).collect()}
    assert distinct["t"] == len(counts)
    lengths = [len(t) for t in texts if t is not None]
    row = describe_extended(p).where("column_name = 't'").first()
    assert (row["min_len"], row["max_len"]) == (min(lengths), max(lengths))
    assert row["mean_len"] == pytest.approx(np.mean(lengths))


def test_no_long_text_is_stored(spark):
    df = spark.createDataFrame([(t,) for t in _texts()], "t string")
    assert TableProfile(df).freq.agg(F.max(F.length("s"))).first()[0] <= 96


def test_classes_keep_their_whole_names(spark):
    texts = _texts()
    p = TableProfile(spark.createDataFrame([(t,) for t in texts], "t string"), "t")
    got = {r["class_value"]: r["count"] for r in distributions.class_distribution(p, "t").collect()}
    assert got == dict(Counter(t for t in texts if t is not None))


@pytest.mark.parametrize("sorted_values", [1, 7, 1_000_000])
def test_quantiles_of_large_close_values(spark, sorted_values):
    rng = np.random.default_rng(5)
    columns = {
        "times": 1.7e15 + rng.integers(0, 10**6, 500).astype(float),
        "crowded": np.concatenate([1e12 + rng.random(300) * 1e-2, [1e12 + 1e8] * 3]),
        "signs": np.concatenate([rng.normal(0, 1e-3, 200), [0.0] * 40, [-np.inf, np.inf, 1e308, -1e308]]),
        "constant": np.full(9, 3.5),
    }
    rows = [(name, float(v)) for name, values in columns.items() for v in values]
    freq = spark.createDataFrame(rows, "k string, x double").groupBy("k", "x").agg(F.count("x").alias("c")).cache()
    probs = [0.0, 0.25, 0.5, 0.9]
    found = exact_quantiles(freq, ["k"], probs, list("abcd"), sorted_values=sorted_values).collect()
    got = {r["k"]: [r[c] for c in "abcd"] for r in found}
    assert got.keys() == columns.keys()
    for name, values in columns.items():
        ordered = np.sort(values)
        for value, prob in zip(got[name], probs):
            at = prob * (len(ordered) - 1)
            low = int(at)
            expected = ordered[low] if at == low else ordered[low] + (at - low) * (ordered[low + 1] - ordered[low])
            assert value == pytest.approx(expected, rel=1e-15, abs=1e-18), name


def test_flags_are_judged_without_rendering_numbers_and_times(spark):
    start = datetime(2026, 1, 1)
    rows = [(i, None if i % 9 == 0 else float(i % 40) ** 3, [0.0, -0.0, float("nan"), 2.5][i % 4], f"name {i}",
             None if i == 5 else start + timedelta(seconds=i)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, cube double, few double, name string, at timestamp")
    whole, lean = TableProfile(df), TableProfile(df, texts=False)
    assert quality_flags(lean).collect() == quality_flags(whole).collect()
    facts = [{r["column_name"]: r for r in p.types.drop("mean_length").collect()} for p in (lean, whole)]
    for name in ("id", "cube", "few", "name"):
        for got, expected in zip(facts[0][name], facts[1][name]):  # sums may differ in their last digits
            assert got == (pytest.approx(expected, rel=1e-9) if isinstance(expected, float) else expected)
    assert facts[0]["few"]["n_unique"] == 2
    assert facts[0]["at"]["n_missing"] == 1
    assert lean.quartiles.orderBy("column_name").collect() == whole.quartiles.orderBy("column_name").collect()
    assert lean.freq.where("column_name = 'at'").count() == 2  # present and missing, however many times differ
    assert lean.freq.where("column_name = 'cube' and s <> ''").isEmpty()
