"""Pair counts and Cramér's V against brute force on columns with gaps.  The rows are made up for the test."""

import random
from collections import Counter
from math import floor, sqrt

import pytest

from readykit.operators.deep import association_matrix, pair_density
from readykit.operators.profile import TableProfile


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    gap = lambda value: None if rng.random() < 0.3 else value
    return [(gap(rng.choice([float("nan"), rng.gauss(0, 1), rng.gauss(5, 2)])), gap(rng.random()), gap(rng.choice("xyz")), gap(rng.random() < 0.5))
            for _ in range(400)]


@pytest.fixture(scope="module")
def profile(spark, rows):
    return TableProfile(spark.createDataFrame(rows, "a double, b double, s string, t boolean"))


def bins(values, count=10):
    present = [v for v in values if v is not None and v == v]
    lo, hi = min(present), max(present)
    return [None if v is None or v != v else min(count, floor(count * (v - lo) / (hi - lo)) + 1) for v in values]


def test_pair_density_counts_rows_with_both_values(profile, rows):
    a, b = bins([r[0] for r in rows]), bins([r[1] for r in rows])
    expected = Counter((x, y) for x, y in zip(a, b) if x and y)
    got = {(r["col_a"], r["bin_a"], r["bin_b"]): r["count"] for r in pair_density(profile).collect()}
    assert got == {("a", x, y): n for (x, y), n in expected.items()} | {("b", y, x): n for (x, y), n in expected.items()}


def test_association_leaves_out_rows_with_a_gap(profile, rows):
    columns = {"a": bins([r[0] for r in rows]), "b": bins([r[1] for r in rows]), "s": [r[2] for r in rows], "t": [r[3] for r in rows]}
    got = {(r["col_a"], r["col_b"]): r["value"] for r in association_matrix(profile).collect() if r["method"] == "cramers_v"}
    assert len(got) == 10
    for (x, y), value in got.items():
        cells = Counter((p, q) for p, q in zip(columns[x], columns[y]) if p is not None and q is not None)
        left, right = Counter(), Counter()
        for (p, q), n in cells.items():
            left[p] += n
            right[q] += n
        total = sum(cells.values())
        chi2 = total * (sum(n * n / (left[p] * right[q]) for (p, q), n in cells.items()) - 1)
        assert value == pytest.approx(sqrt(chi2 / (total * (min(len(left), len(right)) - 1))), abs=6e-4)
