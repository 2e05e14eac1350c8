"""Counts and moments taken without a frequency table, and quantiles next to infinities."""

from __future__ import annotations

import pytest

from readykit.operators.profile import TableProfile
from readykit.operators.ranks import exact_quantiles

INF = float("inf")


def test_direct_summary_equals_the_facts(spark):
    rows = [(1, 2.5, "a", 7.0), (2, float("nan"), None, INF), (2, 2.5, "a", 1.0), (None, -9.0, "b", None), (5, 1e6, "", 3.0)]
    p = TableProfile(spark.createDataFrame(rows, "i long, x double, s string, y double"))
    direct = p.summary
    assert "freq" not in vars(p)
    found = {r["column_name"]: r.asDict() for r in direct.collect()}
    facts = {r["column_name"]: r.asDict() for r in p.facts.select(direct.columns).collect()}
    assert found.keys() == facts.keys() == {"i", "x", "s", "y"}
    for name, row in found.items():
        assert row == {k: pytest.approx(v) if isinstance(v, float) else v for k, v in facts[name].items()}


def test_quantiles_between_an_infinity_and_a_number(spark):
    freq = spark.createDataFrame([("v", -INF, 1), ("v", 1.0, 1), ("v", 2.0, 1), ("v", 4.0, 1)], "column_name string, x double, c long")
    got = exact_quantiles(freq, ["column_name"], [0.25, 0.5, 1.0], ["low", "middle", "high"]).first()
    assert (got["low"], got["middle"], got["high"]) == (-INF, 1.5, 4.0)
