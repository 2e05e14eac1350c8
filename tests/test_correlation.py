"""Pairwise correlations against NumPy/pandas on pairwise-complete rows."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from readykit.operators import correlation as corr


def _table(spark):
    rng = np.random.default_rng(5)
    n = 300
    a = rng.normal(size=n)
    b = 0.9 * a + rng.normal(scale=0.3, size=n)
    c = rng.exponential(size=n) * 1e6 + 1e9  # large offset, small spread
    a[::17] = np.nan
    b[::23] = np.nan
    rows = [(float(x), float(y), float(z), 4.0) for x, y, z in zip(a, b, c)]
    rows = [tuple(None if isinstance(v, float) and np.isnan(v) else v for v in r) for r in rows]
    df = spark.createDataFrame(rows, "a double, b double, c double, flat double")
    return df, pd.DataFrame({"a": a, "b": b, "c": c, "flat": 4.0})


def test_pearson_matches_pandas_pairwise(spark):
    df, pdf = _table(spark)
    got = {(r["col_a"], r["col_b"]): r for r in corr.pearson_long(df.repartition(4), ["a", "b", "c", "flat"]).collect()}
    expected = pdf.corr(method="pearson")
    for x in "abc":
        for y in "abc":
            assert got[(x, y)]["r"] == pytest.approx(expected.loc[x, y], abs=1e-12)
    assert got[("a", "b")]["n_pairs"] == int((~pdf["a"].isna() & ~pdf["b"].isna()).sum())
    assert got[("flat", "a")]["r"] is None and got[("flat", "flat")]["r"] is None


def test_strong_pairs_round_first(spark):
    df, _pdf = _table(spark)
    pairs = {(r["col_a"], r["col_b"]) for r in corr.strong_pairs(df, ["a", "b", "c"]).collect()}
    assert pairs == {("a", "b"), ("b", "a")}


def test_multicollinearity_flag(spark):
    df, _pdf = _table(spark)
    row = corr.multicollinearity(df, ["a", "b", "c", "flat"]).first()
    assert row["n_columns"] == 4 and row["n_strong"] == 1 and row["has_multicollinearity"]
    one = corr.multicollinearity(df, ["a"]).first()
    assert not one["has_multicollinearity"]


def test_spearman_matches_pandas(spark):
    df, pdf = _table(spark)
    got = {(r["col_a"], r["col_b"]): r["r"] for r in corr.spearman_matrix(df, ["a", "b", "c"]).collect()}
    expected = pdf[["a", "b", "c"]].corr(method="spearman")
    for x in "abc":
        for y in "abc":
            assert got[(x, y)] == pytest.approx(round(expected.loc[x, y], 3), abs=1e-9)


def test_spearman_is_rank_invariant_with_ties(spark):
    rows = [(float(i % 7), float((i * 3) % 11)) for i in range(120)]
    df = spark.createDataFrame(rows, "u double, v double")
    cubed = df.selectExpr("u * u * u as u", "exp(v) as v")
    a = {(r["col_a"], r["col_b"]): r["r"] for r in corr.spearman_matrix(df, ["u", "v"]).collect()}
    b = {(r["col_a"], r["col_b"]): r["r"] for r in corr.spearman_matrix(cubed, ["u", "v"]).collect()}
    assert a == b
    pdf = pd.DataFrame(rows, columns=["u", "v"])
    assert a[("u", "v")] == pytest.approx(round(pdf.corr(method="spearman").loc["u", "v"], 3), abs=1e-9)


def test_missing_correlation_of_indicators(spark):
    rows = [(None if i % 3 == 0 else 1.0, None if i % 3 == 0 or i % 5 == 0 else "x", 1) for i in range(60)]
    df = spark.createDataFrame(rows, "p double, q string, full int")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in corr.missing_correlation(df, ["p"]).collect()}
    assert set(got) == {("p", "p"), ("p", "q"), ("q", "p"), ("q", "q")}
    ind = pd.DataFrame({"p": [i % 3 == 0 for i in range(60)], "q": [i % 3 == 0 or i % 5 == 0 for i in range(60)]})
    assert got[("p", "q")] == pytest.approx(round(ind.astype(float).corr().loc["p", "q"], 3))


@pytest.mark.parametrize("piece_cells", [60, 500_000])
def test_spearman_with_gaps_ties_and_frequent_values(spark, piece_cells):
    rng = np.random.default_rng(8)
    n = 700
    pdf = pd.DataFrame({
        "a": rng.normal(size=n), "b": rng.integers(0, 4, n).astype(float), "often": np.where(rng.random(n) < 0.6, 3.0, rng.normal(size=n)),
        "c": rng.exponential(size=n), "flat": 7.0, "none": np.nan, "zero": np.where(rng.random(n) < 0.5, -0.0, 0.0)})
    pdf["c"] += pdf["a"]
    for name, share in (("a", 0.3), ("b", 0.1), ("often", 0.5)):
        pdf.loc[rng.random(n) < share, name] = np.nan
    df = spark.createDataFrame(pdf).repartition(5)
    got = {(r["col_a"], r["col_b"]): (r["n_pairs"], r["r"]) for r in corr.spearman_matrix(df, list(pdf), piece_cells).collect()}
    assert len(got) == len(pdf.columns) ** 2
    for a in pdf:
        for b in pdf:
            both = pdf[a].notna() & pdf[b].notna()
            x, y = pdf.loc[both, a].rank(), pdf.loc[both, b].rank()
            pairs, r = got[a, b]
            assert pairs == both.sum()
            if pairs < 2 or x.nunique() < 2 or y.nunique() < 2:
                assert r is None
            else:
                assert r == pytest.approx(np.corrcoef(x, y)[0, 1], abs=0.00051)
    assert {r["r"] for r in corr.spearman_matrix(df.limit(0), ["a", "b"]).collect()} == {None}


def test_rank_correlation_sorts_in_small_pieces(spark, monkeypatch):
    pieces = []
    monkeypatch.setattr(corr, "cut_lineage", lambda df: pieces.append(df.localCheckpoint()) or pieces[-1])
    df = spark.range(120_000, numPartitions=8).selectExpr(*[f"cast(hash(id, {i}) as double) c{i}" for i in range(20)])
    assert corr.spearman_matrix(df, df.columns).count() == 400
    assert max(r["count"] for r in pieces[0].groupBy("piece").count().collect()) < 250_000  # 2.4 million cells in all


def test_counts_of_a_piece_take_little_memory():
    rng = np.random.default_rng(3)
    values = np.sort(rng.integers(0, 80_000, 100_000).astype(float))
    gaps = np.empty(len(values), object)
    gaps[:] = [np.flatnonzero(row) for row in rng.random((len(values), 40)) < 0.02]
    tracemalloc.start()
    total, seen = np.zeros(41, np.int64), []
    for rows, which, counts in corr._tied_counts(values, gaps, 40):
        assert counts[:, 0].tolist() == np.unique(values[rows], return_counts=True)[1].tolist()
        seen.append((rows.start, rows.stop))
        total += counts.sum(axis=0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total.tolist() == [len(values), *np.bincount(np.concatenate(gaps), minlength=40)]
    assert [stop for _, stop in seen] == [*[start for start, _ in seen[1:]], len(values)]
    assert peak < 10e6


def test_spearman_of_pieces_with_many_different_values(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"a": rng.normal(size=12_000)})
    pdf["b"] = (pdf["a"] + rng.normal(size=len(pdf))).round(3)
    pdf["c"] = pdf["b"] ** 3 + rng.normal(size=len(pdf))
    for name in pdf:
        pdf.loc[rng.random(len(pdf)) < 0.2, name] = np.nan
    got = {(r["col_a"], r["col_b"]): r["r"] for r in corr.spearman_matrix(spark.createDataFrame(pdf), list(pdf), 500_000).collect()}
    expected = pdf.corr(method="spearman")
    assert got == {(a, b): pytest.approx(expected.loc[a, b], abs=0.00051) for a in pdf for b in pdf}
