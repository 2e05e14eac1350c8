"""Decisions that need a small dense matrix: variance inflation factors and
principal components.

Spark computes the p x p correlation matrix (co-moments folded per
partition, see ``readykit.operators.correlation``); only that matrix, whose
size is bounded by the number of features, reaches the driver, where NumPy
inverts or diagonalises it.  Applying the result (dropping columns,
projecting rows) is again plain column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readykit.functions.columns import col
from readykit.operators.correlation import pair_moments

VIF_LIMIT = 10.0
VARIANCE_KEPT = 0.95
_SINGULAR = 1e-10


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(r, constant): Pearson matrix of ``features`` over ``df`` and which features are constant."""
    idx = {c: i for i, c in enumerate(features)}
    p = len(features)
    r = np.full((p, p), np.nan)
    constant = np.zeros(p, dtype=bool)
    for row in pair_moments(df, features).collect():
        a, b = idx[row["col_a"]], idx[row["col_b"]]
        if a == b:
            constant[a] = bool(row["constant_a"]) or row["M2A"] == 0
        if row["M2A"] and row["M2B"]:
            r[a, b] = row["C"] / np.sqrt(row["M2A"] * row["M2B"])
    np.fill_diagonal(r, 1.0)
    return np.clip(r, -1.0, 1.0), constant


def variance_inflation(r: np.ndarray) -> np.ndarray:
    """Diagonal of the inverse correlation matrix; infinite for features in an
    exact linear dependency."""
    vals, vecs = np.linalg.eigh(r)
    scale = max(abs(vals).max(), 1.0)
    null = vals <= _SINGULAR * scale
    vif = np.full(r.shape[0], np.nan)
    if null.any():
        involved = (np.abs(vecs[:, null]) > 1e-8).any(axis=1)
        keep = vals > _SINGULAR * scale
        inv_diag = (vecs[:, keep] ** 2 / vals[keep]).sum(axis=1)
        vif = np.where(involved, np.inf, inv_diag)
    else:
        vif = np.diag(np.linalg.inv(r))
    return vif


def drop_vif(df: DataFrame, features: Sequence[str], limit: float = VIF_LIMIT) -> DataFrame:
    """(column_name, kept, drop_round, vif_at_drop) per feature.

    Rows with every feature present are used.  Constant features are kept
    and take no part.  Each round drops the feature with the largest VIF
    while it exceeds ``limit``; a tie drops the later feature.
    """
    features = list(features)
    complete = df.select(*[col(c).cast("double").alias(c) for c in features]).where(_no_nan(features)).dropna()
    r, constant = correlation_matrix(complete, features)
    # a feature whose correlations are undefined (an infinite value) takes no part, like a constant one
    p = len(features)
    undefined = np.array([p > 1 and bool(np.isnan(np.delete(r[i], i)).all()) for i in range(p)])
    active = [i for i in range(len(features)) if not constant[i] and not undefined[i]]
    dropped: dict[int, tuple[int, float]] = {}
    round_no = 0
    while len(active) >= 2:
        sub = np.nan_to_num(r[np.ix_(active, active)])
        vif = variance_inflation(sub)
        worst = max(vif)
        if not worst > limit:
            break
        # the later feature wins a tie
        pick = max(j for j, v in enumerate(vif) if v == worst)
        round_no += 1
        dropped[active[pick]] = (round_no, float(worst))
        active.pop(pick)
    rows = [
        (name, i not in dropped, dropped[i][0] if i in dropped else None, dropped[i][1] if i in dropped else None)
        for i, name in enumerate(features)
    ]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, kept boolean, drop_round int, vif_at_drop double")


def _no_nan(features: Sequence[str]):
    cond = F.lit(True)
    for c in features:
        cond = cond & ~F.isnan(col(c))
    return cond


@dataclass
class Components:
    """Principal components of standardised features."""

    features: list[str]
    means: list[float]
    stds: list[float]
    fills: list[float]
    loadings: np.ndarray  # k x p
    explained: list[float]

    def frame(self, spark) -> DataFrame:
        rows = [
            (k + 1, name, float(self.loadings[k, j]), float(self.explained[k]))
            for k in range(self.loadings.shape[0]) for j, name in enumerate(self.features)
        ]
        return spark.createDataFrame(rows, "component int, column_name string, loading double, explained_ratio double")

    def scores(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Project rows on the components (missing values take the fitted fill)."""
        z = [
            (F.coalesce(col(c).cast("double"), F.lit(f)) - F.lit(m)) / F.lit(s)
            for c, f, m, s in zip(self.features, self.fills, self.means, self.stds)
        ]
        comps = []
        for k in range(self.loadings.shape[0]):
            expr = F.lit(0.0)
            for j, zj in enumerate(z):
                expr = expr + F.lit(float(self.loadings[k, j])) * zj
            comps.append(expr.alias(f"pc{k + 1}"))
        return df.select(*[col(c) for c in keep], *comps)


def fit_pca(df: DataFrame, features: Sequence[str], fills: dict[str, float], variance: float = VARIANCE_KEPT) -> Components:
    """Fewest components of the correlation matrix of the median-filled
    features whose explained ratios reach ``variance``."""
    features = list(features)
    filled = df.select(*[F.coalesce(col(c).cast("double"), F.lit(fills[c])).alias(c) for c in features])
    stats = filled.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
                       *[F.stddev_samp(c).alias(f"s_{i}") for i, c in enumerate(features)]).first()
    means = [stats[f"m_{i}"] for i in range(len(features))]
    stds = [stats[f"s_{i}"] or 1.0 for i in range(len(features))]
    r, _constant = correlation_matrix(filled, features)
    r = np.nan_to_num(r)
    vals, vecs = np.linalg.eigh(r)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    ratios = vals / vals.sum()
    k = int(np.searchsorted(np.cumsum(ratios), variance - 1e-12) + 1)
    k = min(k, len(features))
    loadings = vecs[:, :k].T.copy()
    for i in range(k):
        j = int(np.argmax(np.abs(loadings[i])))
        if loadings[i, j] < 0:
            loadings[i] = -loadings[i]
    return Components(features, means, stds, [fills[c] for c in features], loadings, list(ratios[:k]))
