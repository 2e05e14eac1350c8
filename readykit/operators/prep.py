"""Preprocessing transforms: fit on one table, apply to any other.

Fitting aggregates the training table on the cluster and brings back only
a few numbers per feature (a median, two bounds, a lambda ...).  Those
``Fitted`` parameters can be saved as JSON and applied later as plain
column expressions, so applying never refits and stays inside whole-stage
code generation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readykit.functions.columns import col
from readykit.functions.missing import normalize_missing
from readykit.operators.profile import TableProfile

INF = float("inf")


@dataclass
class Fitted:
    """Fitted parameters of one transform: ``params[feature][name] = value``."""

    kind: str
    params: dict[str, dict[str, float | None]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"kind": self.kind, "params": self.params}, allow_nan=True)

    @classmethod
    def from_json(cls, text: str) -> "Fitted":
        data = json.loads(text)
        return cls(data["kind"], data["params"])

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Apply to ``df``: the kept columns, then every fitted feature as a double."""
        exprs = [col(k) for k in keep]
        for name, p in self.params.items():
            exprs.append(_APPLY[self.kind](col(name).cast("double"), p).alias(name))
        return normalize_missing(df).select(*exprs)


def _lit(v):
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def _apply_fill(x: Column, p) -> Column:
    return x if p["fill"] is None else F.coalesce(x, _lit(p["fill"]))


def _apply_clip(x: Column, p) -> Column:
    if p["lo"] is None or p["hi"] is None:
        return x
    return F.when(x < _lit(p["lo"]), _lit(p["lo"])).when(x > _lit(p["hi"]), _lit(p["hi"])).otherwise(x)


def _apply_log(x: Column, p) -> Column:
    return x if p["shift"] is None else F.log1p(x - _lit(p["shift"]))


def _apply_sqrt(x: Column, p) -> Column:
    return x if p["shift"] is None else F.sqrt(x - _lit(p["shift"]))


def _power(v: Column, lam: float) -> Column:
    """(v^lam - 1)/lam, or ln v when lam is 0."""
    if abs(lam) < 1e-12:
        return F.log(v)
    return (F.pow(v, F.lit(lam)) - 1) / F.lit(lam)


def _apply_boxcox(x: Column, p) -> Column:
    return x if p.get("lambda") is None else _power(x, p["lambda"])


def _apply_yeo_johnson(x: Column, p) -> Column:
    lam = p.get("lambda")
    if lam is None:
        return x
    return F.when(x >= 0, _power(1 + x, lam)).otherwise(-_power(1 - x, 2 - lam))


def _apply_standard(x: Column, p) -> Column:
    if p.get("unchanged"):
        return x
    if p["scale"] == 0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - _lit(p["center"])) / _lit(p["scale"])


def _apply_robust(x: Column, p) -> Column:
    if p["center"] is None:
        return x
    return (x - _lit(p["center"])) / _lit(p["scale"])


_APPLY = {
    "impute_median": _apply_fill,
    "impute_mean": _apply_fill,
    "winsorize": _apply_clip,
    "iqr_clip": _apply_clip,
    "log": _apply_log,
    "sqrt": _apply_sqrt,
    "boxcox": _apply_boxcox,
    "yeo_johnson": _apply_yeo_johnson,
    "scale_standard": _apply_standard,
    "scale_minmax": _apply_standard,
    "scale_robust": _apply_robust,
}


# ---------------------------------------------------------------- fitting
def _feature_profile(df: DataFrame, features: Sequence[str]) -> TableProfile:
    return TableProfile(df.select(*[col(f).cast("double").alias(f) for f in features]))


def _rows(frame: DataFrame) -> dict[str, dict]:
    return {r["column_name"]: r.asDict() for r in frame.collect()}


def fit_impute_median(df: DataFrame, features: Sequence[str]) -> Fitted:
    p = _feature_profile(df, features)
    q = _rows(p.quantiles([0.5], ["median"]))
    return Fitted("impute_median", {f: {"fill": q.get(f, {}).get("median")} for f in features})


def fit_impute_mean(df: DataFrame, features: Sequence[str]) -> Fitted:
    """Arithmetic mean of the present values; an infinity makes it infinite."""
    p = _feature_profile(df, features)
    facts = _rows(p.summary.select("column_name", "mean"))
    return Fitted("impute_mean", {f: {"fill": facts[f]["mean"]} for f in features})


def fit_winsorize(df: DataFrame, features: Sequence[str], lower: float = 0.05, upper: float = 0.95) -> Fitted:
    p = _feature_profile(df, features)
    q = _rows(p.quantiles([lower, upper], ["lo", "hi"]))
    return Fitted("winsorize", {f: {"lo": q.get(f, {}).get("lo"), "hi": q.get(f, {}).get("hi")} for f in features})


def fit_iqr_clip(df: DataFrame, features: Sequence[str]) -> Fitted:
    p = _feature_profile(df, features)
    q = _rows(p.quantiles([0.25, 0.75], ["q1", "q3"]))
    params = {}
    for f in features:
        r = q.get(f)
        if r is None or r["n"] < 4 or r["q3"] == r["q1"]:
            params[f] = {"lo": None, "hi": None}
        else:
            iqr = r["q3"] - r["q1"]
            params[f] = {"lo": r["q1"] - 1.5 * iqr, "hi": r["q3"] + 1.5 * iqr}
    return Fitted("iqr_clip", params)


def _fit_shift(df: DataFrame, features: Sequence[str], kind: str) -> Fitted:
    mins = df.agg(*[F.min(col(f).cast("double")).alias(f) for f in features]).first()
    return Fitted(kind, {f: {"shift": None if mins[f] is None else min(0.0, mins[f])} for f in features})


def fit_log(df: DataFrame, features: Sequence[str]) -> Fitted:
    """ln(1 + x - min(0, m)) with m the feature's minimum."""
    return _fit_shift(normalize_missing(df), features, "log")


def fit_sqrt(df: DataFrame, features: Sequence[str]) -> Fitted:
    """sqrt(x - min(0, m)) with m the feature's minimum."""
    return _fit_shift(normalize_missing(df), features, "sqrt")


LAMBDA_GRID = [round(-2.0 + 0.1 * i, 1) for i in range(41)]


def _powers(x: np.ndarray, lam: float, kind: str) -> tuple[np.ndarray, float]:
    """Values whose variance, divided by the second result, is that of the transformed x.

    Box-Cox leaves out the constant and divides at the end: Var((x^L - 1)/L) is
    Var(x^L)/L^2, which avoids cancellation for negative L.
    """
    if kind == "boxcox":
        return (np.log(x), 1.0) if lam == 0 else (x**lam, lam * lam)
    up, down = np.maximum(x, 0), np.maximum(-x, 0)
    above = np.log1p(up) if lam == 0 else ((1 + up) ** lam - 1) / lam
    below = np.log1p(down) if lam == 2 else ((1 + down) ** (2 - lam) - 1) / (2 - lam)
    return np.where(x >= 0, above, -below), 1.0


def _power_moments(numbers: DataFrame, kind: str) -> DataFrame:
    """Per column and lambda: n, sum of squared deviations of `_powers`, and sum of the Jacobian's logarithms.

    Each task folds its rows into one count, mean and sum of squares per column and
    lambda, so no value is repeated or shuffled.
    """
    names = numbers.columns

    def fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, jsum = np.zeros(len(names)), np.zeros(len(names))
        mean, ss = np.zeros((len(names), len(LAMBDA_GRID))), np.zeros((len(names), len(LAMBDA_GRID)))
        with np.errstate(over="ignore", invalid="ignore"):
            for frame in frames:
                for i in range(len(names)):
                    x = frame.iloc[:, i].dropna().to_numpy(dtype=float)
                    if not len(x):
                        continue
                    for j, lam in enumerate(LAMBDA_GRID):
                        y, _ = _powers(x, lam, kind)
                        away = y.mean() - mean[i, j]
                        ss[i, j] += ((y - y.mean()) ** 2).sum() + away**2 * n[i] * len(x) / (n[i] + len(x))
                        mean[i, j] += away * len(x) / (n[i] + len(x))
                    n[i] += len(x)
                    jsum[i] += (np.log(x) if kind == "boxcox" else np.sign(x) * np.log1p(np.abs(x))).sum()
        at, lam = np.repeat(np.arange(len(names)), len(LAMBDA_GRID)), np.tile(LAMBDA_GRID, len(names))
        out = pd.DataFrame({"at": at, "lam": lam, "n": n[at], "mean": mean.ravel(), "ss": ss.ravel(), "j": jsum[at]})
        yield out[out["n"] > 0]

    parts = numbers.mapInPandas(fold, "at int, lam double, n double, mean double, ss double, j double")
    merged = parts.groupBy("at", "lam").agg(  # one row per task and key
        F.sum("n").alias("n"), F.sum("j").alias("jsum"), F.sum("ss").alias("within"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("center"), F.collect_list(F.struct("n", "mean")).alias("means"))
    between = F.aggregate("means", F.lit(0.0), lambda total, m: total + m["n"] * (m["mean"] - F.col("center")) ** 2)
    return merged.select(F.element_at(F.lit(names), F.col("at") + 1).alias("column_name"), "lam", "n", "jsum", (F.col("within") + between).alias("ss"))


def _fit_power(df: DataFrame, features: Sequence[str], kind: str) -> Fitted:
    """Choose lambda on the fixed grid by maximum likelihood, per feature, in one pass over the rows."""
    p = _feature_profile(df, features)
    facts = _rows(p.summary.select("column_name", "n", "n_inf", "min"))
    eligible = [
        f for f in features
        if facts[f]["n"] > 0 and facts[f]["n_inf"] == 0 and (kind != "boxcox" or facts[f]["min"] > 0)
    ]
    params = {f: {"lambda": None} for f in features}
    if not eligible:
        return Fitted(kind, params)
    best: dict[str, float] = {}
    for r in sorted(_power_moments(p.df.select(*map(col, eligible)), kind).collect(), key=lambda r: (r["column_name"], r["lam"])):
        var = r["ss"] / r["n"] / _powers(np.ones(1), r["lam"], kind)[1]
        if not 0 < var < INF:
            continue
        llf = -(r["n"] / 2.0) * math.log(var) + (r["lam"] - 1) * r["jsum"]
        if llf > best.get(r["column_name"], -INF):
            best[r["column_name"]] = llf
            params[r["column_name"]] = {"lambda": r["lam"]}
    return Fitted(kind, params)


def fit_boxcox(df: DataFrame, features: Sequence[str]) -> Fitted:
    return _fit_power(df, features, "boxcox")


def fit_yeo_johnson(df: DataFrame, features: Sequence[str]) -> Fitted:
    return _fit_power(df, features, "yeo_johnson")


def fit_scale_standard(df: DataFrame, features: Sequence[str]) -> Fitted:
    p = _feature_profile(df, features)
    facts = _rows(p.summary.select("column_name", "n", "n_inf", "mean", "std", "min", "max"))
    params = {}
    for f in features:
        r = facts[f]
        if r["n_inf"] or r["n"] == 0:
            params[f] = {"unchanged": True, "center": None, "scale": None}
        elif r["min"] == r["max"] or r["std"] in (None, 0.0):
            params[f] = {"center": r["mean"], "scale": 0.0}
        else:
            params[f] = {"center": r["mean"], "scale": r["std"]}
    return Fitted("scale_standard", params)


def fit_scale_minmax(df: DataFrame, features: Sequence[str]) -> Fitted:
    p = _feature_profile(df, features)
    facts = _rows(p.summary.select("column_name", "n", "n_inf", "min", "max"))
    params = {}
    for f in features:
        r = facts[f]
        if r["n_inf"] or r["n"] == 0:
            params[f] = {"unchanged": True, "center": None, "scale": None}
        else:
            params[f] = {"center": r["min"], "scale": r["max"] - r["min"]}
    return Fitted("scale_minmax", params)


def fit_scale_robust(df: DataFrame, features: Sequence[str]) -> Fitted:
    p = _feature_profile(df, features)
    q = _rows(p.quantiles([0.25, 0.5, 0.75], ["q1", "median", "q3"]))
    params = {}
    for f in features:
        r = q.get(f)
        if r is None:
            params[f] = {"center": None, "scale": None}
        else:
            iqr = r["q3"] - r["q1"]
            params[f] = {"center": r["median"], "scale": iqr if iqr != 0 else 1.0}
    return Fitted("scale_robust", params)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with none of ``columns`` missing (NULL or NaN); infinity is a value."""
    clean = normalize_missing(df)
    return clean.dropna(subset=list(columns))


def class_weights(df: DataFrame, target: str) -> DataFrame:
    """(class, weight = N / (K * count)) over the labelled rows."""
    counts = df.where(col(target).isNotNull()).groupBy(col(target).alias("_class")).agg(
        F.count(F.lit(1)).alias("_cnt"))
    totals = counts.agg(F.sum("_cnt").alias("_N"), F.count(F.lit(1)).alias("_K"))
    return counts.crossJoin(totals).select(
        "_class", (F.col("_N") / (F.col("_K") * F.col("_cnt"))).alias("weight"))


def apply_class_weights(df: DataFrame, target: str, weights: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Attach each row's class weight (NULL for an unlabelled row)."""
    return df.join(weights, col(target).eqNullSafe(F.col("_class")), "left").select(
        *[col(k) for k in keep], "weight")
