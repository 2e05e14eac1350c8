"""Fit a seven-slot preprocessing plan on a training table and apply it.

Slots run in this order: missing values, outliers, skewness,
multicollinearity, scaling, imbalance, encoding.  Each step is fitted on
the training table as the earlier steps left it.  Steps that change which
rows exist (dropping incomplete rows, isolation-forest filtering,
rebalancing) act on training rows only; ``PreparedPlan.transform`` applies
the fitted column steps to any other table without refitting.

Steps that need complete feature vectors (isolation forest, SMOTE, PCA)
fill leftover gaps, and infinities, with the fitted medians.  Synthetic rows
take the columns that are not features, the key included, from their seed row;
rows without a label stay.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readykit.functions.columns import col
from readykit.functions.missing import normalize_missing
from readykit.operators import encoders as enc
from readykit.operators import isolation, linear, neighbors, prep
from readykit.session import cut_lineage

_FIT = {
    "median": prep.fit_impute_median,
    "mean": prep.fit_impute_mean,
    "winsorize": prep.fit_winsorize,
    "iqr_clip": prep.fit_iqr_clip,
    "log": prep.fit_log,
    "sqrt": prep.fit_sqrt,
    "boxcox": prep.fit_boxcox,
    "yeo_johnson": prep.fit_yeo_johnson,
    "standard": prep.fit_scale_standard,
    "robust": prep.fit_scale_robust,
    "minmax": prep.fit_scale_minmax,
}


@dataclass
class PreparedPlan:
    """The fitted column steps of a plan, in order, for tables other than the training one."""

    features: list[str]
    steps: list = field(default_factory=list)  # (kind, fitted object)

    def transform(self, df: DataFrame) -> DataFrame:
        out = normalize_missing(df)
        for kind, fitted in self.steps:
            out = _apply_step(out, kind, fitted, self.features)
        return out


def _replace(df: DataFrame, fitted: prep.Fitted, features: Sequence[str]) -> DataFrame:
    """Apply a fitted per-feature transform in place, keeping every other column."""
    out = df
    for name, p in fitted.params.items():
        out = out.withColumn(name, prep._APPLY[fitted.kind](col(name).cast("double"), p))
    return out


def _apply_step(df: DataFrame, kind: str, fitted, features: Sequence[str]) -> DataFrame:
    if kind == "columns":
        return _replace(df, fitted, features)
    if kind == "drop_columns":
        return df.drop(*fitted)
    if kind == "blank":
        return df.withColumns({name: F.lit(None).cast("double") for name in fitted}) if fitted else df
    if kind == "indicator":
        return df.withColumn(f"{fitted.column}_indicator", fitted.name_of_level())
    if kind == "pca":
        comps: linear.Components = fitted
        keep = [c for c in df.columns if c not in comps.features]
        return comps.scores(df, keep)
    if kind == "onehot":
        onehot: enc.OneHotLevels = fitted
        keep = [c for c in df.columns if c != onehot.column]
        return onehot.wide(df, keep)
    if kind == "ordinal":
        ordinal: enc.OrdinalLevels = fitted
        keep = [c for c in df.columns if c != ordinal.column]
        return ordinal.transform(df, keep).drop(ordinal.column)
    if kind == "target":
        te: enc.TargetEncoding = fitted
        keep = [c for c in df.columns if c != te.column]
        return te.transform(df, [*keep, te.column]).withColumnRenamed("encoding", f"{te.column}_encoded").drop(
            te.column)
    raise ValueError(f"unknown step {kind}")


def _filled(df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, dict[str, float]]:
    """Features with gaps, NaN and infinities replaced by the fitted medians (0 when a feature has none)."""
    finite = df
    for f in features:
        x = col(f).cast("double")
        finite = finite.withColumn(f, F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x))
    medians = prep.fit_impute_median(finite, features)
    fills = {f: (v["fill"] if v["fill"] is not None else 0.0) for f, v in medians.params.items()}
    return finite.fillna(fills), fills


def fit_plan(train: DataFrame, plan: Mapping[str, str], key: str, target: str | None,
             features: Sequence[str], categorical: Sequence[str] = (), seed: int = 42,
             ) -> tuple[DataFrame, PreparedPlan]:
    """(prepared training rows, fitted plan).  `readykit.plans.store` keeps fitted plans for later runs.

    ``features`` are the numeric feature columns; ``categorical`` are encoded
    by the encoding slot.  The target and key pass through unchanged.
    """
    features = list(features)
    fitted = PreparedPlan(features)
    df = normalize_missing(train)
    df = cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()))

    missing = plan.get("handle_missing", "none")
    if missing == "drop":
        df = prep.drop_missing(df, features)
    elif missing == "knn":
        others = [c for c in df.columns if c not in features]
        df = cut_lineage(neighbors.impute_knn(df, features, keep=others, key="_row").select(*df.columns))
        # A later table has no donors of its own: its gaps take the filled training table's medians.
        fitted.steps.append(("columns", prep.fit_impute_median(df, features)))
    elif missing in _FIT:
        step = _FIT[missing](df, features)
        fitted.steps.append(("columns", step))
        df = _replace(df, step, features)
        # A feature without any value here says nothing about later ones: it stays empty.
        if unknown := [f for f, p in step.params.items() if p["fill"] is None]:
            fitted.steps.append(("blank", unknown))

    outliers = plan.get("handle_outliers", "none")
    if outliers == "isolation_forest":
        filled, fills = _filled(df.withColumn("_given", F.struct(*[col(f) for f in features])), features)
        forest = isolation.fit_forest(filled, "_row", features, fills, seed=seed)
        usual = forest.score(filled, filled.columns).where(F.col("anomaly_score") <= isolation.THRESHOLD)
        given = {f: F.col("_given").getField(f) for f in features}
        df = cut_lineage(usual.withColumns(given).select(*[col(c) for c in df.columns]))  # every later step reads the rows again
    elif outliers in _FIT:
        step = _FIT[outliers](df, features)
        fitted.steps.append(("columns", step))
        df = _replace(df, step, features)

    skew = plan.get("handle_skewness", "none")
    if skew in _FIT:
        step = _FIT[skew](df, features)
        fitted.steps.append(("columns", step))
        df = _replace(df, step, features)

    collinear = plan.get("handle_multicollinearity", "none")
    if collinear == "drop_vif":
        verdict = linear.drop_vif(df, features).where(~F.col("kept")).collect()
        dropped = [r["column_name"] for r in verdict]
        fitted.steps.append(("drop_columns", dropped))
        df = df.drop(*dropped)
        features = [f for f in features if f not in dropped]
        fitted.features = features
    elif collinear == "pca":
        filled, fills = _filled(df, features)
        comps = linear.fit_pca(filled, features, fills)
        fitted.steps.append(("pca", comps))
        df = comps.scores(df, [c for c in df.columns if c not in features])
        features = [f"pc{i + 1}" for i in range(comps.loadings.shape[0])]

    scaling = plan.get("scaling", "standard")
    if scaling in _FIT:
        step = _FIT[scaling](df, features)
        fitted.steps.append(("columns", step))
        df = _replace(df, step, features)

    imbalance = plan.get("handle_imbalance", "none")
    if target is not None and imbalance == "class_weight":
        df = prep.apply_class_weights(df, target, prep.class_weights(df, target), df.columns)
    elif target is not None and imbalance == "undersample":
        df = enc.undersample(df, target, "_row", seed)
    elif target is not None and imbalance == "smote":
        filled = cut_lineage(_filled(df, features)[0])
        others = [c for c in df.columns if c not in features and c not in ("_row", target)]
        grown = neighbors.smote(filled, "_row", target, features, seed=seed, carry=others)
        unlabelled = filled.where(col(target).isNull()).withColumn("is_synthetic", F.lit(False))
        df = cut_lineage(grown.unionByName(unlabelled.select(*[col(c).cast(grown.schema[c].dataType) for c in grown.columns])))

    encoding = plan.get("encoding", "onehot")
    for column in categorical:
        if column not in df.columns:
            continue
        if encoding == "onehot":
            step = enc.fit_onehot(df, column)
            fitted.steps.append(("onehot", step))
        elif encoding == "ordinal":
            step = enc.fit_ordinal(df, column)
            fitted.steps.append(("ordinal", step))
        elif encoding == "target" and target is not None:
            step = enc.fit_target_encoding(df, column, target)
            fitted.steps.append(("target", step))
        else:
            continue
        df = _apply_step(df, fitted.steps[-1][0], step, features)
    return df.drop("_row"), fitted
