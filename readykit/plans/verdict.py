"""From a profile to a decision: six quality flags, a score, an approach and
a seven-slot preprocessing plan.

Every rule is a column expression over one-row aggregates of the profile,
so a verdict is a small DataFrame built lazily on top of the distributed
profile.  The same expressions serve stored reports (see
``readykit.plans.saved``), which carry the flags already.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readykit.functions.columns import INTEGRAL, FLOATING, col, round_half_up
from readykit.operators import profile as prof
from readykit.operators.correlation import multicollinearity
from readykit.operators.profile import SEMANTIC_NUMERIC, TableProfile
from readykit.sources.tables import FLAG_COLUMNS, PLAN_SLOTS


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds; the defaults are the tool's documented behaviour."""

    missing_pct: float = 5.0  # table-wide missing cells, in percent
    skewness: float = 1.0
    imbalance_share: float = 0.20  # rarest class share of labelled rows
    correlation: float = 0.85
    regression_levels: int = 10  # numeric target with more distinct values is a regression target
    knn_min_rows: int = 500  # more rows than this: knn imputation, else median
    smote_min_rows: int = 200  # more rows than this: smote, else class weights


DEFAULTS = Thresholds()

# Score penalties per raised flag, and for any duplicate row.
PENALTIES = {
    "has_missing_data": 15,
    "has_class_imbalance": 15,
    "has_outliers": 10,
    "has_skewed_features": 10,
    "has_high_cardinality": 10,
    "has_multicollinearity": 10,
}
DUPLICATE_PENALTY = 5

# Issue names in the order rationales list them.
ISSUE_ORDER = [
    ("has_missing_data", "missing data"),
    ("has_skewed_features", "skewed features"),
    ("has_outliers", "outliers"),
    ("has_class_imbalance", "class imbalance"),
    ("has_high_cardinality", "high cardinality"),
    ("has_multicollinearity", "multicollinearity"),
]

# The options a caller may choose per plan slot.
SLOT_OPTIONS = {
    "handle_missing": ["none", "median", "mean", "knn", "drop"],
    "handle_outliers": ["none", "winsorize", "iqr_clip", "isolation_forest"],
    "handle_skewness": ["none", "log", "sqrt", "boxcox", "yeo_johnson"],
    "handle_imbalance": ["none", "smote", "class_weight", "undersample"],
    "handle_multicollinearity": ["none", "drop_vif", "pca"],
    "scaling": ["standard", "robust", "minmax", "none"],
    "encoding": ["onehot", "ordinal", "target"],
}
APPROACHES = ["A", "B", "C"]

MISSING_WARNING = "Missing data detected but handle_missing is 'none'"
IMBALANCE_WARNING = "Class imbalance detected but handle_imbalance is 'none'"


# ---------------------------------------------------------------- flags
def class_imbalance(p: TableProfile, target: str, thresholds: Thresholds = DEFAULTS) -> DataFrame:
    """One row: n_classes, rarest_share and the imbalance flag of ``target``."""
    if target not in p.raw.columns:
        raise ValueError(f"target column {target!r} is not a column of the table")
    classes = p.freq.where((F.col("column_name") == target) & F.col("s").isNotNull())
    agg = classes.agg(
        F.count(F.lit(1)).cast("long").alias("n_classes"),
        (F.min("c") / F.sum("c")).alias("rarest_share"),
    )
    return agg.select(
        "n_classes", "rarest_share",
        F.coalesce(F.col("rarest_share") < thresholds.imbalance_share, F.lit(False))
        .alias("has_class_imbalance"),
    )


def correlation_columns(p: TableProfile) -> list[str]:
    """Integral, float and double columns: the ones the multicollinearity flag looks at."""
    return [i.name for i in p.infos if i.kind in (INTEGRAL, FLOATING)]


def quality_flags(p: TableProfile, thresholds: Thresholds = DEFAULTS) -> DataFrame:
    """One row with the six quality flags of the profiled table."""
    types = p.types  # counts the values, so that the overview needs no scan of its own
    overview = prof.table_overview(p)
    per_col = types.agg(
        F.coalesce(F.bool_or((F.col("inferred_type") == "categorical")
                             & (F.col("cardinality_level") == "high")), F.lit(False))
        .alias("has_high_cardinality"),
        F.coalesce(F.bool_or(F.col("inferred_type").isin(*SEMANTIC_NUMERIC)
                             & (F.abs(round_half_up(F.col("skewness"), 4)) > thresholds.skewness)),
                   F.lit(False)).alias("has_skewed_features"),
    )
    outliers = p.fences.agg(
        F.coalesce(F.bool_or(F.col("outlier_count") > 0), F.lit(False)).alias("has_outliers"))
    collinear = p.memo(f"collinear-{thresholds.correlation}", lambda: multicollinearity(
        p.df, correlation_columns(p), thresholds.correlation).select("has_multicollinearity"))
    imbalance = _imbalance_flag(p, thresholds)
    return (
        overview.select((F.coalesce(F.col("pct_missing_cells"), F.lit(0.0)) > thresholds.missing_pct)
                        .alias("has_missing_data"))
        .crossJoin(per_col).crossJoin(outliers).crossJoin(imbalance).crossJoin(collinear)
        .select(*FLAG_COLUMNS)
    )


def target_type(p: TableProfile, thresholds: Thresholds = DEFAULTS) -> DataFrame:
    """One row: target_type ('classification', 'regression' or NULL without a target)."""
    if p.target is None:
        return p.spark.range(1).select(F.lit(None).cast("string").alias("target_type"))
    t = p.facts.where(F.col("column_name") == p.target)
    numeric = F.col("kind").isin(*prof.NUMERIC_KINDS)
    return t.select(
        F.when(numeric & (F.col("n_unique") > thresholds.regression_levels), "regression")
        .otherwise("classification").alias("target_type"))


def _imbalance_flag(p: TableProfile, thresholds: Thresholds) -> DataFrame:
    if p.target is None:
        return p.spark.range(1).select(F.lit(False).alias("has_class_imbalance"))
    tt = target_type(p, thresholds)
    ci = class_imbalance(p, p.target, thresholds)
    return tt.crossJoin(ci).select(
        ((F.col("target_type") == "classification") & F.col("has_class_imbalance"))
        .alias("has_class_imbalance"))


# ---------------------------------------------------------------- rules
def score_expr(duplicate_rows: Column) -> Column:
    """100 less the penalties of the raised flags and of any duplicate row; at least 0."""
    total = F.lit(0)
    for flag, weight in PENALTIES.items():
        total = total + F.when(F.col(flag), weight).otherwise(0)
    total = total + F.when(duplicate_rows > 0, DUPLICATE_PENALTY).otherwise(0)
    return F.greatest(F.lit(0.0), F.lit(100.0) - total.cast("double"))


def grade_expr(score: Column) -> Column:
    return F.when(score >= 80, "Good").when(score >= 60, "Fair").otherwise("Poor")


def n_issues_expr() -> Column:
    total = F.lit(0)
    for flag in FLAG_COLUMNS:
        total = total + F.when(F.col(flag), 1).otherwise(0)
    return total.cast("int")


def issues_text_expr() -> Column:
    """The raised flags' names joined by ', ', in the fixed order."""
    return F.concat_ws(", ", *[F.when(F.col(flag), F.lit(name)) for flag, name in ISSUE_ORDER])


def approach_expr(n_issues: Column) -> Column:
    return F.when(n_issues == 0, "A").when(n_issues <= 2, "B").otherwise("C")


def rationale_expr(n_issues: Column, approach: Column) -> Column:
    return (
        F.when(approach == "A", F.lit("No quality issues were found; a standard pipeline fits."))
        .when(approach == "B", F.format_string(
            "%d issue(s) found (%s); use robust preprocessing and models.", n_issues, issues_text_expr()))
        .otherwise(F.format_string(
            "%d issues found (%s); use an ensemble of robust methods.", n_issues, issues_text_expr()))
    )


def rule_plan_exprs(approach: Column, n_rows: Column, thresholds: Thresholds = DEFAULTS) -> dict[str, Column]:
    """The seven plan slots that the rules give, as column expressions over the flags."""
    return {
        "handle_missing": F.when(F.col("has_missing_data"),
                                 F.when(n_rows > thresholds.knn_min_rows, "knn").otherwise("median"))
        .otherwise("none"),
        "handle_outliers": F.when(F.col("has_outliers"),
                                  F.when(approach == "B", "winsorize").otherwise("isolation_forest"))
        .otherwise("none"),
        "handle_skewness": F.when(F.col("has_skewed_features"), "yeo_johnson").otherwise("none"),
        "handle_imbalance": F.when(F.col("has_class_imbalance"),
                                   F.when(n_rows > thresholds.smote_min_rows, "smote").otherwise("class_weight"))
        .otherwise("none"),
        "handle_multicollinearity": F.when(F.col("has_multicollinearity"), "drop_vif").otherwise("none"),
        "scaling": F.when(F.col("has_outliers"), "robust").otherwise("standard"),
        "encoding": F.lit("onehot"),
    }


def merged_plan_exprs(requested: Mapping[str, Column], approach: Column, n_rows: Column,
                      thresholds: Thresholds = DEFAULTS) -> tuple[dict[str, Column], Column]:
    """Slots where a valid requested option replaces the rule, and the array of
    rejected slot names (requests that are not an option of their slot)."""
    rule = rule_plan_exprs(approach, n_rows, thresholds)
    merged, rejected = {}, []
    for slot in PLAN_SLOTS:
        req = requested.get(slot, F.lit(None).cast("string"))
        valid = req.isin(*SLOT_OPTIONS[slot])
        merged[slot] = F.when(req.isNotNull() & valid, req).otherwise(rule[slot])
        rejected.append(F.when(req.isNotNull() & ~valid, F.lit(slot)))
    return merged, F.filter(F.array(*rejected), lambda v: v.isNotNull())


def warnings_expr(plan: Mapping[str, Column]) -> Column:
    items = F.array(
        F.when(F.col("has_missing_data") & (plan["handle_missing"] == "none"), F.lit(MISSING_WARNING)),
        F.when(F.col("has_class_imbalance") & (plan["handle_imbalance"] == "none"), F.lit(IMBALANCE_WARNING)),
    )
    return F.filter(items, lambda v: v.isNotNull())


def chosen_approach(requested: Column, n_issues: Column) -> Column:
    return F.when(requested.isin(*APPROACHES), requested).otherwise(approach_expr(n_issues))


# ---------------------------------------------------------------- operators
def quality_summary(p: TableProfile, thresholds: Thresholds = DEFAULTS) -> DataFrame:
    """One row: table totals, duplicates, flags and target type."""
    return p.memo(f"summary-{thresholds}", lambda: (
        prof.table_overview(p)
        .crossJoin(p.memo("duplicates", lambda: prof.duplicate_count(p.raw)))
        .crossJoin(quality_flags(p, thresholds))
        .crossJoin(target_type(p, thresholds))
    ))


def quality_score(p: TableProfile, thresholds: Thresholds = DEFAULTS) -> DataFrame:
    s = quality_summary(p, thresholds)
    score = score_expr(F.col("duplicate_rows"))
    return s.select(score.alias("score")).select(
        "score", grade_expr(F.col("score")).alias("grade"), (F.col("score") - 80.0).alias("gap_to_good"))


def issue_list(p: TableProfile, thresholds: Thresholds = DEFAULTS) -> DataFrame:
    flags = quality_flags(p, thresholds)
    items = F.array(*[F.when(F.col(flag), F.lit(name)) for flag, name in ISSUE_ORDER])
    raised = flags.select(F.filter(items, lambda v: v.isNotNull()).alias("issues"))
    return raised.select(F.posexplode("issues").alias("pos", "issue")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "issue")


def recommend_approach(p: TableProfile, thresholds: Thresholds = DEFAULTS) -> DataFrame:
    flags = quality_flags(p, thresholds)
    n = n_issues_expr()
    return flags.select(n.alias("n_issues"), *FLAG_COLUMNS).select(
        "n_issues", approach_expr(F.col("n_issues")).alias("approach"),
        *FLAG_COLUMNS,
    ).select("n_issues", "approach",
             rationale_expr(F.col("n_issues"), F.col("approach")).alias("rationale"))


def recommend_plan(p: TableProfile, thresholds: Thresholds = DEFAULTS) -> DataFrame:
    s = quality_summary(p, thresholds)
    approach = approach_expr(n_issues_expr())
    plan = rule_plan_exprs(approach, F.col("n_rows"), thresholds)
    return s.select(*[plan[slot].alias(slot) for slot in PLAN_SLOTS])


def validate_plan(p: TableProfile, approach: str | None = None, choices: Mapping[str, str] | None = None,
                  thresholds: Thresholds = DEFAULTS) -> DataFrame:
    """Merge a caller's approach and slot choices over the rules; never fails."""
    s = quality_summary(p, thresholds)
    choices = dict(choices or {})
    req_approach = F.lit(approach).cast("string")
    chosen = chosen_approach(req_approach, n_issues_expr())
    requested = {slot: F.lit(choices[slot]).cast("string") for slot in choices if slot in PLAN_SLOTS}
    plan, rejected = merged_plan_exprs(requested, chosen, F.col("n_rows"), thresholds)
    return s.select(
        chosen.alias("approach"),
        *[plan[slot].alias(slot) for slot in PLAN_SLOTS],
        rejected.alias("rejected"),
        warnings_expr(plan).alias("warnings"),
    )


def assess(p: TableProfile, dataset_name: str, thresholds: Thresholds = DEFAULTS) -> DataFrame:
    """One row: totals, flags, score, approach, the rule plan and its warnings."""
    s = quality_summary(p, thresholds)
    n_issues = n_issues_expr()
    approach = approach_expr(n_issues)
    plan = rule_plan_exprs(approach, F.col("n_rows"), thresholds)
    return s.select(
        F.lit(dataset_name).alias("dataset_name"),
        F.lit(p.target).cast("string").alias("target_column"),
        "n_rows", "n_cols", "n_missing_cells", "pct_missing_cells", "duplicate_rows",
        *FLAG_COLUMNS,
        "target_type",
        score_expr(F.col("duplicate_rows")).alias("data_quality_score"),
        approach.alias("recommended_approach"),
        *[plan[slot].alias(slot) for slot in PLAN_SLOTS],
        warnings_expr(plan).alias("warnings"),
    )


def assess_features(df: DataFrame, target: str, thresholds: Thresholds = DEFAULTS) -> DataFrame:
    """One verdict row on the columns other than the target.

    A rare or skewed target raises no flag about the features: it decides only the
    target type and class imbalance.  Duplicates count over whole rows.
    """
    features, label = TableProfile(df.drop(target), texts=False), TableProfile(df.select(col(target)), target)
    flags = quality_flags(features, thresholds).drop("has_class_imbalance")
    s = (
        prof.table_overview(features).select("n_rows", F.col("n_cols").cast("int").alias("n_features"))
        .crossJoin(prof.duplicate_count(df))
        .crossJoin(flags)
        .crossJoin(target_type(label, thresholds))
        .crossJoin(_imbalance_flag(label, thresholds))
    )
    approach = approach_expr(n_issues_expr())
    plan = rule_plan_exprs(approach, F.col("n_rows"), thresholds)
    return s.select(
        F.lit(target).alias("target_column"), "target_type", "n_rows", "n_features", "duplicate_rows", *FLAG_COLUMNS,
        score_expr(F.col("duplicate_rows")).alias("data_quality_score"), approach.alias("recommended_approach"),
        *[plan[slot].alias(slot) for slot in PLAN_SLOTS])
