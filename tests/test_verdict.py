"""Quality flags, score, approach, plan rules and plan validation."""

import pytest
from pyspark.sql import functions as F

from readykit.operators.profile import TableProfile
from readykit.plans import verdict as V
from readykit.sources.tables import FLAG_COLUMNS, PLAN_SLOTS


def _flags_frame(spark, flags, n_rows=1000, duplicates=0):
    row = {f: f in flags for f in FLAG_COLUMNS}
    row.update(n_rows=n_rows, duplicate_rows=duplicates)
    return spark.createDataFrame([row])


@pytest.mark.parametrize("flags,score,approach", [
    ((), 100.0, "A"),
    (("has_outliers",), 90.0, "B"),
    (("has_missing_data", "has_class_imbalance"), 70.0, "B"),
    (("has_skewed_features", "has_outliers", "has_multicollinearity"), 70.0, "C"),
    (tuple(FLAG_COLUMNS), 30.0, "C"),
])
def test_score_and_approach(spark, flags, score, approach):
    df = _flags_frame(spark, flags)
    row = df.select(V.score_expr(F.col("duplicate_rows")).alias("s"), V.approach_expr(V.n_issues_expr()).alias("a")).first()
    assert row["s"] == score and row["a"] == approach


def test_duplicates_alone_cost_five_points_but_no_issue(spark):
    df = _flags_frame(spark, (), duplicates=3)
    row = df.select(V.score_expr(F.col("duplicate_rows")).alias("s"), V.approach_expr(V.n_issues_expr()).alias("a")).first()
    assert row["s"] == 95.0 and row["a"] == "A"


@pytest.mark.parametrize("n_rows,missing,imbalance", [(200, "median", "class_weight"), (201, "median", "smote"),
                                                      (500, "median", "smote"), (501, "knn", "smote")])
def test_plan_size_rules(spark, n_rows, missing, imbalance):
    df = _flags_frame(spark, ("has_missing_data", "has_class_imbalance", "has_outliers"), n_rows=n_rows)
    plan = V.rule_plan_exprs(V.approach_expr(V.n_issues_expr()), F.col("n_rows"))
    row = df.select(*[plan[s].alias(s) for s in PLAN_SLOTS]).first()
    assert row["handle_missing"] == missing and row["handle_imbalance"] == imbalance
    assert row["handle_outliers"] == "isolation_forest" and row["scaling"] == "robust"


def test_outliers_under_b_are_winsorized(spark):
    df = _flags_frame(spark, ("has_outliers",))
    plan = V.rule_plan_exprs(V.approach_expr(V.n_issues_expr()), F.col("n_rows"))
    assert df.select(plan["handle_outliers"]).first()[0] == "winsorize"


def test_merge_rejects_invalid_choices_and_warns(spark):
    df = _flags_frame(spark, ("has_missing_data", "has_class_imbalance"))
    requested = {"handle_missing": F.lit("none"), "scaling": F.lit("zscore"), "encoding": F.lit("ordinal"),
                 "handle_imbalance": F.lit(" smote")}
    approach = V.chosen_approach(F.lit("b"), V.n_issues_expr())
    plan, rejected = V.merged_plan_exprs(requested, approach, F.col("n_rows"))
    row = df.select(approach.alias("a"), *[plan[s].alias(s) for s in PLAN_SLOTS], rejected.alias("rejected"),
                    V.warnings_expr(plan).alias("warnings")).first()
    assert row["a"] == "B"
    assert row["handle_missing"] == "none" and row["encoding"] == "ordinal" and row["scaling"] == "standard"
    assert row["handle_imbalance"] == "smote"
    assert row["rejected"] == ["handle_imbalance", "scaling"]
    assert row["warnings"] == [V.MISSING_WARNING]


def test_small_table_verdict(spark):
    # made-up rows: a skewed amount with planted outliers, a near-copy, a rare label and gaps
    rows = []
    for i in range(300):
        amount = float(i % 10) if i % 50 else 1000.0 + i
        twin = amount * 2 + 0.001 * (i % 3)
        rows.append((i, None if i % 3 == 0 else amount, twin, f"c{i % 3}", 1 if i % 11 == 0 else 0))
    df = spark.createDataFrame(rows, "id bigint, amount double, twin double, kind string, label bigint")
    p = TableProfile(df, "label")
    flags = V.quality_flags(p).first().asDict()
    assert flags == {"has_missing_data": True, "has_high_cardinality": False, "has_skewed_features": True,
                     "has_outliers": True, "has_class_imbalance": True, "has_multicollinearity": True}
    row = V.assess(p, "made_up").first()
    assert row["data_quality_score"] == 40.0 and row["recommended_approach"] == "C"
    assert row["handle_missing"] == "median" and row["handle_imbalance"] == "smote"
    assert row["warnings"] == []
    issues = [r["issue"] for r in V.issue_list(p).orderBy("position").collect()]
    assert issues == ["missing data", "skewed features", "outliers", "class imbalance", "multicollinearity"]


def test_target_type_boundary(spark):
    ten = spark.createDataFrame([(i % 10,) for i in range(100)], "t int")
    eleven = spark.createDataFrame([(i % 11,) for i in range(100)], "t int")
    assert V.target_type(TableProfile(ten, "t")).first()[0] == "classification"
    assert V.target_type(TableProfile(eleven, "t")).first()[0] == "regression"


@pytest.mark.parametrize("ones,flag", [(20, False), (19, True)])
def test_imbalance_boundary(spark, ones, flag):
    df = spark.createDataFrame([(1,)] * ones + [(0,)] * (100 - ones), "t int")
    assert V.class_imbalance(TableProfile(df, "t"), "t").first()["has_class_imbalance"] is flag
