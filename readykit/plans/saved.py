"""Planning from stored reports, without profiling again.

Stored reports carry their flags, so score, approach and plan are column
expressions over the report table.  Re-saved reports repeat a whole row;
they are folded by report id with an aggregation (no window), so a report
saved many times costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readykit.operators.correlation import pearson_matrix
from readykit.operators.normality import column_profile
from readykit.operators.profile import TableProfile, size_estimate
from readykit.plans import verdict as V
from readykit.sources.tables import FLAG_COLUMNS, PLAN_SLOTS, SAVED_REPORTS_SCHEMA


def distinct_reports(saved: DataFrame) -> DataFrame:
    """One row per report_id (copies of a re-saved report are identical)."""
    return saved.dropDuplicates(["report_id"])


def report_read(saved: DataFrame) -> DataFrame:
    """Run totals and stored flags, one row per stored report, as stored."""
    return distinct_reports(saved).select(
        "report_id", "dataset_name", "run_id", "created_at", "target_column", "n_rows", "n_cols",
        "pct_missing_cells", "duplicate_rows", *FLAG_COLUMNS, "target_type",
        F.coalesce(F.size("columns"), F.lit(0)).cast("int").alias("n_profiles"),
    )


def replan(saved: DataFrame) -> DataFrame:
    """Score, approach and rule plan of every stored report, from its stored flags."""
    reports = distinct_reports(saved)
    n_issues = V.n_issues_expr()
    approach = V.approach_expr(n_issues)
    plan = V.rule_plan_exprs(approach, F.col("n_rows"))
    return reports.select(
        "report_id", "dataset_name",
        n_issues.alias("n_issues"),
        V.score_expr(F.col("duplicate_rows")).alias("data_quality_score"),
        approach.alias("recommended_approach"),
        *[plan[slot].alias(slot) for slot in PLAN_SLOTS],
    )


def validate_requests(requests: DataFrame, saved: DataFrame) -> DataFrame:
    """Each plan request merged over the rule plan of its stored report.

    Requests for unknown reports are left out; invalid choices are listed in
    ``rejected`` and never fail the job.
    """
    reqs = requests.dropDuplicates(["request_id"]).where(F.col("report_id").isNotNull())
    reports = distinct_reports(saved).select("report_id", "n_rows", *FLAG_COLUMNS)
    joined = reqs.select(
        "request_id", "report_id", F.col("approach").alias("_req_approach"),
        *[F.col(slot).alias(f"_req_{slot}") for slot in PLAN_SLOTS],
    ).join(reports, "report_id")
    approach = V.chosen_approach(F.col("_req_approach"), V.n_issues_expr())
    requested = {slot: F.col(f"_req_{slot}") for slot in PLAN_SLOTS}
    plan, rejected = V.merged_plan_exprs(requested, approach, F.col("n_rows"))
    return joined.select(
        "request_id", "report_id", approach.alias("approach"),
        *[plan[slot].alias(slot) for slot in PLAN_SLOTS],
        rejected.alias("rejected"),
        V.warnings_expr(plan).alias("warnings"),
    )


def latest_reports(saved: DataFrame) -> DataFrame:
    """Per data set name as stored: run count, first and last run time, and the
    latest report (greatest created_at, then greatest report_id)."""
    reports = distinct_reports(saved)
    flag_count = sum((F.when(F.col(f), 1).otherwise(0) for f in FLAG_COLUMNS), F.lit(0))
    latest = F.struct("created_at", "report_id", "run_id", "n_rows", flag_count.alias("flags"))
    agg = reports.groupBy("dataset_name").agg(
        F.countDistinct("report_id").alias("n_runs"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.max(latest).alias("_latest"),
    )
    return agg.select(
        "dataset_name", F.col("n_runs").cast("long").alias("n_runs"), "first_created", "last_created",
        F.col("_latest.report_id").alias("latest_report_id"),
        F.col("_latest.run_id").alias("latest_run_id"),
        F.col("_latest.n_rows").alias("latest_n_rows"),
        F.col("_latest.flags").cast("int").alias("latest_flag_count"),
    )


def quality_history(saved: DataFrame) -> DataFrame:
    """Score of every stored report, and what changed since the data set's report before it."""
    flags = F.filter(F.array(*[F.when(F.col(flag), F.lit(name)) for flag, name in V.ISSUE_ORDER]), lambda v: v.isNotNull())
    scored = distinct_reports(saved).select(
        "report_id", "dataset_name", "created_at", V.score_expr(F.col("duplicate_rows")).alias("data_quality_score"),
        flags.alias("issues"))
    before = F.lag(F.struct("report_id", "data_quality_score", "issues")).over(
        Window.partitionBy("dataset_name").orderBy("created_at", "report_id"))
    return scored.withColumn("before", before).select(
        "report_id", "dataset_name", "created_at", "data_quality_score",
        F.col("before.report_id").alias("previous_report_id"),
        (F.col("data_quality_score") - F.col("before.data_quality_score")).alias("score_change"),
        F.array_except("issues", "before.issues").alias("new_issues"),
        F.array_except("before.issues", "issues").alias("cleared_issues"))


def profile_drift(saved: DataFrame) -> DataFrame:
    """Per column, the change between a data set's latest two stored profiles.

    status tells whether both reports hold the column, or only the latest
    ('added') or the previous one ('removed').
    """
    order = Window.partitionBy("dataset_name").orderBy(F.desc("created_at"), F.desc("report_id"))
    recent = distinct_reports(saved).select("dataset_name", "report_id", "created_at", "columns").withColumn(
        "place", F.row_number().over(order)).where("place <= 2")
    pairs = recent.groupBy("dataset_name").agg(
        F.max(F.when(F.col("place") == 1, F.col("report_id"))).alias("latest_report_id"),
        F.max(F.when(F.col("place") == 2, F.col("report_id"))).alias("previous_report_id"),
    ).where("previous_report_id is not null")
    number = lambda name: F.when(~F.isnan(f"c.{name}"), F.col(f"c.{name}").cast("double"))
    profiles = recent.select("dataset_name", "place", F.posexplode("columns").alias("at", "c")).where(
        "c.column_name is not null").select(
        "dataset_name", F.col("c.column_name").alias("column_name"), "place", "at",
        F.struct(number("pct_missing").alias("pct_missing"), number("mean").alias("mean"),
                 F.col("c.n_unique").cast("long").alias("n_unique")).alias("facts"))
    of = lambda place: F.min_by(F.when(F.col("place") == place, F.col("facts")), F.when(F.col("place") == place, F.col("at")))
    sides = profiles.groupBy("dataset_name", "column_name").agg(of(1).alias("new"), of(2).alias("old"))
    change = lambda name: F.col(f"new.{name}") - F.col(f"old.{name}")
    known = lambda name: F.when(~F.isnan(change(name)), change(name)).alias(f"{name}_change")
    status = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("both")
    return sides.join(pairs, "dataset_name").select(
        "dataset_name", "column_name", "previous_report_id", "latest_report_id", status.alias("status"),
        known("pct_missing"), known("mean"), change("n_unique").alias("n_unique_change"))


def full_report(p: TableProfile, dataset_name: str, run_id: str, created_at: Column, key: str | None = None) -> DataFrame:
    """A table's whole profile as one nested row, in the schema of stored reports.

    key: the column that decides which values enter the normality sample.
    """
    profiles = column_profile(p, key).join(p.meta.select("column_name", "position"), "column_name")
    fields = [f.name for f in SAVED_REPORTS_SCHEMA["columns"].dataType.elementType.fields]
    profiles = profiles.agg(F.array_sort(F.collect_list(F.struct("position", F.struct(*fields).alias("c")))).alias("c")).select(F.col("c.c").alias("columns"))
    names = V.correlation_columns(p)
    pairs = pearson_matrix(p.df, names).agg(F.array_sort(F.collect_list(F.struct("col_a", "col_b", "r"))).alias("correlations"))
    report = (
        V.quality_summary(p).crossJoin(size_estimate(p).select("memory_usage_mb")).crossJoin(profiles)
        .crossJoin(pairs.select(F.when(F.lit(len(names) > 1), F.col("correlations")).alias("correlations")))
        .withColumns({
            "report_id": F.xxhash64(F.lit(dataset_name), F.lit(run_id)), "dataset_name": F.lit(dataset_name), "run_id": F.lit(run_id),
            "created_at": created_at, "target_column": F.lit(p.target)}))
    return report.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SAVED_REPORTS_SCHEMA.fields])


def report_columns(saved: DataFrame) -> DataFrame:
    """One row per stored report and column: its profile, its strongest correlation, and the report's score and approach."""
    others = F.filter("correlations", lambda c: (c["col_a"] == F.col("c.column_name")) & (c["col_b"] != F.col("c.column_name")))
    columns = distinct_reports(saved).select("report_id", "n_rows", "correlations", F.posexplode("columns").alias("at", "c"))
    return columns.join(replan(saved).select("report_id", "dataset_name", "data_quality_score", "recommended_approach"), "report_id").select(
        "dataset_name", (F.col("at") + 1).cast("int").alias("position"), "c.*",
        F.array_max(F.transform(others, lambda c: F.abs(c["r"]))).alias("max_abs_r"),
        "n_rows", "data_quality_score", "recommended_approach")
