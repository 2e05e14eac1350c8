"""Profile and assess many small tables at once: every CSV export held in a
lines table, each with its own header and types.

The same statistics as a single-table profile, keyed by (file, column)
instead of column, so a thousand files are one Spark job with a handful
of shuffles rather than a thousand jobs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readykit.functions.columns import BOOLEAN, FLOATING, INTEGRAL, STRING, round_half_up
from readykit.operators.profile import SEMANTIC_NUMERIC, facts_from_freq, fences_of, value_counts, with_types
from readykit.operators.ranks import exact_quantiles
from readykit.plans import verdict as V
from readykit.session import cut_lineage
from readykit.sources import csv_export as csv
from readykit.sources.tables import FLAG_COLUMNS, PLAN_SLOTS

KEYS = ["file_name", "column_position"]
_KIND_OF_TYPE = {"bigint": INTEGRAL, "double": FLOATING, "boolean": BOOLEAN, "string": STRING}


class CsvBatch:
    """Parsed, typed and profiled CSV exports from a (file_name, line_no, line) table."""

    def __init__(self, lines: DataFrame):
        self.lines = lines
        self.cells, self.status = csv.csv_cells(lines)

    @cached_property
    def types(self) -> DataFrame:
        return csv.column_types(self.cells)

    @cached_property
    def typed(self) -> DataFrame:
        return csv.typed_cells(self.cells, self.types)

    @cached_property
    def freq(self) -> DataFrame:
        return cut_lineage(value_counts(self.typed, KEYS))

    @cached_property
    def meta(self) -> DataFrame:
        kind = F.create_map(*[v for k, kd in _KIND_OF_TYPE.items() for v in (F.lit(k), F.lit(kd))])
        return self.types.select(
            *KEYS, "column_name", F.col("column_position").alias("position"),
            F.col("spark_type").alias("dtype"), kind[F.col("spark_type")].alias("kind"))

    @cached_property
    def facts(self) -> DataFrame:
        names = self.meta.select(*KEYS, "column_name")
        facts = facts_from_freq(self.freq, self.meta.drop("column_name"), KEYS)
        return with_types(facts.join(names, KEYS))

    @cached_property
    def fences(self) -> DataFrame:
        numeric_freq = self.freq.where(F.col("x").isNotNull()).select(*KEYS, "x", "c")
        sem = self.facts.where(F.col("inferred_type").isin(*SEMANTIC_NUMERIC)).select(
            *KEYS, "position", "n", "mean")
        quartiles = exact_quantiles(numeric_freq, KEYS, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
        return fences_of(sem, quartiles, numeric_freq.join(sem.select(*KEYS), KEYS), KEYS)

    def column_profile(self) -> DataFrame:
        """Per accepted file and column: type, missing, distinct, semantic type, numeric summary."""
        f = self.facts
        numeric = F.col("kind").isin(INTEGRAL, FLOATING)
        return f.select(
            csv.dataset_name(F.col("file_name")).alias("dataset_name"),
            "column_name",
            F.col("dtype").alias("spark_type"),
            "n_rows", "n_missing",
            F.when(F.col("n_rows") > 0, round_half_up(100.0 * F.col("n_missing") / F.col("n_rows"), 2))
            .alias("pct_missing"),
            "n_unique", "inferred_type",
            *[F.when(numeric, round_half_up(F.col(c), 4)).alias(c) for c in ("mean", "std", "min", "max")],
        )

    def _duplicates(self) -> DataFrame:
        """Per file: data lines equal to an earlier line in every typed value."""
        rows = self.typed.groupBy("file_name", "line_no").agg(
            F.sort_array(F.collect_list(F.struct("column_position", "s"))).alias("_row"))
        groups = rows.groupBy("file_name", "_row").agg(F.count(F.lit(1)).alias("_k"))
        return groups.groupBy("file_name").agg(F.sum(F.col("_k") - 1).alias("duplicate_rows"))

    def _collinear(self, threshold: float = 0.85) -> DataFrame:
        """Per file: whether two numeric columns correlate above the threshold."""
        num = self.typed.where(F.col("spark_type").isin("bigint", "double") & F.col("x").isNotNull()).select(
            "file_name", "line_no", "column_position", "x")
        a = num.select("file_name", "line_no", F.col("column_position").alias("pa"), F.col("x").alias("xa"))
        b = num.select("file_name", "line_no", F.col("column_position").alias("pb"), F.col("x").alias("xb"))
        pairs = a.join(b, ["file_name", "line_no"]).where(F.col("pa") < F.col("pb"))
        stats = pairs.groupBy("file_name", "pa", "pb").agg(
            F.count(F.lit(1)).alias("n"), F.covar_pop("xa", "xb").alias("cov"),
            F.var_pop("xa").alias("va"), F.var_pop("xb").alias("vb"),
            F.min("xa").alias("mina"), F.max("xa").alias("maxa"),
            F.min("xb").alias("minb"), F.max("xb").alias("maxb"))
        r = F.try_divide(F.col("cov"), F.sqrt(F.col("va") * F.col("vb")))
        ok = (F.col("n") >= 2) & (F.col("mina") < F.col("maxa")) & (F.col("minb") < F.col("maxb"))
        return stats.groupBy("file_name").agg(
            F.coalesce(F.bool_or(ok & (F.abs(r) > threshold)), F.lit(False)).alias("has_multicollinearity"))

    def assess(self) -> DataFrame:
        """One row per file: status, size, duplicates, flags, score, approach and rule plan."""
        f = self.facts
        per_file = f.groupBy("file_name").agg(
            F.sum("n_missing").alias("_missing_cells"),
            F.coalesce(F.bool_or((F.col("inferred_type") == "categorical")
                                 & (F.col("cardinality_level") == "high")), F.lit(False))
            .alias("has_high_cardinality"),
            F.coalesce(F.bool_or(F.col("inferred_type").isin(*SEMANTIC_NUMERIC)
                                 & (F.abs(round_half_up(F.col("skewness"), 4)) > 1)), F.lit(False))
            .alias("has_skewed_features"),
        )
        outl = self.fences.groupBy("file_name").agg(F.bool_or(F.col("outlier_count") > 0).alias("_outl"))
        st = self.status.select("file_name", "rejected", F.col("n_lines").alias("n_rows"),
                                F.size("header").cast("int").alias("n_cols"))
        joined = (
            st.join(per_file, "file_name", "left")
            .join(outl, "file_name", "left")
            .join(self._duplicates(), "file_name", "left")
            .join(self._collinear(), "file_name", "left")
        )
        cells = F.col("n_rows") * F.col("n_cols")
        pct = F.when(cells > 0, round_half_up(100.0 * F.coalesce(F.col("_missing_cells"), F.lit(0)) / cells, 2))
        flags = joined.select(
            "file_name", "rejected", "n_rows", "n_cols",
            F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"),
            F.coalesce(pct > 5, F.lit(False)).alias("has_missing_data"),
            F.coalesce(F.col("has_high_cardinality"), F.lit(False)).alias("has_high_cardinality"),
            F.coalesce(F.col("has_skewed_features"), F.lit(False)).alias("has_skewed_features"),
            F.coalesce(F.col("_outl"), F.lit(False)).alias("has_outliers"),
            F.lit(False).alias("has_class_imbalance"),
            F.coalesce(F.col("has_multicollinearity"), F.lit(False)).alias("has_multicollinearity"),
        )
        approach = V.approach_expr(V.n_issues_expr())
        plan = V.rule_plan_exprs(approach, F.col("n_rows"))
        ok = ~F.col("rejected")

        def keep(c):
            return F.when(ok, c)

        return flags.select(
            csv.dataset_name(F.col("file_name")).alias("dataset_name"),
            F.when(ok, "ok").otherwise("rejected").alias("status"),
            keep(F.col("n_rows")).alias("n_rows"),
            keep(F.col("n_cols")).alias("n_cols"),
            keep(F.col("duplicate_rows")).alias("duplicate_rows"),
            *[keep(F.col(flag)).alias(flag) for flag in FLAG_COLUMNS],
            keep(V.score_expr(F.col("duplicate_rows"))).alias("data_quality_score"),
            keep(approach).alias("recommended_approach"),
            *[keep(plan[slot]).alias(slot) for slot in PLAN_SLOTS],
        )
