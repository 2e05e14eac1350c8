"""Deeper descriptions: extended statistics, associations between columns,
two-dimensional densities, missing-value patterns, repeatable samples and
per-column alerts.

Pairwise operators emit one small record per row and column pair and let
partial aggregation fold them into contingency counts before the shuffle,
so the shuffle is bounded by the number of distinct cells, not by rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readykit.functions.columns import (
    DATETIME, FLOATING, INTEGRAL, STRING, col, numeric_value, round_half_up, timestamp_from_text, value_text,
)
from readykit.operators.correlation import pearson_long, spearman_matrix
from readykit.operators.profile import SEMANTIC_NUMERIC, TableProfile, column_missing


def describe_extended(p: TableProfile) -> DataFrame:
    """Zeros, negatives, infinities and 5th/95th percentiles of numbers;
    code-point lengths of strings; range of timestamps."""
    f = p.freq.where(F.col("s").isNotNull())
    x = F.col("x")
    inf = float("inf")
    datetimes = [i.name for i in p.infos if i.kind == DATETIME]
    ts = timestamp_from_text(F.when(F.col("column_name").isin(*datetimes), F.col("s")) if datetimes
                             else F.lit(None).cast("string"))
    per_col = f.groupBy("column_name").agg(
        F.sum(F.when(x == 0, F.col("c")).otherwise(0)).alias("_zeros"),
        F.sum(F.when(x < 0, F.col("c")).otherwise(0)).alias("_neg"),
        F.sum(F.when((x == inf) | (x == -inf), F.col("c")).otherwise(0)).alias("_inf"),
        F.min(F.col("len")).alias("_min_len"),
        (F.sum(F.col("c") * F.col("len")) / F.sum("c")).alias("_mean_len"),
        F.max(F.col("len")).alias("_max_len"),
        F.min(ts).alias("_min_ts"),
        F.max(ts).alias("_max_ts"),
    )
    tails = p.quantiles([0.05, 0.95], ["p5", "p95"]).drop("n")
    kinds = p.meta.select("column_name", "position", "kind")
    out = kinds.join(per_col, "column_name", "left").join(tails, "column_name", "left")
    numeric = F.col("kind").isin(INTEGRAL, FLOATING)
    text = F.col("kind") == STRING
    times = F.col("kind") == DATETIME
    return out.orderBy("position").select(
        "column_name",
        F.when(numeric, F.coalesce(F.col("_zeros"), F.lit(0))).cast("long").alias("n_zeros"),
        F.when(numeric, F.coalesce(F.col("_neg"), F.lit(0))).cast("long").alias("n_negative"),
        F.when(numeric, F.coalesce(F.col("_inf"), F.lit(0))).cast("long").alias("n_infinite"),
        F.when(numeric, F.col("p5")).alias("p5"),
        F.when(numeric, F.col("p95")).alias("p95"),
        F.when(text, F.col("_min_len")).cast("int").alias("min_len"),
        F.when(text, F.col("_mean_len")).alias("mean_len"),
        F.when(text, F.col("_max_len")).cast("int").alias("max_len"),
        F.when(times, F.col("_min_ts")).alias("min_ts"),
        F.when(times, F.col("_max_ts")).alias("max_ts"),
    )


def _equal_width_bin(x, lo, hi, bins: int):
    """Bin 1..bins of x on [lo, hi] (hi widened when equal), last bin closed; NULL for a missing x."""
    same = lo == hi
    lo2 = F.when(same, lo - 0.5).otherwise(lo)
    hi2 = F.when(same, hi + 0.5).otherwise(hi)
    q = F.lit(float(bins)) * (x - lo2) / (hi2 - lo2)
    q = F.least(F.greatest(q, F.lit(0.0)), F.lit(float(bins - 1)))
    return F.when(x.isNotNull(), (F.floor(q) + 1).cast("int"))  # greatest() and least() pass over NULL


def _finite_ranges(p: TableProfile, names: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Finite minimum and maximum of numeric columns (one small row per column)."""
    if not names:
        return {}
    x = F.col("x")
    rows = (
        p.numeric_freq.where(F.col("column_name").isin(*names))
        .where((x != float("inf")) & (x != float("-inf")))
        .groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        .collect()
    )
    return {r["column_name"]: (r["lo"], r["hi"]) for r in rows}


def association_matrix(p: TableProfile) -> DataFrame:
    """Spearman r for two numeric columns, Cramér's V otherwise (10 equal-width
    bins on a numeric side), over the rows where both are present; 3 places."""
    numeric = p.columns_typed(*SEMANTIC_NUMERIC)
    categorical = p.columns_typed("categorical", "boolean")
    spark = p.spark
    parts = []
    if len(numeric) >= 2:
        sp = spearman_matrix(p.df, numeric).where(F.col("col_a") != F.col("col_b"))
        parts.append(sp.select("col_a", "col_b", F.lit("spearman").alias("method"), F.col("r").alias("value")))
    if categorical:
        ranges = _finite_ranges(p, numeric)
        infos = {i.name: i for i in p.infos}
        labels = {}
        for name in numeric:
            lo, hi = ranges.get(name, (None, None))
            if lo is None:
                labels[name] = F.lit(None).cast("string")
            else:
                labels[name] = _equal_width_bin(numeric_value(infos[name]), F.lit(lo), F.lit(hi), 10).cast("string")
        for name in categorical:
            labels[name] = value_text(infos[name])
        order = [n for n in p.inferred if n in labels]
        pairs = []
        for i, a in enumerate(order):
            for b in order[i + 1:]:
                if a in categorical or b in categorical:
                    pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                          labels[a].alias("la"), labels[b].alias("lb")))
        if pairs:
            cells = (
                p.df.select(F.inline(F.array(*pairs)))
                .where(F.col("la").isNotNull() & F.col("lb").isNotNull())
                .groupBy("col_a", "col_b", "la", "lb").agg(F.count(F.lit(1)).alias("o"))
            )
            keys = ["col_a", "col_b"]
            rows_t = cells.groupBy(*keys, "la").agg(F.sum("o").alias("rt"))
            cols_t = cells.groupBy(*keys, "lb").agg(F.sum("o").alias("ct"))
            terms = cells.join(rows_t, [*keys, "la"]).join(cols_t, [*keys, "lb"])
            stat = terms.groupBy(*keys).agg(
                F.sum("o").alias("n"),
                F.sum(F.col("o") * F.col("o") / (F.col("rt") * F.col("ct"))).alias("q"),
                F.countDistinct("la").alias("r"),
                F.countDistinct("lb").alias("k"),
            )
            k = F.least(F.col("r"), F.col("k"))
            chi2 = F.col("n") * (F.col("q") - 1)
            v = F.when(k > 1, F.sqrt(F.greatest(F.lit(0.0), chi2) / (F.col("n") * (k - 1))))
            upper = stat.select(*keys, F.lit("cramers_v").alias("method"), round_half_up(v, 3).alias("value"))
            lower = upper.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "method", "value")
            parts += [upper, lower]
    if not parts:
        return spark.createDataFrame([], "col_a string, col_b string, method string, value double")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def pair_density(p: TableProfile, bins: int = 10) -> DataFrame:
    """10 x 10 bin counts for every ordered pair of continuous columns (non-empty cells)."""
    names = p.columns_typed("numeric_continuous")
    spark = p.spark
    if len(names) < 2:
        return spark.createDataFrame([], "col_a string, col_b string, bin_a int, bin_b int, count bigint")
    ranges = p.facts.where(F.col("column_name").isin(*names)).select("column_name", "min", "max").collect()
    ranges = {r["column_name"]: (r["min"], r["max"]) for r in ranges}
    infos = {i.name: i for i in p.infos}
    binned = {
        n: _equal_width_bin(numeric_value(infos[n]), F.lit(ranges[n][0]), F.lit(ranges[n][1]), bins)
        for n in names if ranges[n][0] is not None
    }
    order = [n for n in names if n in binned]
    pairs = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"bin_{i}").alias("bin_a"), F.col(f"bin_{j}").alias("bin_b"))
        for i, a in enumerate(order) for j, b in enumerate(order) if i < j
    ]
    if not pairs:
        return spark.createDataFrame([], "col_a string, col_b string, bin_a int, bin_b int, count bigint")
    upper = (
        p.df.select(*[binned[n].alias(f"bin_{i}") for i, n in enumerate(order)])  # each column is binned once
        .select(F.inline(F.array(*pairs)))
        .where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
        .groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("count"))
    )
    lower = upper.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"),
                         F.col("bin_b").alias("bin_a"), F.col("bin_a").alias("bin_b"), "count")
    return upper.unionByName(lower)


def missing_patterns(p: TableProfile) -> DataFrame:
    """Row count per set of missing columns (names in table order, joined by ',')."""
    flags = [col(i.name).isNull() for i in p.infos]
    names = F.concat_ws(",", *[F.when(f, F.lit(i.name)) for f, i in zip(flags, p.infos)])
    count = sum((F.when(f, 1).otherwise(0) for f in flags), F.lit(0))
    return p.df.groupBy(names.alias("pattern"), count.cast("int").alias("n_missing_cols")).agg(
        F.count(F.lit(1)).alias("count"))


def sample_rows(df: DataFrame, key: str, k: int = 100, seed: int = 42) -> DataFrame:
    """k whole rows chosen by a seeded hash of ``key``: the same under any
    partitioning or row order, every row equally likely over seeds.

    Planned as a distributed top-k: each partition keeps its k best rows.
    """
    rank = F.xxhash64(F.lit(seed), col(key))
    return df.orderBy(rank, col(key)).limit(k)


def zscore_outliers(p: TableProfile, threshold: float = 3.0) -> DataFrame:
    """Values more than ``threshold`` sample standard deviations from the mean."""
    sem = p.semantic_numeric.select("column_name", "n", "mean", "std", "n_inf")
    params = sem.where((F.col("n") >= 2) & (F.col("std") > 0) & F.col("std").isNotNull())
    x = F.col("x")
    counts = (
        p.numeric_freq.join(F.broadcast(params.select("column_name", "mean", "std")), "column_name")
        .groupBy("column_name")
        .agg(F.sum(F.when(F.abs(x - F.col("mean")) / F.col("std") > threshold, F.col("c")).otherwise(0))
             .alias("_out"))
    )
    return sem.join(counts, "column_name", "left").select(
        "column_name", "n", F.coalesce(F.col("_out"), F.lit(0)).cast("long").alias("outlier_count"))


def column_alerts(p: TableProfile, correlation_columns: Sequence[str], imbalance: DataFrame | None,
                  correlation: float = 0.85) -> DataFrame:
    """(column_name, alert) rows: constant, unique, missing, high_cardinality,
    skewed, outliers, correlated and (for the target) imbalanced."""
    t = p.types.join(column_missing(p).select("column_name", "pct_missing"), "column_name")
    t = t.join(p.fences.select("column_name", "outlier_count"), "column_name", "left")
    if len(correlation_columns) >= 2:
        strong = (
            pearson_long(p.df, correlation_columns)
            .where((F.col("col_a") != F.col("col_b")) & (F.abs(F.col("r")) > correlation))
            .select(F.col("col_a").alias("column_name")).distinct()
            .withColumn("_corr", F.lit(True))
        )
        t = t.join(strong, "column_name", "left")
    else:
        t = t.withColumn("_corr", F.lit(None).cast("boolean"))
    if imbalance is not None and p.target is not None:
        flag = imbalance.select(F.lit(p.target).alias("column_name"), F.col("has_class_imbalance").alias("_imb"))
        t = t.join(flag, "column_name", "left")
    else:
        t = t.withColumn("_imb", F.lit(None).cast("boolean"))
    semantic = F.col("inferred_type").isin(*SEMANTIC_NUMERIC)
    skew = round_half_up(F.col("skewness"), 4)
    alerts = F.array(
        F.when(F.col("n_unique") == 1, F.lit("constant")),
        F.when((F.col("n_rows") > 0) & (F.col("n_missing") == 0) & (F.col("n_unique") == F.col("n_rows")),
               F.lit("unique")),
        F.when(F.col("pct_missing") > 5, F.lit("missing")),
        F.when((F.col("inferred_type") == "categorical") & (F.col("cardinality_level") == "high"),
               F.lit("high_cardinality")),
        F.when(semantic & (F.abs(skew) > 1), F.lit("skewed")),
        F.when(semantic & (F.col("outlier_count") > 0), F.lit("outliers")),
        F.when(F.col("_corr") == F.lit(True), F.lit("correlated")),
        F.when(F.col("_imb") == F.lit(True), F.lit("imbalanced")),
    )
    return t.select("column_name", F.explode(F.filter(alerts, lambda a: a.isNotNull())).alias("alert"))


__all__ = [
    "describe_extended", "association_matrix", "pair_density", "missing_patterns", "sample_rows",
    "zscore_outliers", "column_alerts",
]
