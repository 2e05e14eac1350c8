"""The numbers behind distribution charts, as tables.

All of them start from the profile's frequency table, so repeated values
are weighted counts and the per-column parameters (range, bandwidth) are a
broadcast of one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readykit.functions.columns import round_half_up
from readykit.functions.stats import SQRT_2PI, scott_bandwidth
from readykit.operators.profile import TableProfile, column_missing

HISTOGRAM_BINS = 30
CURVE_POINTS = 200
TARGET_BINS = 40
TARGET_CURVE_POINTS = 300
#: Bandwidths beyond which a Gaussian kernel is 0 in double precision.
REACH = 39
#: Grid nodes per bandwidth of the approximate density curve.
NODES = 10


def _ranges(p: TableProfile, columns: DataFrame | None) -> DataFrame:
    """Per column with values and no infinity: n, lo/hi (widened when equal), std."""
    f = p.semantic_numeric if columns is None else columns
    f = f.where((F.col("n") > 0) & (F.col("n_inf") == 0))
    same = F.col("min") == F.col("max")
    return f.select(
        "column_name", "n", "std", "min", "max",
        F.when(same, F.col("min") - 0.5).otherwise(F.col("min")).alias("lo"),
        F.when(same, F.col("max") + 0.5).otherwise(F.col("max")).alias("hi"),
    )


def histogram(p: TableProfile, bins: int = HISTOGRAM_BINS, columns: DataFrame | None = None) -> DataFrame:
    """Equal-width bin counts from minimum to maximum, empty bins included.

    A value falls in bin floor(B*(x - lo)/(hi - lo)) + 1, capped at B, so the
    last bin is closed.  Columns without values or with an infinite value
    have no rows.
    """
    r = _ranges(p, columns)
    x = F.col("x")
    b = F.least(F.floor(F.lit(float(bins)) * (x - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1,
                F.lit(bins)).cast("int")
    counts = (
        p.numeric_freq.join(F.broadcast(r.select("column_name", "lo", "hi")), "column_name")
        .groupBy("column_name", b.alias("bin"))
        .agg(F.sum("c").alias("count"))
    )
    grid = r.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / bins
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * w).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def _curve_params(p: TableProfile, bins: int, columns: DataFrame | None) -> DataFrame:
    r = _ranges(p, columns)
    tallest = histogram(p, bins, columns).groupBy("column_name").agg(F.max("count").alias("tallest"))
    h = scott_bandwidth(F.col("n"), F.col("std"))
    return r.where(F.col("n") >= 2).select("column_name", "n", "min", "max", h.alias("h")).where(
        F.col("h") > 0).join(tallest, "column_name")


def _curve(weighted: DataFrame, params: DataFrame, points: int) -> DataFrame:
    """Sum the kernels of weighted values (column_name, x, w) at ``points`` even grid points per column,
    and scale the curve so that its peak equals the tallest histogram bin.

    A value only meets the grid points within REACH bandwidths; further away its
    kernel is exactly 0.  Partial aggregation sums the terms before the shuffle.
    """
    step = (F.col("max") - F.col("min")) / (points - 1)
    from_min, reach = F.col("x") - F.col("min"), REACH * F.col("h")
    first = F.greatest(F.lit(0), F.ceil((from_min - reach) / step)).cast("int")
    last = F.least(F.lit(points - 1), F.floor((from_min + reach) / step)).cast("int")
    z = (F.col("min") + F.col("k") * step - F.col("x")) / F.col("h")
    sums = (
        weighted.join(F.broadcast(params.select("column_name", "min", "max", "h")), "column_name")
        .where(first <= last)
        .select("column_name", "x", "w", "min", "max", "h", F.explode(F.sequence(first, last)).alias("k"))
        .groupBy("column_name", "k").agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("_s"))
    )
    grid = params.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    curve = grid.join(sums, ["column_name", "k"], "left").select(
        "column_name", "k", (F.col("min") + F.col("k") * step).alias("x"), "tallest",
        (F.coalesce("_s", F.lit(0.0)) / (F.col("n") * F.col("h") * SQRT_2PI)).alias("density"))
    peak = curve.groupBy("column_name").agg(F.max("density").alias("_peak"))
    return curve.join(peak, "column_name").select(
        "column_name", "k", "x", "density", (F.col("density") * F.col("tallest") / F.col("_peak")).alias("y"))


def kde_curve(p: TableProfile, points: int = CURVE_POINTS, bins: int = HISTOGRAM_BINS,
              columns: DataFrame | None = None) -> DataFrame:
    """Gaussian density (Scott's bandwidth) at ``points`` even grid points,
    scaled so that its peak equals the tallest histogram bin.

    Exact: each distinct value contributes its count times the kernel.
    """
    return _curve(p.numeric_freq.withColumnRenamed("c", "w"), _curve_params(p, bins, columns), points)


def approx_kde_curve(p: TableProfile, points: int = CURVE_POINTS, bins: int = HISTOGRAM_BINS,
                     columns: DataFrame | None = None) -> DataFrame:
    """The scaled density curve from linearly pre-binned values.

    Each value's count is split between the two neighbouring nodes of a fine
    grid, NODES per bandwidth, which keeps the error far below 1% of the tallest
    bin.  Only nodes near a value exist, so a long tail costs no more than its
    values, and the kernels to sum no longer grow with the distinct values.
    """
    params = _curve_params(p, bins, columns)
    gap = F.col("h") / NODES
    place = (F.col("x") - F.col("min")) / gap
    left = F.floor(place)
    binned = (
        p.numeric_freq.join(F.broadcast(params.select("column_name", "min", "h")), "column_name")
        .select("column_name", "min", "h", F.inline(F.array(
            F.struct(left.alias("node"), (F.col("c") * (1 - (place - left))).alias("w")),
            F.struct((left + 1).alias("node"), (F.col("c") * (place - left)).alias("w")),
        )))
        .groupBy("column_name", "min", "h", "node").agg(F.sum("w").alias("w"))
        .select("column_name", (F.col("min") + F.col("node") * gap).alias("x"), "w")
    )
    return _curve(binned, params, points).drop("density")


def box_stats(p: TableProfile) -> DataFrame:
    """Quartiles, mean, whiskers and outlier count per semantically numeric column."""
    f = p.fences.join(p.facts.select("column_name", "min", "max"), "column_name")
    return f.where(F.col("n") > 0).select(
        "column_name", "q1", "median", "q3", "mean",
        F.when(F.col("lo").isNull(), F.col("min")).otherwise(F.col("lower_whisker")).alias("lower_whisker"),
        F.when(F.col("hi").isNull(), F.col("max")).otherwise(F.col("upper_whisker")).alias("upper_whisker"),
        "outlier_count",
    )


def distribution_bands(p: TableProfile, verdict: DataFrame) -> DataFrame:
    """Status (outliers, normal, skewed, other) and skew band per semantically numeric column.

    ``verdict`` holds column_name and is_normal (see normality_verdict).
    """
    f = (
        p.fences.select("column_name", "outlier_count")
        .join(p.facts.select("column_name", "skewness"), "column_name")
        .join(verdict.select("column_name", "is_normal"), "column_name", "left")
    )
    skew = round_half_up(F.col("skewness"), 4)
    status = (
        F.when(F.col("outlier_count") > 0, "outliers")
        .when(F.col("is_normal") == F.lit(True), "normal")
        .when(skew.isNotNull() & (skew != 0) & (F.abs(skew) > 1), "skewed")
        .otherwise("other")
    )
    band = (
        F.when(skew.isNull(), F.lit(None).cast("string"))
        .when(F.abs(skew) > 1, "high").when(F.abs(skew) > 0.5, "moderate").otherwise("low")
    )
    return f.select("column_name", status.alias("status"), band.alias("skew_band"))


def missing_severity(p: TableProfile) -> DataFrame:
    """Columns with missing values banded high (> 20%), medium (> 5%) or low;
    every column with band 'none' when nothing is missing."""
    m = column_missing(p)
    any_missing = m.agg(F.coalesce(F.bool_or(F.col("pct_missing") > 0), F.lit(False)).alias("_any"))
    band = F.when(F.col("pct_missing") > 20, "high").when(F.col("pct_missing") > 5, "medium").otherwise("low")
    return (
        m.crossJoin(F.broadcast(any_missing))
        .where((F.col("_any") & (F.col("pct_missing") > 0)) | (~F.col("_any")))
        .select("column_name", "pct_missing",
                F.when(F.col("_any"), band).otherwise("none").alias("band"))
    )


def class_distribution(p: TableProfile, target: str, imbalance_share: float = 0.20) -> DataFrame:
    """Count and percentage (1 dp) of every non-null class of ``target``;
    marks the classes at the lowest percentage when that is under 20%."""
    if target not in p.raw.columns:
        raise ValueError(f"target column {target!r} is not a column of the table")
    classes = p.with_whole_texts(p.freq.where((F.col("column_name") == target) & F.col("s").isNotNull()))
    total = classes.agg(F.sum("c").alias("_total"))
    with_pct = classes.crossJoin(F.broadcast(total)).select(
        F.col("s").alias("class_value"), F.col("c").cast("long").alias("count"),
        round_half_up(100.0 * F.col("c") / F.col("_total"), 1).alias("pct"))
    low = with_pct.agg(F.min("pct").alias("_low"))
    return with_pct.crossJoin(F.broadcast(low)).select(
        "class_value", "count", "pct",
        ((F.col("pct") == F.col("_low")) & (F.col("_low") < 100 * imbalance_share)).alias("is_rarest"))


def target_histogram(p: TableProfile, target: str, bins: int = TARGET_BINS,
                     points: int = TARGET_CURVE_POINTS) -> DataFrame:
    """Histogram and scaled density curve of a regression target, as one long table."""
    if target not in p.raw.columns:
        raise ValueError(f"target column {target!r} is not a column of the table")
    only = p.facts.where(F.col("column_name") == target)
    hist = histogram(p, bins, only).select(
        F.lit("bin").alias("part"), F.col("bin").alias("idx"), F.col("bin_lo").alias("x"),
        F.col("bin_hi").alias("x_hi"), F.col("count").cast("double").alias("value"))
    curve = kde_curve(p, points, bins, only).select(
        F.lit("curve").alias("part"), F.col("k").alias("idx"), "x",
        F.lit(None).cast("double").alias("x_hi"), F.col("y").alias("value"))
    return hist.unionByName(curve)


__all__ = [
    "histogram", "kde_curve", "approx_kde_curve", "box_stats", "distribution_bands",
    "missing_severity", "class_distribution", "target_histogram",
]
