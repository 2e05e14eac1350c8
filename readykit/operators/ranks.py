"""Exact order statistics without sorting a whole group in one task.

Input is a frequency table: one row per group key and distinct value, with
the value's multiplicity.  Repeated values have already been folded by a
partial aggregation, so a value held by a third of all rows is one row here.

To turn counts into positions, each value is mapped to an order-preserving
bucket (a fine logarithmic grid: 4096 buckets per power of two, mirrored
for negatives).  Bucket totals are small; their running sums give each
bucket's first position.  Only then are values ordered, and only within one
bucket, so the work spreads over many tasks instead of one per group.  Quantiles
split a bucket again while it holds more values than a task should sort, as
happens with large values that lie close together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readykit.functions.lookup import join_lookup

_POSITIVE_BASE = 1 << 23
_INFINITE = 1 << 24
_STEPS_PER_OCTAVE = 4096
_SPLITS = 1 << 16  # equal parts of a range that is split again

#: Different values that one task puts in order.
SORTED_VALUES = 1_000_000


def order_bucket(x: Column) -> Column:
    """Map a double to an int bucket; x <= y implies bucket(x) <= bucket(y)."""
    inf = float("inf")
    mag = F.floor(F.log2(F.abs(x)) * _STEPS_PER_OCTAVE).cast("int")
    return (
        F.when(x.isNull(), F.lit(None).cast("int"))
        .when(x == F.lit(inf), F.lit(_INFINITE))
        .when(x == F.lit(-inf), F.lit(-_INFINITE))
        .when(x == 0, F.lit(0))
        .when(x > 0, F.lit(_POSITIVE_BASE) + mag)
        .otherwise(-(F.lit(_POSITIVE_BASE) + mag))
    )


def order_bucket_long(v: Column) -> Column:
    """Order-preserving bucket for 64-bit integers: the top 24 bits."""
    return F.shiftright(v, 40).cast("int")


def _bucket_starts(bucketed: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum(count).alias("_bucket_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("_bucket_start", F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)))


def with_positions(freq: DataFrame, keys: Sequence[str], value: str = "x", count: str = "c",
                   bucket=order_bucket) -> DataFrame:
    """Add ``before``: how many values of the same group are smaller than this one.

    ``freq`` has one row per (keys, value) with ``count`` copies; the copies
    occupy 0-based sorted positions ``before`` .. ``before + count - 1``.
    """
    keys = list(keys)
    b = freq.withColumn("_bucket", bucket(F.col(value)))
    starts = _bucket_starts(b, keys, count)
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_within", F.coalesce(F.sum(count).over(within), F.lit(0)))
    out = b.join(starts.select(*keys, "_bucket", "_bucket_start"), [*keys, "_bucket"])
    return out.withColumn("before", F.col("_bucket_start") + F.col("_within")).drop(
        "_bucket", "_within", "_bucket_start")


def values_at(freq: DataFrame, targets: DataFrame, keys: Sequence[str], value: str = "x",
              count: str = "c", sorted_values: int = SORTED_VALUES) -> DataFrame:
    """The value at each requested 0-based sorted position.

    ``targets`` has (keys, pos).  Each position is first placed in a bucket, a
    range of values; a range with more than ``sorted_values`` different values
    is split again between its own smallest and largest value, until every
    range fits one task.  Only then are values ordered, and only those in a
    range that holds a requested position.  ``freq`` is read once a split, so
    it should be stored.
    """
    keys = list(keys)
    x = F.col(value)
    binned = freq.withColumn("_in", F.lit(0.0)).withColumn("_bucket", order_bucket(x))
    wanted = targets.withColumn("_in", F.lit(0.0)).withColumn("_start", F.lit(0).cast("long"))
    placed = None
    while True:
        spans = _spans_holding(binned, wanted, keys, value, count).cache()  # a row per position
        crowded = (F.col("_values") > sorted_values) & (F.col("_lo") < F.col("_hi"))
        fitting = spans.where(~crowded)
        placed = fitting if placed is None else placed.unionByName(fitting)
        if not spans.agg(F.count_if(crowded)).first()[0]:
            break
        spans = spans.where(crowded)
        share = (x - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
        binned = _within_spans(freq, spans, keys, value).select(
            *keys, value, count, F.col("_lo").alias("_in"), F.floor(share * _SPLITS).alias("_bucket"))
        wanted = spans.select(*keys, "pos", "_start", F.col("_lo").alias("_in"))
    earlier = Window.partitionBy(*keys, "_lo").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ordered = _within_spans(freq, placed, keys, value).withColumn(
        "_within", F.coalesce(F.sum(count).over(earlier), F.lit(0)))
    first = F.col("_start") + F.col("_within")
    located = ordered.join(placed.select(*keys, "_lo", "_start", "pos"), [*keys, "_lo"]).where(
        (F.col("pos") >= first) & (F.col("pos") < first + F.col(count)))
    return located.select(*keys, "pos", x.alias("value"))


def _spans_holding(binned: DataFrame, wanted: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """For each wanted position the bucket that holds it: its first position,
    smallest and largest value and number of different values."""
    group = [*keys, "_in"]
    totals = binned.groupBy(*group, "_bucket").agg(
        F.sum(count).alias("_n"), F.count(F.lit(1)).alias("_values"), F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    first = F.col("_start") + F.col("_offset")
    return wanted.join(totals, group).where((F.col("pos") >= first) & (F.col("pos") < first + F.col("_n"))).select(
        *keys, "pos", first.alias("_start"), "_lo", "_hi", "_values")


def _within_spans(freq: DataFrame, spans: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The values inside any of the ranges, with their range's ends."""
    ranges = spans.select(*keys, "_lo", "_hi").distinct()
    return join_lookup(freq, ranges, keys, "inner").where(F.col(value).between(F.col("_lo"), F.col("_hi")))


def exact_quantiles(freq: DataFrame, keys: Sequence[str], probs: Sequence[float],
                    names: Sequence[str], value: str = "x", count: str = "c",
                    sorted_values: int = SORTED_VALUES, sizes: DataFrame | None = None) -> DataFrame:
    """Linearly interpolated quantiles at position p*(n-1) (0-based), per group.

    Returns keys, ``n`` and one column per name.  Groups with no value give
    no row.  ``sizes`` has (keys, n) of the groups with values, if that is known already.
    """
    keys = list(keys)
    if sizes is None:
        sizes = freq.groupBy(*keys).agg(F.sum(count).alias("n")).where(F.col("n") > 0)
    pos_exprs = []
    for p in probs:
        h = F.lit(float(p)) * (F.col("n") - 1)
        lo = F.floor(h).cast("long")
        pos_exprs += [lo, F.least(lo + 1, F.col("n") - 1)]
    targets = sizes.select(*keys, F.explode(F.array_distinct(F.array(*pos_exprs))).alias("pos"))
    found = values_at(freq, targets, keys, value, count, sorted_values)
    by_pos = found.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "value"))).alias("_at"))
    out = sizes.join(by_pos, keys)
    cols = [*[F.col(k) for k in keys], F.col("n")]
    for p, name in zip(probs, names):
        h = F.lit(float(p)) * (F.col("n") - 1)
        lo = F.floor(h).cast("long")
        hi = F.least(lo + 1, F.col("n") - 1)
        frac = h - lo
        v0 = F.element_at(F.col("_at"), lo)
        v1 = F.element_at(F.col("_at"), hi)
        inside = F.when(F.abs(v0) == float("inf"), v0).otherwise(v0 + frac * (v1 - v0))  # an infinity stays one
        q = F.when((frac == 0) | (v0 == v1), v0).otherwise(inside)
        cols.append(q.alias(name))
    return out.select(*cols)
