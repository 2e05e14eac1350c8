"""Categorical encoders, class rebalancing by undersampling, and a
distributed sorted index.

Level tables are DataFrames, not driver lists, except the one-hot level
list, which is capped at its documented size (the 50 most frequent
levels) by definition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readykit.functions.columns import col
from readykit.operators.ranks import order_bucket_long, with_positions
from readykit.session import cut_lineage

OTHER_LEVEL = "__other__"


# ---------------------------------------------------------------- one-hot
@dataclass
class OneHotLevels:
    column: str
    levels: list[str]

    def indicator(self, df: DataFrame, keep=()) -> DataFrame:
        """Long form: the column and its `name_of_level`."""
        return df.select(*[col(k) for k in keep], col(self.column), self.name_of_level().alias("indicator"))

    def name_of_level(self) -> Column:
        """'column=level', 'column=__other__', or NULL for a missing value."""
        c = col(self.column)
        return F.when(c.isNull(), F.lit(None).cast("string")).when(
            c.isin(*self.levels) if self.levels else F.lit(False), F.concat(F.lit(f"{self.column}="), c)
        ).otherwise(F.lit(f"{self.column}={OTHER_LEVEL}"))

    def column_names(self) -> list[str]:
        """'column=level' per kept level; a level whose name differs from an
        earlier one only in case gets '#n' appended (Spark names ignore case)."""
        names, seen = [], {}
        for level in self.levels:
            name = f"{self.column}={level}"
            n = seen.get(name.lower(), 0)
            seen[name.lower()] = n + 1
            names.append(name if n == 0 else f"{name}#{n + 1}")
        return names

    def wide(self, df: DataFrame, keep=()) -> DataFrame:
        """Wide form: one 0/1 column per kept level and one for the rest."""
        c = col(self.column)
        known = c.isin(*self.levels) if self.levels else F.lit(False)
        cols = [F.when(c == F.lit(level), 1).otherwise(0).alias(name)
                for level, name in zip(self.levels, self.column_names())]
        cols.append(F.when(c.isNotNull() & ~known, 1).otherwise(0).alias(f"{self.column}={OTHER_LEVEL}"))
        return df.select(*[col(k) for k in keep], *cols)


def fit_onehot(df: DataFrame, column: str, max_levels: int = 50) -> OneHotLevels:
    """The most frequent levels (ties by value), found by a per-task partial top-k."""
    counts = df.where(col(column).isNotNull()).groupBy(col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("v")).limit(max_levels).collect()
    return OneHotLevels(column, [r["v"] for r in top])


# ---------------------------------------------------------------- sorted index
def sorted_index(values: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """(value, index): distinct non-null values numbered from 0 in sorted order.

    The distinct values are range-partitioned and sorted by Spark, written
    once to the checkpoint folder, counted per partition, and numbered as
    partition offset plus local position, so no task holds all values.
    """
    spark = values.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.select(col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    ordered = cut_lineage(distinct.repartitionByRange(partitions, "value").sortWithinPartitions("value")
                          .withColumn("_part", F.spark_partition_id()))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy("value")))
    return local.join(F.broadcast(offsets.select("_part", "_offset")), "_part").select(
        "value", (F.col("_offset") + F.col("_local") - 1).cast("int").alias("index"))


@dataclass
class OrdinalLevels:
    column: str
    levels: DataFrame  # (value, index)

    def transform(self, df: DataFrame, keep=(), out: str | None = None) -> DataFrame:
        out = out or f"{self.column}_index"
        joined = df.join(self.levels, col(self.column) == F.col("value"), "left")
        return joined.select(
            *[col(k) for k in keep], col(self.column),
            F.when(col(self.column).isNull(), F.lit(None).cast("int"))
            .otherwise(F.coalesce(F.col("index"), F.lit(-1))).cast("int").alias(out))


def fit_ordinal(df: DataFrame, column: str) -> OrdinalLevels:
    return OrdinalLevels(column, sorted_index(df, column))


# ---------------------------------------------------------------- target encoding
@dataclass
class TargetEncoding:
    column: str
    target: str
    levels: DataFrame  # (level, n, s) over all labelled rows
    global_mean: float
    smoothing: float

    def transform(self, df: DataFrame, keep=()) -> DataFrame:
        """Apply to another table: all labelled training rows; unseen level gets the global mean."""
        joined = df.join(self.levels, col(self.column).eqNullSafe(F.col("level")), "left")
        g = F.lit(self.global_mean)
        enc = (F.coalesce(F.col("s"), F.lit(0.0)) + self.smoothing * g) / (
            F.coalesce(F.col("n"), F.lit(0)) + self.smoothing)
        return joined.select(*[col(k) for k in keep], enc.alias("encoding"))


def _level_stats(df: DataFrame, column: str, target: str, by=()) -> DataFrame:
    return df.where(col(target).isNotNull()).groupBy(col(column).alias("level"), *by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(col(target).cast("double")).alias("s"))


def fit_target_encoding(df: DataFrame, column: str, target: str, smoothing: float = 10.0) -> TargetEncoding:
    levels = _level_stats(df, column, target)
    g = df.where(col(target).isNotNull()).agg(F.avg(col(target).cast("double"))).first()[0]
    return TargetEncoding(column, target, levels, g, smoothing)


def target_encode_out_of_fold(df: DataFrame, column: str, target: str, fold: F.Column,
                              smoothing: float = 10.0, keep=()) -> DataFrame:
    """Smoothed mean of ``target`` per level of ``column``, each row encoded from
    the labelled rows of the other folds only.

    Per (level, fold) sums are small; totals minus the row's own fold give
    the out-of-fold figures without joining rows to rows.
    """
    tagged = df.withColumn("_fold", fold)
    per = _level_stats(tagged, column, target, by=[F.col("_fold")])
    per_level = per.groupBy("level").agg(F.sum("n").alias("ln"), F.sum("s").alias("ls"))
    per_fold = per.groupBy("_fold").agg(F.sum("n").alias("fn"), F.sum("s").alias("fs"))
    total = per.agg(F.sum("n").alias("tn"), F.sum("s").alias("ts"))
    joined = (
        tagged.join(per_fold, "_fold", "left").crossJoin(F.broadcast(total))
        .join(per_level, col(column).eqNullSafe(F.col("level")), "left").drop("level")
        .join(per.select(F.col("level").alias("_lv"), F.col("_fold").alias("_f2"), F.col("n").alias("own_n"),
                         F.col("s").alias("own_s")),
              col(column).eqNullSafe(F.col("_lv")) & (F.col("_fold") == F.col("_f2")), "left")
    )
    g = F.try_divide(F.col("ts") - F.coalesce(F.col("fs"), F.lit(0.0)),
                     F.col("tn") - F.coalesce(F.col("fn"), F.lit(0)))
    n = F.coalesce(F.col("ln"), F.lit(0)) - F.coalesce(F.col("own_n"), F.lit(0))
    s = F.coalesce(F.col("ls"), F.lit(0.0)) - F.coalesce(F.col("own_s"), F.lit(0.0))
    return joined.select(*[col(k) for k in keep], ((s + smoothing * g) / (n + smoothing)).alias("encoding"))


# ---------------------------------------------------------------- undersampling
def undersample(df: DataFrame, target: str, key: str, seed: int = 42) -> DataFrame:
    """Keep the smallest class's size m of every class, chosen by a seeded hash
    of ``key``: the m rows with the lowest hash in each class.

    The hash order within a class is found with bucketed prefix counts, so
    a class holding most of the rows is still spread over many tasks.
    """
    labelled = df.where(col(target).isNotNull()).withColumn("_h", F.xxhash64(F.lit(seed), col(key)))
    counts = labelled.groupBy(col(target).alias("_class")).agg(F.count(F.lit(1)).alias("_cnt"))
    m = counts.agg(F.min("_cnt").alias("_m"))
    freq = labelled.groupBy(col(target).alias("_class"), "_h").agg(F.count(F.lit(1)).alias("c")).withColumnRenamed(
        "_h", "x")
    pos = with_positions(freq, ["_class"], value="x", count="c", bucket=order_bucket_long)
    chosen = pos.crossJoin(F.broadcast(m)).where(F.col("before") < F.col("_m")).select(
        F.col("_class").alias("_kc"), F.col("x").alias("_kh"))
    return labelled.join(chosen, (col(target) == F.col("_kc")) & (F.col("_h") == F.col("_kh")), "left_semi").drop("_h")
