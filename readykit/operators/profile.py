"""Column and table profiles.

Missing counts, ranges and moments are aggregated straight from the table:
each task hands on one row per column.  Distinct counts, top values and exact
quantiles need the values themselves; they share one frequency table, a long
reshape into (column_name, value text, value as double) followed by a count per
column and value.  Long texts are counted by a short key (``value_key``), so none
is shuffled or stored; the few that a result shows are read again.  Partial aggregation folds repeated
values before the shuffle, so a hot value costs one row per task.  Jobs about
numbers build it for the numeric columns alone (``numeric_part``).  Results are
small per-column tables; nothing is collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readykit.functions.columns import (
    BOOLEAN, DATETIME, FLOATING, INTEGRAL, NESTED, NUMERIC_KINDS, OTHER, STRING, TEXT_HEAD, WHOLE_TEXT, ColumnInfo, col,
    column_infos, numeric_value, round_half_up, value_key, value_text,
)
from readykit.functions.lookup import join_lookup
from readykit.functions.missing import normalize_missing
from readykit.functions.stats import corrected_kurtosis, corrected_skewness
from readykit.operators.ranks import exact_quantiles
from readykit.session import cut_lineage

INF = float("inf")

SEMANTIC_NUMERIC = ("numeric_continuous", "numeric_discrete")

# Thresholds of the profiling rules.
ID_DISTINCT_RATIO = 0.95  # integral column with more distinct values than this share of rows is an id
DISCRETE_MAX_LEVELS = 25  # whole-valued numeric column with at most this many values is discrete
TEXT_MEAN_LENGTH = 60  # string column with a longer mean length is free text
HIGH_CARDINALITY_RATIO = 0.5
MEDIUM_CARDINALITY_LEVELS = 15
TOP_VALUES = 5


def _finite(c: Column) -> Column:
    return (c != F.lit(INF)) & (c != F.lit(-INF))


class TableProfile:
    """Lazily built aggregates of one table, shared by the profiling operators.

    ``df`` is taken as given; NaN in float columns is turned into NULL first
    unless ``normalized`` says that was already done.  Nothing runs until a
    result DataFrame is used.

    ``texts=False`` is for results that show no value, such as quality flags: numbers
    with fractions are then counted without rendering them as text, and times only as
    present or missing, so ``n_unique`` and ``top_values`` do not hold for times.
    """

    def __init__(self, df: DataFrame, target: str | None = None, normalized: bool = False,
                 materialize: bool = True, texts: bool = True):
        if target is not None and target not in df.columns:
            raise ValueError(f"target column {target!r} is not a column of the table")
        self.raw = df
        self.df = df if normalized else normalize_missing(df)
        self.target = target
        self.materialize = materialize
        self.texts = texts
        self._memo: dict[str, DataFrame] = {}
        self.infos: list[ColumnInfo] = column_infos(self.df)
        self.spark = df.sparkSession

    def memo(self, name: str, build) -> DataFrame:
        """A small result built once per profile and cached (verdict pieces reuse it)."""
        if name not in self._memo:
            self._memo[name] = build().cache()
        return self._memo[name]

    # ------------------------------------------------------------------ shapes
    @cached_property
    def meta(self) -> DataFrame:
        """One row per column: name, 1-based position, Spark type name, physical kind."""
        schema = T.StructType([
            T.StructField("column_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("dtype", T.StringType()),
            T.StructField("kind", T.StringType()),
        ])
        rows = [(i.name, i.position, i.dtype, i.kind) for i in self.infos]
        return self.spark.createDataFrame(rows, schema)

    @property
    def numeric_infos(self) -> list[ColumnInfo]:
        return [i for i in self.infos if i.is_numeric]

    @cached_property
    def long(self) -> DataFrame:
        """(column_name, s, x): every cell as text and, for numeric columns, as a double."""
        cells = [
            F.struct(
                F.lit(i.name).alias("column_name"),
                (value_text(i) if self.texts or i.kind not in (FLOATING, DATETIME)
                 else F.when(col(i.name).isNotNull(), F.lit(""))).alias("s"),
                (numeric_value(i) if i.is_numeric else F.lit(None).cast("double")).alias("x"),
            )
            for i in self.infos
        ]
        return self.df.select(F.inline(F.array(*cells)))

    @cached_property
    def freq(self) -> DataFrame:
        """(column_name, s, c, x, len): each distinct value of each column with its count.

        ``s`` is the value's key and ``len`` the length of its text.  The NULL row of a column counts its missing cells.  It is
        written once to the shared checkpoint folder: every later statistic
        reads it instead of rescanning the table, and a lost executor does
        not send the work back to the scan.
        """
        freq = value_counts(self.long, ["column_name"], by_number=not self.texts)
        return cut_lineage(freq) if self.materialize else freq

    def with_whole_texts(self, values: DataFrame) -> DataFrame:
        """Rows of ``freq`` with whole texts instead of keys.

        Reads the table again only for columns in which ``values`` has a long text.
        """
        shortened = values.where(F.col("len") > WHOLE_TEXT).select("column_name", F.col("s").alias("_key"))
        textual = [i for i in self.infos if i.kind in (STRING, NESTED, OTHER)]
        names = {r["column_name"] for r in shortened.select("column_name").distinct().collect()} if textual else set()
        if not names:
            return values
        cells = [F.struct(F.lit(i.name).alias("column_name"), value_text(i).alias("_text"))
                 for i in textual if i.name in names]
        texts = self.df.select(F.inline(F.array(*cells))).where(F.length("_text") > WHOLE_TEXT)
        texts = join_lookup(texts.withColumn("_key", value_key(F.col("_text"))), shortened, ["column_name", "_key"], "inner")
        texts = texts.distinct().withColumnRenamed("_key", "s")
        return values.join(texts, ["column_name", "s"], "left").withColumn("s", F.coalesce("_text", "s")).drop("_text")

    @cached_property
    def numeric_freq(self) -> DataFrame:
        return self.freq.where(F.col("x").isNotNull()).select("column_name", "x", "c")

    @cached_property
    def numeric_part(self) -> TableProfile:
        """The profile of the physically numeric columns alone: no text is shuffled or stored for it."""
        if not self.numeric_infos:
            return self
        numeric = self.df.select(*[col(i.name) for i in self.numeric_infos])
        target = self.target if self.target in numeric.columns else None
        return TableProfile(numeric, target, normalized=True, materialize=self.materialize, texts=self.texts)

    # ------------------------------------------------------------------ facts
    @cached_property
    def facts(self) -> DataFrame:
        """Per column: counts, distinct values, range, moments and string lengths."""
        facts = facts_from_freq(self.freq, self.meta, ["column_name"], few_keys=True)
        return facts.cache() if self.materialize else facts

    @property
    def summary(self) -> DataFrame:
        """The facts that need no distinct values: counts, range and moments per column.

        Aggregated in place, without shuffling or storing a value, unless the
        frequency table is there already.
        """
        return self.facts if "freq" in vars(self) else self._direct_summary

    @cached_property
    def _direct_summary(self) -> DataFrame:
        cells = [
            F.struct(
                F.lit(i.name).alias("column_name"),
                F.when(col(i.name).isNotNull(), F.lit("")).alias("s"),
                (numeric_value(i) if i.is_numeric else F.lit(None).cast("double")).alias("x"),
            )
            for i in self.infos
        ]
        each = self.df.select(F.inline(F.array(*cells))).withColumns({"c": F.lit(1), "len": F.lit(0)})
        return facts_from_freq(each, self.meta, ["column_name"], few_keys=True).drop("n_unique", "mean_length")

    # ------------------------------------------------------------------ types
    @cached_property
    def types(self) -> DataFrame:
        """Per column: the facts plus ``inferred_type`` and ``cardinality_level``."""
        return with_types(self.facts).cache()

    @cached_property
    def inferred(self) -> dict[str, str]:
        """Semantic type per column name, on the Spark driver.

        One short row per column (the table's width bounds it), for operators
        whose plan shape depends on which columns are numeric or categorical.
        """
        rows = self.types.select("column_name", "inferred_type").collect()
        found = {r["column_name"]: r["inferred_type"] for r in rows}
        return {i.name: found[i.name] for i in self.infos}

    def columns_typed(self, *types: str) -> list[str]:
        """Names of the columns whose semantic type is one of ``types``, in table order."""
        return [name for name, t in self.inferred.items() if t in types]

    @cached_property
    def semantic_numeric(self) -> DataFrame:
        """Columns typed numeric_continuous or numeric_discrete (the target included)."""
        return self.types.where(F.col("inferred_type").isin(*SEMANTIC_NUMERIC))

    # -------------------------------------------------------------- quantiles
    def quantiles(self, probs, names) -> DataFrame:
        """Exact interpolated quantiles of every physically numeric column.

        Found by bucketed positions, which never gather a column in one task.
        """
        sizes = None
        if self.materialize and "facts" in vars(self):  # the values are counted already
            sizes = self.facts.where(F.col("kind").isin(*NUMERIC_KINDS) & (F.col("n") > 0)).select("column_name", "n")
        return exact_quantiles(self.numeric_freq, ["column_name"], probs, names, sizes=sizes).withColumn(
            "n", F.col("n").cast("long"))

    @cached_property
    def quartiles(self) -> DataFrame:
        """column_name, n, q1, median, q3 (unrounded)."""
        return self.quantiles([0.25, 0.5, 0.75], ["q1", "median", "q3"]).cache()

    @cached_property
    def fences(self) -> DataFrame:
        """Semantically numeric columns: n, q1, median, q3, lo, hi and outlier_count."""
        sem = self.semantic_numeric.select("column_name", "position", "n", "mean")
        return fences_of(sem, self.quartiles, self.numeric_freq, ["column_name"], few_keys=True).drop("position").cache()

    # ------------------------------------------------------------- top values
    @cached_property
    def top_values(self) -> DataFrame:
        """Top five values of every column that is not semantically numeric.

        The rank is a per-column top-k, which Spark plans as a partial limit
        before the shuffle, so no column's distinct values meet in one task.
        Long texts are ranked among themselves by count and beginning first;
        those that can be in the top five are then ordered by their whole text.
        """
        wanted = self.types.where(~F.col("inferred_type").isin(*SEMANTIC_NUMERIC)).select(
            "column_name", "n")
        is_long = F.col("len") > WHOLE_TEXT
        order = F.when(is_long, F.substring("s", 1, TEXT_HEAD)).otherwise(F.col("s"))
        possible = (
            self.freq.where(F.col("s").isNotNull()).withColumn("_long", is_long).withColumn("_order", order)
            .withColumn("rank", F.rank().over(
                Window.partitionBy("column_name", "_long").orderBy(F.desc("c"), F.asc("_order"))))
            .where(F.col("rank") <= TOP_VALUES)
            .select("column_name", "s", "c", "len")
            .cache()
        )
        w = Window.partitionBy("column_name").orderBy(F.desc("c"), F.asc("s"))
        ranked = self.with_whole_texts(possible).withColumn("rank", F.row_number().over(w)).where(
            F.col("rank") <= TOP_VALUES)
        return ranked.join(F.broadcast(wanted), "column_name").select(
            "column_name",
            F.col("rank").cast("int").alias("rank"),
            F.col("s").alias("value"),
            F.col("c").cast("long").alias("count"),
            round_half_up(F.col("c") / F.col("n"), 4).alias("share"),
        )


# ---------------------------------------------------------------------------
# Keyed building blocks: the same statistics per column, or per (file, column)
# when many small tables are profiled at once.
# ---------------------------------------------------------------------------

def value_counts(cells: DataFrame, keys: list[str], by_number: bool = False) -> DataFrame:
    """Count equal values: (keys, s, x) with a value's text and number become (keys, s, c, x, len).

    ``by_number`` tells values of one text apart by their number.
    """
    keyed = cells.select(*keys, value_key(F.col("s")).alias("s"), "x", F.length("s").alias("len"))
    if by_number:
        return keyed.groupBy(*keys, "s", "x").agg(F.count(F.lit(1)).alias("c"), F.max("len").alias("len"))
    return keyed.groupBy(*keys, "s").agg(
        F.count(F.lit(1)).alias("c"), F.max("x").alias("x"), F.max("len").alias("len"))


def _small_side(few_keys: bool):
    """Send one row per key to every task where the keys are one table's columns, so that no column's values gather."""
    return F.broadcast if few_keys else lambda df: df


def facts_from_freq(freq: DataFrame, meta: DataFrame, keys: list[str], few_keys: bool = False) -> DataFrame:
    """Per key: counts, distinct values, range, moments and string lengths.

    ``freq`` has (keys, s, x, c, len); ``meta`` has (keys, position, dtype, kind),
    one row per profiled column, so that empty columns still get a row.
    Moments are two-pass: the mean first, then central sums over the
    distinct values, which keeps them exact to rounding for any scale.
    ``few_keys`` says that the keys are the columns of one table.
    """
    f = freq
    present = F.col("s").isNotNull()
    x = F.col("x")
    first = f.groupBy(*keys).agg(
        F.sum("c").alias("_rows"),
        F.sum(F.when(~present, F.col("c"))).alias("_missing"),
        F.sum(F.when(present, F.col("c"))).alias("_n"),
        F.count("s").alias("n_unique"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.sum(F.when(x.isNotNull() & ~_finite(x), F.col("c"))).alias("_n_inf"),
        F.bool_and(F.when(x.isNotNull(), _finite(x) & (x == F.rint(x)))).alias("_whole"),
        F.sum(F.col("c") * x).alias("_sum"),
        F.sum(F.when(present, F.col("c") * F.col("len"))).alias("_len"),
    )
    means = first.select(*keys, F.try_divide(F.col("_sum"), F.col("_n")).alias("_mean"), "_n_inf")
    finite_means = means.where((F.col("_n_inf").isNull()) | (F.col("_n_inf") == 0)).where(
        F.col("_mean").isNotNull())
    d = x - F.col("_mean")
    central = (
        f.where(x.isNotNull())
        .join(_small_side(few_keys)(finite_means.select(*keys, "_mean")), keys)
        .groupBy(*keys)
        .agg(
            F.sum(F.col("c") * d * d).alias("_m2"),
            F.sum(F.col("c") * d * d * d).alias("_m3"),
            F.sum(F.col("c") * d * d * d * d).alias("_m4"),
        )
    )
    out = meta.join(first, keys, "left").join(central, keys, "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    numeric = F.col("kind").isin(*NUMERIC_KINDS)
    n_inf = F.coalesce(F.col("_n_inf"), F.lit(0))
    constant = F.col("min") == F.col("max")
    nd = n.cast("double")
    raw_mean = F.try_divide(F.col("_sum"), nd)
    mean = F.when(numeric & (n > 0) & ~F.isnan(raw_mean), raw_mean)
    m2n = F.try_divide(F.col("_m2"), nd)
    g1 = F.try_divide(F.try_divide(F.col("_m3"), nd), F.pow(m2n, 1.5))
    g2 = F.try_divide(F.try_divide(F.col("_m4"), nd), m2n * m2n) - 3
    std = (
        F.when(~numeric | (n < 2), F.lit(None).cast("double"))
        .when(n_inf > 0, F.lit(None).cast("double"))
        .when(constant, F.lit(0.0))
        .otherwise(F.sqrt(F.try_divide(F.col("_m2"), nd - 1)))
    )
    skew = (
        F.when(~numeric | (n < 3) | (n_inf > 0), F.lit(None).cast("double"))
        .when(constant, F.lit(0.0))
        .otherwise(corrected_skewness(n, g1))
    )
    kurt = (
        F.when(~numeric | (n < 4) | (n_inf > 0), F.lit(None).cast("double"))
        .when(constant, F.lit(0.0))
        .otherwise(corrected_kurtosis(n, g2))
    )
    return out.select(
        *keys, "position", "dtype", "kind",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        n.alias("n"),
        F.coalesce(F.col("_missing"), F.lit(0)).cast("long").alias("n_missing"),
        F.coalesce(F.col("n_unique"), F.lit(0)).cast("long").alias("n_unique"),
        F.when(numeric, F.col("min")).alias("min"),
        F.when(numeric, F.col("max")).alias("max"),
        n_inf.cast("long").alias("n_inf"),
        F.coalesce(F.col("_whole"), F.lit(True)).alias("all_whole"),
        mean.alias("mean"),
        std.alias("std"),
        skew.alias("skewness"),
        kurt.alias("kurtosis"),
        g1.alias("g1"),
        g2.alias("g2"),
        F.when(n > 0, F.try_divide(F.col("_len"), nd)).alias("mean_length"),
    )


def with_types(facts: DataFrame) -> DataFrame:
    """Add ``inferred_type`` (first matching rule) and ``cardinality_level``."""
    numeric = F.col("kind").isin(*NUMERIC_KINDS)
    ratio = F.try_divide(F.col("n_unique"), F.col("n_rows"))
    inferred = (
        F.when(F.col("kind") == DATETIME, "datetime")
        .when(F.col("kind") == BOOLEAN, "boolean")
        .when(numeric & (F.col("n") == 0), "numeric_continuous")
        .when((F.col("kind") == INTEGRAL) & (F.col("n_missing") == 0) & (F.col("min") >= 0)
              & (ratio > ID_DISTINCT_RATIO), "id")
        .when(numeric & F.col("all_whole") & (F.col("n_unique") <= DISCRETE_MAX_LEVELS),
              "numeric_discrete")
        .when(numeric, "numeric_continuous")
        .when(F.col("mean_length") > TEXT_MEAN_LENGTH, "text")
        .when(F.col("n_unique") <= 2, "boolean")
        .otherwise("categorical")
    )
    level = (
        F.when((F.col("n_rows") > 0) & (ratio > HIGH_CARDINALITY_RATIO), "high")
        .when(F.col("n_unique") > MEDIUM_CARDINALITY_LEVELS, "medium")
        .otherwise("low")
    )
    return facts.withColumn("inferred_type", inferred).withColumn("cardinality_level", level)


def fences_of(columns: DataFrame, quartiles: DataFrame, numeric_freq: DataFrame, keys: list[str],
              few_keys: bool = False) -> DataFrame:
    """IQR fences (n >= 4), outlier counts and whiskers per key.

    ``columns`` has (keys, position, n, mean); ``quartiles`` (keys, q1, median, q3).
    """
    q = quartiles.select(*keys, "q1", "median", "q3")
    iqr = F.col("q3") - F.col("q1")
    fenced = columns.join(q, keys, "left").select(
        *keys, "position", "n", "mean", "q1", "median", "q3",
        F.when(F.col("n") >= 4, F.col("q1") - 1.5 * iqr).alias("lo"),
        F.when(F.col("n") >= 4, F.col("q3") + 1.5 * iqr).alias("hi"),
    )
    bounds = fenced.where(F.col("lo").isNotNull()).select(*keys, "lo", "hi")
    x = F.col("x")
    counts = (
        numeric_freq.join(_small_side(few_keys)(bounds), keys)
        .groupBy(*keys)
        .agg(
            F.sum(F.when((x < F.col("lo")) | (x > F.col("hi")), F.col("c")).otherwise(0)).alias("_out"),
            F.min(F.when(x >= F.col("lo"), x)).alias("_lw"),
            F.max(F.when(x <= F.col("hi"), x)).alias("_uw"),
        )
    )
    return fenced.join(counts, keys, "left").select(
        *keys, "position", "n", "mean", "q1", "median", "q3", "lo", "hi",
        F.coalesce(F.col("_out"), F.lit(0)).cast("long").alias("outlier_count"),
        F.col("_lw").alias("lower_whisker"), F.col("_uw").alias("upper_whisker"),
    )


# ---------------------------------------------------------------------------
# Operators: each takes a DataFrame and returns a small result DataFrame.
# ---------------------------------------------------------------------------

def table_overview(p: TableProfile) -> DataFrame:
    """n_rows, n_cols, n_missing_cells and their percentage of all cells (2 dp)."""
    n_cols = len(p.infos)
    totals = p.summary.agg(F.max("n_rows").alias("n_rows"), F.sum("n_missing").alias("m"))
    return totals.select(
        F.col("n_rows").cast("long").alias("n_rows"),
        F.lit(n_cols).cast("int").alias("n_cols"),
        F.coalesce(F.col("m"), F.lit(0)).cast("long").alias("n_missing_cells"),
        F.when(F.col("n_rows") > 0,
               round_half_up(F.lit(100.0) * F.col("m") / (F.col("n_rows") * F.lit(n_cols)), 2))
        .alias("pct_missing_cells"),
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows equal to an earlier row in every column (NULL equals NULL, NaN equals NaN).

    One group-by over all columns; partial aggregation folds copies before
    the shuffle, so a row repeated millions of times stays one row per task.
    """
    groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_k"))
    return groups.agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Every distinct row present more than once, with its number of copies."""
    groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n_copies"))
    return groups.where(F.col("n_copies") > 1)


def column_missing(p: TableProfile) -> DataFrame:
    return p.summary.select(
        "column_name", "n_missing",
        F.when(F.col("n_rows") > 0, round_half_up(100.0 * F.col("n_missing") / F.col("n_rows"), 2))
        .alias("pct_missing"),
    )


def column_distinct(p: TableProfile) -> DataFrame:
    return p.facts.select("column_name", "n_unique")


def cardinality_level(p: TableProfile) -> DataFrame:
    return p.types.select("column_name", "n_unique", F.col("cardinality_level").alias("level"))


def infer_types(p: TableProfile) -> DataFrame:
    return p.types.select("column_name", "inferred_type")


def numeric_summary(p: TableProfile) -> DataFrame:
    return p.summary.where(F.col("kind").isin(*NUMERIC_KINDS)).select(
        "column_name", "n",
        round_half_up(F.col("mean"), 4).alias("mean"),
        round_half_up(F.col("std"), 4).alias("std"),
        round_half_up(F.col("min"), 4).alias("min"),
        round_half_up(F.col("max"), 4).alias("max"),
    )


def median_quartiles(p: TableProfile) -> DataFrame:
    nums = p.summary.where(F.col("kind").isin(*NUMERIC_KINDS)).select("column_name", "n")
    return nums.join(p.quartiles.drop("n"), "column_name", "left").select(
        "column_name", "n", "q1", round_half_up(F.col("median"), 4).alias("median"), "q3")


def skew_kurtosis(p: TableProfile) -> DataFrame:
    return p.summary.where(F.col("kind").isin(*NUMERIC_KINDS)).select(
        "column_name", "n",
        round_half_up(F.col("skewness"), 4).alias("skewness"),
        round_half_up(F.col("kurtosis"), 4).alias("kurtosis"),
    )


def top_values(p: TableProfile) -> DataFrame:
    return p.top_values


def iqr_outliers(p: TableProfile) -> DataFrame:
    return p.fences.select(
        "column_name", "n", "lo", "hi", "outlier_count",
        (F.col("outlier_count") > 0).alias("has_outliers"))


def outlier_rows(p: TableProfile, key: str) -> DataFrame:
    """Every (row, column) whose value lies strictly outside the column's fences."""
    bounds = p.fences.where(F.col("lo").isNotNull()).select("column_name", "lo", "hi")
    infos = {i.name: i for i in p.numeric_infos}
    cells = [
        F.struct(F.lit(i.name).alias("column_name"), numeric_value(i).alias("x"))
        for i in infos.values()
    ]
    long = p.df.select(col(key).alias(key), F.inline(F.array(*cells))).where(F.col("x").isNotNull())
    return (
        long.join(F.broadcast(bounds), "column_name")
        .where((F.col("x") < F.col("lo")) | (F.col("x") > F.col("hi")))
        .select("column_name", key, "x", "lo", "hi")
    )


def numeric_values(p: TableProfile) -> DataFrame:
    """Long table of every non-missing physically numeric value as a double."""
    cells = [
        F.struct(F.lit(i.name).alias("column_name"), numeric_value(i).alias("x"))
        for i in p.numeric_infos
    ]
    return p.df.select(F.inline(F.array(*cells))).where(F.col("x").isNotNull())


def select_by_type(p: TableProfile) -> DataFrame:
    """Column lists per selection: physical_numeric, semantic_numeric, categorical."""
    t = p.types
    physical = t.where(F.col("kind").isin(*NUMERIC_KINDS)).select(
        F.lit("physical_numeric").alias("selection"), "column_name", "position")
    semantic = t.where(F.col("inferred_type").isin(*SEMANTIC_NUMERIC)).select(
        F.lit("semantic_numeric").alias("selection"), "column_name", "position")
    categorical = t.where(F.col("inferred_type") == "categorical").select(
        F.lit("categorical").alias("selection"), "column_name", "position")
    return physical.unionByName(semantic).unionByName(categorical).select(
        "selection", "column_name", F.col("position").cast("int").alias("position"))


def target_type_of(p: TableProfile, target: str) -> DataFrame:
    """classification or regression for one target column."""
    if target not in p.raw.columns:
        raise ValueError(f"target column {target!r} is not a column of the table")
    t = p.facts.where(F.col("column_name") == target)
    numeric = F.col("kind").isin(*NUMERIC_KINDS)
    return t.select(
        F.col("column_name").alias("target_column"),
        "n_unique",
        F.when(numeric & (F.col("n_unique") > 10), "regression").otherwise("classification")
        .alias("target_type"),
    )


def approx_distinct(p: TableProfile, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct non-missing values per column (HyperLogLog++).

    Reads the long reshape directly: sketches merge across tasks, so no
    value is shuffled, unlike the exact count.
    """
    counts = p.long.groupBy("column_name").agg(
        F.approx_count_distinct("s", relative_error).alias("n_unique_approx"))
    return p.meta.join(counts, "column_name", "left").orderBy("position").select(
        "column_name", F.coalesce(F.col("n_unique_approx"), F.lit(0)).cast("long").alias("n_unique_approx"))


def approx_quartiles(p: TableProfile, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of every numeric column (Greenwald-Khanna sketches):
    rank error at most n/accuracy; the count n is exact."""
    values = numeric_values(p)
    agg = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    nums = p.meta.where(F.col("kind").isin(*NUMERIC_KINDS)).select("column_name", "position")
    return nums.join(agg, "column_name", "left").orderBy("position").select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def size_estimate(p: TableProfile) -> DataFrame:
    """Logical payload size in MiB: bytes of text and nested values plus fixed
    widths of numbers, booleans and times, summed over all cells."""
    widths = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "float": 4, "double": 8,
              "boolean": 1, "date": 4, "timestamp": 8, "timestamp_ntz": 8}
    parts = []
    for i in p.infos:
        c = col(i.name)
        if i.dtype in widths:
            parts.append(F.when(c.isNotNull(), F.lit(widths[i.dtype])).otherwise(0))
        elif i.dtype == "string":
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        else:
            parts.append(F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0)))
    total = parts[0]
    for part in parts[1:]:
        total = total + part
    return p.raw.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.lit(len(p.infos)).cast("int").alias("n_cols"),
        F.coalesce(F.sum(total.cast("long")), F.lit(0)).cast("long").alias("payload_bytes"),
    ).withColumn("memory_usage_mb", round_half_up(F.col("payload_bytes") / (1024.0 * 1024.0), 3))
