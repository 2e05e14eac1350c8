"""Pairwise correlation on pairwise-complete rows.

Pearson: every partition folds its rows into p x p co-moment matrices with
NumPy (a handful of matrix products per Arrow batch), and Spark merges the
per-partition matrices with the exact parallel update of Chan et al.  Only
partitions x p^2 small rows are shuffled, whatever the row count.

Spearman: ranks depend on which rows a pair shares.  Every column is sorted
once, and its ranks are corrected for each partner by running counts of the
rows that the partner lacks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readykit.functions.columns import col, round_half_up
from readykit.session import cut_lineage

#: Different values whose counts a task holds at a time, and rows that it returns at a time.
_BLOCK_VALUES = 5_000

_MOMENT_SCHEMA = T.StructType([
    T.StructField("a", T.IntegerType()),
    T.StructField("b", T.IntegerType()),
    T.StructField("n", T.DoubleType()),
    T.StructField("mean_a", T.DoubleType()),
    T.StructField("mean_b", T.DoubleType()),
    T.StructField("m2_a", T.DoubleType()),
    T.StructField("m2_b", T.DoubleType()),
    T.StructField("c_ab", T.DoubleType()),
    T.StructField("min_a", T.DoubleType()),
    T.StructField("max_a", T.DoubleType()),
])


class _PairMoments:
    """Running pairwise-complete co-moments of p columns."""

    def __init__(self, p: int):
        z = np.zeros((p, p))
        self.n, self.ma, self.mb, self.m2a, self.m2b, self.cab = (z.copy() for _ in range(6))
        self.mina = np.full((p, p), np.inf)
        self.maxa = np.full((p, p), -np.inf)

    def add_batch(self, x: np.ndarray) -> None:
        present = ~np.isnan(x)
        if not present.any():
            return
        m = present.astype("float64")
        # shift each column by its median, which an extreme value on some row does not move
        finite = np.isfinite(x)
        ref = np.array([np.median(x[ok, j]) if ok.any() else 0.0 for j, ok in enumerate(finite.T)])
        xs = np.where(finite, x - ref, 0.0)
        endless = (present & ~finite).astype("float64")
        with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
            n = m.T @ m
            s_a = xs.T @ m  # [a, b]: sum of a over rows where a and b are present
            s_b = s_a.T
            q_a = (xs * xs).T @ m
            q_b = q_a.T
            p_ab = xs.T @ xs
            # an infinite value leaves r undefined for the pairs that share its row, and for no others
            broken = endless.T @ m
            s_a = np.where(broken > 0, np.nan, s_a)
            s_b = s_a.T
            p_ab = np.where(broken + broken.T > 0, np.nan, p_ab)
            safe = np.where(n > 0, n, 1.0)
            mean_a = s_a / safe
            mean_b = s_b / safe
            m2a = q_a - s_a * mean_a
            m2b = q_b - s_b * mean_b
            cab = p_ab - s_a * mean_b
            mean_a = mean_a + ref[:, None]
            mean_b = mean_b + ref[None, :]
            self._merge(n, mean_a, mean_b, m2a, m2b, cab)
        for j in range(x.shape[1]):
            rows = present[:, j]
            if rows.any():
                sub = np.where(present[rows], x[rows], np.nan)
                self.mina[:, j] = np.fmin(self.mina[:, j], np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0))
                self.maxa[:, j] = np.fmax(self.maxa[:, j], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0))

    def _merge(self, n, ma, mb, m2a, m2b, cab):
        tot = self.n + n
        safe = np.where(tot > 0, tot, 1.0)
        da = ma - self.ma
        db = mb - self.mb
        w = self.n * n / safe
        new_ma = np.where(tot > 0, self.ma + da * n / safe, 0.0)
        new_mb = np.where(tot > 0, self.mb + db * n / safe, 0.0)
        self.m2a = np.where(n > 0, self.m2a + m2a + da * da * w, self.m2a)
        self.m2b = np.where(n > 0, self.m2b + m2b + db * db * w, self.m2b)
        self.cab = np.where(n > 0, self.cab + cab + da * db * w, self.cab)
        self.ma, self.mb, self.n = new_ma, new_mb, tot


def _partition_moments(names: Sequence[str]):
    p = len(names)

    def fold(batches):
        acc = _PairMoments(p)
        for pdf in batches:
            acc.add_batch(pdf[list(names)].to_numpy(dtype="float64", na_value=np.nan))
        a, b = np.nonzero(acc.n > 0)
        if a.size:
            yield pd.DataFrame({
                "a": a.astype("int32"), "b": b.astype("int32"), "n": acc.n[a, b],
                "mean_a": acc.ma[a, b], "mean_b": acc.mb[a, b],
                "m2_a": acc.m2a[a, b], "m2_b": acc.m2b[a, b], "c_ab": acc.cab[a, b],
                "min_a": acc.mina[a, b], "max_a": acc.maxa[a, b],
            })

    return fold


def pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per ordered pair (col_a, col_b): n_pairs, mean/var of both and covariance
    over the rows where both are present (NaN counts as missing)."""
    columns = list(columns)
    if not columns:
        schema = "col_a string, col_b string, n_pairs bigint, C double, M2A double, M2B double, " \
                 "constant_a boolean, constant_b boolean"
        return df.sparkSession.createDataFrame([], schema)
    names = [f"c{i}" for i in range(len(columns))]
    values = df.select(*[
        F.when(~F.isnan(col(c).cast("double")), col(c).cast("double")).alias(n)
        for c, n in zip(columns, names)
    ])
    # one small row per partition and pair; cached so the NumPy fold runs once for both merge passes
    parts = values.mapInPandas(_partition_moments(names), _MOMENT_SCHEMA).cache()
    totals = parts.groupBy("a", "b").agg(
        F.sum("n").alias("N"),
        F.try_divide(F.sum(F.col("n") * F.col("mean_a")), F.sum("n")).alias("MA"),
        F.try_divide(F.sum(F.col("n") * F.col("mean_b")), F.sum("n")).alias("MB"),
        F.min("min_a").alias("min_a"),
        F.max("max_a").alias("max_a"),
    )
    merged = parts.join(totals.select("a", "b", "MA", "MB"), ["a", "b"]).groupBy("a", "b").agg(
        F.sum(F.col("c_ab") + F.col("n") * (F.col("mean_a") - F.col("MA")) * (F.col("mean_b") - F.col("MB")))
        .alias("C"),
        F.sum(F.col("m2_a") + F.col("n") * (F.col("mean_a") - F.col("MA")) ** 2).alias("M2A"),
        F.sum(F.col("m2_b") + F.col("n") * (F.col("mean_b") - F.col("MB")) ** 2).alias("M2B"),
    )
    stats = totals.join(merged, ["a", "b"])
    lookup = F.array(*[F.lit(c) for c in columns])
    ranges = stats.select(F.col("a").alias("b"), F.col("b").alias("a"),
                          F.col("min_a").alias("min_b"), F.col("max_a").alias("max_b"))
    out = stats.join(ranges, ["a", "b"])
    return out.select(
        F.element_at(lookup, F.col("a") + 1).alias("col_a"),
        F.element_at(lookup, F.col("b") + 1).alias("col_b"),
        F.col("N").cast("long").alias("n_pairs"),
        "C", "M2A", "M2B",
        (F.col("min_a") == F.col("max_a")).alias("constant_a"),
        (F.col("min_b") == F.col("max_b")).alias("constant_b"),
    )


def _pair_grid(spark, columns: Sequence[str]) -> DataFrame:
    """Every ordered pair of the given column names (built from the schema, not the data)."""
    return spark.createDataFrame([(a, b) for a in columns for b in columns], "col_a string, col_b string")


def _r_expr():
    r = F.try_divide(F.col("C"), F.sqrt(F.col("M2A") * F.col("M2B")))
    defined = (F.col("n_pairs") >= 2) & ~F.col("constant_a") & ~F.col("constant_b") & ~F.isnan(r) \
        & (F.abs(r) != F.lit(float("inf")))
    return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pearson_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unrounded Pearson r for every ordered pair, both orders and the diagonal.

    Pairs with no shared row are kept with n_pairs 0 and a NULL r.
    """
    moments = pair_moments(df, columns)
    grid = _pair_grid(df.sparkSession, columns)
    got = moments.select("col_a", "col_b", "n_pairs", _r_expr().alias("r"))
    return grid.join(got, ["col_a", "col_b"], "left").select(
        "col_a", "col_b", F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"), "r")


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r rounded to 3 places."""
    if len(columns) < 2:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, n_pairs bigint, r double")
    m = pearson_long(df, columns)
    return m.select("col_a", "col_b", "n_pairs", round_half_up(F.col("r"), 3).alias("r"))


def multicollinearity(df: DataFrame, columns: Sequence[str], threshold: float = 0.85) -> DataFrame:
    """One row: n_columns, n_strong (unordered pairs with abs(r) > threshold), flag."""
    n_cols = len(columns)
    if n_cols < 2:
        return df.sparkSession.createDataFrame(
            [(n_cols, 0, False)], "n_columns int, n_strong bigint, has_multicollinearity boolean")
    m = pearson_long(df, columns).where(F.col("col_a") < F.col("col_b"))
    return m.agg(
        F.lit(n_cols).cast("int").alias("n_columns"),
        F.count(F.when(F.abs(F.col("r")) > threshold, True)).cast("long").alias("n_strong"),
    ).withColumn("has_multicollinearity", F.col("n_strong") > 0)


def strong_pairs(df: DataFrame, columns: Sequence[str], threshold: float = 0.85) -> DataFrame:
    """Ordered pairs of different columns whose r, rounded to 2 places, exceeds the threshold."""
    if len(columns) < 2:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, r double")
    m = pearson_long(df, columns).where(F.col("col_a") != F.col("col_b"))
    r2 = round_half_up(F.col("r"), 2)
    return m.where(F.abs(r2) > threshold).select("col_a", "col_b", r2.alias("r"))


def missing_correlation(df: DataFrame, float_columns: Sequence[str] = ()) -> DataFrame:
    """Pearson r (3 places) between the missing-value indicators of the columns
    that are missing in some but not all rows; both orders and the diagonal.

    NaN counts as missing in ``float_columns``.
    """
    columns = list(df.columns)
    floats = set(float_columns)
    names = [f"m{i}" for i in range(len(columns))]
    flags = df.select(*[
        F.when(col(c).isNull() | (F.isnan(col(c)) if c in floats else F.lit(False)), 1.0)
        .otherwise(0.0).alias(n)
        for c, n in zip(columns, names)
    ])
    counts = flags.agg(*[F.sum(n).alias(n) for n in names], F.count(F.lit(1)).alias("_rows"))
    partly = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("name"), ((F.col(n) > 0) & (F.col(n) < F.col("_rows"))).alias("partly"))
        for n in names
    ])).alias("e")).where("e.partly").select(F.col("e.name").alias("name"))
    r = pearson_long(flags, names)
    lookup = F.create_map(*[x for n, c in zip(names, columns) for x in (F.lit(n), F.lit(c))])
    keep_a = partly.withColumnRenamed("name", "col_a")
    keep_b = partly.withColumnRenamed("name", "col_b")
    return (
        r.join(F.broadcast(keep_a), "col_a").join(F.broadcast(keep_b), "col_b")
        .select(lookup[F.col("col_a")].alias("col_a"), lookup[F.col("col_b")].alias("col_b"),
                round_half_up(F.col("r"), 3).alias("r"))
    )


def _tied_counts(values: np.ndarray, gaps: np.ndarray, wide: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For sorted values, _BLOCK_VALUES different ones at a time: their rows, which of the values each
    row holds, and per value how many rows hold it: all rows first, then those that lack each of the
    `wide` columns."""
    begin = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    edges = np.append(begin, len(values))
    for at in range(0, len(begin), _BLOCK_VALUES):
        ends = edges[at:at + _BLOCK_VALUES + 1]
        rows = slice(ends[0], ends[-1])
        which = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        counts = np.zeros((len(ends) - 1, wide + 1), np.int64)
        counts[:, 0] = np.diff(ends)
        lengths = np.fromiter(map(len, gaps[rows]), np.int64, len(which))
        if lengths.any():
            np.add.at(counts, (np.repeat(which, lengths), np.concatenate(gaps[rows]).astype(np.int64) + 1), 1)
        yield rows, which, counts


def _neighbouring_counts(edges: pd.DataFrame) -> tuple[dict, dict]:
    """What each piece of the sorted cells must know of the others.

    edges: one row per piece and column with its first and last value and the counts of
    all its rows and of those at either value.  Returns per (piece, column) the counts of
    earlier pieces, those equal to its first value, and those in later pieces equal to its
    last; and per column the counts of all rows.
    """
    around, totals = {}, {}
    for column, rows in edges.sort_values(["column", "piece"]).groupby("column"):
        rows = rows.to_dict("records")
        for r in rows:
            for name in ("total", "at_first", "at_last"):
                r[name] = np.asarray(r[name], np.int64)
        zero = np.zeros_like(rows[0]["total"])
        before, same, last = zero, zero, None
        for r in rows:
            r["before"], r["earlier"] = before, same if r["first"] == last else zero
            before = before + r["total"]
            same = r["at_last"] + (r["earlier"] if r["first"] == r["last"] else zero)
            last = r["last"]
        same, first = zero, None
        for r in reversed(rows):
            later = same if r["last"] == first else zero
            around[r["piece"], column] = r["before"], r["earlier"], later
            same = r["at_first"] + (later if r["first"] == r["last"] else zero)
            first = r["first"]
        totals[column] = before
    return around, totals


def spearman_matrix(df: DataFrame, columns: Sequence[str], piece_cells: int = 100_000) -> DataFrame:
    """Spearman r on pairwise-complete rows, rounded to 3 places, both orders and diagonal.

    Every column is sorted once, all columns in one range-partitioned sort whose pieces hold
    about `piece_cells` cells; copies of one value may spread over pieces.  A value's rank
    among the rows that a partner column shares is its rank among all rows less the rows
    before it that the partner lacks, so each cell gets one rank per partner with gaps from
    running counts.  The ranks then meet again by row, where all pairs are correlated at
    once.  Ties get their mean rank.  r is NULL below 2 shared rows or for constant ranks.
    """
    columns = list(columns)
    spark, p = df.sparkSession, len(columns)
    if p < 2:
        return spark.createDataFrame([], "col_a string, col_b string, n_pairs bigint, r double")
    # Adding 0.0 makes a negative zero equal to zero.
    values = F.array(*[F.when(~F.isnan(col(c).cast("double")), col(c).cast("double") + F.lit(0.0)) for c in columns])
    gaps = F.filter(F.array(*[F.when(F.col("v")[i].isNull(), F.lit(i)) for i in range(p)]), lambda i: i.isNotNull())
    rows = df.select(values.alias("v")).select(F.monotonically_increasing_id().alias("row"), "v", gaps.alias("gaps"))
    cells = rows.select("row", "gaps", F.posexplode("v").alias("column", "value")).where(F.col("value").isNotNull())
    pieces = max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.count() * p // piece_cells)
    ordered = cut_lineage(
        cells.repartitionByRange(pieces, "column", "value", F.xxhash64("row")).sortWithinPartitions("column", "value")
        .withColumn("piece", F.spark_partition_id()))

    def parts(frames):
        """The columns of a task's piece; a piece has a bounded number of cells."""
        frames = [f for f in frames if len(f)]
        if frames:
            for (piece, column), part in pd.concat(frames).groupby(["piece", "column"]):
                yield piece, column, part, part["value"].to_numpy()

    def summarise(frames):
        for piece, column, part, value in parts(frames):
            total, at_first = np.zeros(p + 1, np.int64), None
            for _, _, counts in _tied_counts(value, part["gaps"].to_numpy(), p):
                total += counts.sum(axis=0)
                at_first, at_last = counts[0] if at_first is None else at_first, counts[-1]
            yield pd.DataFrame({"piece": [piece], "column": [column], "first": [value[0]], "last": [value[-1]],
                                "total": [total], "at_first": [at_first], "at_last": [at_last]})

    edges = ordered.select("piece", "column", "value", "gaps").mapInPandas(
        summarise, "piece int, column int, first double, last double, total array<long>, at_first array<long>, at_last array<long>").toPandas()
    around, totals = _neighbouring_counts(edges)
    present = np.stack([totals.get(i, np.zeros(p + 1, np.int64)) for i in range(p)])
    shared = present[:, :1] - present[:, 1:]  # rows that both columns of a pair have
    lacking = [i for i in range(p) if present[:, i + 1].any()]
    known = spark.sparkContext.broadcast(around)

    def rank(frames):
        """Twice the distance of each cell's rank from the mean rank: for partners without gaps, then for each with gaps."""
        for piece, column, part, value in parts(frames):
            before, earlier, later = known.value[piece, column]
            for rows, which, counts in _tied_counts(value, part["gaps"].to_numpy(), p):
                less = np.cumsum(counts, axis=0) - counts + before
                before = before + counts.sum(axis=0)
                if rows.start == 0:
                    less[0] -= earlier
                    counts[0] += earlier
                if rows.stop == len(part):
                    counts[-1] += later
                twice = 2 * less + counts
                ranks = np.concatenate([twice[:, :1], twice[:, :1] - twice[:, [i + 1 for i in lacking]]], axis=1)
                ranks -= np.concatenate([present[column, :1], shared[column, lacking]])
                numbers = part["row"].to_numpy()[rows]
                for at in range(0, len(which), _BLOCK_VALUES):
                    some = slice(at, at + _BLOCK_VALUES)
                    yield pd.DataFrame({"row": numbers[some], "column": column, "ranks": list(ranks[which[some]])})

    def multiply(frames):
        """Sums over a task's rows of the products and squares of every pair's ranks."""
        products, squares = np.zeros((p, p)), np.zeros((p, p))

        def add(row, column, ranks):
            _, at = np.unique(row, return_inverse=True)
            for low in range(0, at[-1] + 1 if len(at) else 0, 1000):
                some = slice(*np.searchsorted(at, [low, low + 1000]))
                n = at[some][-1] - low + 1
                table, has = np.zeros((n, p, p)), np.zeros((n, p), bool)
                given = np.stack(ranks[some]).astype(float)
                cells = np.repeat(given[:, :1], p, axis=1)
                cells[:, lacking] = given[:, 1:]
                table[at[some] - low, column[some]] = cells
                has[at[some] - low, column[some]] = True
                table *= has[:, None, :]
                products[:] += np.einsum("rab,rba->ab", table, table)
                squares[:] += np.einsum("rab,rab->ab", table, table)

        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame])
            row = held["row"].to_numpy()
            if not len(row):
                continue
            whole = np.searchsorted(row, row[-1])  # the last row may go on in the next frame
            add(row[:whole], held["column"].to_numpy()[:whole], held["ranks"].to_numpy()[:whole])
            held = held.iloc[whole:]
        if held is not None:
            add(held["row"].to_numpy(), held["column"].to_numpy(), held["ranks"].to_numpy())
        a, b = np.divmod(np.arange(p * p), p)
        yield pd.DataFrame({"a": a, "b": b, "product": products.ravel(), "square_a": squares.ravel(), "square_b": squares.T.ravel()})

    ranked = ordered.select("piece", "row", "column", "value", "gaps").mapInPandas(rank, "row long, column int, ranks array<long>")
    sums = ranked.repartition("row").sortWithinPartitions("row").mapInPandas(
        multiply, "a int, b int, product double, square_a double, square_b double").groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("product", "square_a", "square_b")])
    pairs = spark.createDataFrame(
        [(i, j, a, b, int(shared[i, j])) for i, a in enumerate(columns) for j, b in enumerate(columns)],
        "a int, b int, col_a string, col_b string, n_pairs bigint")
    r = F.col("product") / (F.sqrt("square_a") * F.sqrt("square_b"))
    return pairs.join(sums, ["a", "b"], "left").select(
        "col_a", "col_b", "n_pairs",
        round_half_up(F.when((F.col("n_pairs") >= 2) & (F.col("square_a") > 0) & (F.col("square_b") > 0),
                             F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))), 3).alias("r"))
