"""Product quantisation of vectors in integer arithmetic, exact and repeatable.

Vectors are cut into parts, and each part is replaced by the number of the nearest
entry of its codebook, which k-means refines.  Most parts keep their entry from one
round to the next.  So each part carries its closest other entries with lower bounds
of their distances, and one bound for all entries beyond them (Drake and Hamerly's
adaptive bounds).  Bounds fall by as much as the entries moved; only where one is no
longer above the distance to the present entry are distances computed anew, in whole
numbers, so that the result equals that of comparing every part with every entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readykit.functions.lookup import join_lookup
from readykit.llm.common import Workspace
from readykit.session import cut_lineage

#: Closest other entries that each part carries at first, and at least.
NEAR, MIN_NEAR = 16, 2
#: Share of the parts that must find all entries in doubt among those they carry.
SERVED = 0.98
STATE = "vec_id long, label {label}, parts binary, codes binary, near binary, bounds binary, depths binary, error long"


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def squared_distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Exact squared distances, whole numbers: points (n, width) from codes (m, width) or, row by row, (n, m, width)."""
    largest = int(max(np.abs(points).max(initial=0), np.abs(codes).max(initial=0)))
    if 4 * largest**2 * points.shape[1] >= 2**63:
        raise ValueError("vector components are too large for exact distances")
    if codes.ndim == 2 and 4 * largest**2 * points.shape[1] < 2**53:
        # Doubles hold whole numbers of this size exactly, in any order of summing.
        x, c = points.astype(np.float64), codes.astype(np.float64)
        return ((x**2).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c**2).sum(axis=1)).astype(np.int64)
    if codes.ndim == 2:
        return np.stack([((points - code) ** 2).sum(axis=1) for code in codes], axis=1)
    return ((points[:, None, :] - codes) ** 2).sum(axis=2)


@dataclass
class Bounds:
    """What is known of n points: their entry, its exact squared distance, the closest others with rising lower bounds, and last a bound for all the rest."""

    code: np.ndarray  # (n,)
    distance: np.ndarray  # (n,), squared
    near: np.ndarray  # (n, b)
    lower: np.ndarray  # (n, b + 1), not squared
    depth: np.ndarray  # (n,), how many of the others were in doubt; b + 1: all entries


def search_all(points: np.ndarray, codes: np.ndarray, b: int) -> Bounds:
    """Compare every point with every entry; of equally near entries the first counts."""
    squared = squared_distances(points, codes)
    rows = np.arange(len(points))
    code = squared.argmin(axis=1)
    distance = squared[rows, code]
    squared[rows, code] = np.iinfo(np.int64).max
    b = min(b, len(codes) - 1)
    order = np.argpartition(squared, b, axis=1)[:, :b + 1] if b else np.zeros((len(points), 1), dtype=np.int64)
    order = np.take_along_axis(order, np.take_along_axis(squared, order, axis=1).argsort(axis=1), axis=1)
    return Bounds(code, distance, order[:, :b], np.sqrt(np.take_along_axis(squared, order, axis=1)), np.full(len(points), b + 1))


def search_near(points: np.ndarray, codes: np.ndarray, moved: np.ndarray, known: Bounds, b: int) -> Bounds:
    """Assign points again after each entry has moved by `moved`, looking only at entries whose bounds leave a doubt."""
    rows = np.arange(len(points))
    code, near = known.code.copy(), known.near
    distance = squared_distances(points, codes[code][:, None, :])[:, 0]
    lower = known.lower.astype(np.float64)
    lower[:, :-1] -= moved[near]
    lower[:, -1] -= moved.max()
    # From each place on, all entries are at least this far away.
    rising = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
    depth = (rising <= np.sqrt(distance)[:, None] * (1 + 1e-9)).sum(axis=1)
    found = Bounds(code, distance, near.copy(), lower, depth)

    for d in np.unique(depth[(depth > 0) & (depth <= near.shape[1])]).tolist():
        at = np.flatnonzero(depth == d)
        tried = np.concatenate([code[at, None], near[at, :d]], axis=1)
        squared = np.concatenate([distance[at, None], squared_distances(points[at], codes[near[at, :d]])], axis=1)
        order = np.lexsort((tried, squared), axis=1)
        tried, squared = np.take_along_axis(tried, order, axis=1), np.take_along_axis(squared, order, axis=1)
        found.code[at], found.distance[at] = tried[:, 0], squared[:, 0]
        found.near[at, :d], found.lower[at, :d] = tried[:, 1:], np.sqrt(squared[:, 1:])
    # Keep the bounds of the entries in order; the last one stands for the rest.
    order = found.lower[:, :-1].argsort(axis=1)
    found.near = np.take_along_axis(found.near, order, axis=1)
    found.lower[:, :-1] = np.take_along_axis(found.lower[:, :-1], order, axis=1)
    if b < near.shape[1]:
        found.lower = np.concatenate([found.lower[:, :b], found.lower[:, b:].min(axis=1, keepdims=True)], axis=1)
        found.near = found.near[:, :b]

    at = rows[depth > near.shape[1]]
    if len(at):
        new = search_all(points[at], codes, b)
        found.code[at], found.distance[at], found.near[at], found.lower[at] = new.code, new.distance, new.near, new.lower
    return found


def _assign(state: DataFrame, books: np.ndarray, moved: np.ndarray | None, b: int, schema: str) -> DataFrame:
    """The state after one more assignment; moved: how far each entry went since the last one (None: there was none)."""
    parts, entries, width = books.shape
    b = min(b, entries - 1)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            n = len(frame)
            if not n:
                continue
            unpack = lambda name, kind: np.frombuffer(b"".join(frame[name]), dtype=kind).reshape(n, parts, -1)
            points = unpack("parts", np.int64)
            found = []
            for p in range(parts):
                if moved is None:
                    found.append(search_all(points[:, p], books[p], b))
                else:
                    known = Bounds(unpack("codes", np.uint8)[:, p, 0].astype(np.int64), None, unpack("near", np.uint8)[:, p].astype(np.int64), unpack("bounds", np.float32)[:, p], None)
                    found.append(search_near(points[:, p], books[p], moved[p], known, b))
            pack = lambda arrays, kind: [a.tobytes() for a in np.stack(arrays, axis=1).astype(kind)]
            yield frame.assign(
                codes=pack([f.code for f in found], np.uint8), near=pack([f.near for f in found], np.uint8),
                bounds=pack([np.maximum(f.lower, 0) * (1 - 1e-6) for f in found], np.float32),  # rounded down
                depths=pack([f.depth for f in found], np.uint8), error=sum(f.distance for f in found))

    return state.mapInPandas(assign, schema)


def _averages(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's new value: the mean of its parts, rounded down; an unused entry stays."""
    parts, entries, width = books.shape

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, sizes = np.zeros((parts, entries, width), dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        for frame in frames:
            points = np.frombuffer(b"".join(frame["parts"]), dtype=np.int64).reshape(len(frame), parts, width)
            codes = np.frombuffer(b"".join(frame["codes"]), dtype=np.uint8).reshape(len(frame), parts)
            for p in range(parts):
                np.add.at(totals[p], codes[:, p], points[:, p])
                sizes[p] += np.bincount(codes[:, p], minlength=entries)
        at = np.argwhere(sizes)
        yield pd.DataFrame({"part": at[:, 0], "entry": at[:, 1], "n": sizes[sizes > 0], "total": list(totals[sizes > 0])})

    sums = state.select("parts", "codes").mapInPandas(add, "part int, entry int, n long, total array<long>")
    whole = lambda i: F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}")
    new = books.copy()
    for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *map(whole, range(width))).collect():  # parts x entries rows
        new[row["part"], row["entry"]] = [int(row[f"t{i}"]) // row["n"] for i in range(width)]
    return new


def _carried(state: DataFrame, b: int) -> int:
    """How many entries to carry on: as many as serve nearly all parts, never more than now."""
    depth = F.explode(F.transform(F.sequence(F.lit(1), F.length("depths")), lambda i: F.conv(F.hex(F.substring("depths", i, F.lit(1))), 16, 10).cast("int")))
    counts = dict(map(tuple, state.select(depth.alias("depth")).groupBy("depth").count().collect()))  # at most b + 2 rows
    total, seen = sum(counts.values()), 0
    for depth in range(b + 1):
        seen += counts.get(depth, 0)
        if seen >= SERVED * total:
            return max(min(MIN_NEAR, b), depth)
    return b


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Replace each of `parts` equal parts of every vector by the number of its nearest codebook entry.

    vectors: vec_id, embedding, label; other columns are ignored.  Vectors that are
    null or hold a null or non-finite component are left out, as are those of another
    length than most.  A component x counts as the whole number floor(scale * x).
    Codebooks start with the vectors of the smallest vec_ids (equal ids: the smaller
    vector first, null ids last) and are averaged `rounds` times; there are at most
    256 entries, and fewer if there are fewer vectors.

    Returns a row per vector (vec_id, label, codes: a byte per part, error: its squared
    distance from the entries) and the codebooks (part, entry, place in the part).
    """
    spark = vectors.sparkSession
    kept = vectors.where(complete(F.col("embedding"))).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("numbers"))
    most = kept.groupBy(F.size("numbers").alias("n")).count().orderBy(F.desc("count"), "n").first()
    label = vectors.schema["label"].dataType.simpleString()
    if most is None:
        return spark.createDataFrame([], f"vec_id long, label {label}, codes binary, error long"), np.zeros((parts, 0, 0), dtype=np.int64)
    length = most["n"]
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("numbers") == length)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").limit(entries).collect()
    books = np.array([r["numbers"] for r in first], dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(parts=[np.asarray(v, dtype=np.int64).tobytes() for v in frame.pop("numbers")])

    schema, store, b = STATE.format(label=label), Workspace(spark, "vector-codes"), NEAR
    state = store.keep("state", _assign(kept.mapInPandas(pack, f"vec_id long, label {label}, parts binary"), books, None, b, schema))
    for number in range(rounds):
        new = _averages(state, books)
        moved = np.sqrt(((new - books).astype(np.float64) ** 2).sum(axis=2)) * (1 + 1e-9)
        b = _carried(state, min(b, len(first) - 1)) if number else b  # the first assignment has no bounds to judge by
        books = new
        state = store.keep("state", _assign(state, books, moved, b, schema))
    return state.select("vec_id", "label", "codes", "error"), books


def describe_codes(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """Readable codes (two hex digits a part), the total error of all vectors with the same label, and a digest of the codebooks."""
    label = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))  # null is a label of its own
    named = rows.withColumn("_label", label)
    errors = cut_lineage(named.groupBy("_label").agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_lookup(named, errors, ["_label"]).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
