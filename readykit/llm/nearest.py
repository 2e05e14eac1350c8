"""Nearest vectors by inner product through an inverted multi-index.

The two halves of a vector are quantised separately; a pair of centroids names a
cell.  A query visits cells in falling order of the summed inner products of its
halves with the two centroids, which a heap yields one by one, and every vector in
the visited cells is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readykit.functions.lookup import join_lookup
from readykit.session import cut_lineage

#: Vectors of which codebooks and the visited share are learned; all vectors are indexed.
SAMPLE = 20_000
#: Share of true neighbours that queries must find within the sample.
TARGET_RECALL = 0.96
#: Vectors and queries that one task compares.
BLOCK_ROWS, BLOCK_QUERIES = 8_192, 8_192
MAX_CENTROIDS = 256


def usable(vector: Column) -> Column:
    """Vectors that have a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means codebook of at most `count` centroids."""
    rng = np.random.default_rng(3)
    codes = points[rng.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        near = closest(points, codes)
        sums, sizes = np.zeros_like(codes), np.bincount(near, minlength=len(codes))[:, None]
        np.add.at(sums, near, points)
        codes = np.where(sizes > 0, sums / np.maximum(sizes, 1), codes)
    return codes


def closest(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (points @ codes.T - 0.5 * (codes**2).sum(axis=1)).argmax(axis=1)


class MultiIndex:
    """Codebooks of the two halves and the rows in each cell."""

    def __init__(self, sample: np.ndarray, rows: int):
        self.half = max(1, sample.shape[1] // 2)
        count = int(np.clip(rows**0.5 / 6, 2, MAX_CENTROIDS))
        self.first, self.second = centroids(sample[:, :self.half], count), centroids(sample[:, self.half:], count)
        self.sizes = np.zeros(0, np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return closest(vectors[:, :self.half], self.first) * len(self.second) + closest(vectors[:, self.half:], self.second)

    def visit(self, query: np.ndarray, rows: float) -> list[int]:
        """Cells in falling order of summed inner products until they hold `rows` rows."""
        a, b = self.first @ query[:self.half], self.second @ query[self.half:]
        left, right = np.argsort(-a, kind="stable").tolist(), np.argsort(-b, kind="stable").tolist()
        a, b = (-a).tolist(), (-b).tolist()
        sizes, width, found = self.sizes, len(right), []
        heap = [(a[left[0]] + b[right[0]], 0, 0)]
        while heap and rows > 0:
            _, i, j = heappop(heap)
            cell = left[i] * width + right[j]
            if size := sizes[cell]:
                found.append(cell)
                rows -= size
            # (i, j) is reached from (i, j - 1) alone, and (i, 0) from (i - 1, 0).
            if j + 1 < width:
                heappush(heap, (a[left[i]] + b[right[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heappush(heap, (a[left[i + 1]] + b[right[0]], i + 1, 0))
        return found

    def needed_share(self, sample: np.ndarray, k: int, target: float, queries: int = 200) -> float:
        """Share of the rows to visit so that sample queries find `target` of their k nearest."""
        cell = self.cells(sample)
        self.sizes = np.bincount(cell, minlength=len(self.first) * len(self.second)).tolist()
        depth = []
        for q in sample[:queries]:
            near = np.argpartition(-(sample @ q), min(k, len(sample) - 1))[:k]
            order = self.visit(q, len(sample))
            seen = dict(zip(order, np.cumsum([self.sizes[c] for c in order]).tolist()))
            depth += [seen[c] for c in cell[near].tolist()]
        return float(np.quantile(depth, target)) / len(sample)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, target_recall: float = TARGET_RECALL) -> DataFrame:
    """The k rows of `vectors` nearest to every row of `queries`.

    Both have vec_id and embedding.  Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do those of another length than most.  A
    query never finds its own vec_id.  Returns query_id, rank (from 1, ties by the
    smaller vec_id), vec_id and score; fewer than k rows if there are no more.

    Equal vectors are indexed by their k + 1 smallest ids, as no query can find
    more of them, and equal queries are searched once.
    """
    shape = F.struct(F.xxhash64("embedding"), F.hash("embedding")).alias("shape")
    clean = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding", shape)
    lengths = clean.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], empty)
    width = F.size("embedding") == lengths["n"]
    copies = Window.partitionBy("shape").orderBy("vec_id")
    entries = cut_lineage(clean.where(width).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy", "shape"))
    rows = entries.count()
    sample = _matrix(entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()["embedding"])
    index = MultiIndex(sample, rows)
    visited = index.needed_share(sample, k + 1, target_recall) * rows

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(cell=index.cells(_matrix(frame["embedding"])).astype(np.int32))

    placed = cut_lineage(entries.mapInPandas(place, "vec_id long, embedding array<float>, cell int"))
    sizes = np.zeros(len(index.first) * len(index.second), np.int64)
    for cell, n in placed.groupBy("cell").count().collect():  # at most MAX_CENTROIDS squared rows
        sizes[cell] = n
    index.sizes = sizes.tolist()
    # Small cells share a block; a large one is spread over several.
    split = np.maximum(1, -(-sizes // BLOCK_ROWS))
    small = np.where(split == 1, sizes, 0)
    block = np.where(split == 1, (np.cumsum(small) - small) // BLOCK_ROWS, 0)
    block = np.where(split == 1, block, block.max() + 1 + np.cumsum(np.where(split > 1, split, 0)) - split)

    asked = queries.where(usable(F.col("embedding")) & width & F.col("vec_id").isNotNull()).select(F.col("vec_id").alias("query_id"), "embedding", shape)
    distinct = cut_lineage(asked.groupBy("shape").agg(F.first("embedding").alias("embedding")))
    chunks = max(1, -(-distinct.count() // BLOCK_QUERIES))

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            part = block[frame["cell"]] + frame["vec_id"].to_numpy() % split[frame["cell"]]
            yield frame.assign(block=part.astype(np.int32))

    def plan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for number, vector in zip(frame["number"], frame["embedding"]):
                goes: dict[int, list[int]] = {}
                for cell in index.visit(np.asarray(vector, np.float64), visited):
                    for b in range(block[cell], block[cell] + split[cell]):
                        goes.setdefault(int(b), []).append(cell)
                out += [(number, vector, b, cells) for b, cells in goes.items()]
            yield pd.DataFrame(out, columns=["number", "embedding", "block", "cells"])

    chunk = F.pmod(F.col("number"), F.lit(chunks)).cast("int").alias("chunk")
    numbered = cut_lineage(distinct.withColumn("number", F.monotonically_increasing_id()))
    tours = numbered.select("number", "embedding").mapInPandas(plan, "number long, embedding array<float>, block int, cells array<int>").select("*", chunk)
    blocks = placed.mapInPandas(spread, "vec_id long, embedding array<float>, cell int, block int")
    blocks = blocks.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))

    def compare(entries: pd.DataFrame, tours: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(entries) and len(tours):
            entries = entries.sort_values("cell")
            ids, stored, cell = entries["vec_id"].to_numpy(), _matrix(entries["embedding"]), entries["cell"].to_numpy()
            begin = {c: (np.searchsorted(cell, c), np.searchsorted(cell, c, side="right")) for c in np.unique(cell).tolist()}
            for at in range(0, len(tours), 512):
                part = tours.iloc[at:at + 512]
                asking = _matrix(part["embedding"])
                scores = np.full((len(part), len(ids)), -np.inf)
                visitors: dict[int, list[int]] = {}
                for row, cells in enumerate(part["cells"]):
                    for c in cells:
                        visitors.setdefault(int(c), []).append(row)
                for c, who in visitors.items():
                    if c in begin:
                        a, b = begin[c]
                        scores[who, a:b] = asking[who] @ stored[a:b].T
                limit = -np.partition(-scores, min(k, len(ids) - 1), axis=1)[:, min(k, len(ids) - 1)]
                for row, number in enumerate(part["number"]):
                    # The product above rounds differently from row to row: take near ties too and add up anew.
                    near = np.flatnonzero((scores[row] >= limit[row] - 1e-9 * (1 + abs(limit[row]))) & (scores[row] > -np.inf) if limit[row] > -np.inf else scores[row] > -np.inf)
                    exact = (stored[near] * asking[row]).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:k + 1]
                    found.append(pd.DataFrame({"number": number, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"number": [], "vec_id": [], "score": []})

    scored = blocks.groupBy("block", "chunk").cogroup(tours.groupBy("block", "chunk")).applyInPandas(compare, "number long, vec_id long, score double")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    best = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    lists = best.groupBy("number").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    answers = cut_lineage(numbered.select("number", "shape").join(lists, "number").drop("number"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return join_lookup(asked.select("query_id", "shape"), answers, ["shape"], "inner").select("query_id", F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.col("hit.score").alias("score"))
