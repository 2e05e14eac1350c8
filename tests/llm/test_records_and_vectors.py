"""Nearest vectors against brute force, and revisits of made-up crawl records."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from readykit.llm.nearest import nearest_vectors
from readykit.llm.revisits import canonical_url, resolve_revisits


def test_nearest_vectors_recall_ties_and_unusable_rows(spark):
    rng = np.random.default_rng(0)
    stored = rng.normal(size=(1500, 16)).astype(np.float32)
    stored[100:160] = stored[100]  # many copies
    rows = [(i, v.tolist()) for i, v in enumerate(stored)]
    bad = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0]), (2005, [float("inf")] * 16)]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    got = nearest_vectors(df, df.where("vec_id % 20 = 0"), k=10).toPandas()
    exact, hits = stored.astype(float), 0
    assert set(got.query_id) == set(range(0, 1500, 20)) and (got.query_id != got.vec_id).all()
    for query, found in got.groupby("query_id"):
        found = found.sort_values("rank")
        scores = (exact * exact[query]).sum(axis=1)
        assert np.array_equal(found.score, scores[found.vec_id])
        order = np.lexsort((np.arange(1500), -scores))
        hits += len(set(order[order != query][:10]) & set(found.vec_id))
    assert hits >= 0.9 * 10 * 75
    assert got[got.query_id == 120].sort_values("rank").vec_id.tolist() == list(range(100, 110))
    assert nearest_vectors(df.limit(0), df).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    day = datetime(2026, 1, 1)

    def record(i, url, days, revisit, tag, **more):
        headers = [("ETag", tag)] if tag else []
        return i, url, None if days is None else day + timedelta(days=days), revisit, [*headers, *more.items()]

    rows = [
        record(1, "http://www.A.example/x/?b=2&a=1#top", 0, False, "one", Server="old", Length="5"),
        record(2, "https://a.example:443/x?a=1&b=2&utm_source=z", 1, True, 'W/one', Server="new"),
        record(3, "http://a.example/x?a=1&b=2", 1, False, "two"),
        record(4, "http://a.example/x?a=1&b=2", 2, True, "one"),
        record(5, "http://a.example/x?a=1&b=2", 2, True, None),
        record(6, "http://a.example/x?a=1&b=2", 0, True, "one"),
        record(7, None, 3, True, "one"), record(8, "http://a.example/x", None, True, "one"),
    ]
    df = spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp, is_revisit boolean, headers array<struct<name:string,value:string>>")
    for slices in (1, 5):
        got = {r["capture_id"]: r for r in resolve_revisits(df, slices).collect()}
        assert {k: (r["outcome"], r["response_id"]) for k, r in got.items()} == {
            2: ("resolved", 1), 4: ("changed", None), 5: ("resolved", 3), 6: ("missing", None), 7: ("missing", None), 8: ("missing", None)}
        assert {h["name"]: h["value"] for h in got[2]["headers"]} == {"ETag": "W/one", "Server": "new", "Length": "5"}
    assert resolve_revisits(df.limit(0)).count() == 0
    assert spark.range(1).select(canonical_url(F.lit("http://u:p@WWW.b.example:80/"))).first()[0] == "b.example"
