"""Vector codes against plain k-means in whole numbers.  All vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from readykit.llm.vector_codes import compress_vectors, describe_codes

SCHEMA = "vec_id long, embedding array<double>, label string, code int"


def plain(vectors, parts, entries, rounds, scale):
    """Compare every part with every entry in each round."""
    numbers = np.floor(np.array(vectors) * scale).astype(np.int64).reshape(len(vectors), parts, -1)
    books = [numbers[:entries, p].copy() for p in range(parts)]
    for number in range(rounds + 1):
        distance = [((numbers[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)]
        codes = [d.argmin(axis=1) for d in distance]
        if number < rounds:
            for p in range(parts):
                for e in set(codes[p].tolist()):
                    books[p][e] = numbers[codes[p] == e, p].sum(axis=0) // (codes[p] == e).sum()
    return np.stack(codes, axis=1), sum(d.min(axis=1) for d in distance), np.stack(books)


@pytest.mark.parametrize("rows, entries, rounds, scale", [(700, 40, 6, 1024), (300, 256, 4, 3), (5, 256, 2, 1024), (1, 4, 1, 10), (300, 12, 3, 2**20)])
def test_codes_equal_a_full_comparison(spark, rows, entries, rounds, scale):
    rng = np.random.default_rng(rows)
    vectors = rng.normal(size=(rows, 8)) + rng.integers(0, 4, size=(rows, 1))
    vectors[rows // 2:rows // 2 + 20] = vectors[0]  # repeated vectors: ties
    df = spark.createDataFrame([(i, v.tolist(), "ab"[i % 2], 0) for i, v in enumerate(vectors)], SCHEMA).repartition(3)
    found, books = compress_vectors(df, 4, entries, rounds, scale)
    codes, errors, expected = plain(vectors, 4, entries, rounds, scale)
    got = sorted(found.collect())
    assert np.array_equal(books, expected)
    assert [list(r["codes"]) for r in got] == codes.tolist() and [r["error"] for r in got] == errors.tolist()


def test_odd_rows(spark):
    one, two = [0.5, -0.5, 0.0, 1.0], [1.0, 1.0, 1.0, 1.0]
    rows = [(1, one, None, 0), (1, one, None, 0), (None, two, "a", 0), (2, None, "a", 0), (3, [None] * 4, "a", 0),
            (4, [float("nan")] * 4, "a", 0), (5, [float("inf")] * 4, "a", 0), (6, [1.0], "a", 0), (7, [-0.3, 0.0, 0.0, 0.0], "a", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    found, books = compress_vectors(df, entries=3, rounds=0, scale=10)
    got = describe_codes(found, books).collect()
    assert sorted((r["vec_id"] or 0, r["code"], r["error"], r["label_error"]) for r in got) == [
        (0, "00020000", 225, 225), (1, "00000000", 0, 0), (1, "00000000", 0, 0), (7, "02020002", 0, 225)]
    assert {r["codebooks_sha256"] for r in got} == {hashlib.sha256(b"5,5,-3,-5,-5,0,0,0,0,10,10,0").hexdigest()}
    empty, books = compress_vectors(df.limit(0))
    assert describe_codes(empty, books).count() == 0
