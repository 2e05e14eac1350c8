"""The corpus stages on documents whose ids are null or repeated.  All texts are made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Twelve different texts, the ids 1, 1, null, null, 4 to 11, and the text of id 11 five times more."""
    rng = np.random.default_rng(5)
    texts = [" ".join("".join(map(chr, rng.integers(97, 123, 6))) for _ in range(40)) for _ in range(12)]
    ids = [1, 1, None, None, *range(4, 12)]
    rows = [(i, t, "xx", "a") for i, t in zip(ids, texts)] + [(11, texts[11], "xx", "a")] * 5 + [(3, "too short", "xx", "a")]
    path = str(tmp_path_factory.mktemp("corpus"))
    df = spark.createDataFrame(rows, DOCS)
    for name in ("row", "doc", "file", "place", "number", "name", "copies", "_row", "h", "n_words"):  # names that the stages might use
        df = df.withColumn(name, F.lit("x"))
    df.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def held(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_stages_keep_rows_with_null_and_repeated_ids(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = held(docs.where("doc_id is null or doc_id != 3"))
    assert held(corpus_pipeline.good_quality(spark, docs, folder)) == good
    assert held(corpus_pipeline.known_language(spark, docs.where("doc_id is null or doc_id != 3"), folder)) == good


def test_one_row_of_each_group_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert held(corpus_pipeline.one_of_each(spark, docs, folder)) == Counter(held(docs).keys())


def test_mix_does_not_multiply_repeated_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # A single source is its own target: every row is taken once.
    assert held(corpus_pipeline.weighted_sources(spark, docs, folder)) == held(docs)


def test_stages_on_an_empty_table(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/none")
    docs = spark.read.parquet(f"{tmp_path}/none")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert (left.count(), left.columns) == (0, docs.columns), name
