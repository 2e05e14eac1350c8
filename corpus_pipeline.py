"""From raw documents to training sequences, in five stages.

Each stage reads what the one before has written and keeps the columns of the
documents; the last returns the pieces of the packed sequences.

    from corpus_pipeline import run
    run(spark, "/data/crawl").write.parquet("/data/sequences")
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readykit.functions.lookup import join_lookup
from readykit.llm import queries
from readykit.llm.common import read_table
from readykit.llm.language import UNKNOWN, identify_languages
from readykit.llm.mixing import mix_sources
from readykit.llm.packing import pack_documents
from readykit.llm.quality import apply_quality_rules
from readykit.llm.simhash import near_duplicates
from readykit.session import checkpoint_dir

#: A document stays if at least this share of its words is expected to be in its main language.
MIN_LANGUAGE_SHARE = 0.5


def with_rows(docs: DataFrame) -> DataFrame:
    """The documents as `doc`, and `row`, a number that no other row has: that of its file, and of its place in the file.

    docs: a stored table as read, so that the numbers stay the same however often it is
    read.  Ids do not serve, as they can be null or repeated.
    """
    placed = docs.select(F.struct("*").alias("doc"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    files = sorted(r["file"] for r in placed.select("file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "number long, file string")
    return placed.join(F.broadcast(numbers), "file").select("doc", (F.shiftleft("number", 40) + F.col("place")).alias("row"))


def by_row(rows: DataFrame) -> DataFrame:
    """The texts, named by their rows instead of their ids."""
    return rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))


def only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose row is the `doc_id` of a row of `kept`."""
    return rows.join(kept.select(F.col("doc_id").alias("row")), "row", "left_semi").select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject; a label holds for every row with its id."""
    rows = with_rows(docs)
    labels = read_table(spark, sf_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labels = labels.join(rows.select("doc.doc_id", "row"), "doc_id").select(F.col("row").alias("doc_id"), "quality")
    return only(rows, apply_quality_rules(by_row(rows), labels).where("kept"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents without a main language."""
    rows = with_rows(docs)
    found = identify_languages(by_row(rows), docs)
    return only(rows, found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SHARE)))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, or any if none has an id."""
    rows = with_rows(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id"), F.xxhash64("doc.text").alias("text"), "row")
    groups = near_duplicates(by_row(rows), shingle=3).select(F.col("doc_id").alias("row"), "component_id")
    first = groups.join(rows.select("row", order.alias("order")), "row").groupBy("component_id").agg(F.min("order").alias("first"))
    return only(rows, first.select(F.col("first.row").alias("doc_id")))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix asks for; repeats are rows of their own.

    Documents are told apart by all that the mix looks at, so that those without an id
    are chosen one by one, and equal rows share one decision.
    """
    named = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "source", "text").alias("name"))
    mixed = mix_sources(named.select(F.col("name").alias("doc_id"), "doc.text", "doc.source"), queries.SOURCE_WEIGHTS)
    copies = mixed.groupBy(F.col("doc_id").alias("name")).agg(F.max("copies").alias("copies")).where("copies > 0")
    return named.join(copies, "name").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return pack_documents(docs, queries.vocabulary_path())


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("source mix", weighted_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in turn; what each returns is written next to the checkpoints and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
