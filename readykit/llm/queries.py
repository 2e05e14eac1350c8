"""The text operators on stored tables: each job reads `<folder>/<table>.parquet`
and returns the operator's result with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readykit.llm.common import in_fold, read_table
from readykit.llm.language import identify_languages
from readykit.llm.mixing import mix_sources
from readykit.llm.nearest import nearest_vectors
from readykit.llm.packing import pack_documents
from readykit.llm.pages import extract_main_text
from readykit.llm.quality import BASE_COLUMNS, apply_quality_rules
from readykit.llm.repeats import describe_removal, remove_repeats
from readykit.llm.simhash import near_duplicates
from readykit.llm.tokens import count_tokens
from readykit.llm.vector_codes import compress_vectors, describe_codes

SOURCE_WEIGHTS = [5, 2, 1]


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on, with the numbers behind it."""
    judged = apply_quality_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", *BASE_COLUMNS, "base_failed", "kept", "probability")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the rest are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 3, 1)
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_path())


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2,048-token context."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary_path())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a training mix with weighted sources takes."""
    return mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, one per quarter, with its error and that of its label."""
    return describe_codes(*compress_vectors(read_table(spark, folder, "embeddings")))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    return describe_removal(remove_repeats(read_table(spark, folder, "documents")))
