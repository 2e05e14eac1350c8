"""Quality rules: statistics of a document's text, two fixed base rules on
them, and boosted trees that learn the rest from labelled documents.

Statistics are taken in one pass over the texts and stored, a few numbers per
document; the trees are fitted on at most `max_labels` labelled documents and
score those numbers alone.  Null and empty texts have no words and fail the
base rules.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readykit.llm.boosting import fit_trees
from readykit.llm.common import release_worker_object, text_batches, words_of
from readykit.session import cut_lineage

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: Features of the trees and the way the chance of good quality may move with each.
MONOTONE = {
    "symbols_per_word": -1, "duplicate_line_share": -1, "repeated_word_share": -1, "capital_word_share": -1,
    "marks_per_word": -1, "digit_share": -1, "distinct_word_share": 0, "mean_word_length": 0,
    "log_words": 0, "words_per_line": 0,
}
BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS_SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in BASE_COLUMNS) + ", features array<double>"


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words lying in windows of `size` words that occur twice or more, the first occurrence included."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    at = np.flatnonzero(np.fromiter((counts[w] > 1 for w in windows), bool, len(windows)))
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + size, -1)
    return int((np.cumsum(steps) > 0).sum())


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The five base statistics, and the features in the order of MONOTONE."""
    text = text or ""
    words = words_of(text)
    n = len(words)
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line and line.strip(" \t\v\f\r")]
    duplicates = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    per_word, per_char = 1 / max(n, 1), 1 / max(word_chars, 1)
    features = [
        symbols * per_word, duplicates / max(len(lines), 1), repeats * per_word, sum(map(bytes.isupper, words)) * per_word,
        sum(map(text.count, "!?;:=/\\_~^")) * per_word, sum(map(text.count, "0123456789")) * per_char,
        len(set(words)) * per_word, word_chars * per_word, float(np.log1p(n)), n / max(len(lines), 1),
    ]
    return [n, word_chars, symbols, duplicates, repeats], features


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, the base statistics and the trees' features of every document."""

    def fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_worker_object()
        for frame in text_batches(frames):
            rows = [text_statistics(t) for t in frame["text"]]
            out = pd.DataFrame([r[0] for r in rows], columns=BASE_COLUMNS)
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            out["features"] = [r[1] for r in rows]
            yield out

    return docs.select("doc_id", "text").mapInPandas(fold, STATISTICS_SCHEMA)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, min_probability: float = 0.5) -> DataFrame:
    """Judge every document.

    docs: doc_id, text.  labels: doc_id, quality (1 good, 0 bad; rows with a null
    in either are not used, and a document labelled both ways counts as bad).
    The trees learn from the `max_labels` labelled documents that come first by a
    hash of their id.  Returns one row per row of docs: doc_id, the base
    statistics, base_failed, probability (of good quality) and kept.  Without
    labels of both kinds the base rules alone decide.
    """
    stored = cut_lineage(document_statistics(docs))
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .join(stored.where("doc_id is not null").select("doc_id", "features").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "features").limit(max_labels).select("features", "quality").toPandas()
    )
    x = np.array(sample["features"].tolist(), dtype=float).reshape(len(sample), len(MONOTONE))
    trees = fit_trees(x, (sample["quality"].to_numpy() > 0).astype(float), np.array(list(MONOTONE.values())))
    learned = len(trees.roots) > 0

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.array(frame.pop("features").tolist(), dtype=float).reshape(len(frame), len(MONOTONE))
            failed = (frame["n_words"] < MIN_WORDS) | (100 * frame["n_repeat_words"] > MAX_REPEAT_PERCENT * frame["n_words"])
            probability = trees.probability(x) if learned else np.ones(len(frame))
            yield frame.assign(base_failed=failed, probability=probability, kept=~failed & (probability >= min_probability))

    schema = STATISTICS_SCHEMA.replace("features array<double>", "base_failed boolean, probability double, kept boolean")
    return stored.mapInPandas(score, schema)
