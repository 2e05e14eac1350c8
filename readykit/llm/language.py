"""Language of documents whose words may switch between languages.

A linear-chain conditional random field labels every word.  A word's score for a
language is the sum of learned weights of its affixes, inner n-grams and itself
(the lexicon); learned transitions say how readily neighbours differ.  The
forward-backward recursion gives each word's language probabilities, and a
document gets the language with the largest expected share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readykit.llm.common import text_batches, words_of, worker_object

UNKNOWN = "und"
#: Shares into which the documents of a language are dealt before its first ones are sought.
DEAL = 64
#: Documents of each language to learn from at least, if it has so many.
LEAST = 50
#: Hashed feature weights per language.
BUCKETS = 1 << 18
NGRAMS = (1, 2, 3, 4)
BLOCK = 256
MAX_WORDS = 1_000_000
#: Words whose features are hashed at a time.
FEATURE_WORDS = 5_000


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in one array, and where each word's begin.

    n-grams are taken over the word between two marks, so those that hold a mark
    are its affixes.  The whole word is one more feature.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    text = np.frombuffer(b"".join(b"\x02" + w + b"\x03" for w in words), np.uint8).astype(np.uint64)
    ends = np.cumsum(lengths)
    word = np.repeat(np.arange(len(words)), lengths)
    left = ends[word] - np.arange(len(text))
    mixed, found, owner = np.zeros(len(text), np.uint64), [], []
    for n in range(1, max(NGRAMS) + 1):
        mixed[: len(text) - n + 1] = (mixed[: len(text) - n + 1] * np.uint64(257) + text[n - 1:] + np.uint64(1)) * np.uint64(0x9E3779B1)
        inside = np.flatnonzero(left >= n)
        found.append(mixed[inside] ^ np.uint64(n))
        owner.append(word[inside])
    powers = np.cumprod(np.full(int(lengths.max()), 0x100000001B3, np.uint64))
    found.append(np.add.reduceat((text + np.uint64(7)) * powers[left - 1], ends - lengths))
    owner.append(np.arange(len(words)))
    hashed, owner = np.concatenate(found), np.concatenate(owner)
    hashed ^= hashed >> np.uint64(29)
    hashed = (hashed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)).astype(np.int64) % BUCKETS
    order = np.argsort(owner, kind="stable")
    return hashed[order], np.searchsorted(owner[order], np.arange(len(words)))


def vocabulary_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in one array, and how many each word has.

    Found for some words at a time: hashing takes many times the memory of its result.
    """
    features, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for at in range(0, len(words), FEATURE_WORDS):
        hashed, begins = word_features(words[at:at + FEATURE_WORDS])
        features.append(hashed.astype(np.int32))
        counts.append(np.diff(np.append(begins, len(hashed))))
    return np.concatenate(features), np.concatenate(counts)


def chain_posteriors(scores: np.ndarray, first: np.ndarray, start: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Label probabilities of every word by forward-backward.

    scores: (words, labels), exponentiated.  first: marks each text's first word,
    where the chain starts anew with the probabilities `start`.  change: label to
    next label.  All texts form one chain cut into blocks of equal length: blocks
    advance together for every label they may be entered with, then are linked.
    So the number of steps does not depend on the longest text.
    """
    n, labels = scores.shape
    blocks = -(-n // BLOCK)
    pad = blocks * BLOCK - n
    scores = np.concatenate([scores, np.ones((pad, labels))]).reshape(blocks, BLOCK, labels)
    first = np.concatenate([first, np.ones(pad, bool)]).reshape(blocks, BLOCK, 1)
    scale = lambda v: v / v.sum(axis=-1, keepdims=True)

    def ahead(v: np.ndarray, t: int) -> np.ndarray:
        """Row vectors (blocks, ..., labels) moved over word t."""
        shape = (blocks,) + (1,) * (v.ndim - 2) + (labels,)
        moved = np.where(first[:, t].reshape(shape[:-1] + (1,)), v.sum(axis=-1, keepdims=True) * start, v @ change)
        return moved * scores[:, t].reshape(shape)

    whole = np.broadcast_to(np.eye(labels), (blocks, labels, labels)).copy()
    for t in range(BLOCK):
        whole = ahead(whole, t)
        whole /= whole.sum(axis=(1, 2), keepdims=True)
    enter, leave = np.ones((blocks, labels)), np.ones((blocks, labels))
    for b in range(1, blocks):
        enter[b] = scale(enter[b - 1] @ whole[b - 1])
        leave[-b - 1] = scale(whole[-b] @ leave[-b])
    forward = np.empty_like(scores)
    v = enter
    for t in range(BLOCK):
        v = forward[:, t] = scale(ahead(v, t))
    v = leave
    for t in range(BLOCK - 1, -1, -1):
        forward[:, t] *= v
        weighted = scores[:, t] * v
        v = scale(np.where(first[:, t], (weighted @ start)[:, None], weighted @ change.T) + 1e-300)
    return scale(forward.reshape(-1, labels)[:n] + 1e-300)


@dataclass
class WordLabeller:
    """The fitted field."""

    languages: list[str]
    weights: np.ndarray
    start: np.ndarray
    change: np.ndarray

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        features, begins = word_features(words)
        scores = np.add.reduceat(self.weights[features], begins, axis=0)
        return np.exp(np.clip(scores - scores.max(axis=1, keepdims=True), -30, 0))


def fit_labeller(texts: list[str], labels: list[str], rounds: int = 4, span: int = 24, length: int = 96, rate: float = 0.2) -> WordLabeller:
    """Learn from whole texts of one known language each.

    Spans of about `span` words from texts in random order are strung together, so
    that the sequences switch languages as mixed texts do; the gradient of their
    likelihood (observed less expected counts) moves weights and transitions.
    """
    rng = np.random.default_rng(5)
    languages = sorted(set(labels))
    code = {v: k for k, v in enumerate(languages)}
    spans = []
    for text, label in zip(texts, labels):
        words = words_of(text.lower())
        at = 0
        while at < len(words):
            to = at + int(rng.integers(1, 2 * span))
            spans.append((words[at:to], code[label]))
            at = to
    spans = [spans[i] for i in rng.permutation(len(spans))]
    words = [w for s, _ in spans for w in s]
    truth = np.repeat([k for _, k in spans], [len(s) for s, _ in spans])
    vocabulary, index = {}, np.empty(len(words), np.int64)
    for i, w in enumerate(words):
        index[i] = vocabulary.setdefault(w, len(vocabulary))
    features, counts = vocabulary_features(list(vocabulary))
    begins = np.cumsum(counts) - counts
    k = len(languages)
    weights, gathered = np.zeros((BUCKETS, k), np.float32), np.full((BUCKETS, 1), 1e-3, np.float32)
    turn = np.log(np.full((k, k), 0.02 / max(k - 1, 1)) + np.eye(k) * 0.96)
    model = WordLabeller(languages, weights, np.full(k, 1 / max(k, 1)), np.exp(turn))
    step = length * 128
    for _ in range(rounds if k > 1 else 0):
        for at in range(0, len(words), step):
            rows, true = index[at:at + step], truth[at:at + step]
            used, back = np.unique(rows, return_inverse=True)
            own = np.repeat(np.arange(len(used)), counts[used])
            inner = np.arange(len(own)) - np.repeat(np.cumsum(counts[used]) - counts[used], counts[used])
            hashed = features[begins[used][own] + inner]
            raw = np.add.reduceat(weights[hashed], np.cumsum(counts[used]) - counts[used], axis=0)
            scores = np.exp(raw - raw.max(axis=1, keepdims=True))[back]
            first = np.arange(len(rows)) % length == 0
            found = chain_posteriors(scores, first, model.start, model.change)
            error = np.eye(k)[true] - found
            by_word = np.stack([np.bincount(back, error[:, c], len(used)) for c in range(k)], axis=1)
            slots, place = np.unique(hashed, return_inverse=True)
            slope = np.stack([np.bincount(place, by_word[own, c], len(slots)) for c in range(k)], axis=1) / 32
            gathered[slots] += (slope**2).mean(axis=1, keepdims=True)
            weights[slots] += rate * slope / np.sqrt(gathered[slots])
            inside = np.flatnonzero(~first[1:])
            seen = np.zeros((k, k))
            np.add.at(seen, (true[inside], true[inside + 1]), 1)
            # Expected transitions from the neighbours' joint probabilities.
            joint = found[inside][:, :, None] * model.change * scores[inside + 1][:, None, :]
            joint /= joint.sum(axis=(1, 2), keepdims=True)
            turn += 2.0 * (seen - joint.sum(axis=0)) / max(len(inside), 1)
            model.change = np.exp(turn - turn.max())
    return model


def taught_documents(training: DataFrame, max_documents: int) -> DataFrame:
    """doc_id of the documents to learn from: the first of all, and the first of each language, by a hash of the id."""
    labelled = training.where("doc_id is not null and lang is not null and text is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("place"))
    of_each = labelled
    for part in (["lang", F.pmod("place", F.lit(DEAL))], ["lang"]):  # dealt out first, so that no task gets rows of a common language from every other task
        rank = F.row_number().over(Window.partitionBy(*part).orderBy("place", "doc_id"))
        of_each = of_each.withColumn("rank", rank).where(F.col("rank") <= LEAST).drop("rank")
    of_each = of_each.select("doc_id")
    return labelled.orderBy("place", "doc_id", "lang").limit(max_documents).select("doc_id").union(of_each).distinct()


def identify_languages(docs: DataFrame, training: DataFrame, max_documents: int = 1_500) -> DataFrame:
    """The main language of every document.

    docs: doc_id, text.  training: doc_id, text, lang; rows with a null text or lang are
    not used, and of the others the `max_documents` first by a hash of their id, and
    the LEAST first of each language, so that rare languages are learned too.
    Returns one row per row of docs: doc_id, lang_pred (a language of the training
    rows, or `und` if the text is null, has no letter or nothing was learned) and
    score, the expected share of its words in that language (0 for `und`).
    """
    sample = training.join(F.broadcast(taught_documents(training, max_documents)), "doc_id", "left_semi").where("lang is not null and text is not null")
    rows = sample.select("text", "lang").orderBy(F.xxhash64("text"), "lang").toPandas()
    model = fit_labeller(rows["text"].tolist(), rows["lang"].tolist())
    version = hash(model.weights.tobytes())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        known, scores = worker_object("language_words", lambda: ({}, np.ones((MAX_WORDS + 1, len(model.languages)), np.float32)), version)
        for frame in text_batches(frames):
            texts = [t.lower() if isinstance(t, str) and any(map(str.isalpha, t)) else "" for t in frame["text"]]
            parts = [words_of(t) for t in texts]
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            predicted, score = np.full(len(parts), UNKNOWN, object), np.zeros(len(parts))
            some = np.flatnonzero(sizes)
            if len(some) and model.languages:
                new = list(set().union(*parts).difference(known))
                if len(known) + len(new) > MAX_WORDS:
                    known.clear()
                    new = list(set().union(*parts))
                if len(new) > MAX_WORDS:  # one text with more different words than are remembered
                    known, scores = {}, np.ones((len(new) + MAX_WORDS, len(model.languages)), np.float32)
                for at in range(0, len(new), 50_000):
                    block = new[at:at + 50_000]
                    scores[len(known):len(known) + len(block)] = model.word_scores(block)
                    known.update(zip(block, range(len(known), len(known) + len(block))))
                rows = np.fromiter((known[w] for p in parts for w in p), np.int64, int(sizes.sum()))
                begins = (np.cumsum(sizes) - sizes)[some]
                first = np.zeros(len(rows), bool)
                first[begins] = True
                share = np.add.reduceat(chain_posteriors(scores[rows].astype(float), first, model.start, model.change), begins, axis=0) / sizes[some, None]
                best = share.argmax(axis=1)
                predicted[some] = np.array(model.languages, object)[best]
                score[some] = np.clip(share[np.arange(len(some)), best], 0, 1)
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "lang_pred": predicted, "score": score})

    return docs.select("doc_id", "text").mapInPandas(label, "doc_id long, lang_pred string, score double")

