"""Pack documents into training sequences so that similar ones lie together.

Each document's hashed token counts are projected to three dimensions, whose
cell on a Hilbert curve orders the documents.  They are dealt to partitions by
ranges of the curve, sorted, and cut into sequences one after another.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from collections.abc import Iterator
from itertools import compress, islice, repeat
from math import erf
from operator import is_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readykit.llm.common import text_batches, trim, words_of, worker_object

BUCKETS, DIMENSIONS, CURVE_BITS = 1024, 3, 10
#: Low bits of the order that spread documents of one cell, so that ranges can split them.
SPREAD_BITS = 20
#: Documents whose place on the curve sets the ranges; it only evens out the partitions.
RANGE_SAMPLE = 2_000
MAX_WORDS = 1_300_000
#: Letters whose case folds one by one, then ASCII marks other than the apostrophe: no token crosses from one to the other.
STEM = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([!-&(-/:-@\[-`{-~]*)")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer cells (rows, dimensions) in [0, 2**bits)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the turns and mirrorings of each level
        low = q - 1
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


class TokenEncoder:
    """Token ids of whole texts, word by word, with the words seen so far remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.known: dict[bytes, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def learn(self, parts: set[str]) -> None:
        parts = iter(parts)
        while block := list(islice(parts, 10_000)):
            encoded = self.tokenizer.encode_batch_fast(block, add_special_tokens=False)
            self.stems.update((p, np.array(e.ids, dtype=self.kind).tobytes()) for p, e in zip(block, encoded))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as packed integers.  No token of this kind of vocabulary crosses white space."""
        gc.disable()  # many small objects and no cycles: searching them takes a tenth of the time
        try:
            known = self.known
            trim(known, MAX_WORDS)
            packed, waiting = [], []
            for text in texts:  # one after another, so that a text's words are still in the processor's cache
                words = words_of(text)
                ids = list(map(known.get, words))
                try:
                    packed.append(b"".join(ids))
                except TypeError:  # None for a word not seen before
                    waiting.append((len(packed), ids, list(compress(words, map(is_, ids, repeat(None))))))
                    packed.append(b"")
            # Most new words are a known stem in another case or with other marks behind it.
            trim(self.stems, MAX_WORDS)
            new = {word for _, _, unknown in waiting for word in unknown}
            split = {w: (m[1].lower(), m[2]) if (m := STEM.fullmatch(t := w.decode())) else (t, "") for w in new}
            self.learn({part for pair in split.values() for part in pair if part not in self.stems})
            known.update((w, self.stems[stem] + self.stems[marks]) for w, (stem, marks) in split.items())
            for at, ids, unknown in waiting:
                gap = -1
                for word in unknown:
                    gap = ids.index(None, gap + 1)
                    ids[gap] = known[word]
                packed[at] = b"".join(ids)
            return packed
        finally:
            gc.enable()


def curve_order(ids: list[np.ndarray], doc_ids: np.ndarray) -> np.ndarray:
    """Each document's place: the Hilbert index of its projected vector, then bits of its id."""
    projection = np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS))
    vectors = np.stack([np.sqrt(np.bincount(i % BUCKETS, minlength=BUCKETS)) for i in ids])
    places = vectors @ projection / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    share = np.vectorize(lambda v: 0.5 + 0.5 * erf(v / 2**0.5), otypes=[float])(places)
    cells = np.minimum((share * (1 << CURVE_BITS)).astype(np.int64), (1 << CURVE_BITS) - 1)
    spread = (doc_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SPREAD_BITS)
    return (hilbert_index(cells, CURVE_BITS) << SPREAD_BITS) | spread.astype(np.int64)


def cut_sequences(docs: Iterator[tuple[object, np.ndarray]], size: int) -> Iterator[list]:
    """Lay documents' ids end to end and cut them into sequences of `size` ids.

    What is left at the end is cut into sequences whose lengths are powers of two,
    largest first, so that nothing needs padding.  Yields rows (doc_id, start,
    length, ids_crc32, doc_tokens, sequence number, offset, sequence length).
    """
    number, filled, pieces = 0, 0, []

    def close(length: int) -> Iterator[list]:
        """Write out the first `length` ids of the waiting pieces as a sequence."""
        nonlocal number, pieces
        offset, rest = 0, []
        for doc_id, start, ids, total in pieces:
            take = min(len(ids), length - offset)
            if take:
                yield [doc_id, start, take, zlib.crc32(ids[:take].astype("<u4").tobytes()), total, number, offset, length]
                offset += take
            if take < len(ids):
                rest.append((doc_id, start + take, ids[take:], total))
        number, pieces = number + 1, rest

    for doc_id, ids in docs:
        pieces.append((doc_id, 0, ids, len(ids)))
        filled += len(ids)
        while filled >= size:
            yield from close(size)
            filled -= size
    while filled:
        length = 1 << (filled.bit_length() - 1)
        yield from close(length)
        filled -= length


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack the tokens of all documents, each followed by end_id, into sequences.

    docs: doc_id, text (null counts as empty: only end_id).  size: a power of two.
    Returns one row per piece of a document: doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset and sequence_length.  Repeated rows are packed
    each for itself.  A document is tokenised once, and ids move in one shuffle.
    """
    spark = docs.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def encode(frames: Iterator[pd.DataFrame], edges: np.ndarray) -> Iterator[pd.DataFrame]:
        encoder = worker_object("token_encoder", lambda: TokenEncoder(vocabulary), vocabulary)
        end = np.array([end_id], dtype=encoder.kind).tobytes()
        for frame in text_batches(frames):
            packed = [i + end for i in encoder.encode(frame["text"].tolist())]
            order = curve_order([np.frombuffer(i, encoder.kind) for i in packed], frame["doc_id"].fillna(-1).to_numpy(dtype=np.int64))
            yield pd.DataFrame({"part": np.searchsorted(edges, order, side="right").astype(np.int32), "place": order, "doc_id": frame["doc_id"].to_numpy(), "ids": packed})

    texts = docs.select("doc_id", "text")
    every = max(1, docs.count() // RANGE_SAMPLE)
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    schema = "part int, place long, doc_id long, ids binary"
    places = sample.mapInPandas(lambda frames: encode(frames, np.zeros(0)), schema)
    shares = [k / parts for k in range(1, parts)]
    edges = np.unique(places.approxQuantile("place", shares, 1 / (4 * parts))) if shares else np.zeros(0)
    kind = worker_object("token_encoder", lambda: TokenEncoder(vocabulary), vocabulary).kind

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = 0

        def rows() -> Iterator[tuple[object, np.ndarray]]:
            nonlocal part
            for frame in frames:
                part = int(frame["part"].iloc[0]) if len(frame) else part
                yield from ((d, np.frombuffer(i, kind)) for d, i in zip(frame["doc_id"], frame["ids"]))

        columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length"]
        batch = []
        for row in cut_sequences(rows(), size):
            row[5] += part << 40
            batch.append(row)
            if len(batch) >= 20_000:
                yield pd.DataFrame(batch, columns=columns)
                batch = []
        if batch:
            yield pd.DataFrame(batch, columns=columns)

    dealt = texts.mapInPandas(lambda frames: encode(frames, edges), schema).repartitionById(parts, F.col("part"))
    return dealt.sortWithinPartitions("place", "doc_id").select("part", "doc_id", "ids").mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_length long")
