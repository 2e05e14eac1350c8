"""Count a text's tokens by byte-pair merging, without producing any identifier.

A piece of text starts as its byte symbols, held in a linked list.  A heap gives
the lowest-rank adjacent pair, which is merged, until no pair has a rank: the
count is the number of symbols at the start less the merges.  Each Python worker
remembers the counts of words it has seen.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame

from readykit.llm.common import text_batches, trim, words_of, worker_object

#: Words that a worker remembers.
MAX_WORDS = 1_000_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: visible Latin-1 ones for themselves, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class MergeCounter:
    """Token counts under a byte-level BPE vocabulary file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(a, b): (rank, a + b) for rank, (a, b) in enumerate(merges)}
        self.end = spec["model"].get("end_of_word_suffix") or ""
        self.alphabet = byte_alphabet()
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.known: dict[bytes, int] = {}

    def merge_count(self, piece: str) -> int:
        """Tokens of one piece that no merge crosses."""
        symbols = [self.alphabet[b] for b in piece.encode()]
        symbols[-1] += self.end
        n, ranks = len(symbols), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(found[0], i, found[1], symbols[i], symbols[i + 1]) for i in range(n - 1) if (found := ranks.get((symbols[i], symbols[i + 1])))]
        heapify(heap)
        merges = 0
        while heap:
            _, i, merged, a, b = heappop(heap)
            j = after[i]
            if j >= n or symbols[i] != a or symbols[j] != b:
                continue  # one of the two has been merged away since
            merges += 1
            symbols[i], symbols[j] = merged, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := ranks.get((merged, symbols[k])):
                    heappush(heap, (found[0], i, found[1], merged, symbols[k]))
            h = before[i]
            if h >= 0 and (found := ranks.get((symbols[h], merged))):
                heappush(heap, (found[0], h, found[1], symbols[h], merged))
        return n - merges

    def word_tokens(self, word: bytes) -> int:
        """Tokens of a run of characters without ASCII white space; special strings in it count as one each."""
        text, count = word.decode(), 0
        parts = self.special.split(text) if self.special else [text]
        for part in parts:
            normal = unicodedata.normalize("NFC", part)
            # Character by character, as lower-casing here does not look at neighbours.
            lower = normal.lower() if "Σ" not in normal else "".join(map(str.lower, normal))
            count += sum(map(self.merge_count, self.pieces.findall(lower)))
        return count + len(parts) - 1

    def text_tokens(self, text: str | None) -> int:
        known, total = self.known, 0
        trim(known, MAX_WORDS)
        for word in words_of(text):
            count = known.get(word)
            if count is None:
                count = known[word] = self.word_tokens(word)
            total += count
        return total


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document's whole text.

    docs: doc_id, text (null counts as empty).  vocabulary: path of the
    vocabulary file, the same on every machine.  Returns one row per row of docs:
    doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit).
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = worker_object("merge_counter", lambda: MergeCounter(vocabulary), vocabulary)
        for frame in text_batches(frames):
            tokens = pd.Series([counter.text_tokens(t) for t in frame["text"]], dtype="int64")
            sizes = pd.Series([len(t.encode()) if t else 0 for t in frame["text"]], dtype="int64")
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "n_bytes": sizes, "n_tokens": tokens, "over_limit": tokens > limit})

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
