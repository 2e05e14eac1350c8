"""Passages that repeat themselves over and over: maximal runs of words with a period.

Every run has a Lyndon root: a stretch one period long that is the longest Lyndon
word from its first word on, for some order of the alphabet or for the reverse.
So the Lyndon arrays under both orders name all candidates, and how far the text
agrees with itself one root later gives the run.  The arrays come from the first
phase of Baier's suffix sorter, which groups suffixes by exactly these words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readykit.llm.common import text_batches, words_of

RUNS = "array<struct<start: long, length: long, period: long>>"


def lyndon_lengths(symbols: list[int]) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place, smaller symbols first.

    Groups of suffixes are taken from the highest down.  A taken suffix extends the
    nearest one on its left that is still in a lower group: that one moves to a new
    group just above its own, higher the more suffixes extend it, and its word grows
    by theirs.  When all groups are taken, a group's word is the Lyndon word sought.
    """
    ranks = {s: g for g, s in enumerate(sorted(set(symbols)), 1)}
    group = [0, *(ranks[s] for s in symbols)]  # place 0 lies before the text
    members: list[list[int]] = [[] for _ in range(len(ranks) + 1)]
    for place in range(1, len(group)):
        members[group[place]].append(place)
    length = [1] * len(members)
    below, above = list(range(-1, len(ranks))), [*range(1, len(members)), 0]
    left = list(range(len(group)))  # leads to the nearest place on the left that is not taken

    taken = len(ranks)
    while taken:
        own = [place for place in members[taken] if group[place] == taken]
        for place in own:
            left[place] = place - 1
        extended: Counter = Counter()
        for place in own:
            while left[place] != place:
                left[place] = left[left[place]]
                place = left[place]
            if place:
                extended[place] += 1
        moved = defaultdict(list)
        for place, times in extended.items():
            moved[-times, group[place]].append(place)
        for (times, old), places in sorted(moved.items()) if len(moved) > 1 else moved.items():
            new = len(members)
            members.append(places)
            length.append(length[old] - times * length[taken])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for place in places:
                group[place] = new
        taken = below[taken]
    return np.array([length[g] for g in group[1:]], dtype=np.int64)


class Agreement:
    """How far a sequence agrees with itself from, or up to, two places: blocks of 1, 2, 4 ... symbols get equal names if equal."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.names = [symbols]
        while (half := 1 << (len(self.names) - 1)) * 2 < self.size:
            last = self.names[-1]
            found, names = np.unique(last[:-half] * (last.max() + 1) + last[half:], return_inverse=True)
            self.names.append(names)
            if len(found) == len(names):
                break

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols from places a < b on."""
        return self._steps(a, b, 1)

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols just before places a < b."""
        return self._steps(a, b, -1)

    def _steps(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        total = np.zeros(len(a), dtype=np.int64)
        # A block longer than the largest named one can only be equal where all that fit were.
        for level in range(len(self.names) - 1, -1, -1):
            names, block = self.names[level], 1 << level
            x, y = (a + total, b + total) if way > 0 else (a - total - block, b - total - block)
            fits = (x >= 0) & (y < len(names))
            equal = fits & (names[np.where(fits, x, 0)] == names[np.where(fits, y, 0)])
            total += equal * block
        return total


def repeating_sections(symbols: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches in which every `size` symbols in a row occur at least twice; no run of 3 periods and 3 x size symbols leaves them."""
    if len(symbols) < 2 * size:
        return []
    mixed = np.zeros(len(symbols) - size + 1, dtype=np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + symbols[i:i + len(mixed)].astype(np.uint64)
    order = np.argsort(mixed)
    same = np.diff(mixed[order]) == 0
    repeated = np.zeros(len(mixed) + 2, dtype=np.int8)
    repeated[order[1:][same] + 1] = 1
    repeated[order[:-1][same] + 1] = 1
    edges = np.flatnonzero(np.diff(repeated))
    return [(a, b + size - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def find_runs(words: list, min_length: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least max(min_length, min_periods * period) words, in order.

    A run is as long as its smallest period, of words this far apart being equal,
    holds.  min_periods: 3 or more.
    """
    codes = {word: code for code, word in enumerate(dict.fromkeys(words))}
    if len(words) < min_length or len(codes) == len(words):
        return []
    text = np.fromiter(map(codes.__getitem__, words), dtype=np.int64, count=len(words))
    runs = set()
    for start, end in repeating_sections(text, max(1, min_length // 3)):
        if end - start < min_length:
            continue
        section = np.unique(text[start:end], return_inverse=True)[1]
        agreement = Agreement(section)
        for symbols in (section, -section):
            period = lyndon_lengths(symbols.tolist())
            root = np.flatnonzero(period * min_periods <= len(section))
            period = period[root]
            before = agreement.before(root, root + period)
            length = before + period + agreement.after(root, root + period)
            long = length >= np.maximum(min_length, min_periods * period)
            runs |= set(zip((start + root - before)[long].tolist(), length[long].tolist(), period[long].tolist()))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run repeats, that is, all after its first period."""
    if not runs:
        return words
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [word for word, inside in zip(words, np.cumsum(dropped).tolist()) if not inside]


def collapse_repetition(docs: DataFrame, min_length: int = 24, min_periods: int = 3) -> DataFrame:
    """Find the periodic passages of every text, and the text with one period left of each.

    docs: doc_id, text; other columns are ignored.  Returns one row per row of docs:
    doc_id, n_words, runs (start word, length and period in words; sorted by start,
    then period) and collapsed, the words that are left, joined by one space.  A null
    text counts as empty: no words, no runs, an empty text.
    """

    def collapse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames):
            n_words, found, left = [], [], []
            for text in frame["text"]:
                words = words_of(text)
                runs = find_runs(words, min_length, min_periods)
                n_words.append(len(words))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                left.append(b" ".join(collapse_runs(words, runs)).decode())
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "n_words": n_words, "runs": found, "collapsed": left})

    return docs.select("doc_id", "text").mapInPandas(collapse, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def summarize_repetition(found: DataFrame) -> DataFrame:
    """One line per text of `collapse_repetition`: its number of runs, its most repetitive one, and digests to compare texts by.

    The most repetitive run has the most periods (the first, then that of the smaller
    period, if equal).  exponent_milli: thousandths of a period.  A text without runs
    has nulls there.
    """
    by_periods = "array_sort(runs, (a, b) -> cast(signum(b.length * a.period - a.length * b.period) * 4 + signum(a.start - b.start) * 2 + signum(a.period - b.period) as int))"
    best = found.withColumn("best", F.try_element_at(F.expr(by_periods), F.lit(1)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
