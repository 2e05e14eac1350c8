"""Remove passages that occur more than once anywhere in a corpus, byte by byte.

A place is repeated if the `length` bytes from it on also start elsewhere.  Each such
window belongs to the anchor that it picks among the byte groups in it, and windows
that share an anchor form a passage.  Equal windows pick equal anchors, so they meet
by the anchor's hash, and most are settled by counting: an anchor met once holds
nothing repeated, and one whose passages are all equal is repeated as a whole.

What remains, mostly the ends of repeated text, goes through suffix arrays.  A task
keeps a logarithmic family of them: every new batch of passages gets its own array,
is scanned against the existing ones for matches of full length, and arrays of equal
size merge, so that a suffix takes part in few merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readykit.llm.common import Workspace, join_counted, text_batches

#: Bytes of an anchor.
ANCHOR = 64
#: Passages that one task sorts.  An anchor that has more different ones has their windows sorted by fingerprints, over many tasks.
TASK_PASSAGES = 30_000
#: Windows in a slice of the frequent ones' common order.
SLICE_WINDOWS = 1_000_000
#: A spot is a place in a document and a number of windows from there on, in one number.
SPOT = 1 << 16
OWNER = ["id", "doc"]


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + b
    return mixed ^ (mixed >> np.uint64(29))


def _over(values: np.ndarray, size: int, join) -> np.ndarray:
    """join() of every `size` neighbours, by doubling; where join is no minimum it must only tell equal from different."""
    span = 1
    while span * 2 <= size:
        values, span = join(values[:-span], values[span:]), span * 2
    return join(values[:span - size], values[size - span:]) if span < size else values


def passages(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Cut all windows of the texts into passages that share an anchor.

    Returns the text each passage is in, its first window there, how many windows it
    has, its anchor's hash, and all passages' fingerprints.  What a window picks depends
    on its own bytes alone.
    """
    data = b"".join(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    size = min(ANCHOR, length // 2)
    if len(data) < length:
        return *np.zeros((4, 0), np.int64), b""
    spread = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
    hashes = _over(spread[np.frombuffer(data, np.uint8)], size, _mix) * np.uint64(0xD6E8FEB86659FD93)
    # The smallest hash wins; of equal ones, the first.
    low = np.uint64(0xFFFFFFFF)
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    anchor = (_over(ranked, length - size + 1, np.minimum) & low).astype(np.int64)
    for start, end in zip((ends - sizes).tolist(), ends.tolist()):
        anchor[max(start, end - length + 1):end] = -1  # these would reach into the next text
    edges = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1, [len(anchor)]])
    first, last = edges[:-1], edges[1:]
    inside = anchor[first] >= 0
    first, last = first[inside], last[inside]
    digest = xxhash.xxh3_64_digest
    names = b"".join([digest(data[a:b]) for a, b in zip(first.tolist(), (last + length - 1).tolist())])
    text = np.searchsorted(ends, first, side="right")
    return text, first - (ends - sizes)[text], last - first, hashes[anchor[first]].view(np.int64), names


class SuffixFamily:
    """Suffix arrays of growing size over the passages of one task.

    repeated: for each byte of the text so far, whether the window from there on is known to occur elsewhere.
    """

    def __init__(self, length: int):
        self.length = length
        self.text, self.repeated, self.levels = np.zeros(0, np.uint8), np.zeros(0, bool), []

    def add(self, texts: list[bytes], windows: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        """Take in a batch of passages with their numbers of windows; `repeated` marks those known to occur elsewhere.  Returns where each begins."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        begin = len(self.text) + np.cumsum(sizes) - sizes
        self.text = np.concatenate([self.text, np.frombuffer(b"".join(texts), np.uint8)])
        self.repeated = np.concatenate([self.repeated, np.zeros(sizes.sum(), bool)])
        places = np.repeat(begin - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
        self.repeated[places] = np.repeat(repeated, windows)
        new = self._array(places)
        for level in self.levels:
            self._scan(new, level)
        self.levels.append(new)
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            last = self.levels.pop()
            self.levels[-1] = self._array(np.concatenate([self.levels[-1], last]))
        return begin

    def _words(self, places: np.ndarray) -> np.ndarray:
        """The 8 bytes from each place on, as numbers that compare like the bytes."""
        return np.ndarray(len(self.text) - 7, ">u8", self.text, strides=(1,))[places].astype(np.uint64)

    def _array(self, places: np.ndarray) -> np.ndarray:
        """Sort places by the windows from there on; equal windows are marked as repeated, and one of them stays."""
        order = places[np.argsort(key := self._words(places), kind="stable")]
        key.sort(kind="stable")
        new = np.concatenate([[True], key[1:] != key[:-1]])[:len(order)]
        for offset in [*range(8, self.length - 8, 8), self.length - 8]:
            tied = ~new
            tied[:-1] |= ~new[1:]
            at = np.flatnonzero(tied)
            if not len(at):
                break
            group, key = np.cumsum(new)[at], self._words(order[at] + offset)
            differs = np.zeros(group[-1] + 1, bool)
            differs[group[1:][(key[1:] != key[:-1]) & (group[1:] == group[:-1])]] = True
            unsorted = differs[group]  # groups that still agree stay as they are
            at, group, key = at[unsorted], group[unsorted], key[unsorted]
            by = np.lexsort((key, group))
            order[at], key = order[at][by], key[by]
            new[at[1:]] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        same = np.flatnonzero(~new)
        self.repeated[order[same]] = self.repeated[order[same - 1]] = True
        return order[new]

    def _scan(self, new: np.ndarray, level: np.ndarray) -> None:
        """Mark the windows that two arrays share: only those that agree at three places are merged and compared in full."""
        probe = lambda a: _mix(_mix(self._words(a), self._words(a + self.length // 2)), self._words(a + self.length - 8))
        ours, theirs = probe(new), probe(level)
        ours, theirs = new[np.isin(ours, theirs)], level[np.isin(theirs, ours)]
        if len(ours):
            self._array(np.concatenate([theirs, ours]))


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def repeated_spots(docs: DataFrame, length: int, work: Workspace) -> DataFrame:
    """id, doc and spot of all windows that occur more than once.  docs: id, doc, text."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames):
            text, at, windows, anchor, names = passages([(t or "").encode() for t in frame["text"]], length)
            yield pd.DataFrame({"id": frame["id"].to_numpy()[text], "doc": frame["doc"].to_numpy()[text], "anchor": anchor,
                                "name": np.frombuffer(names, np.int64), "spot": at * SPOT + windows})

    found = work.keep("passages", docs.mapInPandas(cut, "id long, doc long, anchor long, name long, spot long"))
    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("name") != F.max("name")).alias("mixed"))
    anchors = work.keep("anchors", anchors.where("n > 1"))
    met = work.keep("met", join_counted(found, anchors, ["anchor"]))
    work.drop("passages")
    work.drop("anchors")
    whole = met.where("not mixed").select(*OWNER, "spot")

    mixed = met.where("mixed").drop("mixed", "n")
    first = F.min(F.struct(*OWNER, "spot")).alias("first")
    names = work.keep("names", mixed.groupBy("anchor", "name").agg(F.count(F.lit(1)).alias("copies"), first))
    variety = work.keep("variety", names.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")))
    copied = join_counted(mixed, names.where("copies > 1").select("anchor", "name", F.col("copies").alias("n")), ["anchor", "name"]).select(*OWNER, "spot")

    # One passage of each name, with its text.
    wanted = join_counted(names, variety, ["anchor"]).groupBy("first.id", "first.doc").agg(F.collect_list(F.struct(
        "anchor", F.col("first.spot").alias("spot"), (F.col("copies") > 1).alias("known"), (F.col("n") > TASK_PASSAGES).alias("frequent"))).alias("wanted"))
    unsettled = "id long, doc long, anchor long, spot long, known boolean, frequent boolean, passage binary"

    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames):
            out = []
            for i, doc, text, wanted in zip(frame["id"], frame["doc"], frame["text"], frame["wanted"]):
                data = text.encode()
                for w in wanted:
                    at, windows = divmod(w["spot"], SPOT)
                    out.append((i, doc, w["anchor"], w["spot"], w["known"], w["frequent"], data[at:at + windows + length - 1]))
            yield pd.DataFrame(out, columns=["id", "doc", "anchor", "spot", "known", "frequent", "passage"])

    texts = work.keep("unsettled", docs.join(wanted, OWNER).select(*OWNER, "text", "wanted").mapInPandas(fetch, unsettled))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        family, parts = SuffixFamily(length), []
        for frame in frames:
            if len(frame):
                begin = family.add(frame["passage"].tolist(), frame["spot"].to_numpy() % SPOT, frame["known"].to_numpy())
                parts.append(frame.drop(columns="passage").assign(begin=begin))
        if parts:
            # Runs never touch: the last bytes of a passage start no window.
            own, (starts, ends) = pd.concat(parts), _runs(family.repeated)
            begins = own["begin"].to_numpy()
            at = np.searchsorted(begins, starts, side="right") - 1
            spots = (own["spot"].to_numpy()[at] // SPOT + starts - begins[at]) * SPOT + ends - starts
            found = pd.DataFrame({"id": own["id"].to_numpy()[at], "doc": own["doc"].to_numpy()[at], "spot": spots})
            yield found[~own["known"].to_numpy()[at]]

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in range(0, len(frame), 1000):
                own = frame[part:part + 1000]
                count = own["spot"].to_numpy() % SPOT
                offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                names = b"".join([xxhash.xxh3_128_digest(p[w:w + length]) for p, n in zip(own["passage"], count.tolist()) for w in range(n)])
                high, low = np.frombuffer(names, np.int64).reshape(-1, 2).T
                yield pd.DataFrame({"id": np.repeat(own["id"].to_numpy(), count), "doc": np.repeat(own["doc"].to_numpy(), count),
                                    "spot": (np.repeat(own["spot"].to_numpy() // SPOT, count) + offset) * SPOT + 1,
                                    "known": np.repeat(own["known"].to_numpy(), count), "high": high, "low": low})

    def neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [frame for frame in frames if len(frame)]
        if parts:
            rows = pd.concat(parts).sort_values(["high", "low"])
            new = np.append(True, (np.diff(rows["high"]) != 0) | (np.diff(rows["low"]) != 0))
            group = np.cumsum(new) - 1
            repeated = (np.bincount(group) > 1) | np.maximum.reduceat(rows["known"].to_numpy(), np.flatnonzero(new))
            rows["known"] = repeated[group]
            rows["edge"] = new & ((group == 0) | (group == group[-1]))
            yield rows[rows["known"] | rows["edge"]]

    rare, frequent = texts.where("not frequent"), texts.where("frequent")
    tasks = max(1, -(-rare.count() // TASK_PASSAGES))
    ends = rare.repartition(tasks, "anchor").mapInPandas(compare, "id long, doc long, spot long")
    # All windows in one order, cut into slices of equal size: equal windows are neighbours, or at the edges of slices.
    single = "id long, doc long, spot long, known boolean, high long, low long"
    single = work.keep("windows", frequent.mapInPandas(windows, single))
    slices = single.repartitionByRange(max(1, -(-single.count() // SLICE_WINDOWS)), "high", "low", "doc", "spot")
    placed = work.keep("placed", slices.mapInPandas(neighbours, single.schema.add("edge", "boolean")))
    edges = placed.where("edge").groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"), F.collect_list(F.struct(*OWNER, "spot")).alias("rows"))
    edges = edges.where("n > 1").select(F.inline("rows"))
    return whole.union(copied).union(ends).union(placed.where("known").select(*OWNER, "spot")).union(edges)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte that is covered by a string of `length` bytes (16 or more) which also starts anywhere else.

    docs: doc_id, text; other columns are ignored.  Texts count as UTF-8; a null text is
    empty.  No string reaches from one document into the next, copies may overlap, and
    all are judged by the texts as they come in.  Returns one row per row of docs:
    doc_id, n_bytes, removed (start and end of each longest removed stretch) and kept,
    the bytes that are left.
    """
    work = Workspace(docs.sparkSession, "repeats")
    named = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("doc_id", "text").alias("doc"))
    spots = repeated_spots(named.select(*OWNER, "text"), length, work)
    lists = work.keep("spots", spots.groupBy(*OWNER).agg(F.collect_list("spot").alias("spots")))
    for name in ("met", "names", "variety", "unsettled", "windows", "placed"):
        work.drop(name)

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames):
            sizes, removed, kept = [], [], []
            for text, spots in zip(frame["text"], frame["spots"]):
                data = (text or "").encode()
                gone, left, last = [], [], 0
                if spots is not None:
                    spots = np.sort(np.asarray(spots, np.int64))
                    starts, ends = spots // SPOT, spots // SPOT + spots % SPOT + length - 1
                    ends = np.maximum.accumulate(ends)
                    new = np.concatenate([[True], starts[1:] > ends[:-1]])
                    gone = list(zip(starts[new].tolist(), ends[np.append(new[1:], True)].tolist()))
                for a, b in gone:
                    left.append(data[last:a])
                    last = b
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join([*left, data[last:]]))
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "n_bytes": sizes, "removed": removed, "kept": kept})

    return named.join(lists, OWNER, "left").select("doc_id", "text", "spots").mapInPandas(
        remove, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def describe_removal(found: DataFrame) -> DataFrame:
    """Sizes of what `remove_repeats` took from each document, and a digest of what it left."""
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
