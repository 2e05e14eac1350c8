"""Logistic mixing of hashed-context bit predictors.

A symbol is a path of yes/no decisions through a Huffman tree.  For every context a
hashed table holds how often each decision went either way; the tables' log odds are
added with weights that a gate selects, and the sum is refined by what happened
before at about the same value.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np

SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
#: Decisions handled at a time, so that the arrays stay in the processor's cache.
CHUNK = 1 << 16
#: Log odds are refined in steps of 1 / STEPS from -LIMIT to LIMIT.
LIMIT, STEPS = 12, 32
REFINED = 2 * LIMIT * STEPS + 1
#: Curvature that holds the weights near where they began.
HELD = 50


def mix_hash(*parts: np.ndarray | int) -> np.ndarray:
    """One 32-bit hash of aligned arrays of small non-negative integers."""
    mixed = np.uint64(0x9E3779B97F4A7C15)
    for part in parts:
        mixed = (np.asarray(part, np.uint64) ^ mixed) * np.uint64(0xD6E8FEB86659FD93)
        mixed = mixed ^ (mixed >> np.uint64(32))
    return (mixed & np.uint64(SLOTS - 1)).astype(np.int64)


class SymbolCode:
    """Huffman paths of symbols 0..n-1 by their counts: for each the tree nodes passed and the turns taken."""

    def __init__(self, counts: np.ndarray):
        heap = [(float(c) + 0.5, s) for s, c in enumerate(counts)]
        heapify(heap)
        n, up, turn = len(heap), {}, {}
        node = n
        while len(heap) > 1:
            (a, left), (b, right) = heappop(heap), heappop(heap)
            up[left], up[right], turn[left], turn[right] = node, node, 0, 1
            heappush(heap, (a + b, node))
            node += 1
        nodes, turns, lengths = [], [], []
        for s in range(n):
            before = len(nodes)
            while s in up:
                nodes.append(up[s])
                turns.append(turn[s])
                s = up[s]
            lengths.append(len(nodes) - before)
        self.length = np.array(lengths, np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.node = mix_hash(np.array(nodes or [0]))
        self.turn = np.array(turns or [0], np.int64)


class BitMixer:
    """Counts of decisions in `contexts` hashed tables, and the weights that combine them."""

    def __init__(self, code: SymbolCode, contexts: int, gates: int):
        self.code = code
        self.counts = np.zeros((contexts, 2 * SLOTS), np.float32)
        self.weights = np.full((gates, contexts), 1.2 / contexts, np.float32)
        self.refined = np.zeros(0, np.float32)
        self.odds = np.zeros((0, 0), np.float32)

    def _decisions(self, symbols: np.ndarray):
        """Chunks of (symbols' slice, owner of each decision in it, place of the decision in the code)."""
        length = self.code.length[symbols]
        ends = np.cumsum(length, dtype=np.int64)
        at = 0
        while at < len(symbols):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK)))
            part = length[at:to]
            owner = np.repeat(np.arange(to - at), part)
            shift = self.code.begin[symbols[at:to]] - (np.cumsum(part) - part)
            yield slice(at, to), owner, np.arange(len(owner)) + np.repeat(shift, part)
            at = to

    def add(self, which: int, symbols: np.ndarray, context: np.ndarray, times: np.ndarray) -> None:
        """Count the decisions of the symbols, each seen so many times, in one table."""
        for part, owner, place in self._decisions(symbols):
            slot = context[part].take(owner)
            slot += self.code.node.take(place)
            slot &= SLOTS - 1
            np.add.at(self.counts[which], slot * 2 + self.code.turn.take(place), times[part].take(owner).astype(np.float32))

    def settle(self) -> None:
        """Turn the counts into log odds; scoring needs nothing else of them."""
        self.odds = np.stack([np.log((c[1::2] + np.float32(0.3)) / (c[::2] + np.float32(0.3))) for c in self.counts])
        self.counts = None

    def _sums(self, part: slice, owner: np.ndarray, place: np.ndarray, contexts: list[np.ndarray], gate: np.ndarray):
        node, chosen = self.code.node.take(place), gate[part].take(owner)
        total = np.zeros(len(owner), np.float32)
        for k, (odds, context) in enumerate(zip(self.odds, contexts)):
            slot = context[part].take(owner)
            slot += node
            slot &= SLOTS - 1
            total += np.ascontiguousarray(self.weights[:, k]).take(chosen) * odds.take(slot)
        return total

    def turns(self, symbols: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tree nodes that the symbols pass, each seen so many times, and how often they went either way there."""
        counts = np.zeros(2 * SLOTS)
        for part, owner, place in self._decisions(symbols):
            np.add.at(counts, self.code.node.take(place) * 2 + self.code.turn.take(place), times[part].take(owner).astype(float))
        counts = counts.reshape(-1, 2)
        nodes = np.flatnonzero(counts.any(axis=1))
        return nodes, counts[nodes]

    def evidence(self, nodes: np.ndarray, ways: np.ndarray, contexts: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        """What counted decisions say about the weights, as sums in one array: for every gate the
        slope and the curvature of their log probability, then how often they went either way at
        each step of the refinement.

        ways: how often each decision went either way.  Its own occurrence is left out of the
        tables' counts, or it would speak for itself.
        """
        gates, width = self.weights.shape
        slope, curve = np.zeros((gates, width)), np.zeros((gates, width, width))
        seen = np.zeros((2, REFINED))
        for turn in (0, 1):
            some = np.flatnonzero(ways[:, turn])
            times, chosen = ways[some, turn], gate[some]
            given = np.empty((len(some), width))
            for k, context in enumerate(contexts):
                slot = ((context[some] + nodes[some]) & (SLOTS - 1)) * 2
                same, other = self.counts[k].take(slot + turn), self.counts[k].take(slot + 1 - turn)
                given[:, k] = np.log((np.maximum(same - 1, 0) + 0.3) / (other + 0.3)) * (2 * turn - 1)
            total = (given * self.weights[chosen]).sum(axis=1)
            chance = 1 / (1 + np.exp(-total))
            seen[turn] = np.bincount(self._step(total), times, REFINED)
            for g in np.unique(chosen):
                rows = chosen == g
                x, p, n = given[rows], chance[rows], times[rows]
                slope[g] += (n * (turn - p)) @ x
                curve[g] += (x * (n * p * (1 - p))[:, None]).T @ x
        return np.concatenate([slope.ravel(), curve.ravel(), seen.ravel()])

    def symbol_evidence(self, symbols: np.ndarray, contexts: list[np.ndarray], gate: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The evidence of symbols, each seen so many times in its own contexts."""
        total = np.zeros(self.weights.size * (1 + len(contexts)) + 2 * REFINED)
        for part, owner, place in self._decisions(symbols):
            ways = np.zeros((len(owner), 2))
            ways[np.arange(len(owner)), self.code.turn.take(place)] = times[part].take(owner)
            total += self.evidence(self.code.node.take(place), ways, [c[part].take(owner) for c in contexts], gate[part].take(owner))
        return total

    def improve(self, evidence: np.ndarray, least: float = 0) -> bool:
        """One Newton step of the weights, held near where they began while there is little evidence.

        If it would change no weight by more than `least`, they stay as they are and the answer is false.
        """
        gates, width = self.weights.shape
        slope, curve = evidence[:gates * width].reshape(gates, width), evidence[gates * width:-2 * REFINED].reshape(gates, width, width)
        pull = slope - HELD * (self.weights - 1.2 / width)
        step = np.linalg.solve(curve + HELD * np.eye(width), pull[:, :, None])[:, :, 0]
        if np.abs(step).max() <= least:
            return False
        self.weights = (self.weights + np.clip(step, -1, 1)).astype(np.float32)
        return True

    def refine(self, evidence: np.ndarray) -> None:
        """Take what happened at each step of the sum, smoothed towards the step's own odds."""
        seen = evidence[-2 * REFINED:].reshape(2, REFINED)
        prior = 1 / (1 + np.exp(-(np.arange(REFINED) / STEPS - LIMIT)))
        yes = (seen[1] + 30 * prior) / (seen.sum(axis=0) + 30)
        self.refined = np.log10(np.stack([1 - yes, yes])).astype(np.float32)

    @staticmethod
    def _step(total: np.ndarray) -> np.ndarray:
        return ((np.clip(total, -LIMIT, LIMIT) + LIMIT) * STEPS + 0.5).astype(np.int64)

    def log_probability(self, symbols: np.ndarray, contexts: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        """log10 probability of every symbol in its contexts."""
        out = np.zeros(len(symbols))
        for part, owner, place in self._decisions(symbols):
            total = self._sums(part, owner, place, contexts, gate)
            out[part] = np.bincount(owner, self.refined.take(self.code.turn.take(place) * self.refined.shape[1] + self._step(total)), part.stop - part.start)
        return out
