"""Periodic passages against brute force.  All texts are made up for the tests."""

import hashlib
import random

from readykit.llm.periodic import collapse_repetition, find_runs, lyndon_lengths, summarize_repetition


def all_runs(words, min_length, min_periods):
    """Try every period from every place."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            smaller = any(run[q:] == run[:-q] for q in range(1, period))
            if end > start and len(run) >= max(min_length, min_periods * period) and not smaller:
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    words = []
    for _ in range(rng.randint(1, 5)):
        root = [str(rng.randrange(rng.choice([1, 2, 3, 9]))) for _ in range(rng.randint(1, 9))]
        words += root * rng.randint(1, 9)
        words = words[:len(words) - rng.randint(0, 3)]
    return words


def test_lyndon_lengths_reach_to_the_next_smaller_suffix():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 30))]
        ends = [next((j for j in range(i + 1, len(text)) if text[j:] < text[i:]), len(text)) for i in range(len(text))]
        assert lyndon_lengths(text).tolist() == [j - i for i, j in enumerate(ends)]


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(500):
        words = repetitive_words(rng)
        for limits in ((24, 3), (3, 3), (12, 4)):
            assert find_runs(words, *limits) == all_runs(words, *limits)


def test_texts_and_their_digests(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "a " * 50_000, "a b c " * 8, *(" ".join(repetitive_words(rng)) for _ in range(40))]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(4, texts[4], 1), (None, texts[5], 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    found = collapse_repetition(df)
    got = {r["doc_id"]: r for r in summarize_repetition(found).collect()}
    left = {r["doc_id"]: r["collapsed"] for r in found.collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words, 24, 3) if i != 4 else [(0, 50_000, 1)]
        dropped = {w for s, n, p in runs for w in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None,) * 3
        assert left[i] == " ".join(w for at, w in enumerate(words) if at not in dropped)
        assert got[i].asDict() == {
            "doc_id": i, "n_runs": len(runs), "start": best[0], "length": best[1], "period": best[2],
            "exponent_milli": 1000 * best[1] // best[2] if runs else None,
            "runs_sha256": sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), "collapsed_sha256": sha(left[i])}
    assert found.count() == len(rows) and left[None] == "a b c"
    assert collapse_repetition(df.limit(0)).count() == 0
