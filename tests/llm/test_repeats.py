"""Removal of repeated strings against brute force.  All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from readykit.llm import repeats
from readykit.llm.repeats import SuffixFamily, describe_removal, remove_repeats

DOCS = "doc_id long, text string, spots int"


def left_over(texts, length):
    """For each text, the stretches covered by repeated strings, and the rest."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(int)))
        yield list(zip(edges[::2].tolist(), edges[1::2].tolist())), bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])


def overlapping_texts(rng, count):
    """Pieces of a few passages, whole or cut, between words of their own."""
    letters = "abc é\n"
    passages = ["".join(rng.choice(letters) for _ in range(rng.randint(20, 400))) for _ in range(8)] + ["a" * 90, "ab" * 60]
    texts = []
    for _ in range(count):
        text = ""
        for _ in range(rng.randint(0, 6)):
            passage = rng.choice(passages)
            start = rng.choice([0, rng.randrange(len(passage))])
            text += passage[start:start + rng.choice([30, 200, 400])] + "".join(rng.choice(letters) for _ in range(rng.choice([0, 1, 30])))
        texts.append(text)
    return texts


@pytest.mark.parametrize("length, seed", [(200, 1), (40, 2), (16, 3), (21, 4)])
@pytest.mark.parametrize("limit", [3, 30_000])
def test_removal_equals_brute_force(spark, monkeypatch, length, seed, limit):
    monkeypatch.setattr(repeats, "TASK_PASSAGES", limit)
    monkeypatch.setattr(repeats, "SLICE_WINDOWS", 500)
    texts = overlapping_texts(random.Random(seed), 120) + [None, "", "short", "x" * 500, "y" * 3000 + "z"]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    expected = list(left_over(texts, length))
    got = {r["doc_id"]: r for r in remove_repeats(spark.createDataFrame(rows, DOCS).repartition(4), length).collect()}
    assert len(got) == len(texts)
    for i, (spans, rest) in enumerate(expected):
        assert ([(s["start"], s["end"]) for s in got[i]["removed"]], bytes(got[i]["kept"])) == (spans, rest)


def test_repeated_rows_and_null_ids(spark):
    rng = random.Random(9)
    one, two = ("".join(rng.choice("abcdef ") for _ in range(300)) for _ in range(2))
    rows = [(1, one, 0), (1, one, 0), (None, two, 0), (None, two[:100] + one[:210], 0), (0, two[150:], 0), (3, None, 0)]
    expected = Counter((i, rest) for (i, _, _), (_, rest) in zip(rows, left_over([r[1] for r in rows], 200)))
    df = spark.createDataFrame(rows, DOCS)
    assert Counter((r["doc_id"], bytes(r["kept"])) for r in remove_repeats(df).collect()) == expected
    assert describe_removal(remove_repeats(df.limit(0))).count() == 0


def test_family_finds_what_batches_share():
    rng = random.Random(4)
    texts = [t.encode() for t in overlapping_texts(rng, 90) if len(t.encode()) >= 40]
    seen = Counter(t[i:i + 40] for t in texts for i in range(len(t) - 39))
    family, begins = SuffixFamily(40), []
    for at in range(0, len(texts), 7):
        batch = texts[at:at + 7]
        begins += family.add(batch, np.array([len(t) - 39 for t in batch]), np.zeros(len(batch), bool)).tolist()
    assert len(family.levels) <= 6
    for text, begin in zip(texts, begins):
        assert family.repeated[begin:begin + len(text) - 39].tolist() == [seen[text[i:i + 40]] > 1 for i in range(len(text) - 39)]
