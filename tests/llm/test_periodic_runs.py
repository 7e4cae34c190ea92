"""Periodic runs against comparing every word with every other. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np

from tallyspark.llm.periodic_runs import find_runs, frequent_segments, summarize_runs, text_runs


def by_comparing_all(words):
    """(start, length, period) straight from the definition: the longest stretches for each lag, smallest period first."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            if at - start + lag >= max(6, 4 * lag):
                found.setdefault((start, at + lag), lag)
            at += 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Words from a small or a large vocabulary with loops put in, some of them broken or nested."""
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 5, 500]))}" for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(4)):
        block = [f"w{rng.randrange(4)}" for _ in range(rng.randrange(1, 12))]
        if rng.random() < 0.4:
            block = block[:2] * rng.randrange(2, 6) + block
        loop = (block * 9)[: rng.randrange(1, 6 * len(block))]
        at = rng.randrange(len(words) + 1)
        words[at:at] = loop
    return words


def test_runs_equal_those_of_the_definition():
    rng = random.Random(11)
    for _ in range(4000):
        words = made_up_words(rng)
        assert text_runs(words) == by_comparing_all(words), words


def test_segments_hold_frequent_words_only():
    rng = random.Random(12)

    def split(words, start):
        if len(words) < 6:
            return []
        rare = [i for i, w in enumerate(words) if words.count(w) < 4]
        if not rare:
            return [(start, start + len(words))]
        cuts = [-1, *rare, len(words)]
        return [s for a, b in zip(cuts, cuts[1:]) for s in split(words[a + 1 : b], start + a + 1)]

    for _ in range(1000):
        words = made_up_words(rng)
        assert sorted(frequent_segments(words)) == split(words, 0)


def test_long_texts_take_no_quadratic_time():
    rng = np.random.default_rng(1)
    sentence = [f"s{i}" for i in range(50_000)]
    began = time.monotonic()
    assert text_runs(["a"] * 400_000) == [(0, 400_000, 1)]
    assert text_runs(sentence * 5) == [(0, 250_000, 50_000)]
    nested = (["a"] * 6 + ["b"] * 7) * 20_000
    runs = text_runs(nested)
    assert len(runs) == 40_001 and (0, len(nested), 13) in runs
    text_runs([f"w{i}" for i in rng.integers(0, 20, 200_000)])
    text_runs([w for i in range(60_000) for w in (f"r{i // 3}", "x")])  # words become rare one after the other
    assert time.monotonic() - began < 60


ROWS = [
    (1, "on and on and on and on and on and stop"),
    (2, None),
    (3, ""),
    (4, " \t\n"),
    (5, "a b " * 5 + "\x1c"),  # neither the wide space nor the control character ends a word
    (6, "la " * 6),
    (7, "la la la la la"),
    (1, "on and on and on and on and on and stop"),
    (None, "x y " * 4),
    (8, "each word here is different " + "go stop wait " * 30_000 + "end"),
]


def test_texts_with_odd_rows(spark):
    docs = spark.createDataFrame([(*r, 5) for r in ROWS], "doc_id long, text string, runs int")
    found = find_runs(docs)
    seen = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=repr)
    want = [
        (1, [(0, 10, 2)], "on and stop"), (1, [(0, 10, 2)], "on and stop"), (2, [], ""), (3, [], ""), (4, [], ""),
        (5, [], " ".join(["a b"] * 5 + ["\x1c"])), (6, [(0, 6, 1)], "la"), (7, [], "la la la la la"),
        (None, [(0, 8, 2)], "x y"), (8, [(5, 90_000, 3)], "each word here is different go stop wait end"),
    ]
    assert seen == sorted(want, key=repr)
    assert find_runs(docs.limit(0)).count() == 0

    text = "a a a a a a b b b b b b c " + "b d " * 4
    (row,) = summarize_runs(find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))).collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(row) == (1, 3, 13, 8, 2, 4000, digest("0,6,1\n6,6,1\n13,8,2\n"), digest("a b c b d"))
    (row,) = summarize_runs(find_runs(spark.createDataFrame([(1, None)], "doc_id long, text string"))).collect()
    assert tuple(row) == (1, 0, None, None, None, None, digest(""), digest(""))
