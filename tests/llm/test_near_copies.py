"""Near-duplicate texts and embeddings against a comparison of all pairs."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from tallyspark.llm.near_texts import group_near_texts
from tallyspark.llm.near_vectors import link_vectors


def components(ids, linked):
    """The smallest id that each id reaches over the pairs for which ``linked`` holds."""
    found = {i: i for i in ids}

    def root(i):
        while found[i] != i:
            i = found[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and linked(i, j):
                a, b = sorted((root(i), root(j)))
                found[b] = a
    return {i: root(i) for i in ids}


def shingles(text, width):
    """Distinct word sequences of a text, by the rules for letters and white space, in plain Python."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def made_up_texts():
    """Invented documents: chains of edited copies around the threshold, one large group, and odd rows."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        text = rng.choices(words, k=rng.choice([30, 60, 120]))
        for _ in range(6):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
    common = rng.choices(words, k=80)
    for i in range(60):
        own = [f"own{i}x{k}" for k in range(rng.choice([0, 1, 8, 30]))]
        texts.append(" ".join(common + own))
    texts += [None, "", " \t\n", "one", "ONE", "two words", "Two\twords", "words two", "É é", "é é", "a\x85b", "long " * 20_000]
    order = list(range(1, len(texts) + 1))
    rng.shuffle(order)
    return list(zip(order, texts))


@pytest.mark.parametrize("width", [2, 5])
def test_near_texts_equal_a_comparison_of_all_pairs(spark, width):
    texts = made_up_texts()
    sets = {i: shingles(t, width) for i, t in texts}
    similar = lambda i, j: 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0
    want = components(sorted(sets), similar)
    repeated = [texts[3], (None, "no id"), (None, None)]
    rows = [(i, t, "clash", 1) for i, t in texts + repeated]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, set_id int")
    got = [tuple(r) for r in group_near_texts(docs, width).collect()]
    expected = [(i, len(sets[i]), want[i], want[i] == i) for i, _ in texts + repeated[:1]]
    expected += [(None, len(shingles("no id", width)), None, True), (None, 0, None, True)]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_short_texts_at_the_threshold_are_linked(spark):
    """Made-up pairs of 5, 10 or 15 word pairs, of which the second text lacks a fifth: a similarity of exactly 0.8."""
    rows = []
    for i in range(1500):
        n = (5, 10, 15)[i % 3]
        words = [f"w{i}x{k}" for k in range(n + 1)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[: n - n // 5 + 1]))]
    got = group_near_texts(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    assert [r.doc_id for r in got.collect() if r.component_id != r.doc_id // 2 * 2] == []


def made_up_vectors():
    """Invented embeddings: chains of turned copies, one crowd, exact copies, and odd rows."""
    rng = np.random.default_rng(3)
    rows = []
    for label in ("a", "b"):
        for _ in range(25):
            vector = rng.normal(size=8)
            for _ in range(4):
                rows.append((label, vector.tolist()))
                vector = vector + rng.normal(size=8) * rng.choice([0, 0.1, 0.2])
        centre = rng.normal(size=8)
        rows += [(label, (centre + rng.normal(size=8) * s).tolist()) for s in (0.01, 0.05, 0.15) for _ in range(30)]
    rows += [(None, rows[0][1]), ("a", None), ("a", []), ("a", [0.0] * 8), ("a", [None] + [1.0] * 7), ("a", [math.nan] + [1.0] * 7)]
    rows += [("a", [math.inf] + [1.0] * 7), ("a", [1.0, 2.0]), ("a", [2.0, 4.0]), ("a", [1e-200, 2e-200]), ("b", rows[0][1])]
    return [(i + 1, *rows[k]) for i, k in enumerate(rng.permutation(len(rows)).tolist())]


def test_near_vectors_equal_a_comparison_of_all_pairs(spark):
    vectors = made_up_vectors()
    units = {}
    for i, label, vector in vectors:
        if label and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            scaled = np.array(vector) / max(map(abs, vector))
            units[i] = label, scaled / np.linalg.norm(scaled)

    def linked(i, j):
        if i not in units or j not in units:
            return False
        (a, u), (b, v) = units[i], units[j]
        return a == b and len(u) == len(v) and float(u @ v) >= 0.98

    ids = [i for i, _, _ in vectors]
    want = components(ids, linked)
    expected = [(i, sum(linked(i, j) for j in ids if j != i), want[i], want[i] == i) for i in ids]
    rows = [(*r, "clash") for r in vectors]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>, links string"))
    assert sorted(map(tuple, got.collect())) == expected


def test_empty_tables(spark):
    assert group_near_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, label string, embedding array<float>")).count() == 0
