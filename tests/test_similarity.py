"""Exact similarity joins against comparing all pairs, and searches by the word index. All rows are made up."""

from __future__ import annotations

import math
import random

import pytest
from tallyspark.plans.search import search, word_index


def made_up_sets():
    rng = random.Random(9)
    sets = [rng.sample(range(60), rng.randrange(1, 12)) for _ in range(150)]
    for s in sets[:100]:  # relatives of earlier ones
        near = list(s)
        for _ in range(rng.randrange(3)):
            near[rng.randrange(len(near))] = rng.randrange(60)
        sets.append(near + near[:1])
    sets += [[1, 2, 3, 4], [1, 2, 3, 4, 5], [5]] + [[7, 8]] * 40 + [[], None]  # exactly 4 of 5, many equal ones, empty ones
    return [(f"k{i}", None if s is None else [f"e{x}" for x in s]) for i, s in enumerate(sets)]


def test_the_index_ranks_texts_by_rare_words(spark):
    texts = [(1, "The café, the CAFÉ; the end"), (2, "The cafe of the 1990s"), (3, "the end"), (4, "THE")]
    index = word_index(spark.createDataFrame(texts, "id int, text string"), "id", "text").withColumnRenamed("id", "show_id").persist()
    rows = {(r.word, r.show_id): (r.occurrences, r.weight) for r in index.collect()}
    assert rows["café", 1] == (2, pytest.approx(2 * math.log(4)))
    assert rows["end", 3] == (1, pytest.approx(math.log(2)))
    assert rows["the", 1] == (3, 0) and ("cafe", 2) in rows and ("1990s", 2) in rows and len(rows) == 10
    assert [(r.show_id, round(r.score, 6)) for r in search(index, "Café end?").collect()] == [(1, round(2 * math.log(4) + math.log(2), 6)), (3, round(math.log(2), 6))]
    assert search(index, "nothing").count() == 0
