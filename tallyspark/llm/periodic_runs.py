"""Finding passages in which a text repeats itself over and over.

A run is a stretch of words that repeats with some period at least four times, such as a sentence that a template or a
language model produced in a loop. In a run every word occurs at least once per period. That rules out most of a text
before any comparison:

1. A word that occurs fewer than four times in a segment is in none of its runs, so it splits the segment in two. In the
   parts other words have become rare, and these split them again, until no segment changes.
2. What survives is compared with itself at every lag. A run with period q holds several multiples of q, and the words
   from there on equal those one lag later. Looking at these places alone finds every run.

Both steps take time in proportion to n log n for a text of n words, whatever it holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import id_texts, keyed_texts, map_batches, rows_to_batches

MIN_PERIODS = 4
MIN_WORDS = 6

_RUNS_SQL = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUNS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ]
)


def frequent_segments(words: list) -> Iterator[tuple[int, int]]:
    """The longest (start, end) in which every word occurs at least four times, from six words on.

    Rare words are looked for from both ends at once, so one is found after as many steps as the shorter of its two
    parts has words. Only those words are counted anew and taken off the counts of the longer part.
    """
    open_ = [(0, len(words), Counter(words))]
    while open_:
        start, end, counts = open_.pop()
        seen = 0  # words at either end that are not rare
        while 2 * seen < end - start:
            if counts[words[start + seen]] < MIN_PERIODS:
                short, gone = (start, start + seen), words[start : start + seen + 1]
                start += seen + 1
            elif counts[words[end - 1 - seen]] < MIN_PERIODS:
                short, gone = (end - seen, end), words[end - 1 - seen : end]
                end -= seen + 1
            else:
                seen += 1
                continue
            for word in gone:
                counts[word] -= 1
            if seen >= MIN_WORDS:
                open_.append((*short, Counter(words[slice(*short)])))
            seen = 0
        if end - start >= MIN_WORDS:
            yield start, end


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two arrays of one length have in common at their beginning."""
    at, size = 0, 64
    while at < len(a):
        differing = np.flatnonzero(a[at : at + size] != b[at : at + size])
        if len(differing):
            return at + int(differing[0])
        at, size = at + size, 2 * size
    return len(a)


def lag_scan(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of numbers, each with its smallest period."""
    n = len(codes)
    found: dict[tuple[int, int], int] = {}
    runs: list[tuple[int, int, int]] = []
    longest, reach = np.full(n, -1), np.zeros(n, np.int64)  # at each place the longest of ``runs`` and its length
    passages, width = codes, 1  # a number for the ``width`` words from each place on
    for lag in range(1, n // MIN_PERIODS + 1):
        if lag >= 2 * width:
            pairs = passages[:-width].astype(np.int64) * (int(passages.max()) + 1) + passages[width:]
            passages, width = np.unique(pairs, return_inverse=True)[1], 2 * width
        steps = passages[::lag]
        same = steps[1:] == steps[:-1]
        done = 0
        for at in (np.flatnonzero(same[1:] & same[:-1]) * lag).tolist():
            if at < done:
                continue
            if longest[at] >= 0:
                start, end, period = runs[longest[at]]
                if lag % period == 0 and lag <= end - start:  # the same run at a multiple of its period
                    done = end - lag
                    continue
            after = _agreeing(codes[at : n - lag], codes[at + lag :])
            before = _agreeing(codes[:at][::-1], codes[lag : at + lag][::-1])
            start, end = at - before, at + after + lag
            done = end - lag
            if end - start >= max(MIN_WORDS, MIN_PERIODS * lag) and (start, end) not in found:
                found[start, end] = lag
                shorter = reach[start:end] < end - start
                longest[start:end][shorter], reach[start:end][shorter] = len(runs), end - start
                runs.append((start, end, lag))
    return [(start, end - start, period) for start, end, period in runs]


def text_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a list of words, by start and then by period.

    A run is as long as its period lasts, has at least six words and four periods, and no smaller period.
    """
    found = []
    for start, end in frequent_segments(words):
        numbers: dict = {}
        codes = np.array([numbers.setdefault(w, len(numbers)) for w in words[start:end]])
        found += [(start + at, length, period) for at, length, period in lag_scan(codes)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run repeats; the first period of a run stays unless another run repeats it."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, repeated in zip(words, np.cumsum(change)) if not repeated]


def find_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of ``docs`` (doc_id, text).

    ``runs`` holds (start, length, period) in words, counted from 0, by start and then by period. ``collapsed`` is the
    text without what its runs repeat, with single spaces between words. A null text, or one without words, has no runs
    and an empty collapsed text. Each row is judged by itself, repeated rows and null ids too; other columns are
    ignored; an empty table gives an empty result.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for doc_id, text in id_texts(batches):
                words = text.encode().split()  # bytes, which are split at ASCII white space only
                runs = text_runs(words)
                named = [{"start": a, "length": n, "period": q} for a, n, q in runs]
                yield doc_id, named, b" ".join(collapse_runs(words, runs)).decode()

        yield from rows_to_batches(rows(), _RUNS, 4 << 20, lambda row: 200 + len(row[2]))

    return map_batches(keyed_texts(docs), judged, _RUNS_SQL)


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row of numbers per text from the result of ``find_runs``.

    It has the number of runs, the longest one (of several the first, then that with the smallest period) with its
    exponent in thousandths, and SHA-256 digests of the list of all runs and of the collapsed text.
    """
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("longest.shorter")
    return found.withColumn("longest", F.array_min(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
