"""Rule-based text quality with cutoffs whose risk is controlled on labelled documents.

Every document gets a few measures of noise. Fixed base rules reject texts that are too short or repeat
themselves. Each further rule rejects a document when one measure, in percent, reaches a cutoff, and the cutoff is
chosen per stratum (language) from labelled documents:

* a cutoff is admissible if the exact binomial test rules out, at the corrected error level, that it rejects
  more than the allowed share of good documents;
* cutoffs are tested from the most lenient down, which needs no correction along the way; the error level is
  divided by the number of strata and rules (Bonferroni), and the allowed share by the number of rules, so the
  limit holds for all rules of a stratum together;
* of the admissible cutoffs, the one that best separates bad from good documents is used, the more lenient one
  on ties. A stratum with too few labels has no admissible cutoff, and the rule then rejects nothing there.

All of it is built-in expressions; only counts per stratum, rule and percent are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import table, written
from tallyspark.llm.expressions import GAP_CHARACTERS, count_characters, once, text_words

WINDOW = 8  # words in a repeated passage
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MAX_FALSE_REJECTION = 0.03  # share of a stratum's good documents that all rules together may reject
ERROR_LEVEL = 0.05  # chance that any of the chosen cutoffs breaks that limit

# Percentages that the rules compare with their cutoffs.
RULES = {
    "symbols": lambda: F.try_divide(100 * F.col("n_symbols"), F.col("word_chars")),
    "capitals": lambda: F.try_divide(100 * F.col("n_capitals"), F.col("word_chars")),
    "repeated_lines": lambda: F.try_divide(100 * F.col("n_dup_lines"), F.col("n_lines")),
}


def repeated_words(words: Column) -> Column:
    """How many words stand in an 8-word window that the array holds at least twice.

    Windows are compared by 64-bit hashes. Positions of repeated windows come from sorting the hashes, so the
    work grows as n log n with the length of a text.
    """

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            same = lambda x, i: F.get(s, i - 1)["h"].eqNullSafe(x["h"]) | F.get(s, i + 1)["h"].eqNullSafe(x["h"])
            return F.sort_array(F.transform(F.filter(s, same), lambda x: x["i"]))

        def total(p: Column) -> Column:
            added = F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW))))
            return F.aggregate(added, F.lit(0), lambda a, x: a + x)

        return once(once(by_hash, positions), total)

    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    found = once(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found).otherwise(0)


def measure_texts(docs: DataFrame, stratum: str | None = "lang") -> DataFrame:
    """(doc_id, stratum, n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines, n_repeat_words)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    group = F.col(stratum).cast("string") if stratum else F.lit(None).cast("string")
    lines = F.filter(F.split(F.col("text"), "\n"), lambda x: F.length(F.translate(x, GAP_CHARACTERS, "")) > 0)
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), group.alias("stratum"), text.alias("text"))
        .select(
            "doc_id",
            "stratum",
            F.length(F.translate("text", GAP_CHARACTERS, "")).cast("long").alias("word_chars"),
            count_characters(F.col("text"), SYMBOLS).alias("n_symbols"),
            count_characters(F.col("text"), CAPITALS).alias("n_capitals"),
            once(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds"))).alias("lines"),
            once(
                text_words(F.col("text")),
                lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")),
            ).alias("words"),
        )
        .select(
            "doc_id",
            "stratum",
            F.col("words.n").cast("long").alias("n_words"),
            "word_chars",
            "n_symbols",
            "n_capitals",
            F.col("lines.n").cast("long").alias("n_lines"),
            (F.col("lines.n") - F.col("lines.kinds")).cast("long").alias("n_dup_lines"),
            F.col("words.repeated").cast("long").alias("n_repeat_words"),
        )
    )


def fails_base_rules() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _rule_percents() -> Column:
    """An array of (rule, percent), the percentage rounded down; measures without a base count as 0."""
    parts = [
        F.struct(F.lit(name).alias("rule"), F.floor(F.coalesce(share(), F.lit(0.0))).cast("int").alias("percent"))
        for name, share in RULES.items()
    ]
    return F.array(*parts)


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term from logarithms."""
    odds = math.log(p) - math.log1p(-p)
    first = n * F.lit(math.log1p(-p))
    start = F.struct(first.alias("log"), F.exp(first).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        log = state["log"] + F.log((n - i + 1) / i) + F.lit(odds)
        return F.struct(log.alias("log"), (state["sum"] + F.exp(log)).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda s: s["sum"])


def choose_cutoffs(
    measures: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error_level: float = ERROR_LEVEL
) -> DataFrame:
    """(stratum, rule, cutoff): the percentage from which each rule rejects, for the strata where one is safe.

    ``labels`` has doc_id and quality (1 good, 0 bad); other rows of it are ignored. Documents that the base
    rules reject do not take part, as no cutoff decides about them.
    """
    limit = max_false_rejection / len(RULES)
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    counts = (
        measures.filter(~fails_base_rules())
        .join(known, "doc_id")
        .select("stratum", "quality", F.explode(_rule_percents()).alias("x"))
        .groupBy("stratum", "x.rule", "x.percent")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    whole = Window.partitionBy("stratum", "rule")
    downwards = whole.orderBy(F.desc("percent"))
    tests = counts.select("stratum").distinct().agg((F.count(F.lit(1)) * len(RULES)).alias("tests"))
    risky = F.col("good_rejected") > limit * F.col("good_all")
    share = lambda kind: F.try_divide(F.col(f"{kind}_rejected"), F.col(f"{kind}_all"))
    tested = (
        counts.withColumns({"good_rejected": F.sum("good").over(downwards), "bad_rejected": F.sum("bad").over(downwards)})
        .withColumns({"good_all": F.sum("good").over(whole), "bad_all": F.sum("bad").over(whole)})
        .join(F.broadcast(tests))  # one row
        .withColumn("p", F.when(risky, 1.0).otherwise(binomial_cdf(F.col("good_rejected"), F.col("good_all"), limit)))
        .filter((F.col("percent") > 0) & (F.col("p") <= error_level / F.col("tests")))
        .withColumn("gain", share("bad") - share("good"))
    )
    best = F.max(F.struct("gain", "percent"))
    return tested.filter("gain > 0").groupBy("stratum", "rule").agg(best["percent"].alias("cutoff"))


def judge(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measures`` with base_failed and kept."""
    limits = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    reached = F.exists(_rule_percents(), lambda x: F.coalesce(x["percent"] >= F.col("limits")[x["rule"]], F.lit(False)))
    return (
        measures.alias("m")
        .join(limits.withColumnRenamed("stratum", "of"), F.col("stratum").eqNullSafe(F.col("of")), "left")
        .withColumn("base_failed", fails_base_rules())
        .withColumn("kept", ~F.col("base_failed") & ~F.when(F.col("limits").isNull(), False).otherwise(reached))
        .select("m.*", "base_failed", "kept")
    )


def rate_documents(docs: DataFrame, labels: DataFrame, stratum: str | None = "lang") -> DataFrame:
    """The measures and the verdict (base_failed, kept) for each row of ``docs`` (doc_id, text, stratum column).

    A null or empty text has no words and fails the base rules. A null stratum is a stratum of its own. Rows
    with equal ids are judged one by one; other columns are ignored. Without labels only the base rules decide;
    an empty table gives an empty result. Texts are read once and never shuffled.
    """
    measures = written(measure_texts(docs, stratum), "text-measures")
    return judge(measures, choose_cutoffs(measures, labels))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Rate every document, with cutoffs per language learned from the labelled ones."""
    rated = rate_documents(table(spark, source, "documents"), table(spark, source, "labels"))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
