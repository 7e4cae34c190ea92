"""How text filters interact: what each one removes, alone and in every order.

Filters form a lattice. A state is the set of filters applied so far, and an edge applies one more. What an edge
removes depends on its state only, not on the order in which the state was reached, so n filters need n * 2^(n-1)
edges and not n! runs:

* counting the paths from the empty state forwards and from the full state backwards says how many orders use an
  edge. Removals weighted by that count, summed over a filter's edges, are its share over all orders (Shapley value);
* the steps of any single order are read from the same edges.

A document matters only by which filters it fails. The documents of a part are therefore counted per combination of
failures once, and everything else is arithmetic on at most 2^n rows for each part.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import table, written
from tallyspark.llm.expressions import count_characters, once, text_words

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = "[#$%&*|]"

FILTERS = "ABCDE"


def failed_filters(docs: DataFrame, part: str = "source") -> DataFrame:
    """(doc_id, part, failed) for each row of ``docs`` (doc_id, text, part column).

    Bit i of ``failed`` is set if the document fails the i-th filter:

    * A: it has fewer than 200 words;
    * B: less than half of its words are distinct;
    * C: more than 2% of its characters are capitals from A to Z;
    * D: it holds one of the signs # $ % & * |
    * E: a smaller doc_id anywhere in the table has the same text.

    A null text counts as empty and a null part as an empty string. A row with a null id is no copy of another.
    Texts are read once and compared by their SHA-256, so no text is shuffled. The smallest id of each content comes
    from partial minima, however many copies there are.
    """
    text = F.col("text")
    measured = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).select(
        "doc_id",
        "part",
        F.unhex(F.sha2("text", 256)).alias("content"),
        once(text_words(text), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("kinds"))).alias("words"),
        (100 * count_characters(text, CAPITALS) > MAX_CAPITAL_PERCENT * F.length(text)).alias("C"),
        text.rlike(SIGNS).alias("D"),
    )
    short = F.col("words.n") < MIN_WORDS
    repeating = 100 * F.col("words.kinds") < MIN_DISTINCT_PERCENT * F.col("words.n")
    failed = _bits([short, repeating, F.col("C"), F.col("D")])
    judged = written(measured.select("doc_id", "part", "content", failed.alias("failed")), "failed-filters")
    # Joined on content and id together, so the copies of one text are spread over all tasks.
    first = judged.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    is_copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    failed = F.col("failed") + F.when(is_copy, 1 << FILTERS.index("E")).otherwise(0)
    return judged.join(first, ["content", "doc_id"], "left").select("doc_id", "part", failed.alias("failed"))


def _bits(conditions: list[Column]) -> Column:
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """(state, filter, orders) for every edge of the lattice of ``n`` filters.

    ``state`` has the bits of the filters applied before, ``filter`` the bit of the one applied now. ``orders`` counts
    the orders that take this edge: the paths that reach its state times those that lead on from the next one.
    """
    full, bits = (1 << n) - 1, [1 << i for i in range(n)]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state - f] for f in bits if state & f)
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state + f] for f in bits if not state & f)
    return [(state, f, reaching[state] * leaving[state + f]) for state in range(full) for f in bits if not state & f]


def order_steps(filters: str) -> list[tuple[str, int, int, int]]:
    """(filter_order, step, state, filter): the edge that each step of each order takes."""
    rows = []
    for order in permutations(range(len(filters))):
        state = 0
        for step, i in enumerate(order, 1):
            rows.append(("".join(filters[j] for j in order), step, state, 1 << i))
            state += 1 << i
    return rows


def audit_filters(failures: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of ``filters`` and step, from ``failures`` (doc_id, part, failed).

    =============  ===================================================================================
    kept           documents left after this step
    removed        documents that this step removes
    redundant      documents that fail its filter but were removed earlier
    unique_fails   documents that fail its filter and no other
    good_lost      removed documents with the label quality = 1
    toxic_lost     removed documents with the label toxic = 1
    shapley        what its filter removes, summed over all orders
    =============  ===================================================================================

    ``filters`` gives each bit of ``failed`` a letter. ``labels`` has doc_id, quality and toxic; documents without a
    label count as neither, and of several labels of one document any 1 counts. Rows without removals are there too,
    with zeros. Repeated documents count each, and an empty table gives an empty result.
    """
    spark = failures.sparkSession
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    combinations = (
        failures.join(known, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )

    edges = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("state", "filter", "orders"), e))) for e in lattice_edges(len(filters))))
    here = F.col("failed").bitwiseAND(F.col("state")) == 0  # still there when the filter is applied
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    total = lambda value, condition: F.sum(F.when(condition, F.col(value)).otherwise(0))
    crossed = (
        combinations.withColumn("edge", F.explode(edges))
        .select("part", "failed", "n", "good", "toxic", "edge.*")
        .groupBy("part", "state", "filter", "orders")
        .agg(
            total("n", here & ~fails).alias("kept"),
            total("n", here & fails).alias("removed"),
            total("n", ~here & fails).alias("redundant"),
            total("n", F.col("failed") == F.col("filter")).alias("unique_fails"),
            total("good", here & fails).alias("good_lost"),
            total("toxic", here & fails).alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter")))
    )
    steps = spark.createDataFrame(order_steps(filters), "filter_order string, step int, state int, filter int")
    return crossed.join(F.broadcast(steps), ["state", "filter"]).select(  # n * n! rows
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit five common filters over all documents, for each source."""
    return audit_filters(failed_filters(table(spark, source, "documents")), table(spark, source, "labels"))
