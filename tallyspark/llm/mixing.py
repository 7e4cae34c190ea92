"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, up to three times over. The word that brings a source to c
words of its target t leaves the queue at virtual time c / t, so at any moment all sources have delivered the
same part of their targets. Sorted by that finish time over all partitions, the documents form the mixed stream,
which is cut where its running number of words reaches the total budget.

The targets add up to the budget, so the cut falls at virtual time 1. The document that a source has in service then
is queued in two parts, one on each side; otherwise a source would miss its target by up to its longest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import table, written
from tallyspark.llm.expressions import WORD

MAX_PASSES = 3  # times that a source's documents may be repeated
SLICES = 4096  # slices of a source's shuffled order whose sizes are summed before those of their documents
SEED = 17


def source_targets(sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Sources in ascending order, null last, weigh 1, 2, 3, 1, 2, 3, ... and share the sum of all sizes. A target
    stops at ``max_passes`` times its source's size; what is left over is shared by weight among the others,
    until none is above its limit. With the sources sorted by limit / weight, the ones up to some place are at
    their limits and the rest share by weight, so running sums over one row per source find that place.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    capped_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = (
        totals.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
        .withColumn("limit", F.col("source_size") * max_passes)
        .withColumns(
            {
                "before": F.sum("limit").over(capped_first) - F.col("limit"),
                "sharing": F.sum("weight").over(everything) - F.sum("weight").over(capped_first) + F.col("weight"),
                "budget": F.sum("source_size").over(everything),
            }
        )
        .withColumn("level", (F.col("budget") - F.col("before")) / F.col("sharing"))
        .withColumn("uncapped", F.col("level") * F.col("weight") <= F.col("limit"))
    )
    # The first source that stays within its limit sets the level for itself and all after it.
    level = F.min(F.when(F.col("uncapped"), F.struct("before", "level"))).over(everything)["level"]
    return ranked.select(
        "source", "source_size", F.least(F.col("limit").cast("double"), level * F.col("weight")).alias("target")
    )


def queue_documents(docs: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """(doc_id, source, size, source_size, target, before) for each row of ``docs`` (doc_id, text, source).

    ``size`` is the number of words and ``before`` the number of words in front of the document in its
    source's shuffled order. The order comes from a hash of the id, so reruns agree. Sizes are summed per slice
    of that order first and only then within a slice: a source with most of the rows is spread over all tasks.
    Texts themselves are not shuffled.
    """
    key = F.xxhash64(F.lit(SEED), F.col("doc_id"))
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumns({"slice": F.pmod(key, F.lit(SLICES)), "key": key})
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    targets = source_targets(slices.withColumnRenamed("slice_size", "size"), max_passes)
    known = (
        slices.withColumn("earlier", earlier)
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("of"), F.col("slice").alias("in"), "earlier", "source_size", "target")
    )
    inside = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(known, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("in")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("earlier") + F.col("inside")).alias("before"))
    )


def sorted_stream(queue: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """The rows of ``queue`` once per pass as a stored stream, with (words, finish, part).

    ``part`` numbers the partitions of a global sort by finish time. Rows hold no texts.
    """
    begin = F.col("pass") * F.col("source_size") + F.col("before")
    # Words that leave by virtual time 1: all, none, or the first part of the document in service.
    served = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - begin))
    packet = lambda words, end: F.struct(words.alias("words"), (end / F.col("target")).alias("finish"))
    packets = F.array(packet(served, begin + served), packet(F.col("size") - served, begin + F.col("size")))
    stream = (
        queue.filter("size > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
        .select(*queue.columns, F.inline(packets))
        .filter("words > 0")
    )
    return written(stream.repartitionByRange("finish").withColumn("part", F.spark_partition_id()), "mixed-stream")


def cut_stream(stream: DataFrame, budget: int) -> DataFrame:
    """``stream`` with the number of words ``taken`` of each row until their running sum reaches ``budget``.

    Sums per partition find the one that holds the cut; only its rows are summed one by one.
    """
    parts = stream.groupBy("part").agg(F.sum("words").alias("words"))
    earlier = F.sum("words").over(Window.orderBy("part")) - F.col("words")
    last = parts.select("part", earlier.alias("earlier")).filter(F.col("earlier") < budget).orderBy(F.desc("part")).first()
    part, left = (last.part, budget - last.earlier) if last else (-1, 0)
    order = Window.partitionBy("part").orderBy("finish", "source", "before").rowsBetween(Window.unboundedPreceding, -1)
    fits = F.lit(left) - F.coalesce(F.sum("words").over(order), F.lit(0))
    at_cut = stream.filter(F.col("part") == part).withColumn("taken", F.greatest(F.lit(0), F.least(F.col("words"), fits)))
    others = stream.filter(F.col("part") != part)
    return others.withColumn("taken", F.when(F.col("part") < part, F.col("words")).otherwise(0)).unionByName(at_cut)


def mix_documents(docs: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """(doc_id, size, source_size, target, taken, finish_times) for each row of ``docs``.

    ``taken`` counts the words that the mix takes of a document over all passes. The document in service when
    the budget is reached gives only the words that still fit, so each source gives its whole target, rounded
    down. ``finish_times`` holds the virtual time of each pass in which more than half of the document fits.

    A null or empty text has size 0 and is never taken. Rows with a null source form a source of their own,
    repeated rows stand next to each other, other columns are ignored, and an empty table gives an empty result.
    """
    queue = written(queue_documents(docs, max_passes), "mix-queue")
    budget = queue.groupBy("source").agg(F.floor(F.first("target")).alias("words")).agg(F.sum("words")).first()[0] or 0
    cut = cut_stream(sorted_stream(queue, max_passes), budget)
    # Rows with words differ in their place in the queue; those without never enter the stream.
    mixed = cut.groupBy(*queue.columns).agg(
        F.sum("taken").alias("taken"),
        F.array_sort(F.collect_list(F.when(2 * F.col("taken") > F.col("size"), F.col("finish")))).alias("finish_times"),
    )
    unused = queue.filter("size = 0").select("*", F.lit(0).cast("long").alias("taken"), F.array().cast("array<double>").alias("finish_times"))
    return mixed.unionByName(unused).select("doc_id", "size", "source_size", "target", "taken", "finish_times")


def mixed_stream(docs: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """The rows of ``docs`` that the mix takes, once per pass, sorted by finish time over all partitions.

    Whole documents only: the one in service at the end is taken if more than half of it fits.
    """
    times = (
        mix_documents(docs, max_passes)
        .filter(F.size("finish_times") > 0)
        .groupBy(F.col("doc_id").alias("_mixed_id"))
        .agg(F.max("finish_times").alias("_finish_times"))
    )
    taken = docs.join(times, F.col("doc_id").eqNullSafe(F.col("_mixed_id"))).withColumn("_finish", F.explode("_finish_times"))
    return taken.repartitionByRange("_finish").sortWithinPartitions("_finish").select(*docs.columns)


def document_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mix_documents(table(spark, source, "documents")).select("doc_id", "size", "source_size", "target", "taken")
