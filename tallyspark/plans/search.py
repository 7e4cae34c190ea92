"""A word index over the catalog, and searches that rank titles by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.joins import join_spread
from tallyspark.operators.ranking import top_k
from tallyspark.plans.catalog import current_titles
from tallyspark.plans.sqlparts import CURRENT_TITLES
from tallyspark.session import work_path
from tallyspark.sources.sinks import replace_table
from tallyspark.sources.tables import scan_table

# A word is an unbroken run of letters and digits.
WORD = r"[\p{L}\p{N}]+"

CATALOG_SEARCH_INDEX_SQL = f"""
WITH c AS (SELECT show_id, coalesce(title, '') || ' ' || coalesce(description, '') AS t FROM {CURRENT_TITLES}),
w AS (SELECT show_id, lower(unnest(regexp_extract_all(t, '{WORD}'))) AS word FROM c),
o AS (SELECT word, show_id, count(*) AS occurrences FROM w GROUP BY word, show_id)
SELECT word, show_id, CAST(occurrences AS BIGINT) AS occurrences,
       occurrences * ln((SELECT count(*) FROM c) / CAST(count(*) OVER (PARTITION BY word) AS DOUBLE)) AS weight
FROM o
"""


def text_words(text) -> F.Column:
    """The words of a text in lower case, in order and with repeats."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def word_index(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(word, key, occurrences, weight) for every word of ``text``, one row per ``key`` in ``texts``.

    ``weight`` is the number of occurrences times ln(N / n), with N texts in all and n of them holding the word, so
    rare words count for more and a word of every text counts for nothing.
    """
    counts = texts.select(key, F.explode(text_words(F.col(text))).alias("word")).groupBy("word", key).agg(F.count(F.lit(1)).alias("occurrences"))
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_holders"))
    total = texts.count()
    weight = F.col("occurrences") * F.ln(F.lit(total) / F.col("_holders"))
    return join_spread(counts, holders, "word", key).select("word", key, "occurrences", weight.alias("weight"))


def catalog_search_index(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Index every word in the names and descriptions of the current catalog.

    The index is written to the table or folder ``output``, replacing an earlier one (to a new folder if none is given),
    and returned as stored. ``search`` ranks titles by it.
    """
    output = output or work_path(spark, "search-index")
    text = F.concat_ws(" ", "title", "description").alias("text")
    texts = current_titles(spark, source, ["title", "description"]).select("show_id", text)
    replace_table(word_index(texts, "show_id", "text"), output)
    return spark.read.parquet(output) if "/" in output else scan_table(spark, output)


def search(index: DataFrame, query: str, k: int = 20) -> DataFrame:
    """(show_id, score): the k titles that match the words of ``query`` best, ties cut by id.

    The score adds up the weights of the query's words in a title. Only the index is read.
    """
    wanted = index.sparkSession.range(1).select(F.explode(F.array_distinct(text_words(F.lit(query)))).alias("word"))
    found = index.join(F.broadcast(wanted), "word", "left_semi")  # the words of one query
    scores = found.groupBy("show_id").agg(F.sum("weight").alias("score"))
    return top_k(scores, [F.col("score").desc(), F.col("show_id")], k)
