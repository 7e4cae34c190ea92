"""The corpus pipeline: from raw documents to tokens, one stored table per stage.

Each stage takes (spark, docs, source) and returns a DataFrame, which is written as Parquet and read again as the
input of the next. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.byte_pairs import encode_and_decode
from tallyspark.llm.common import table, tokenizer_file, written
from tallyspark.llm.mixing import mixed_stream
from tallyspark.llm.near_texts import group_near_texts
from tallyspark.llm.quality import rate_documents
from tallyspark.llm.secrets import mask_secrets
from tallyspark.session import work_path


def without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without the ids that ``verdicts`` (doc_id, kept) rejects."""
    rejected = verdicts.filter("not kept").select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col("_rejected")), "left_anti")


def told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with an id for each different text under one doc_id, and the given id as _given_id.

    One of the texts keeps the id. The others get large numbers from a hash, so that reruns agree.
    """
    content = F.xxhash64("text")
    shared = written(
        docs.groupBy(F.col("doc_id").alias("_shared"))
        .agg(F.min(content).alias("_first"), F.max(content).alias("_last"))
        .filter("_first != _last and _shared is not null")
        .drop("_last"),
        "shared-ids",
    )
    docs = docs.withColumn("_given_id", F.col("doc_id"))
    if shared.isEmpty():  # spares a shuffle of all texts
        return docs
    own = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    joined = docs.join(shared, F.col("doc_id") == F.col("_shared"), "left")
    return joined.withColumn("doc_id", F.when(content != F.col("_first"), own).otherwise(F.col("doc_id"))).drop("_shared", "_first")


def keep_good_texts(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop what the quality rules reject, with cutoffs from the labelled documents."""
    apart, labels = told_apart(docs), table(spark, source, "labels")
    others = apart.filter("doc_id != _given_id").select(F.col("doc_id").alias("_other"), "_given_id").distinct()
    same = labels.join(others, F.col("doc_id") == F.col("_given_id")).withColumn("doc_id", F.col("_other")).select(*labels.columns)
    kept = without(apart, rate_documents(apart, labels.unionByName(same)))
    return kept.withColumn("doc_id", F.col("_given_id")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of repeated ones."""
    apart = told_apart(docs)
    verdicts = written(group_near_texts(apart), "near-copy-verdicts")
    repeated = written(verdicts.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    kept = without(apart, verdicts)
    if not repeated.isEmpty():  # spares two shuffles of all texts
        kept = written(kept, "kept-rows")
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.withColumn("doc_id", F.col("_given_id")).select(*docs.columns)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    masked = mask_secrets(docs, work_path(spark, "secret-ledger"))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Take each source up to its target, some documents more than once, in mixed order."""
    return mixed_stream(told_apart(docs)).withColumn("doc_id", F.col("_given_id")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Encode every text and prove that it decodes to itself."""
    return encode_and_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("secret scans", mask_found_secrets),
    ("source mix", mix_sources),
    ("byte pair encoding", encode_texts),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = table(spark, source, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
