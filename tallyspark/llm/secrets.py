"""Finding secrets in every version of every text, scanning each content only once.

Texts are addressed by their SHA-256. A ledger keeps the findings for each pair of content and rule version.
A run scans only the pairs that the ledger lacks, adds them, and joins the findings back to all documents that
hold the content. Changing the rules means raising ``RULE_VERSION``; old entries then no longer count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import table, written
from tallyspark.llm.expressions import once
from tallyspark.session import work_path

RULE_VERSION = 1
BLOCK = 128  # matches gathered at a time

# Kinds in the order in which findings at one start are listed: pattern, group whose length counts, least length.
RULES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# What a text with any finding must match somewhere; cheaper than listing the matches.
HINT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"""

LEDGER_SCHEMA = "blob binary, rule_version int, spans array<struct<start:int,rank:int,kind:string,end:int>>"


def _spans(text: Column, rank: int, kind: str) -> Column:
    """The findings of one rule as (start, rank, kind, end), in code points, end exclusive.

    The text between the matches and the matches themselves alternate, so running lengths give the places.
    """
    pattern, group, least = RULES[kind]
    pattern = F.lit(pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("length"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.length).alias("counted"),
    )
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["length"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        found = F.when(part["counted"] >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def block_step(state: Column, block: Column) -> Column:
        inside = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("found")), step)
        return once(inside, lambda x: F.struct(x["at"].alias("at"), F.concat(state["found"], F.array(x["found"])).alias("found")))

    # Each step copies the array that it adds to, so findings are gathered in blocks.
    blocks = once(parts, lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda i: F.slice(p, i, BLOCK)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,rank:int,kind:string,end:int>>>").alias("found"))
    return F.aggregate(blocks, start, block_step, lambda s: F.flatten(s["found"]))


def secret_spans(text: Column) -> Column:
    """All findings of a text, by start and then by kind."""
    return F.sort_array(F.concat(*(_spans(text, rank, kind) for rank, kind in enumerate(RULES))))


def address_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, blob): the content address of each document's text; null counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _blob(F.col("text")).alias("blob"))


def _blob(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_unseen(docs: DataFrame, addressed: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows for the contents of ``docs`` that ``ledger`` lacks under the current rule version.

    One document stands for all that share a content, so only its text is fetched and scanned.
    """
    wanted = addressed.groupBy("blob").agg(F.min("doc_id").alias("holder"))
    if ledger is not None:
        wanted = wanted.join(ledger.filter(F.col("rule_version") == RULE_VERSION), "blob", "left_anti")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return (
        texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("holder")))
        .filter(_blob(F.col("text")) == F.col("blob"))  # ids may repeat with other texts
        .select(
            "blob",
            F.lit(RULE_VERSION).alias("rule_version"),
            F.when(F.col("text").rlike(HINT), secret_spans(F.col("text"))).otherwise(none).alias("spans"),
        )
        .dropDuplicates(["blob"])
    )


def find_secrets(docs: DataFrame, ledger_path: str, resume: bool = False) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text); spans are (start, rank, kind, end).

    The findings are kept in the ledger at ``ledger_path``. With ``resume`` the ledger exists already: only contents
    new to it are scanned and added. Without, the folder must be new. A null or empty text has no findings. Repeated rows each give their own row, other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    addressed = written(address_texts(docs), "text-addresses")
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path) if resume else None
    scan_unseen(docs, addressed, known).write.mode("append" if resume else "error").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    findings = ledger.filter((F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0)).select("blob", "spans")
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return addressed.join(findings, "blob", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def mask_secrets(docs: DataFrame, ledger_path: str, resume: bool = False, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in its text replaced by ``mark``; overlapping findings get one mark.

    The ledger is kept as in ``find_secrets``. Null texts stay null and every row stays.
    """
    find_secrets(docs, ledger_path, resume)
    ledger = docs.sparkSession.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    current = (F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0)
    findings = ledger.filter(current).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] < state["at"], state["parts"]).otherwise(F.concat(state["parts"], F.array(between, F.lit(mark))))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    masked = F.when(F.col("_spans").isNotNull(), F.aggregate("_spans", start, step, rest)).otherwise(F.col("text"))
    joined = docs.join(findings, _blob(F.col("text")) == F.col("_blob"), "left")
    return joined.select(*(masked.alias(c) if c == "text" else F.col(c) for c in docs.columns))


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Count and locate the secrets of every document, with a digest of all places."""
    found = find_secrets(table(spark, source, "documents"), work_path(spark, "secret-ledger"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, RULES), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
