"""Catalog JSON documents whose list fields mix strings and arrays.

Exported documents store a list field as an array when it has two or more values, as a plain string for
one value and as ``""`` for none. Documents are parsed once into Spark's VARIANT type, which keeps the JSON
type of every value, so an array and a string that merely looks like one (``"[Remastered]"``) stay
distinguishable. Each field is then read with the explicit document schema below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.text import coerce_to_array

# The explicit document schema: list fields become arrays of strings, the rest text.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("show_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("director", T.ArrayType(T.StringType())),
        T.StructField("cast", T.ArrayType(T.StringType())),
        T.StructField("country", T.ArrayType(T.StringType())),
        T.StructField("listed_in", T.ArrayType(T.StringType())),
        T.StructField("date_added", T.ArrayType(T.StringType())),
        T.StructField("release_year", T.StringType()),
        T.StructField("rating", T.StringType()),
    ]
)


def _field(v: Column, field: T.StructField) -> Column:
    path = f"$['{field.name}']"
    if isinstance(field.dataType, T.ArrayType):
        value = F.try_variant_get(v, path, "variant")
        return coerce_to_array(value).alias(field.name)
    return F.try_variant_get(v, path, "string").alias(field.name)


def parse_documents(docs: DataFrame, doc_column: str = "doc") -> DataFrame:
    """Add ``_v`` (the parsed document, null when not valid JSON) and ``valid`` (a JSON object) columns."""
    v = F.try_parse_json(F.col(doc_column))
    return docs.withColumn("_v", v).withColumn(
        "valid", F.col("_v").isNotNull() & F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    )


def typed_documents(parsed: DataFrame, keep=("doc_id",)) -> DataFrame:
    """Valid documents in the typed catalog shape; text is decoded from JSON escapes and kept exactly."""
    ok = parsed.filter(F.col("valid"))
    return ok.select(*keep, *[_field(F.col("_v"), f) for f in DOCUMENT_SCHEMA.fields])


def invalid_documents(parsed: DataFrame) -> DataFrame:
    """Documents that are not a valid JSON object, with their id and file."""
    return parsed.filter(~F.col("valid")).select("doc_id", "file_name", "doc")


def document_fragment(arr: Column) -> Column:
    """A list field in the exported mixed form, as a VARIANT: ``""`` for ``[]``, the element for one value,
    the array for more; null stays null."""
    text = (
        F.when(arr.isNull(), F.lit(None).cast("string"))
        .when(F.size(arr) == 0, F.lit('""'))
        .when(F.size(arr) == 1, F.regexp_extract(F.to_json(arr), r"^\[(.*)\]$", 1))
        .otherwise(F.to_json(arr))
    )
    return F.parse_json(text)


def parse_files(spark, path: str) -> DataFrame:
    """(file_name, documents) for JSON files that hold one document or an array of them, pretty-printed or not.

    ``documents`` is an array of variants. It is null for a file that cannot be read: one that isn't valid JSON or holds
    anything else. Each file is read by one task, so it should fit into memory; use JSON Lines for larger exports.
    """
    content = F.try_parse_json("value")
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file_name"), content.alias("_v"))
    kind = F.schema_of_variant("_v")
    documents = F.when(kind.startswith("OBJECT"), F.array("_v")).when(kind.startswith("ARRAY"), F.try_variant_get("_v", "$", "array<variant>"))
    return files.select("file_name", documents.alias("documents"))


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """The names of the files from ``parse_files`` that give no documents because they cannot be read."""
    return parsed.filter(F.col("documents").isNull()).select("file_name")


def documents_in_files(parsed: DataFrame) -> DataFrame:
    """The typed documents of the files from ``parse_files``, with ``file_name`` and ``position`` (from 1) in the file.

    Array elements that are not documents are left out and keep their position.
    """
    each = parsed.select("file_name", F.posexplode("documents").alias("_at", "_v"))
    valid = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    placed = each.select("file_name", (F.col("_at") + 1).cast("bigint").alias("position"), "_v", valid.alias("valid"))
    return typed_documents(placed, keep=("file_name", "position"))


def read_catalog(spark, path: str, multi_line: bool = False) -> DataFrame:
    """Catalog documents from JSON files: JSON Lines by default (one document per line, split across
    tasks), or with ``multi_line`` files that each hold one document or an array of them.

    Returns the typed documents with ``file_name``; what is invalid is left out (see ``parse_documents`` and
    ``invalid_documents``, or ``parse_files`` and ``unreadable_files``, to keep it).
    """
    if multi_line:
        return documents_in_files(parse_files(spark, path)).drop("position")
    docs = spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("doc"))
    return typed_documents(parse_documents(docs.filter(F.trim(F.col("doc")) != "")), keep=("file_name",))
