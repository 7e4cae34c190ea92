"""Counting the tokens of texts without encoding them.

Most pieces of a text are vocabulary strings that encode to one token by themselves. Which strings those are
is proven once from the tokenizer file; a piece among them counts as one token without any merging. Only the
other pieces are merged, and what they gave is remembered.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.common import id_texts, keyed_texts, map_batches, rows_to_batches, table, tokenizer_file
from tallyspark.llm.pieces import PieceMemo, kept_memo, load_tokenizer

MAX_TOKENS = 512  # the context length that over_limit compares with

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_())])


@kept_memo
def _piece_counts(definition: str) -> PieceMemo:
    tokenizer = load_tokenizer(definition)
    return PieceMemo(lambda piece: len(tokenizer.merge(piece)), ((p, 1) for p in tokenizer.whole_tokens()))


def count_tokens(docs: DataFrame, definition: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``docs`` (doc_id, text).

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Counts equal those of the ``tokenizers``
    library without special tokens added; strings of special tokens inside a text count as it counts them.
    A null or empty text has 0 bytes and 0 tokens. Repeated rows and null ids each give their own row; other
    columns are ignored; an empty table gives an empty result. Texts never leave their task, so there is no
    shuffle and a task's memory is bounded by one Arrow batch and the remembered pieces.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, counts = load_tokenizer(definition), _piece_counts(definition)

        def rows():
            for doc_id, text in id_texts(batches):
                pieces = tokenizer.pieces(text)
                n = len(tokenizer.encode(text)) if pieces is None else sum(map(counts.__getitem__, pieces))
                yield doc_id, len(text.encode()), n, n > max_tokens

        yield from rows_to_batches(rows(), _SCHEMA)

    return map_batches(keyed_texts(docs), counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Token counts of every document, to plan budgets and find texts longer than the context."""
    return count_tokens(table(spark, source, "documents"), tokenizer_file("byte_bpe_50k.json"))
