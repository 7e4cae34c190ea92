"""Token ids on storage as directly addressable codes.

Each id is cut into chunks of eight bits, lowest first. Level 0 holds the first chunk of every id, level 1
the second chunk of the ids that need one, and so on. A bitmap per level says which ids go on, and a rank
directory counts the set bits before every 512th position. The k-th id that goes on is the k-th entry of the
next level, so any single token is found with one byte and one rank per level; nothing else is decoded.

The store is a Parquet dataset with one row per *segment* of whole documents, in ascending doc_id order:

====================  ==========================================================================
part, segment         place in the order: range partition, then segment within it
doc_ids, ends         the segment's documents and where each one's ids end (end id included)
n_tokens              number of ids in the segment
chunks, more, ranks   per level: chunk bytes, continuation bitmap, rank directory (little-endian)
====================  ==========================================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import id_texts, keyed_texts, map_batches, rows_to_batches, table, tokenizer_file
from tallyspark.llm.pieces import PieceMemo, kept_memo, load_tokenizer
from tallyspark.session import work_path

RANK_EVERY = 512  # bits between two entries of a rank directory
SEGMENT_TOKENS = 1 << 20  # a segment is closed when it holds so many ids; a longer document has its own

_SEGMENT = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("n_tokens", pa.int64()),
        ("chunks", pa.list_(pa.binary())),
        ("more", pa.list_(pa.binary())),
        ("ranks", pa.list_(pa.binary())),
    ]
)
_SEGMENT_SQL = (
    "part int, segment int, doc_ids array<long>, ends array<long>, n_tokens long, "
    "chunks array<binary>, more array<binary>, ranks array<binary>"
)


def pack_ids(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """(chunks, more, ranks) of unsigned ids; one entry per level, at least one level."""
    chunks, more, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while not chunks or len(rest):
        goes_on = rest > 0xFF
        chunks.append(rest.astype(np.uint8).tobytes())
        bits = np.packbits(goes_on, bitorder="little")
        more.append(bits.tobytes())
        blocks = np.zeros((-(-len(rest) // RANK_EVERY), RANK_EVERY // 8), np.uint8)
        blocks.ravel()[: len(bits)] = bits
        in_block = np.bitwise_count(blocks).sum(axis=1, dtype=np.uint32)
        ranks.append((np.cumsum(in_block, dtype=np.uint32) - in_block).astype("<u4").tobytes())
        rest = rest[goes_on] >> 8
    return chunks, more, ranks


def unpack_ids(chunks: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for chunk, bits in zip(reversed(chunks), reversed(more)):
        level = np.frombuffer(chunk, np.uint8).astype(np.uint32)
        goes_on = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(level), bitorder="little").astype(bool)
        level[goes_on] |= ids << 8
        ids = level
    return ids


def id_at(chunks: list[bytes], more: list[bytes], ranks: list[bytes], index: int) -> int:
    """One id of a segment, read from its own chunks only."""
    value = 0
    for level, (chunk, bits, rank) in enumerate(zip(chunks, more, ranks)):
        value |= chunk[index] << (8 * level)
        if not bits[index >> 3] >> (index & 7) & 1:
            break
        block = index // RANK_EVERY
        before = int.from_bytes(rank[4 * block : 4 * block + 4], "little")
        since = int.from_bytes(bits[block * RANK_EVERY // 8 : (index >> 3) + 1], "little")
        index = before + (since & ((1 << (index - block * RANK_EVERY)) - 1)).bit_count()
    return value


@kept_memo
def _piece_ids(definition: str) -> PieceMemo:
    """Each piece's ids as little-endian 32-bit integers."""
    tokenizer = load_tokenizer(definition)
    return PieceMemo(lambda piece: b"".join(n.to_bytes(4, "little") for n in tokenizer.merge(piece)))


def write_token_store(docs: DataFrame, definition: str, path: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` (doc_id, text), add ``end_id`` to each, and write the store to ``path``.

    Ids equal those of the ``tokenizers`` library for the byte-level tokenizer ``definition``, without added
    special tokens. A null or empty text is stored as the end id alone. Repeated ids stand next to each other,
    null ids first; other columns are ignored; an empty table gives an empty store. Documents are dealt out by
    ranges of doc_id, so the only large step is one shuffle of the texts, and a task holds one segment at a
    time.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, ids_of = load_tokenizer(definition), _piece_ids(definition)
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()

        def rows():
            number, held, doc_ids, ends = 0, bytearray(), [], []
            for doc_id, text in id_texts(batches):
                pieces = tokenizer.pieces(text)
                if pieces is None:
                    held += np.array(tokenizer.encode(text), "<u4").tobytes()
                else:
                    held += b"".join(map(ids_of.__getitem__, pieces))
                held += end
                doc_ids.append(doc_id)
                ends.append(len(held) // 4)
                if ends[-1] >= SEGMENT_TOKENS:
                    yield part, number, doc_ids, ends, ends[-1], *pack_ids(np.frombuffer(bytes(held), "<u4"))
                    number, held, doc_ids, ends = number + 1, bytearray(), [], []
            if doc_ids:
                yield part, number, doc_ids, ends, ends[-1], *pack_ids(np.frombuffer(bytes(held), "<u4"))

        yield from rows_to_batches(rows(), _SEGMENT, 1)

    ordered = keyed_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, segments, _SEGMENT_SQL).write.parquet(path)


def segment_starts(store: DataFrame) -> DataFrame:
    """(part, segment, n_tokens, start): the number of ids in front of each segment.

    Segments are summed within their part, and parts (one row per written partition) among themselves.
    """
    heads = store.select("part", "segment", "n_tokens")
    parts = heads.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    return heads.withColumn("inside", inside).join(before, "part").select(
        "part", "segment", "n_tokens", (F.col("before") + F.col("inside")).alias("start")
    )


def read_token_store(store: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) for each stored document.

    ``start`` counts the ids of all documents in front of it; the checksum is over its ids, end id included,
    as little-endian 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for i in range(batch.num_rows):
                    part, segment, doc_ids, ends, chunks, more = (c[i].as_py() for c in batch.columns)
                    ids, at = unpack_ids(chunks, more).astype("<u4"), 0
                    for doc_id, end in zip(doc_ids, ends):
                        yield part, segment, doc_id, at, end - at, zlib.crc32(ids[at:end].tobytes())
                        at = end

        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        yield from rows_to_batches(rows(), pa.schema(list(zip(("part", "segment", "doc_id", "at", "n_tokens", "ids_crc32"), kinds))))

    found = map_batches(
        store.select("part", "segment", "doc_ids", "ends", "chunks", "more"),
        documents,
        "part int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long",
    )
    starts = segment_starts(store).select("part", "segment", "start")
    return found.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_at(store: DataFrame, position: int) -> int:
    """The id at one position of the whole store. Only its segment is read, and only its own chunks decoded."""
    inside = (F.col("start") <= position) & (F.col("start") + F.col("n_tokens") > position)
    head = segment_starts(store).filter(inside).first()
    if head is None:
        raise IndexError(position)
    row = store.filter((F.col("part") == head["part"]) & (F.col("segment") == head["segment"])).first()
    return id_at(row["chunks"], row["more"], row["ranks"], position - head["start"])


def document_token_store(spark: SparkSession, source: str) -> DataFrame:
    """Write the token ids of every document to a new store, then list its documents from the written files."""
    path = work_path(spark, "token-store")
    write_token_store(table(spark, source, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_store(spark.read.parquet(path))
