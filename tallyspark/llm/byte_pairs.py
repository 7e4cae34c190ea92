"""Byte-level BPE over a whole corpus, encoding each distinct word once.

1. Every task splits its texts into pieces and numbers the distinct ones of a *block* of documents. A document
   becomes the sequence of its pieces' numbers, in which the index is the position in the text.
2. The blocks' distinct pieces are shuffled by their hash, so that the copies of a word from up to 256 blocks (8 GB of
   text) meet in one place and the word is encoded once; the ids go back to the blocks that asked.
3. Each block puts its documents' ids together by position, and decoding looks every id up in the table of
   token bytes.

Pieces and ids travel packed, one row per block and hash slice, so a word found in every document costs one
entry per block, and no row or task holds more than a block or a slice of one.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import id_texts, keyed_texts, map_batches, rows_to_batches, table, tokenizer_file, written
from tallyspark.llm.pieces import PieceMemo, kept_memo, split_pieces

# Contractions, letters, numbers and other signs with at most one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 32 << 20  # a block is closed when its texts hold so many characters; a longer text has its own
SLICES = 64  # hash slices that a block's distinct pieces are dealt into
GROUP_BLOCKS = 256  # blocks whose pieces of one slice meet in one task; a larger corpus has several groups

_BLOCK = pa.schema(
    [
        ("block", pa.string()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("sequence", pa.list_(pa.binary())),
        ("words", pa.list_(pa.binary())),
    ]
)
_BLOCK_SQL = "block string, doc_ids array<long>, ends array<long>, sequence array<binary>, words array<binary>"


@functools.lru_cache(2)
def _encoding(ranks: str):
    import tiktoken

    lines = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in lines}, special_tokens={}
    )


@kept_memo
def _word_ids(ranks: str) -> PieceMemo:
    encoding = _encoding(ranks)
    return PieceMemo(lambda word: np.array(encoding.encode_ordinary(word), "<u4").tobytes())


@functools.lru_cache(2)
def _token_bytes(ranks: str) -> dict[int, bytes]:
    encoding = _encoding(ranks)
    return {encoding.encode_single_token(token): token for token in encoding.token_byte_values()}


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers as all their lowest bytes, then all the next ones, and so on, which compresses better."""
    return zstandard.compress(np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _from_planes(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def pack_sequence(numbers: np.ndarray) -> list[bytes]:
    """Piece numbers, of which small ones are frequent: a byte for each, and the rest of those from 255 on."""
    heads = np.minimum(numbers, 255).astype(np.uint8)
    return [zstandard.compress(heads.tobytes(), 3), _planes(numbers[numbers >= 255] - 255)]


def unpack_sequence(packed: list[bytes]) -> np.ndarray:
    numbers = np.frombuffer(zstandard.decompress(packed[0]), np.uint8).astype(np.uint32)
    numbers[numbers == 255] += _from_planes(packed[1])
    return numbers


def _pack(parts: list[bytes]) -> bytes:
    """Byte strings as their lengths and then themselves, compressed."""
    lengths = np.array([len(parts), *map(len, parts)], "<u4").tobytes()
    return zstandard.compress(lengths + b"".join(parts), 3)


def _unpack(packed: bytes) -> list[bytes]:
    data = zstandard.decompress(packed)
    n = int.from_bytes(data[:4], "little")
    ends = np.cumsum(np.frombuffer(data, "<u4", n, 4), dtype=np.int64) + 4 * (n + 1)
    return [data[a:b] for a, b in zip([4 * (n + 1), *ends.tolist()], ends.tolist())]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: their pieces as numbers, and the distinct pieces by hash slice."""
    part = TaskContext.get().partitionId()

    def closed(number, doc_ids, ends, codes, words):
        # Frequent pieces come first in their slice, and the i-th piece of slice s gets the number i * SLICES + s:
        # frequent pieces have small numbers without a table that says which number is whose.
        sequence = np.concatenate([*codes, np.zeros(0, np.uint32)])
        listed = list(words)
        slices: list[list[bytes]] = [[] for _ in range(SLICES)]
        numbers = np.zeros(len(listed), np.uint32)
        for i in np.argsort(-np.bincount(sequence, minlength=len(listed)), kind="stable").tolist():
            word = listed[i].encode()
            of = zlib.crc32(word) % SLICES
            numbers[i] = len(slices[of]) * SLICES + of
            slices[of].append(word)
        return f"{part}-{number}", doc_ids, ends, pack_sequence(numbers[sequence]), [_pack(s) for s in slices]

    def rows():
        number, chars, total, doc_ids, ends, codes = 0, 0, 0, [], [], []
        words: defaultdict[str, int] = defaultdict(lambda: len(words))
        for doc_id, text in id_texts(batches):
            # A text that only the library can split travels as one word and is split when it is encoded.
            pieces = split_pieces(text) if text else []
            code = np.fromiter(map(words.__getitem__, [text] if pieces is None else pieces), np.uint32)
            codes.append(code)
            total += len(code)
            chars += len(text)
            doc_ids.append(doc_id)
            ends.append(total)
            if chars >= BLOCK_CHARS:
                yield closed(number, doc_ids, ends, codes, words)
                number, chars, total, doc_ids, ends, codes = number + 1, 0, 0, [], [], []
                words.clear()
        if doc_ids:
            yield closed(number, doc_ids, ends, codes, words)

    yield from rows_to_batches(rows(), _BLOCK, 1)


def _encode_slices(ranks: str) -> Callable:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _word_ids(ranks)

        def rows():
            for batch in batches:
                for i in range(batch.num_rows):
                    block, of, words = (c[i].as_py() for c in batch.columns)
                    found = [ids[w.decode()] for w in _unpack(words)]
                    sizes = np.fromiter(map(len, found), np.uint32, len(found)) // 4
                    yield block, of, [_planes(sizes), _planes(np.frombuffer(b"".join(found), "<u4"))]

        yield from rows_to_batches(rows(), pa.schema([("block", pa.string()), ("slice", pa.int32()), ("ids", pa.list_(pa.binary()))]), 256)

    return encoded


def encode_corpus(docs: DataFrame, ranks: str) -> DataFrame:
    """The encoded blocks of ``docs`` (doc_id, text): (doc_ids, ends, sequence, ids).

    ``ranks`` is the text of a rank file: base64 token bytes and rank on each line. ``sequence`` numbers the
    pieces of the block's documents by position, ``ends`` says where each document's pieces end, and ``ids``
    holds the token ids of the distinct pieces by slice. See ``token_ids`` for reading them.
    """
    blocks = written(map_batches(keyed_texts(docs), _blocks, _BLOCK_SQL), "text-blocks")
    asked = blocks.select("block", F.posexplode("words").alias("slice", "words"))
    group = F.pmod(F.xxhash64("block"), F.lit(-(-blocks.count() // GROUP_BLOCKS) or 1))
    answered = map_batches(asked.repartition("slice", group), _encode_slices(ranks), "block string, slice int, ids array<binary>")
    of_block = answered.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("slice", "ids"))).alias("ids"))
    return blocks.drop("words").join(of_block.withColumn("ids", F.col("ids.ids")), "block").drop("block")


def token_ids(ends: list[int], sequence: list[bytes], ids: list[list[bytes]]) -> Iterator[np.ndarray]:
    """The token ids of each document of an encoded block, in order."""
    word_ids: dict[int, bytes] = {}
    for of, (sizes, packed) in enumerate(ids):
        data, stops = _from_planes(packed).tobytes(), (4 * np.cumsum(_from_planes(sizes), dtype=np.int64)).tolist()
        for i, (start, stop) in enumerate(zip([0, *stops], stops)):
            word_ids[i * SLICES + of] = data[start:stop]
    numbers, at = unpack_sequence(sequence), 0
    for end in ends:
        yield np.frombuffer(b"".join(map(word_ids.__getitem__, numbers[at:end].tolist())), "<u4")
        at = end


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for each row of ``docs`` (doc_id, text).

    The first digest is over the ids as little-endian 32-bit integers, the second over the bytes that the ids
    decode to, which are those of the text. Ids equal those of the ``tiktoken`` library without special
    tokens. A null or empty text has no tokens. Repeated rows and null ids each give their own row; other
    columns are ignored; an empty table gives an empty result.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = _token_bytes(ranks)

        def rows():
            for batch in batches:
                for i in range(batch.num_rows):
                    doc_ids, *block = (c[i].as_py() for c in batch.columns)
                    for doc_id, ids in zip(doc_ids, token_ids(*block)):
                        decoded = b"".join(map(token_bytes.__getitem__, ids.tolist()))
                        yield doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()

        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield from rows_to_batches(rows(), pa.schema(list(zip(("doc_id", "n_tokens", "ids_sha256", "decoded_sha256"), kinds))))

    return map_batches(
        encode_corpus(docs, ranks).select("doc_ids", "ends", "sequence", "ids"),
        digests,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def document_byte_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every document, with digests that prove the round trip."""
    return encode_and_decode(table(spark, source, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
