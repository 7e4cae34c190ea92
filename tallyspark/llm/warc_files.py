r"""Web archives as dictionary-compressed WARC files, written and read by Spark.

A WARC file holds one record per capture. Each record is compressed by itself, so that a single one can be read, but
small pages then share no context. A Zstandard dictionary built from the records gives it back:

====================  ==================================================================================
first frame           skippable, magic number 0x184D2A5D: the dictionary of all records in the file
then per record       one compressed frame, followed by an empty skippable frame
====================  ==================================================================================

Readers of .warc.zst files find the dictionary where that format puts it, and decoders pass over empty skippable
frames. Those are there because Spark's own text writer puts the files on storage: it works with every file system that
Spark knows and commits only the output of tasks that ended well, but ends each row with a separator.

A payload that was archived before under the same digest is not stored again. Its record is a *revisit* that keeps the
HTTP header and names the record with the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import map_batches, rows_to_batches, table, written
from tallyspark.session import work_path

MIN_SHARED_BYTES = 1000  # smaller payloads are always stored: a revisit would save nothing
DICTIONARY_BYTES = 112 * 1024
SAMPLES, SAMPLE_BYTES = 2000, 16 * 1024  # a dictionary is built from so many records, none of them longer
LEVEL = 6
SALTS = 16  # tasks over which the copies of one payload are spread

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = b"\x50\x2a\x4d\x18" + bytes(4)
RECORD_ID = "urn:page:"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_READ = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)
_READ_SQL = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _headers(first: str, fields: list[tuple[str, object]]) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in fields if v is not None), "\r\n"]).encode()


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record of an HTML page; a revisit if ``refers_to`` names the record that has its payload."""
    http = _headers("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    block = http if refers_to is not None else http + payload
    # A URL stands on one line; what would end the line is written as in any URL.
    target = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{RECORD_ID}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{base64.b32encode(digest).decode()}"),
        ("WARC-Refers-To", None if refers_to is None else f"<{RECORD_ID}{refers_to}>"),
        ("WARC-Profile", None if refers_to is None else IDENTICAL_PAYLOAD),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _read_headers(stream: io.BufferedReader) -> tuple[str, dict[str, str]]:
    """The first line and the fields of a header, up to its empty line."""
    first, fields = stream.readline().decode().rstrip("\r\n"), {}
    while line := stream.readline().decode().rstrip("\r\n"):
        name, _, value = line.partition(": ")
        fields[name.lower()] = value
    return first, fields


def _page_id(record_id: str | None) -> int | None:
    found = record_id and record_id.strip("<>").removeprefix(RECORD_ID)
    return int(found) if found else None


def parse_records(archive: bytes | memoryview) -> Iterator[tuple]:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of every record in a file.

    The digest is in lower-case hex. Size and digest of a revisit are those of the payload it refers to, and its own
    payload is null. A stored payload that doesn't match its digest raises an error.
    """
    dictionary = None
    if bytes(archive[:4]) == DICTIONARY_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(bytes(archive[8 : 8 + int.from_bytes(archive[4:8], "little")]))
    records = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True)
    with io.BufferedReader(records, 1 << 20) as stream:
        while stream.peek(1):
            version, fields = _read_headers(stream)
            if not version.startswith("WARC/"):
                raise ValueError(f"not a WARC record: {version[:80]!r}")
            block = io.BytesIO(stream.read(int(fields["content-length"])))
            stream.read(4)
            _, http = _read_headers(block)
            digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
            payload = block.read() if fields["warc-type"] == "response" else None
            if payload is not None and hashlib.sha1(payload).digest() != digest:
                raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
            yield (
                _page_id(fields["warc-record-id"]),
                fields.get("warc-target-uri"),
                fields["warc-type"],
                _page_id(fields.get("warc-refers-to")),
                int(http["content-length"]),
                digest.hex(),
                payload,
            )


def build_dictionary(payloads: DataFrame) -> bytes | None:
    """A Zstandard dictionary built from records of ``payloads`` (page_id, url, payload); null if they are too few.

    It only affects the size of the files. About ``SAMPLES`` records are picked by a hash of their id, and those above
    ``SAMPLE_BYTES`` are left out (they have context of their own), so what one task holds is bounded.
    """

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = []
        for page_id, url, payload in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            samples.append(format_record(page_id, url, payload, hashlib.sha1(payload).digest(), None, "2000-01-01T00:00:00Z"))
        size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
        try:
            found = [zstandard.train_dictionary(size, samples).as_bytes()] if size >= 1024 else []
        except zstandard.ZstdError:  # too few or too much alike
            found = []
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["dictionary"])

    one_in = max(1, payloads.count() // SAMPLES)
    picked = payloads.filter(F.pmod(F.xxhash64("page_id"), F.lit(one_in)) == 0)
    chosen = picked.filter(F.octet_length("payload") <= SAMPLE_BYTES).limit(2 * SAMPLES)
    row = map_batches(chosen.select("page_id", "url", "payload").coalesce(1), trained, "dictionary binary").first()
    return row and row["dictionary"]


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to WARC files in the new folder ``path``.

    Of the rows with equal payloads of at least 1000 bytes, the one with the largest page_id is stored and the others
    are revisits. A null html is an empty payload and a null url has no field. Blanks and control characters in a url are
    written as %20 and so on. A row with a null id is stored, and so is
    each of the rows that repeat the largest id. Other columns are ignored. An empty table gives a folder without
    records. WARC-Date is the start of the run, since pages carry no fetch time.

    Pages are shuffled at most once, by payload and a salt, so the copies of one payload are spread over many tasks.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    payloads = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    dictionary = build_dictionary(payloads)
    digests = payloads.withColumn("digest", F.unhex(F.sha1("payload")))
    shared = (
        digests.filter(F.octet_length("payload") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1 and stored is not null")
    )
    # Stored first, so that Spark knows its size and joins a small one without shuffling the pages.
    shared = written(shared.select("digest", "stored"), "shared-payloads").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    refers_to = F.when(F.col("page_id") != F.col("stored"), F.col("stored"))
    rows = (
        digests.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
        .join(shared, ["digest", "salt"], "left")
        .select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    )

    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if known:
            known.precompute_compress(LEVEL)
        compressor = zstandard.ZstdCompressor(LEVEL, dict_data=known)

        def rows():
            first = dictionary is not None
            for batch in batches:
                for i in range(batch.num_rows):
                    if first:
                        yield (DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary,)
                        first = False
                    yield (compressor.compress(format_record(*(c[i].as_py() for c in batch.columns), now)),)

        yield from rows_to_batches(rows(), pa.schema([("frame", pa.binary())]), 4 << 20, lambda row: len(row[0]))

    framed = map_batches(rows, frames, "frame binary").select(F.col("frame").cast("string"))
    # One file per task, as the dictionary comes first in each.
    framed.write.option("lineSep", EMPTY_FRAME.decode()).option("compression", "none").option("maxRecordsPerFile", 0).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder; see ``parse_records`` for the columns."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (memoryview(content.as_buffer()) for batch in batches for content in batch.column(0))
        rows = (row for archive in archives for row in parse_records(archive))
        yield from rows_to_batches(rows, _READ, 4 << 20, lambda row: 200 + len(row[-1] or b""))

    return map_batches(spark.read.format("binaryFile").load(path).select("content"), records, _READ_SQL)


def page_archives(spark: SparkSession, source: str) -> DataFrame:
    """Archive every page in WARC files, then list the records from the written files."""
    path = work_path(spark, "archives")
    write_archives(table(spark, source, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
