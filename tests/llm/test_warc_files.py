"""Archives written and read back. All pages are made up for the tests."""

from __future__ import annotations

import glob
import hashlib
import os
import random

import pytest
import zstandard

from tallyspark.llm.warc_files import DICTIONARY_MAGIC, EMPTY_FRAME, build_dictionary, page_archives, parse_records, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string"


def expected(rows):
    """{row: times} as the pages should come back, found by comparing payloads."""
    payloads = [(i, url, (html or "").encode()) for i, url, html in rows]
    largest = {}
    for i, _, payload in payloads:
        if i is not None:
            largest[payload] = max(i, largest.get(payload, i))
    found = []
    for i, url, payload in payloads:
        stored = largest.get(payload)
        revisit = len(payload) >= 1000 and stored is not None and i is not None and i != stored
        kind, of = ("revisit", stored) if revisit else ("response", None)
        found.append((i, url, kind, of, len(payload), hashlib.sha1(payload).hexdigest(), None if revisit else payload))
    return sorted(found, key=repr)


def archived(spark, rows, path):
    write_archives(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA), path)
    return sorted((tuple(r) for r in read_archives(spark, path).collect()), key=repr)


def made_up_pages():
    rng = random.Random(3)
    body = lambda: "<html><body><div class='menu'>Home</div><p>" + " ".join(rng.choice("red green blue big small".split()) for _ in range(rng.randrange(400)))
    rows = [(i, f"https://site{i % 9}.example/{i}", body()) for i in range(600)]
    same, short = "é" * 500, "s" * 999  # 1000 and 999 bytes
    rows += [(i, f"https://copies.example/{i}", same) for i in range(600, 900)]
    rows += [(i, None, short) for i in range(900, 910)]
    rows += [(910, "", None), (911, "https://x.example/é?a=1:2", ""), (-5, "u", "WARC/1.1\r\n\r\n" + EMPTY_FRAME.decode() * 200)]
    rows += [(912, "u", "long " * 500_000), (899, "again", same), (None, "no-id", same), (None, "no-id", "alone")]
    return rows


def test_pages_come_back_from_the_archives(spark, scratch):
    rows = made_up_pages()
    assert archived(spark, rows, f"{scratch}/archives") == expected(rows)


def test_records_are_single_frames_behind_their_dictionary(spark, scratch):
    rows = made_up_pages()[:600]
    archived(spark, rows, f"{scratch}/archives")
    pages = 0
    for name in glob.glob(f"{scratch}/archives/part-*"):
        data = open(name, "rb").read()
        if not data:  # a task without pages
            continue
        assert data.startswith(DICTIONARY_MAGIC)
        size = int.from_bytes(data[4:8], "little")
        known = zstandard.ZstdCompressionDict(data[8 : 8 + size])
        assert known.dict_id()
        at = 8 + size + len(EMPTY_FRAME)
        while at < len(data):  # any record can be read alone
            one = zstandard.ZstdDecompressor(dict_data=known).decompressobj()
            assert one.decompress(data[at:]).startswith(b"WARC/1.1\r\nWARC-Type: ")
            assert one.unused_data.startswith(EMPTY_FRAME)
            at = len(data) - len(one.unused_data) + len(EMPTY_FRAME)
            pages += 1
    assert pages == len(rows)


def test_the_dictionary_makes_small_pages_smaller(spark):
    docs = spark.createDataFrame([(i, f"https://a.example/{i}", h.encode()) for i, _, h in made_up_pages()[:600]], "page_id long, url string, payload binary")
    dictionary = zstandard.ZstdCompressionDict(build_dictionary(docs))
    page = made_up_pages()[1][2].encode()
    assert len(zstandard.ZstdCompressor(dict_data=dictionary).compress(page)) < 0.8 * len(zstandard.compress(page))


@pytest.mark.parametrize("rows", [[], [(1, "https://a.example/", "<p>one</p>")], [(i, None, None) for i in range(30)]])
def test_few_pages(spark, scratch, rows):
    assert archived(spark, rows, f"{scratch}/archives") == expected(rows)


def test_a_damaged_payload_is_noticed(spark, scratch):
    archived(spark, [(1, "u", "<p>right</p>")], f"{scratch}/archives")
    (name,) = filter(os.path.getsize, glob.glob(f"{scratch}/archives/part-*"))
    record = zstandard.ZstdDecompressor().stream_reader(open(name, "rb"), read_across_frames=True).read()
    assert len(list(parse_records(zstandard.compress(record)))) == 1
    with pytest.raises(ValueError, match="damaged payload"):
        list(parse_records(zstandard.compress(record.replace(b"right", b"wrong"))))


def test_all_pages(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html").collect()]
    want = sorted(((i, size, digest, kind, of) for i, _, kind, of, size, digest, _ in expected(rows)), key=repr)
    assert sorted((tuple(r) for r in page_archives(spark, sf001).collect()), key=repr) == want
