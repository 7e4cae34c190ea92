"""Token counts, the token store and byte pair encoding against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tallyspark.llm import byte_pairs, token_counts, token_store
from tallyspark.llm.common import tokenizer_file
from tallyspark.llm.pieces import split_pieces

# Invented texts: empty, null, repeated, white space only, special token strings, signs, rare scripts, very long.
TEXTS = [
    (1, "The cat's whiskers  aren't\n\n long."),
    (2, ""),
    (3, None),
    (4, " \t \n "),
    (5, "before<|endoftext|> after <|endoftext|>"),
    (6, "naïve Straße 漢字 ½ ²³ Ⅳ _under_score_ 😀👍🏽 \x1c\x85"),
    (7, "word " * 30_000),
    (8, "\U0001e5f8 Ɤ unassigned in older tables"),
    (1, "The cat's whiskers  aren't\n\n long."),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "clash", 7) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, start int")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def test_pieces_are_those_of_the_library():
    splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
    rng = random.Random(5)
    letters = [chr(c) for c in range(0x3100)] + list("😀𝟙 \n\t'stdm_²½") * 50
    for _ in range(5000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 9)))
        pieces = split_pieces(text)
        assert pieces is None or pieces == [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)]


def test_counts_equal_the_library(texts, library):
    want = []
    for doc_id, text in TEXTS:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((doc_id, len((text or "").encode()), n, n > 512))
    got = token_counts.count_tokens(texts, tokenizer_file("byte_bpe_50k.json"))
    assert _sorted(got.collect()) == _sorted(want)


def test_store_round_trip_and_random_access(spark, texts, library, scratch):
    path = f"{scratch}/store"
    token_store.write_token_store(texts, tokenizer_file("byte_bpe_50k.json"), path)
    store = spark.read.parquet(path)
    want, every = [], []
    for doc_id, text in sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((doc_id, len(every), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        every += ids
    assert _sorted(token_store.read_token_store(store).collect()) == _sorted(want)
    for position in (0, 5, len(every) // 2, len(every) - 1):
        assert token_store.token_at(store, position) == every[position]
    with pytest.raises(IndexError):
        token_store.token_at(store, len(every))


def test_codes_of_any_size():
    ids = np.random.default_rng(1).choice([0, 255, 256, 65535, 65536, 1 << 30], 5000).astype(np.uint32)
    chunks, more, ranks = token_store.pack_ids(ids)
    assert (token_store.unpack_ids(chunks, more) == ids).all()
    assert [token_store.id_at(chunks, more, ranks, i) for i in range(5000)] == ids.tolist()
    assert len(token_store.unpack_ids(*token_store.pack_ids(ids[:0])[:2])) == 0


def test_word_shuffle_equals_the_library(texts):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding, want = byte_pairs._encoding(ranks), []
    for doc_id, text in TEXTS:
        ids = encoding.encode_ordinary(text or "")
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        want.append((doc_id, len(ids), digest, hashlib.sha256((text or "").encode()).hexdigest()))
    assert _sorted(byte_pairs.encode_and_decode(texts, ranks).collect()) == _sorted(want)


def test_empty_tables(texts, spark, scratch):
    none = texts.limit(0)
    assert token_counts.count_tokens(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert byte_pairs.encode_and_decode(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    token_store.write_token_store(none, tokenizer_file("byte_bpe_50k.json"), f"{scratch}/none")
    assert token_store.read_token_store(spark.read.parquet(f"{scratch}/none")).count() == 0
