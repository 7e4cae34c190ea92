"""Near-duplicate texts by b-bit MinHash.

1. Each text becomes its set of word shingles. Texts with equal sets form a class, and one text stands for it.
2. Minima under 192 hash functions are computed per class. Bands of five minima are the keys of buckets in which
   candidates meet; of every minimum only one bit of a hash is kept, packed into three integers.
3. Two signatures agree in a bit if the minima are equal, or else by chance half the time. Counting differing bits
   therefore estimates the similarity; clearly dissimilar candidates end here.
4. The others are confirmed on their full sets, and links become connected components.

Buckets are never expanded into all pairs. First every member is compared with one representative per bucket, and
again with others if it stayed outside its bucket's main component. What is still outside then is compared with the
rest by an exact prefix filter: two sets can only be similar enough if they share one of their rarest shingles, those
that make up a fifth of each set. A text that differs from a large group in many words of its own shares none of them
and is compared with nobody, and no candidate of a bucket is lost.

At similarity 0.8 two texts share no bucket with probability (1 - 0.8^5)^36 = 6e-7, and fail the estimate with
probability 4e-7, that of more than 42 successes in 192 trials at 0.1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import id_texts, keyed_texts, map_batches, rows_to_batches, table, written
from tallyspark.llm.pieces import PieceMemo, kept_memo
from tallyspark.operators.graph import connected_components

SIMILAR_PERCENT = 80
BANDS, ROWS = 36, 5
SIGNATURE_WORDS = 3  # 64-bit integers of one bit per hash function
HASHES = 64 * SIGNATURE_WORDS
MAX_DIFFERING = 42  # 19 differ on average at similarity 0.8, with a deviation of 4.2

_random = np.random.default_rng(2024)
_FACTORS = (_random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | 1)[:, None]
_OFFSETS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None]
_PRIME = np.uint64(0x9E3779B97F4A7C15)

_SKETCH_SQL = "doc_id long, n_shingles long, set_id binary, signature array<long>, bands array<long>"
_SKETCH = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("set_id", pa.binary()),
        ("signature", pa.list_(pa.int64())),
        ("bands", pa.list_(pa.int64())),
    ]
)


@kept_memo
def _word_hashes() -> PieceMemo:
    return PieceMemo(xxhash.xxh3_64_intdigest)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of a text.

    Letters A to Z are lower-cased and words end at space, tab and line ends. A text with fewer words is one
    shingle as a whole; one without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    span = min(width, len(words))
    mixed = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * _PRIME
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _one_bit(minima: np.ndarray) -> np.ndarray:
    """One bit of each minimum that depends on all of its bits.

    The lowest bit itself would not do: the factors are odd, so it tells only which shingle won. In short texts few
    shingles win, and their bits would differ under all hash functions or under none.
    """
    mixed = (minima ^ (minima >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    mixed = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return (mixed >> np.uint32(31)).astype(np.uint8)


def _sketch(hashes: np.ndarray) -> tuple[list[int], list[int]]:
    """(packed bits of the minima, band keys) of a shingle set."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    minima = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 4096):
        minima = np.minimum(minima, (short[at : at + 4096] * _FACTORS + _OFFSETS).min(axis=1))
    bits = np.packbits(_one_bit(minima)).view(np.int64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in minima[: BANDS * ROWS].reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = (keys ^ row) * _PRIME
        keys ^= keys >> np.uint64(31)
    return bits.tolist(), keys.view(np.int64).tolist()


def sketch_texts(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, signature, bands) for each document; null set_id and arrays without words."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for doc_id, text in id_texts(batches):
                hashes = shingle_set(text, width)
                if len(hashes):
                    yield doc_id, len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), *_sketch(hashes)
                else:
                    yield doc_id, 0, None, None, None

        yield from rows_to_batches(rows(), _SKETCH)

    return map_batches(keyed_texts(docs), sketched, _SKETCH_SQL)


def _differing(a: str, b: str) -> Column:
    """In how many bits the signature columns ``a`` and ``b`` differ."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SIGNATURE_WORDS)), F.lit(0))


def _confirm(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough, as edges (src, dst).

    Texts are joined to a first and to b last, so that a text in very many pairs, which callers put into b, is
    the side that a skewed join repeats.
    """

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            last, right = None, None
            for batch in batches:
                for i in range(batch.num_rows):
                    a, b, left_text, right_text = (c[i].as_py() for c in batch.columns)
                    if b != last:
                        last, right = b, shingle_set(right_text, width)
                    left = shingle_set(left_text, width)
                    union = len(np.union1d(left, right))
                    if 100 * (len(left) + len(right) - union) >= SIMILAR_PERCENT * union:
                        yield a, b

        yield from rows_to_batches(rows(), pa.schema([("src", pa.int64()), ("dst", pa.int64())]))

    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b"
    )
    return map_batches(both.select("a", "b", "left", "right"), confirmed, "src long, dst long")


def _similar_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) that their signatures do not rule out."""
    of = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("signature").alias(f"sig_{name}"))
    return pairs.distinct().join(of("a"), "a").join(of("b"), "b").filter(_differing("sig_a", "sig_b") <= MAX_DIFFERING).select("a", "b")


def link_classes(sketches: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(node, component) over the representatives in ``sketches`` that have any link."""
    placed = sketches.select("doc_id", F.explode("bands").alias("key"))
    shared = placed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).filter("n > 1")
    spread = F.pmod(F.xxhash64("key"), F.lit(1 << 20))  # gives both sides an exchange that can be split
    members = written(
        placed.withColumn("spread", spread)
        .join(shared.withColumn("spread", spread), ["key", "spread"])
        .select("key", "doc_id", "first"),
        "text-buckets",
    )
    texts = written(
        keyed_texts(docs).join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
        "candidate-texts",
    )
    in_question = sketches.join(members.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "signature")
    sketches = written(in_question, "candidate-signatures")

    pairs = members.filter(F.col("doc_id") != F.col("first")).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    links = written(_confirm(_similar_pairs(pairs, sketches), texts, width), "text-links")

    outside, main = _outside_main(members, links)
    second = main.groupBy("key").agg(F.min_by("doc_id", F.xxhash64("key", "doc_id")).alias("b"))
    pairs = outside.join(second, "key").select(F.col("doc_id").alias("a"), "b")
    links = written(links.unionByName(_confirm(_similar_pairs(pairs, sketches), texts, width)), "text-links")

    outside, main = _outside_main(members, links)
    pairs = _prefix_pairs(outside, main, texts, sketches, width)
    return connected_components(links.unionByName(_confirm(pairs, texts, width)))


def _prefix_pairs(outside: DataFrame, main: DataFrame, texts: DataFrame, sketches: DataFrame, width: int) -> DataFrame:
    """The pairs (a, b) of different components, one of them outside, that may be similar enough.

    All sets are put in one order, rarest shingles first. If two sets have a similarity of at least 0.8, their
    first n - ceil(0.8 n) + 1 shingles have one in common, and after the first common one both still hold as many
    shingles as the similarity needs.
    """

    def exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((doc_id, shingle_set(text, width).view(np.int64)) for doc_id, text in id_texts(batches))
        yield from rows_to_batches(rows, pa.schema([("doc_id", pa.int64()), ("shingles", pa.list_(pa.int64()))]), 1000)

    open_ = outside.withColumn("outside", F.lit(True)).unionByName(main.withColumn("outside", F.lit(False)))
    open_ = open_.groupBy("doc_id").agg(F.max("outside").alias("outside"), F.first("component").alias("component"))
    sets = map_batches(texts.select("doc_id", "text").join(open_, "doc_id", "left_semi"), exploded, "doc_id long, shingles array<long>")
    spread = F.pmod(F.xxhash64("shingle"), F.lit(1 << 20))
    held = written(sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")), "open-shingles")
    shared = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1").withColumn("spread", spread)
    order = Window.partitionBy("doc_id").orderBy("texts", "shingle")
    least = F.ceil(F.col("n") * SIMILAR_PERCENT / 100)
    prefixes = (
        held.withColumn("spread", spread)
        .join(shared, ["shingle", "spread"], "left")
        .withColumn("texts", F.coalesce("texts", F.lit(1)))
        .withColumn("place", F.row_number().over(order))
        .filter((F.col("place") <= F.col("n") - least + 1) & (F.col("texts") > 1))
        .select("doc_id", "shingle", "n", "place")
        .join(open_, "doc_id")
        .join(sketches, "doc_id")
    )
    prefixes = written(prefixes, "open-prefixes")
    of = lambda rows, name: rows.select(
        "shingle",
        F.col("doc_id").alias(name),
        F.col("n").alias(f"n_{name}"),
        (F.col("n") - F.col("place") + 1).alias(f"rest_{name}"),
        F.col("component").alias(f"of_{name}"),
        F.col("signature").alias(f"sig_{name}"),
    )
    # If this is the first shingle in common, no more than the rest of either set can be.
    enough = (100 + SIMILAR_PERCENT) * F.least("rest_a", "rest_b") >= SIMILAR_PERCENT * (F.col("n_a") + F.col("n_b"))
    return (
        of(prefixes.filter("outside"), "a")
        .join(of(prefixes, "b"), "shingle")
        .filter(enough & (F.col("of_a") != F.col("of_b")) & (_differing("sig_a", "sig_b") <= MAX_DIFFERING))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _outside_main(members: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members (key, doc_id, component) outside and inside the largest component of their bucket, for the
    buckets that hold more than one component."""
    found = connected_components(links)
    joined = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    sizes = joined.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    split = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
    spread = F.pmod(F.xxhash64("key"), F.lit(1 << 20))
    split = split.filter("parts > 1").select("key", F.col("main.component").alias("main")).withColumn("spread", spread)
    open_ = written(joined.withColumn("spread", spread).join(split, ["key", "spread"]).drop("spread"), "open-buckets")
    return (
        open_.filter(F.col("component") != F.col("main")).drop("main"),
        open_.filter(F.col("component") == F.col("main")).drop("main"),
    )


def group_near_texts(docs: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least 0.8.
    ``component_id`` is the smallest doc_id that links reach, and the text with that id is the one to keep.

    A null text or one without words has no shingles and is linked with nothing. Rows with a null id are compared
    with nothing and kept. Repeated rows each give their own row with the same verdict. Other columns are ignored
    and an empty table gives an empty result.
    """
    sketches = written(sketch_texts(docs, width), "text-sketches")
    classes = sketches.filter("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    first = sketches.join(classes, ["set_id", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    linked = link_classes(first.select("doc_id", "signature", "bands"), docs, width)
    spread = F.pmod(F.xxhash64("set_id"), F.lit(1 << 20))
    groups = (
        classes.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("set_id", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("spread", spread)
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .withColumn("spread", spread)
        .join(groups, ["set_id", "spread"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Group all documents whose word pairs are nearly the same."""
    return group_near_texts(table(spark, source, "documents"), width=2)
