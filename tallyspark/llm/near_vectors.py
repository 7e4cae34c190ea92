"""Near-duplicate embeddings by an exact metric range join.

Angles between vectors obey the triangle inequality, so pivots can divide the space without losing a pair:

* *Spread* pivots divide it into cells by nearest pivot. If a vector is linked to a member of another cell, its
  angle to that pivot exceeds its smallest one by at most twice the join radius; it visits exactly those cells.
* *Dense* pivots are the centres of crowds found in a sample. Everything within half the radius of such a centre is
  linked with everything else there, so a crowd is counted without comparing its members. Vectors within one and
  a half radii come as visitors.

Each cell is cut into blocks of bounded size that are joined independently. A block returns per vector how many
links it has there and the smallest vector reached, never its pairs.

Pivots only decide how much work is saved. In data without any cluster structure most vectors visit most cells.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import share_package, table, written
from tallyspark.operators.graph import connected_components, star_edges

MIN_COSINE = 0.98
SAMPLE = 2048  # vectors that pivots are chosen from
CELL = 8192  # vectors per spread pivot that the number of pivots aims at
MAX_PIVOTS = 256
BLOCK = 4096  # vectors on each side of a block
CROWD = 0.01  # share of the sample that makes a crowd

_ASSIGNED = "label string, vector array<double>, vec_id long, copies long, cell int, member boolean, crowded boolean"


def class_key() -> tuple[Column, Column]:
    """(label, vector) by which equal vectors are recognised.

    The label also carries the number of dimensions, as vectors of different sizes are not comparable.
    """
    label = F.concat(F.col("label").cast("string"), F.lit("/"), F.size("embedding").cast("string"))
    return label, F.col("embedding").cast("array<double>")


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(label, vector, vec_id, copies): one row per distinct vector that can be linked, with its smallest id."""
    label, vector = class_key()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
    return (
        vectors.filter(usable & F.exists("embedding", lambda x: x != 0))
        .groupBy(label.alias("label"), vector.alias("vector"))
        .agg(F.min("vec_id").cast("long").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    )


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1, first by their largest component so that no square over- or underflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, spread: int, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """(dense, spread) pivots from unit vectors; the dense ones are the centres of crowds."""
    close = sample @ sample.T >= math.cos(radius)
    centres, free = [], np.ones(len(sample), bool)
    while len(sample):
        sizes = (close & free).sum(axis=1) * free
        best = int(sizes.argmax())
        if sizes[best] < max(4, CROWD * len(sample)):
            break
        crowd = close[best] & free
        centres.append(unit_rows(sample[crowd].mean(axis=0, keepdims=True))[0])
        free &= ~crowd
    return np.array(centres).reshape(-1, sample.shape[1]), sample[:spread]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of arrays of one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ pivots.T, -1, 1))


def cells_of(units: np.ndarray, dense: np.ndarray, spread: np.ndarray, radius: float) -> tuple[np.ndarray, ...]:
    """(row, cell, member, crowded) for every cell that each unit vector belongs to or visits.

    Dense cells have negative numbers. Members of a crowd do not come to spread cells.
    """
    slack = 1e-9  # on the safe side of rounding in angles
    near = _angles(units, dense) if len(dense) else np.full((len(units), 1), np.inf)
    crowd = np.where(near.min(axis=1) <= radius / 2 - slack, near.argmin(axis=1), -1)
    row, cell = np.nonzero(near <= 1.5 * radius + slack)
    far = _angles(units, spread)
    visits = (far <= far.min(axis=1, keepdims=True) + 2 * radius + slack) & (crowd < 0)[:, None]
    row2, cell2 = np.nonzero(visits)
    member = np.concatenate([crowd[row] == cell, far.argmin(axis=1)[row2] == cell2])
    rows = np.concatenate([row, row2])
    return rows, np.concatenate([-1 - cell, cell2]), member, crowd[rows] >= 0


def _assign(pivots: dict[int, tuple[np.ndarray, np.ndarray]], radius: float):
    """Rows of (label, vector, vec_id, copies) with their cells."""

    def assigned(batches):
        for batch in batches:
            sizes = np.array(pa.compute.list_value_length(batch.column("vector")))
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                units = unit_rows(_matrix(part.column("vector")))
                rows, cells, member, crowded = cells_of(units, *pivots.get(size, (units[:0], units[:1])), radius)
                for at in range(0, len(rows), BLOCK):
                    some = slice(at, at + BLOCK)
                    taken = part.take(pa.array(rows[some]))
                    vectors = pa.array(list(units[rows[some]]), pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays(
                        [
                            taken.column("label"),
                            vectors,
                            taken.column("vec_id"),
                            taken.column("copies"),
                            pa.array(cells[some], pa.int32()),
                            pa.array(member[some]),
                            pa.array(crowded[some]),
                        ],
                        ["label", "vector", "vec_id", "copies", "cell", "member", "crowded"],
                    )

    return assigned


def smallest_reached(link: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of a link matrix reaches, each having at least one link."""
    none = np.iinfo(np.int64).max
    while True:
        new_right, new_left = right.copy(), left.copy()
        for at in range(0, len(left), 512):
            some = slice(at, at + 512)
            new_right = np.minimum(new_right, np.where(link[some], left[some, None], none).min(axis=0))
        for at in range(0, len(left), 512):
            some = slice(at, at + 512)
            new_left[some] = np.minimum(left[some], np.where(link[some], new_right, none).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _join_block(min_cosine: float):
    """Links between the members (left) and the others (right) of one block.

    A vector's links are counted where it is a member. A visitor of a dense cell that belongs to no crowd counts
    them there too, as members of crowds never come to its own cell.
    """

    def joined(block: pa.Table) -> pa.Table:
        is_left = block.column("left").to_numpy()
        left, right = block.filter(pa.array(is_left)), block.filter(pa.array(~is_left))
        found = {"vec_id": [], "links": [], "reached": []}
        if left.num_rows and right.num_rows:
            ids, other_ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
            link = _matrix(left.column("vector")) @ _matrix(right.column("vector")).T >= min_cosine
            link &= ids[:, None] != other_ids
            rows, columns = link.any(axis=1), link.any(axis=0)
            link = link[np.ix_(rows, columns)]
            left, right = left.filter(pa.array(rows)), right.filter(pa.array(columns))
            counted = ~right.column("crowded").to_numpy() & (right.column("cell").to_numpy() < 0)
            links = link @ right.column("copies").to_numpy(), (left.column("copies").to_numpy() @ link) * counted
            reached = smallest_reached(link, ids[rows], other_ids[columns])
            found = {
                "vec_id": np.concatenate([ids[rows], other_ids[columns]]),
                "links": np.concatenate(links),
                "reached": np.concatenate(reached),
            }
        return pa.table(found, pa.schema([(name, pa.int64()) for name in found]))

    return joined


def _blocks(assigned: DataFrame) -> DataFrame:
    """Every pair of a chunk of a cell's members (left) and a chunk of what they are compared with (right).

    In a spread cell members are compared with all that is there, in a dense one with visitors only.
    """
    other = ~F.col("member") | (F.col("cell") >= 0)
    chunks = lambda rows: F.ceil(F.sum(rows.cast("long")) / BLOCK).cast("int")
    sizes = assigned.groupBy("label", "cell").agg(chunks(F.col("member")).alias("lefts"), chunks(other).alias("rights"))
    sized = assigned.join(sizes.filter("lefts > 0 and rights > 0"), ["label", "cell"])
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    left = sized.filter("member").select("*", F.lit(True).alias("left"), own("lefts").alias("i"), F.explode(every("rights")).alias("j"))
    right = sized.filter(other).select("*", F.lit(False).alias("left"), F.explode(every("lefts")).alias("i"), own("rights").alias("j"))
    return left.unionByName(right).drop("lefts", "rights")


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Vectors with equal labels are linked if their cosine, in double precision, is at least ``min_cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest vec_id that links reach,
    and the vector with that id is the one to keep.

    A vector that is null, empty or zero, holds a null or non-finite component, or has a null label is linked with
    nothing; so are vectors of different sizes. Equal vectors are compared once and counted as often as they occur.
    Rows with a null id are compared with nothing and kept. Other columns are ignored and an empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    share_package(spark)
    radius = math.acos(min_cosine)
    distinct = written(usable_vectors(vectors), "distinct-vectors")
    sample = distinct.orderBy(F.xxhash64("vec_id"), "label").limit(SAMPLE).select("vector").collect()
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    spread = min(MAX_PIVOTS, max(1, -(-largest // CELL)))
    pivots = {}
    for size in {len(r.vector) for r in sample}:
        pivots[size] = choose_pivots(unit_rows(np.array([r.vector for r in sample if len(r.vector) == size])), spread, radius)
    assigned = written(distinct.mapInArrow(_assign(pivots, radius), _ASSIGNED), "vector-cells")

    blocks = _blocks(assigned).groupBy("label", "cell", "i", "j")
    found = written(blocks.applyInArrow(_join_block(min_cosine), "vec_id long, links long, reached long"), "vector-links")
    crowds = assigned.filter("member and cell < 0").select("label", "cell", "vec_id", "copies")
    crowd_sizes = crowds.groupBy("label", "cell").agg(F.sum("copies").alias("crowd"))
    in_crowds = crowds.join(crowd_sizes, ["label", "cell"]).select("vec_id", (F.col("crowd") - F.col("copies")).alias("links"))
    counts = found.select("vec_id", "links").unionByName(in_crowds).groupBy("vec_id").agg(F.sum("links").alias("links"))
    edges = found.select(F.col("vec_id").alias("src"), F.col("reached").alias("dst"))
    components = connected_components(edges.unionByName(star_edges(crowds, "vec_id", ["label", "cell"])))

    classes = (
        distinct.join(counts, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    label, vector = class_key()
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), label.alias("of"), vector.alias("held"))
    verdict = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return (
        rows.join(classes, (F.col("of") == F.col("label")) & (F.col("held") == F.col("vector")) & F.col("vec_id").isNotNull(), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), verdict.alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embedding_near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Link all embeddings of one label that point in nearly the same direction."""
    return link_vectors(table(spark, source, "embeddings"))
