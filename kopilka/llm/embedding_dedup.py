"""Near-duplicate vectors by cosine, found with an inverted multi-index.

Vectors are cut into halves with a codebook each, and the pairs of centroids form
a grid of cells.  A vector lies in the cell of its two nearest centroids and also
visits other cells, nearest first, until links are missed with only a small
probability.  What meets in a cell is verified in double precision.  Vectors of
different lengths have no cosine, so each length has an index and cells of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from kopilka.llm.components import connected_components
from kopilka.llm.tables import corpus_table
from kopilka.plans.common import materialize

LEAST_COSINE = 0.95
TARGET_RECALL = 0.99
# Vectors that the codebooks are fitted on, about; all vectors are indexed.
SAMPLE_ROWS = 20_000
ROWS_PER_CELL = 200
MOST_CENTROIDS = 1024
# A cell's rows are compared in blocks of about this many.
BLOCK_ROWS = 512


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1 in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codebook(rows: np.ndarray, size: int, rounds: int = 15) -> np.ndarray:
    """Centroids by k-means, from evenly spaced rows; one that loses all its rows stays where it is."""
    book = rows[np.linspace(0, len(rows) - 1, min(size, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.argmin((book ** 2).sum(axis=1) - 2 * rows @ book.T, axis=1)
        for k in np.unique(nearest):
            book[k] = rows[nearest == k].mean(axis=0)
    return book


def _centroids(rows: int) -> int:
    """Centroids of each half for so many vectors."""
    return min(MOST_CENTROIDS, max(1, round(sqrt(rows / ROWS_PER_CELL))))


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, how far beyond its own cell a vector visits others, and the first cell's number."""

    first: np.ndarray
    second: np.ndarray
    reach: float
    start: int

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, least_cosine: float, recall: float) -> MultiIndex:
        """A link's difference vector has a squared length of at most 2 - 2 cos.  If it has no preferred
        direction, its part across the borders between two cells exceeds ``reach`` with probability 1 - recall."""
        length = sample.shape[1]
        half, size = length // 2, _centroids(rows)
        reach = 2 * log(1 / (1 - recall)) * (2 - 2 * least_cosine) / length
        return cls(_codebook(sample[:, :half], size), _codebook(sample[:, half:], size), reach, length * MOST_CENTROIDS ** 2)

    @classmethod
    def single_cell(cls, length: int) -> MultiIndex:
        """For so few vectors of a length that all are compared."""
        half = length // 2
        return cls(np.zeros((1, half)), np.zeros((1, length - half)), 0.0, length * MOST_CENTROIDS ** 2)

    def borders(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance of each row's halves from the region of every centroid; 0 for the nearest."""
        found = []
        half = rows.shape[1] // 2
        for part, book in ((rows[:, :half], self.first), (rows[:, half:], self.second)):
            apart = (book ** 2).sum(axis=1) - 2 * part @ book.T
            nearest = np.argmin(apart, axis=1)
            length = (book ** 2).sum(axis=1)
            between = np.sqrt(np.maximum(length[:, None] + length - 2 * book @ book.T, 1e-12))
            across = (apart - apart[np.arange(len(rows)), nearest][:, None]) / (2 * between[nearest])
            across[np.arange(len(rows)), nearest] = 0
            found.append(across ** 2)
        return found[0], found[1]

    def visits(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row numbers, cells) of all visits; both halves' centroids are gone through from the nearest on."""
        first, second = self.borders(rows)
        order, other = np.argsort(first, axis=1, kind="stable"), np.argsort(second, axis=1, kind="stable")
        first, second = np.take_along_axis(first, order, 1), np.take_along_axis(second, other, 1)
        for i in range(first.shape[1]):
            left = self.reach - first[:, i]
            if (left < 0).all():
                return
            row, j = np.nonzero(second <= left[:, None])
            yield row, self.start + order[row, i] * len(self.second) + other[row, j]

    def home(self, rows: np.ndarray) -> np.ndarray:
        first, second = self.borders(rows)
        return self.start + first.argmin(axis=1) * len(self.second) + second.argmin(axis=1)

    def visited(self, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Whether each row visits the cell given for it."""
        first, second = self.borders(rows)
        i, j = np.divmod(cells - self.start, len(self.second))
        at = np.arange(len(rows))
        return first[at, i] + second[at, j] <= self.reach


def _links_in_block(table: pa.Table, indexes: dict[int, MultiIndex], least_cosine: float) -> pa.Table:
    """Links between a cell's residents (one block) and its residents and visitors (another).

    Gives (a, b, null) for each linked vector a, where b stands for all those
    connected here, and (a, null, n) for its number of links.  A pair that meets in two cells
    counts in that of the smaller number only.
    """
    resident = table["resident"].to_numpy()
    rows = unit_rows(table["embedding"].combine_chunks())
    ids, home, weight = (table[c].to_numpy() for c in ("vec_id", "home", "weight"))
    left, right = np.flatnonzero(resident), np.flatnonzero(~resident)
    linked = rows[left] @ rows[right].T >= least_cosine
    same_home = home[left][:, None] == home[right]
    linked &= ~same_home | (ids[left][:, None] < ids[right])
    a, b = np.nonzero(linked & (home[left][:, None] > home[right]))
    if len(a):  # only where a length has several cells
        twice = indexes[rows.shape[1]].visited(rows[left[a]], home[right[b]])
        linked[a[twice], b[twice]] = False
    used_left, used_right = linked.any(axis=1), linked.any(axis=0)
    left, right, linked = left[used_left], right[used_right], linked[np.ix_(used_left, used_right)]
    of_left, of_right = ids[left], ids[right]
    while len(left):
        new_right = np.where(linked, of_left[:, None], np.iinfo(np.int64).max).min(axis=0)
        new_right = np.minimum(of_right, new_right)
        new_left = np.minimum(of_left, np.where(linked, new_right, np.iinfo(np.int64).max).min(axis=1))
        if (new_left == of_left).all() and (new_right == of_right).all():
            break
        of_left, of_right = new_left, new_right
    nodes, numbers = np.r_[ids[left], ids[right]], np.r_[linked @ weight[right], weight[left] @ linked]
    none = pa.nulls(len(nodes), pa.int64())
    both = [pa.array(np.r_[of_left, of_right]), pa.array(numbers.astype(np.int64))]
    return pa.concat_tables([pa.table({"a": nodes, "b": both[0], "n": none}), pa.table({"a": nodes, "b": none, "n": both[1]})])


def near_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, recall: float = TARGET_RECALL,
                 sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    n_links counts the other vectors with a cosine of at least ``least_cosine``
    that were found, component_id is the smallest vec_id reachable over links, and
    kept marks it.  Vectors that are null, empty or zero, hold null or non-finite
    components link with nothing, and others only with vectors of their own length.
    Equal vectors are compared once and counted as often as they occur, and a
    repeated vec_id gives a row for each of its vectors.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(finite & F.exists("embedding", lambda x: x != 0))
    distinct = materialize(sound.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight")))
    indexes = {}
    for length, number in distinct.groupBy(F.size("embedding")).count().collect():
        if _centroids(number) > 1:
            drawn = distinct.where(F.size("embedding") == length).where(
                F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) * F.lit(number) <= 1_000_000 * sample_rows)
            sample = drawn.select("embedding").orderBy("embedding").toArrow()["embedding"].combine_chunks()
            indexes[length] = MultiIndex.fit(unit_rows(sample), number, least_cosine, recall)

    kind = distinct.schema["embedding"].dataType.simpleString()
    fields = f"cell long, home long, vec_id long, weight long, embedding {kind}"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            lengths = pc.list_value_length(whole.column("embedding"))
            for length, start in ((n, k) for n in lengths.unique().to_pylist() for k in range(0, whole.num_rows, 2048)):
                batch = whole.slice(start, 2048).filter(pc.equal(lengths.slice(start, 2048), length))
                if not batch.num_rows:
                    continue
                index = indexes.get(length) or MultiIndex.single_cell(length)
                rows = unit_rows(batch.column("embedding"))
                home = index.home(rows)
                for row, cell in index.visits(rows):
                    own = batch.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(home[row]), own.column("vec_id"), own.column("weight"),
                                                      own.column("embedding")], names=["cell", "home", "vec_id", "weight", "embedding"])

    placed = materialize(distinct.repartition(4 * spark.sparkContext.defaultParallelism, "vec_id").mapInArrow(place, fields))
    # Every resident block of a cell meets every block of all its rows.
    sizes = (placed.groupBy("cell").agg(F.count("*").alias("all"), F.count_if(F.col("cell") == F.col("home")).alias("own"))
             .where("own > 0").select("cell", F.ceil(F.col("own") / BLOCK_ROWS).alias("blocks"), F.ceil(F.col("all") / BLOCK_ROWS).alias("lots")))
    sized = placed.join(sizes, "cell")
    place_in = lambda count: F.pmod(F.xxhash64("vec_id"), count)
    residents = sized.where("cell = home").select(
        "*", F.lit(True).alias("resident"), place_in(F.col("blocks")).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("lots") - 1)).alias("lot"))
    visitors = sized.select(
        "*", F.lit(False).alias("resident"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), place_in(F.col("lots")).alias("lot"))
    found = materialize(residents.unionByName(visitors).groupBy("cell", "block", "lot")
                        .applyInArrow(lambda t: _links_in_block(t, indexes, least_cosine), "a long, b long, n long"))
    links = found.where("n is not null").groupBy("a").agg(F.sum("n").alias("others")).withColumnRenamed("a", "first")
    groups = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "first")
    results = materialize(distinct.select("embedding", "weight", F.col("vec_id").alias("first"))
                          .join(links, "first", "left").join(groups, "first", "left")
                          .where("weight > 1 or component is not null")
                          .select("embedding", (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                                  F.coalesce("component", "first").alias("component_id")))
    is_sound = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    alone = vectors.where(~is_sound).select("vec_id", F.lit(None).cast("long").alias("n_links"), F.lit(None).cast("long").alias("component_id"))
    judged = sound.join(results, "embedding", "left").select("vec_id", "n_links", "component_id").unionByName(alone)
    return (judged.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                          F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every vector."""
    return near_vectors(corpus_table(spark, data_dir, "embeddings"))
