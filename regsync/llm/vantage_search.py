"""Nearest neighbours by inner product through vantage-point trees, one per shard.

A tree splits its vectors by their distance to a vantage point. A search skips the side
that the triangle inequality rules out: no vector there can be nearer than the worst
neighbour found so far. ``factor`` shrinks that allowance, so that more is skipped and
some neighbours may be missed; a factor of one restores exact search. Inner products
become distances by one more coordinate that gives all vectors the same length.

Shards and blocks of queries have bounded sizes. Each shard's rows arrive as a stream,
its vectors first and then the blocks, so a worker holds one tree and one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsync.llm.common import read_table, settled

NEIGHBOURS = 20
#: Part of the triangle inequality's allowance that a search uses (one: exact).
FACTOR = 0.8
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
LEAF_VECTORS = 128
#: Rounding of fast products; candidates this close are computed exactly.
ROUNDING = 1e-9


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b``, summed in the order of components."""
    total = np.zeros(len(a))
    for k in range(a.shape[1]):
        total += a[:, k] * b[:, k]
    return total


class Neighbours:
    """The best candidates found so far for each query of a block."""

    def __init__(self, queries: np.ndarray, count: int):
        self.queries, self.count = queries, count
        self.scores = np.full((len(queries), count), -np.inf)
        self.ids = np.full((len(queries), count), np.iinfo(np.int64).max)

    def offer(self, active: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Consider all ``vectors`` for the ``active`` queries; equal scores go by the smaller id."""
        worst = self.scores[active, -1]
        row, col = np.nonzero(self.queries[active] @ vectors.T >= worst[:, None] - ROUNDING)
        if not len(row):
            return
        scores = exact_products(self.queries[active[row]], vectors[col])
        touched = np.unique(row)
        owner = np.concatenate((np.repeat(touched, self.count), row))
        scores = np.concatenate((self.scores[active[touched]].ravel(), scores))
        found = np.concatenate((self.ids[active[touched]].ravel(), ids[col]))
        order = np.lexsort((found, -scores, owner))
        _, first = np.unique(owner[order], return_index=True)
        best = order[first[:, None] + np.arange(self.count)]
        self.scores[active[touched]], self.ids[active[touched]] = scores[best], found[best]


class VantagePointTree:
    """An index over the rows of ``vectors``, none of them longer than ``longest``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        self.rest = np.sqrt(np.maximum(0, longest ** 2 - (vectors ** 2).sum(axis=1)))
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_VECTORS:
            return rows
        point = rows[len(rows) // 2]
        product = self.vectors[rows] @ self.vectors[point] + self.rest[rows] * self.rest[point]
        distance = np.sqrt(np.maximum(0, 2 * self.longest ** 2 - 2 * product))
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        return (point, distance[order[half - 1]], distance[order[half]],
                self._build(rows[order[:half]]), self._build(rows[order[half:]]))

    def search(self, found: Neighbours, factor: float = FACTOR) -> None:
        """Offer ``found`` every vector that the relaxed triangle inequality does not rule out."""
        lengths = (found.queries ** 2).sum(axis=1) + self.longest ** 2

        def allowance(active: np.ndarray) -> np.ndarray:
            return factor * np.sqrt(np.maximum(0, lengths[active] - 2 * found.scores[active, -1])) + ROUNDING

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                found.offer(active, self.vectors[node], self.ids[node])
                return
            point, inner, outer, near, far = node
            distance = np.sqrt(np.maximum(0, lengths[active] - 2 * (found.queries[active] @ self.vectors[point])))
            inside = distance <= inner
            visit(near, active[inside])
            visit(far, active[~inside])
            back = inside & (outer - distance <= allowance(active))
            visit(far, active[back])
            back = ~inside & (distance - inner <= allowance(active))
            visit(near, active[back])

        visit(self.root, np.arange(len(found.queries)))


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector, width) of the rows whose vector is neither null, empty nor zero and wholly finite."""
    sound = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
             & F.exists("vector", lambda x: x != 0))
    return (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & sound).withColumn("width", F.size("vector")))


def nearest_neighbours(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding",
                       count: int = NEIGHBOURS, factor: float = FACTOR) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, the neighbour's key and ``score`` in double
    precision; equal scores go by the smaller key. A query is not its own neighbour.
    Rows with a null key and vectors that are null, zero or hold a null or non-finite
    component take no part, and only vectors of equal width meet. Repeated keys count
    once per distinct vector.
    """
    rows = settled(usable(vectors, key, vector).distinct())
    # Of equal vectors only the smallest ids can be among the nearest, the query's own aside.
    alike = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    indexed = rows.withColumn("alike", alike).where(F.col("alike") <= count + 1)
    asked = rows.where(is_query(F.col("id")))
    distinct = asked.groupBy("vector", "width").agg(F.min("id").alias("id"))

    n, longest = rows.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    shards = max(1, -(-n // SHARD_VECTORS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    longest = float(np.sqrt(longest or 0.0)) * (1 + ROUNDING)

    def packed(df: DataFrame, parts: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        return df.groupBy("width", part.alias("part")).agg(F.collect_list(F.struct("id", "vector")).alias("held"))

    index = packed(indexed, shards).select("width", F.col("part").alias("shard"), F.lit(-1).alias("block"), "held")
    questions = packed(distinct, blocks).select(
        "width", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.col("part").alias("block"), "held")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, of = None, None
        for batch in batches:
            for width, shard, block, held in zip(*batch.columns):
                structs = held.values
                ids = structs.field("id").to_numpy()
                matrix = structs.field("vector").flatten().to_numpy().reshape(len(ids), width.as_py())
                if block.as_py() < 0:
                    tree, of = VantagePointTree(ids, matrix, longest), (width, shard)
                elif of == (width, shard):
                    found = Neighbours(matrix, count + 1)
                    tree.search(found, factor)
                    row, col = np.nonzero(np.isfinite(found.scores))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[row]), pa.array(found.ids[row, col]), pa.array(found.scores[row, col])],
                        ["asked", "found", "score"])

    streamed = (index.unionByName(questions).repartition("width", "shard")
                .sortWithinPartitions("width", "shard", "block"))
    answers = streamed.mapInArrow(search, "asked long, found long, score double")
    order = [F.desc("score"), F.asc("found")]
    best = (answers.withColumn("rank", F.row_number().over(Window.partitionBy("asked").orderBy(*order)))
            .where(F.col("rank") <= count + 1).drop("rank"))
    same = asked.join(distinct.withColumnRenamed("id", "asked"), ["vector", "width"]).select("id", "asked")
    return (same.join(best, "asked").where(F.col("id") != F.col("found"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(*order)))
            .where(F.col("rank") <= count)
            .select(F.col("id").alias("query_id"), "rank", F.col("found").alias(key), "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), lambda key: key % 20 == 0)
