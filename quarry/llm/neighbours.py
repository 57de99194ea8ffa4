"""Approximate nearest neighbours through low-dimensional stable projections.

Vectors are projected on a few random Gaussian directions.  A squared
projected distance, divided by the squared true one, follows a chi-square
distribution.  Each block of vectors gets a kd-tree over its projections; a
query visits the tree's cells by their distance in the projection and measures
the vectors in them, until the chi-square test says that a vector further out
is near enough only with a small, given probability.  Blocks are searched
independently and their best results merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTED = 8
CELL = 256
BLOCK, QUERY_BLOCK = 20_000, 2_000


def chi_square_limit(dimensions: int, confidence: float) -> float:
    """The value below which a chi-square variable of an even number of dimensions stays with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if above > 1 - confidence else (low, x)
    return high


def cells(points: np.ndarray, size: int = CELL) -> list[np.ndarray]:
    """The leaves of a kd-tree: halves along the widest side until at most ``size`` points are left."""
    todo, out = [np.arange(len(points))], []
    while todo:
        part = todo.pop()
        if len(part) <= size:
            out.append(part)
            continue
        axis = np.argmax(np.ptp(points[part], axis=0))
        order = part[np.argsort(points[part, axis], kind="stable")]
        todo += [order[:len(order) // 2], order[len(order) // 2:]]
    return out


class Tree:
    """One block of vectors, its projections and their kd-tree's cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projected: int = PROJECTED):
        self.directions = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], projected))
        points = vectors @ self.directions
        order = cells(points)
        self.bounds = np.cumsum([0, *map(len, order)])
        order = np.concatenate(order)
        self.ids, self.vectors, self.points = ids[order], vectors[order], points[order]
        self.low = np.minimum.reduceat(self.points, self.bounds[:-1])
        self.high = np.maximum.reduceat(self.points, self.bounds[:-1])

    def search(self, id: int, query: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found, without ``id`` itself, ties to the smaller id."""
        at = query @ self.directions
        outside = np.maximum(np.maximum(self.low - at, at - self.high), 0)
        distance = (outside**2).sum(1)
        ids, found, reach = np.zeros(0, np.int64), np.zeros(0), math.inf
        for c in np.argsort(distance, kind="stable"):
            if distance[c] > reach:
                break
            part = slice(self.bounds[c], self.bounds[c + 1])
            near = np.flatnonzero((((self.points[part] - at) ** 2).sum(1) <= reach) & (self.ids[part] != id)) + part.start
            if not len(near):
                continue
            ids = np.concatenate([ids, self.ids[near]])
            found = np.concatenate([found, np.sqrt(((self.vectors[near] - query) ** 2).sum(1))])
            best = np.lexsort((ids, found))[:k]
            ids, found = ids[best], found[best]
            if len(ids) == k:
                reach = limit * found[-1] ** 2 + 1e-9
        return ids, found


def usable(vector: str) -> Column:
    """Neither null nor zero nor with a null or non-finite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 10,
                       confidence: float = 0.98) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest vectors found for each query, by Euclidean distance.

    ``is_query`` picks the queries among the rows; a row is no neighbour of its
    own id.  A neighbour is missed with a probability of at most
    ``1 - confidence``, whatever the vectors' number and dimensions.  Vectors that are null, zero or
    hold a null or non-finite component take no part, nor do rows without an id;
    vectors of different lengths never meet.  Other columns are not read.
    """
    rows = (vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), "is_query")
            .where(F.col("id").isNotNull() & usable("vector")).withColumn("length", F.size("vector")))
    n, queries = rows.agg(F.count("id"), F.count_if("is_query")).first()
    blocks, query_blocks = max(1, -(-n // BLOCK)), max(1, -(-queries // QUERY_BLOCK))
    in_all = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    base = rows.withColumn("block", dealt(blocks)).withColumn("query_block", in_all(query_blocks)).drop("is_query")
    asked = rows.where("is_query").withColumn("query_block", dealt(query_blocks)).withColumn("block", in_all(blocks)).drop("is_query")
    limit = chi_square_limit(PROJECTED, confidence)

    def search(some: pa.Table, wanted: pa.Table) -> pa.Table:
        matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(t), -1)
        out: list[tuple[np.ndarray, ...]] = []
        if len(some) and len(wanted):
            tree = Tree(some["id"].to_numpy(), matrix(some))
            for id, query in zip(wanted["id"].to_pylist(), matrix(wanted)):
                ids, found = tree.search(id, query, k, limit)
                out.append((np.full(len(ids), id), ids, found))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "id", "score"])

    keys = ["length", "block", "query_block"]
    found = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
