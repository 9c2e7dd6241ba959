"""Exact nearest vectors by integer inner product, with one KD-tree per shard.

The vectors are spread evenly over shards of a fixed size.  Each shard builds a tree
by median splits on the widest dimension; every node keeps the tight box around its
vectors.  The largest inner product of a query with any point of a box bounds the
scores below a node.  A search visits nodes in the order of that bound and stops once
it falls below the k-th best score so far.  A first pass over one shard gives every
query such a score, which all other shards then start from.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.tables import read, stored

SHARD_ROWS = 4096
QUERY_ROWS = 2048
LEAF_ROWS = 128
EXACT = 2.0 ** 53


class Tree:
    """Median splits of the rows of a matrix; node i has the children 2i and 2i + 1."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.rows: dict[int, np.ndarray] = {}
        low: dict[int, np.ndarray] = {}
        high: dict[int, np.ndarray] = {}
        open_nodes = [(1, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            low[node], high[node] = vectors[rows].min(axis=0), vectors[rows].max(axis=0)
            width = high[node] - low[node]
            if len(rows) <= LEAF_ROWS or not width.size or not width.max():
                self.rows[node] = rows
                continue
            order = rows[np.argpartition(vectors[rows, width.argmax()], len(rows) // 2)]
            open_nodes += [(2 * node, order[:len(rows) // 2]), (2 * node + 1, order[len(rows) // 2:])]
        self.place = {node: i for i, node in enumerate(low)}
        self.low, self.high = np.array([*low.values()]), np.array([*high.values()])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product of each query with any point of each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own_id: int, k: int, floor: float, bounds: np.ndarray) \
            -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of up to ``k`` best vectors with a score of at least ``floor``."""
        scores, ids = np.empty(0, self.vectors.dtype), np.empty(0, np.int64)
        queue = [(-bounds[self.place[1]], 1)]
        while queue and -queue[0][0] >= floor:
            node = heapq.heappop(queue)[1]
            if node not in self.rows:
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(queue, (-bounds[self.place[child]], child))
                continue
            rows = self.rows[node]
            found = self.vectors[rows] @ query
            keep = (found >= floor) & (self.ids[rows] != own_id)
            if keep.any():
                scores = np.concatenate([scores, found[keep]])
                ids = np.concatenate([ids, self.ids[rows[keep]]])
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
                if len(scores) == k:
                    floor = max(floor, scores[-1])
        return scores, ids


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    """The equal-length integer lists of a column as rows, in floating point where sums stay exact."""
    column = table.column(name).combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _search_shard(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Best vectors of one shard for one block of queries."""
    out: list[tuple[int, int, int]] = []
    if vectors.num_rows and queries.num_rows:
        rows, wanted = _matrix(vectors, "vector"), _matrix(queries, "vector")
        largest = float(max(np.abs(rows).max(initial=0), np.abs(wanted).max(initial=0)))
        if largest ** 2 * max(rows.shape[1], 1) < EXACT:
            rows, wanted = rows.astype(float), wanted.astype(float)
        tree = Tree(rows, vectors.column("id").to_numpy())
        bounds = tree.bounds(wanted)
        floors = queries.column("floor").to_pylist()
        for at, own_id in enumerate(queries.column("id").to_pylist()):
            floor = -math.inf if floors[at] is None else floors[at]
            scores, ids = tree.search(wanted[at], own_id, k, floor, bounds[at])
            out += [(own_id, int(i), int(s)) for s, i in zip(scores, ids, strict=True)]
    columns = [*zip(*out, strict=True)] or [[], [], []]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS,
                       query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both frames have ``id`` (long) and ``vector`` (array of long).  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, fewer than ``k``
    candidates are all returned, and a vector is never its own neighbour.  Vectors are
    compared with those of their own length only.  Rows with a null id, vector or
    component take no part, and of repeated rows one counts.
    """
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())

    def clean(df: DataFrame) -> DataFrame:
        return df.where(usable).select("id", "vector", F.size("vector").alias("length")).distinct()

    vectors, queries = stored(clean(vectors)), stored(clean(queries))
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / query_rows))
    key = ["length", "shard", "block"]
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    # Fresh column names keep the two sides apart where both come from one table.
    queries = queries.toDF("asked", "wanted", "size").toDF("id", "vector", "length").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    def search(first: int, last: int, asked: DataFrame) -> DataFrame:
        """Search the shards from ``first`` to ``last``: each meets every block of queries."""
        rows = vectors.where(F.col("shard").between(first, last)) \
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last))))
        return rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
            lambda left, right: _search_shard(left, right, k), "query_id long, vec_id long, score long")

    found = stored(search(0, 0, queries.withColumn("floor", F.lit(None).cast("long"))))
    if shards > 1:
        kth = found.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        found = found.union(search(1, shards - 1, queries.join(kth, "id", "left")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best neighbours of every fiftieth embedding among all others."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vectors = read(spark, root, "embeddings").where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("vector"))
    return top_inner_products(vectors, vectors.where("id % 50 = 0"), k=5)
