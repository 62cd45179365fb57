"""Exact nearest vectors by inner product, with one KD-tree per shard.

A tree cuts its shard at the median of the widest component, and keeps a tight box around the
vectors of each node. The largest inner product that a box allows bounds all vectors in it, so
a search takes the most promising boxes first and stops at the first that cannot reach the best
``k`` found. Each query first searches one shard; its ``k``-th score there goes along as a floor
to all the other shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
SHARD_ROWS = 8192
QUERY_BLOCK = 2048
# Integers up to here are exact in the floating-point products.
_EXACT = 2.0 ** 53
LOWEST = -(1 << 63)


def usable(vector: str) -> Column:
    """False for vectors that are null or hold a null, NaN or infinite component."""
    return F.coalesce(F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def scaled(vector: str, factor: int = 256) -> Column:
    """Each component as the integer at or below ``factor`` times it."""
    return F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * factor))


class KdTree:
    """Nodes in one list: box, and either two children or a range of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, todo = np.arange(len(ids)), [(0, len(ids), -1)]
        self.low, self.high, self.rows, self.children = [], [], [], []
        while todo:
            start, end, parent = todo.pop()
            part = vectors[order[start:end]]
            low, high, node = part.min(0), part.max(0), len(self.rows)
            self.low.append(low)
            self.high.append(high)
            self.rows.append((start, end))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if end - start > LEAF and (high > low).any():
                middle = (end - start) // 2
                halves = np.argpartition(part[:, int((high - low).argmax())], middle)
                order[start:end] = order[start:end][halves]
                todo += [(start, start + middle, node), (start + middle, end, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = np.array(self.low), np.array(self.high)
        self.exact = None

    def search(self, own: int, query: np.ndarray, k: int, floor: int) -> list[tuple[int, int]]:
        """The best ``(score, -id)`` of at least ``floor``, in no order; ``own`` takes no part."""
        if self.exact is None:
            self.exact = float(np.abs(self.vectors).max(initial=0))
        largest = float(np.abs(query).max(initial=0)) * self.exact * len(query)
        if largest >= _EXACT:  # too large for floating point: compare with all rows, in integers
            scores = np.array([sum(a * b for a, b in zip(map(int, query), map(int, v))) for v in self.vectors], object)
            return heapq.nlargest(k, ((s, -i) for s, i in zip(scores.tolist(), self.ids.tolist()) if i != own and s >= floor))
        bounds = np.where(query > 0, self.high, self.low) @ query
        best: list[tuple[int, int]] = []
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < floor:
                break
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= floor:
                        heapq.heappush(queue, (-bounds[child], child))
                continue
            start, end = self.rows[node]
            scores, ids = self.vectors[start:end] @ query, self.ids[start:end]
            for place in np.flatnonzero((scores >= floor) & (ids != own)).tolist():
                found = (int(scores[place]), -int(ids[place]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
            if len(best) == k:
                floor = max(floor, best[0][0])
        return best


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``(query_id, rank, key, score)``: the ``k`` highest inner products of each query.

    ``vector`` holds integers. Ties go to the smaller key; a query is not its own neighbour, but
    equal vectors under other keys are. Queries with fewer candidates have fewer rows. Only
    vectors of equal length are compared; null vectors and empty ones take no part. Scores beyond
    a 64-bit integer are cut to its range.
    """
    rows = vectors.where(F.size(vector) > 0).select(
        F.col(key).alias("id"), F.col(vector).alias("v"), F.size(vector).alias("length"), is_query.alias("query"))
    rows = rows.checkpoint()
    count = rows.agg(F.count("*"), F.count_if("query")).first()
    shards, blocks = -(-count[0] // SHARD_ROWS) or 1, -(-count[1] // QUERY_BLOCK) or 1
    spread = F.xxhash64("id")
    rows = rows.withColumn("home", F.pmod(spread, F.lit(shards)).cast("int"))
    queries = rows.where("query").withColumn("block", F.pmod(F.shiftright(spread, 20), F.lit(blocks)).cast("int"))
    found = "id long, score long, other long"

    def search(left: pd.DataFrame, right: pd.DataFrame) -> Iterator[tuple]:
        if len(left) and len(right):
            tree = KdTree(right["id"].to_numpy(), np.stack(right["v"].to_numpy()).astype(np.float64))
            for own, query, floor in zip(left["id"].tolist(), left["v"], left["floor"].tolist()):
                for score, other in tree.search(own, np.asarray(query, np.float64), k, floor):
                    yield own, min(max(score, LOWEST), -LOWEST - 1), -other

    def pairs(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(search(left, right), columns=["id", "score", "other"]).astype("int64")

    # Every shard meets every block of queries; the blocks' other shards start from a floor.
    def meet(some: DataFrame, others: DataFrame) -> DataFrame:
        keys = ["length", "shard", "block"]
        left = some.select(*(F.col(c).alias(c) for c in (*keys, "id", "v", "floor")))
        return left.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(pairs, found)

    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    each_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    data = rows.select("id", "v", "length", F.col("home").alias("shard"), each_block.alias("block"))
    first = queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(LOWEST))
    near = meet(first, data).checkpoint()
    floors = near.groupBy("id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    rest = (queries.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(LOWEST)))
            .withColumn("shard", each_shard).where("shard <> home"))
    every = near.unionByName(meet(rest, data))
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("id").alias("query_id"), "rank", F.col("other").alias(key), "score")
