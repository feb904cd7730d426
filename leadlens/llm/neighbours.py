"""Nearest neighbours by a forest of sorted hash prefixes.

Each tree hashes vectors to long bit strings and keeps them as one sorted array.
A query finds the vectors that share the longest prefix with it, by binary
search; then it climbs all trees at once, one bit less at a time, until the
ranges that it has reached hold enough candidates, which are compared exactly.

The index is dealt into shards of bounded size by a hash of the id, so groups
of equal or close vectors spread over all of them, and every shard answers for
all queries; the answers of the shards are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.tables import saved, table

SHARD_VECTORS = 8192
QUERY_BLOCK = 8192
TREES = 16
BITS = 32


class PrefixForest:
    """Sorted hash strings of some vectors, one array a tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 1) -> None:
        # one more component gives all vectors the same length, so that a small angle means a large inner product
        norm = (vectors**2).sum(axis=1)
        self.vectors = vectors
        self.bits = bits
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * bits))
        codes = self._codes(np.column_stack([vectors, np.sqrt(np.maximum(norm.max(initial=0) - norm, 0))]))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, rows: np.ndarray) -> np.ndarray:
        signs = (rows @ self.planes > 0).reshape(len(rows), -1, self.bits)
        return (signs @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))).T

    def candidates(self, queries: np.ndarray, enough: int) -> list[np.ndarray]:
        """Vectors that share the longest prefixes with each query, at least ``enough`` where there are."""
        length = np.sqrt((queries**2).sum(axis=1, keepdims=True))
        codes = self._codes(np.column_stack([queries / np.maximum(length, 1e-300), np.zeros(len(queries))]))
        low = np.zeros(codes.shape, np.int64)
        high = np.full(codes.shape, self.codes.shape[1])
        climbing = np.ones(codes.shape[1], bool)
        for level in range(self.bits):
            rest = (1 << level) - 1
            at = np.flatnonzero(climbing)
            if not len(at):
                break
            for t in range(len(codes)):
                low[t, at] = np.searchsorted(self.codes[t], codes[t, at] & ~rest)
                high[t, at] = np.searchsorted(self.codes[t], codes[t, at] | rest, side="right")
            climbing[at] = (high[:, at] - low[:, at]).sum(axis=0) < enough
        low[:, climbing], high[:, climbing] = 0, self.codes.shape[1]
        return [
            np.unique(np.concatenate([o[a:b] for o, a, b in zip(self.order, low[:, i], high[:, i], strict=True)]))
            for i in range(codes.shape[1])
        ]


def _search(rows: pd.DataFrame, k: int, enough: int) -> pd.DataFrame:
    asks = rows["asks"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    vectors = np.array(rows["embedding"].tolist(), np.float64).reshape(len(rows), -1)
    index, own = vectors[~asks], ids[~asks]
    found = []
    if len(index) and asks.any():
        forest = PrefixForest(index)
        for query, vector, near in zip(ids[asks], vectors[asks], forest.candidates(vectors[asks], enough), strict=True):
            near = near[own[near] != query]
            score = (index[near] * vector).sum(axis=1)
            if len(near) > k:  # all that tie with the last place stay until ids decide
                kept = score >= np.partition(score, -k)[-k]
                near, score = near[kept], score[kept]
            best = np.lexsort((own[near], -score))[:k]
            found.append((np.full(len(best), query), own[near[best]], score[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, enough: int = 6000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, for each row that ``is_query`` marks.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id, and a row is never its own neighbour.  ``enough`` is how many
    candidates, counted over all trees, a query collects in a shard.  Null and
    zero vectors and those with null or non-finite components take no part, and
    only vectors of the same length are compared.  Fewer than ``k`` other rows
    give fewer neighbours.
    """
    limit = 1.7976931348623157e308
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) <= limit)) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable)
    rows = rows.withColumn("length", F.size("embedding"))
    count = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-count[0] // SHARD_VECTORS) or 1, -(-count[1] // QUERY_BLOCK) or 1
    code = F.xxhash64("vec_id")
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (shards, blocks)]
    own = ["vec_id", "embedding"]
    index = rows.select("length", F.pmod(code, F.lit(shards)).alias("shard"), every[1].alias("block"), *own, F.lit(False).alias("asks"))
    queries = rows.where("asks").select("length", every[0].alias("shard"), F.pmod(code, F.lit(blocks)).alias("block"), *own, "asks")
    groups = index.union(queries).repartition(max(shards * blocks, 1), "length", "shard", "block")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return _search(rows, k, enough)

    found = groups.groupBy("length", "shard", "block").applyInPandas(search, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return saved(found, "neighbours").withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(table(spark, folder, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)
