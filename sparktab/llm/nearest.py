"""Exact top-k search by inner product, with bounds from segment statistics.

For a segment of ``l`` components with means m, n and deviations s, t, the
squared distance of two vectors is at least ``l * ((m - n)**2 + (s - t)**2)``,
and so their inner product at most ``l * (m * n + s * t)``.  Bounds from few
long segments rule most vectors out; finer segments rule out more; exact
products are computed for those that are left.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (1, 4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that the product of two rows bounds the inner product."""
    cuts = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    parts = [vectors[:, a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    if not parts:  # vectors without components: every product is 0
        return np.zeros((len(vectors), 1))
    return np.stack([f(p, axis=1) * math.sqrt(p.shape[1]) for p in parts for f in (np.mean, np.std)], axis=1)


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best vectors of one block: query rows, vector rows, scores. A query doesn't meet its own id."""
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS if s <= max(1, vectors.shape[1])]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for first in range(0, len(queries), 128):
        q = queries[first:first + 128]
        alive = query_ids[first:first + 128, None] != ids[None, :]
        least = np.full(len(q), -np.inf)
        for own, other in levels:
            bound = np.where(alive, own[first:first + 128] @ other.T, -np.inf)
            if alive.shape[1] > k:  # exact scores of the k most promising: the k-th best can't be below their least
                likely = np.argpartition(bound, -k, axis=1)[:, -k:]
                exact = np.einsum("qd,qkd->qk", q, vectors[likely])
                exact[~np.take_along_axis(alive, likely, axis=1)] = -np.inf
                least = np.maximum(least, exact.min(axis=1))
            slack = 1e-9 * (1 + np.abs(bound))  # rounding of the statistics
            alive &= bound + np.where(np.isfinite(slack), slack, 0) >= least[:, None]
        if alive.mean() > 0.05:  # many are left: one matrix product is faster than picking pairs
            rows, at = np.nonzero(alive)
            scores = (q @ vectors.T)[rows, at]
        else:
            rows, at = np.nonzero(alive)
            scores = np.einsum("nd,nd->n", q[rows], vectors[at])
        order = np.lexsort((ids[at], -scores, rows))
        rows, at, scores = rows[order], at[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows, "left")
        best = place < k
        found.append((rows[best] + first, at[best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block; of rows that repeat an id, the one whose vector sorts first."""
    if not len(table):
        return np.zeros(0, np.int64), np.zeros((0, 1))
    lists = table.column("vector").combine_chunks()
    ids = table.column("id").to_numpy()
    vectors = lists.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.concatenate(([True], ids[order][1:] != ids[order][:-1]))]
        ids, vectors = ids[order], vectors[order]
    return ids, vectors


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "id", vector_col: str = "vector",
          block_rows: int = 8192, query_rows: int = 1024) -> DataFrame:
    """(query_id, rank, id, score) of each query's ``k`` highest inner products over all other vectors.

    Vectors hold whole numbers whose inner products stay below 2**53, so
    scores are exact; ties go to the smaller id.  A query is compared with
    vectors of its own length only; null ids and null vectors take no part.
    Both sides are dealt into blocks by a hash of the id, and every pair of
    blocks is one group: memory is bounded whatever the number of queries.
    """
    spark = vectors.sparkSession
    rows, asked = vectors.count(), queries.count()
    across = max(math.ceil(rows / block_rows), int(spark.conf.get("spark.sql.shuffle.partitions")))
    down = max(1, math.ceil(asked / query_rows))

    def dealt(df: DataFrame, own: int, other: int, is_query: bool) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .dropna().select("id", "vector", F.lit(is_query).alias("is_query"), F.size("vector").alias("length"),
                                 F.pmod(F.xxhash64("id"), F.lit(own)).alias("own"), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("other")))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("is_query").combine_chunks()
        query_ids, wanted = _matrix(table.filter(asks))
        ids, block = _matrix(table.filter(pa.compute.invert(asks)))
        of, at, scores = block_top_k(wanted, query_ids, block, ids, k) if len(ids) and len(query_ids) else (np.zeros(0, int),) * 3
        return pa.table({"query_id": query_ids[of], "id": ids[at], "score": scores.astype(np.int64)})

    cells = (dealt(vectors, across, down, False).withColumn("cell", F.col("own") * down + F.col("other"))
             .union(dealt(queries, down, across, True).withColumn("cell", F.col("other") * down + F.col("own"))))
    best = cells.groupBy("cell", "length").applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
