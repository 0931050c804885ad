"""Nearest vectors by inner product, with stable projections and a kd-tree.

One more coordinate makes all vectors equally long, which turns the largest
inner product into the smallest distance. Vectors are projected to ``DIMENSIONS``
random directions; by 2-stability a projected distance, squared and divided by
the true one, follows a chi-square distribution. A kd-tree over the projections
gives a query its leaves in order of distance. Their vectors are verified with
full inner products until the test holds: a vector closer than the k-th best so
far would, with probability ``CONFIDENCE``, have been met by now.

The vectors lie in blocks with a tree each; every block of queries meets every
block of vectors, and the best of all blocks are merged. Of equal vectors only
the k + 1 with the smallest identifiers can be among anyone's k nearest, so a
vector with any number of copies stays small.

Defined cases: vectors that are null, zero, of another length than most, or hold
a null or non-finite number take no part; ties go to the smaller identifier; a
query with fewer than k candidates gets them all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from georisk.llm.common import read_table, saved
from georisk.session import ship_package

DIMENSIONS = 8
CONFIDENCE = 0.98
LEAF = 64
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 4_096
SEED = 5


def within(ratio: np.ndarray) -> np.ndarray:
    """The chi-square distribution function with DIMENSIONS (an even number) degrees of freedom."""
    half = np.minimum(ratio / 2, 700.0)
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(DIMENSIONS // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """The leaves of a kd-tree: cut at the median of the widest side until at most LEAF points are left."""
    open_, leaves = [np.arange(len(points))], []
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
        else:
            side = np.ptp(points[rows], axis=0).argmax()
            rows = rows[np.argpartition(points[rows, side], len(rows) // 2)]
            open_ += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    return leaves


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                     k: int, longest: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of queries, vec_id, score) of the k nearest vectors of one block for each query."""
    width = vectors.shape[1]
    scaled = queries * (longest / np.linalg.norm(queries, axis=1))[:, None]
    missing = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    turn = np.random.default_rng(SEED).standard_normal((width + 1, DIMENSIONS))
    points, places = vectors @ turn[:width] + missing[:, None] * turn[width], scaled @ turn[:width]
    leaves = kd_leaves(points)
    bound = np.empty((len(queries), len(leaves)))
    for i, rows in enumerate(leaves):
        low, high = points[rows].min(axis=0), points[rows].max(axis=0)
        bound[:, i] = (np.maximum(np.maximum(low - places, places - high), 0) ** 2).sum(axis=1)
    order = np.argsort(bound, axis=1)
    keep = min(2 * k + 2, len(vectors))  # room for the copies of the last one
    best = np.full((len(queries), keep), -np.inf)
    who = np.zeros((len(queries), keep), np.int64)
    active, done, step = np.arange(len(queries)), 0, 4
    while len(active) and done < len(leaves):
        visits = order[active, done:done + step]
        scores = np.full((len(active), visits.shape[1], LEAF), -np.inf)
        rows_of = np.zeros(scores.shape, np.int64)
        sorted_ = np.argsort(visits, axis=None, kind="stable")
        cuts = np.searchsorted(visits.ravel()[sorted_], np.arange(len(leaves) + 1))
        for leaf in np.flatnonzero(np.diff(cuts)):
            q, at = np.unravel_index(sorted_[cuts[leaf]:cuts[leaf + 1]], visits.shape)
            rows = leaves[leaf]
            scores[q, at, :len(rows)] = scaled[active[q]] @ vectors[rows].T
            rows_of[q, at, :len(rows)] = rows
        scores = np.concatenate([best[active], scores.reshape(len(active), -1)], axis=1)
        rows_of = np.concatenate([who[active], rows_of.reshape(len(active), -1)], axis=1)
        top = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
        best[active] = np.take_along_axis(scores, top, axis=1)
        who[active] = np.take_along_axis(rows_of, top, axis=1)
        done += step
        step *= 2
        if done < len(leaves):
            # One more than k, as the query itself may be among them.
            last = -np.partition(-best[active], min(k, keep - 1), axis=1)[:, min(k, keep - 1)]
            distance = np.maximum(2 * longest ** 2 - 2 * last, 1e-12)
            ahead = bound[active, order[active, done]]
            active = active[within(ahead / distance) < CONFIDENCE]
    # Scores anew, each summed in the same order, so that equal vectors tie.
    q, at = np.nonzero(np.isfinite(best))
    rows = who[q, at]
    exact = (queries[q] * vectors[rows]).sum(axis=1)
    other = ids[rows] != query_ids[q]
    q, found, exact = q[other], ids[rows[other]], exact[other]
    by = np.lexsort((found, -exact, q))
    q, found, exact = q[by], found[by], exact[by]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], found[place < k], exact[place < k]


def _matrix(rows: pa.Table) -> np.ndarray:
    flat = rows["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(rows.num_rows, -1).astype(np.float64)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the rows that ``is_query`` holds for, from rows of (vec_id, embedding)."""
    ship_package(vectors.sparkSession)
    usable = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = saved(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), is_query.alias("asks"))
                 .where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))))
    width = rows.agg(F.mode(F.size("v"))).first()[0]
    rows = rows.where(F.size("v") == F.lit(width))
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    longest, n, asking = rows.agg(F.sqrt(F.max(square)), F.count("*"), F.count_if("asks")).first()
    blocks, turns = max(1, math.ceil(n / VECTOR_BLOCK)), max(1, math.ceil(asking / QUERY_BLOCK))
    copy = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    held = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1) \
        .select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every(turns).alias("turn"))
    asks = rows.where("asks") \
        .select("vec_id", "v", every(blocks).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(turns)).cast("int").alias("turn"))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not block.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        query_ids = asked["vec_id"].to_numpy()
        q, found, score = nearest_in_block(_matrix(asked), query_ids, _matrix(block), block["vec_id"].to_numpy(), k, longest)
        return pa.table([query_ids[q], found, score], names=names)

    met = asks.groupBy("block", "turn").cogroup(held.groupBy("block", "turn")) \
        .applyInArrow(search, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
