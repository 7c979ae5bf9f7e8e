"""Exact top-k inner products with block-at-a-time pruning.

Vectors are cut into blocks of consecutive ids. A block keeps the largest and smallest value of each
component, which bound its inner product with any query. A query visits blocks in the order of their
bounds, scores each block as a whole, and stops when no bound left reaches its k-th best score, so
the result is exact.

Queries and vectors are dealt into strips of a fixed number of rows, and each pair of strips is one
group. A task never holds more than two strips, whatever the size of the table, and the best
of each strip are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.llm.tables import read, save

TOP = 5
QUERY_EVERY = 50
STRIP = 4096
BLOCK = 128
_EXACT = 2.0**52  # sums of whole numbers below this are exact in floating point


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors as rows."""
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    values = np.concatenate([np.asarray(c.flatten()) for c in table["v"].chunks]) if len(ids) else np.zeros(0, np.int64)
    return ids, values.reshape(len(ids), -1 if len(ids) else 0)


def _best(queries: pa.Table, vectors: pa.Table, top: int) -> pa.Table:
    (query_ids, q), (ids, v) = _matrix(queries), _matrix(vectors)
    if not len(ids) or not len(query_ids):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
    largest = np.abs(q).max(initial=0).astype(float) * np.abs(v).max(initial=0) * max(1, v.shape[1])
    if largest < _EXACT:
        q, v = q.astype(float), v.astype(float)  # much faster, and still exact
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(v, starts), np.minimum.reduceat(v, starts)
    bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    least = -np.inf if v.dtype == float else np.iinfo(np.int64).min
    scores = np.full((len(q), top), least, dtype=v.dtype)
    found = np.full((len(q), top), np.iinfo(np.int64).max)
    active = np.arange(len(q))
    for turn in range(len(starts)):
        block = visits[active, turn]
        # An equal score still counts: its id may be smaller.
        open_ = (bounds[active, block] >= scores[active, -1]) | (found[active, -1] == np.iinfo(np.int64).max)
        active, block = active[open_], block[open_]
        for b in np.unique(block):
            rows, here = active[block == b], slice(starts[b], starts[b] + BLOCK)
            new = q[rows] @ v[here].T
            new_ids = np.broadcast_to(ids[here], new.shape)
            own = new_ids == query_ids[rows, None]
            both = np.concatenate([scores[rows], np.where(own, least, new)], axis=1)
            both_ids = np.concatenate([found[rows], np.where(own, np.iinfo(np.int64).max, new_ids)], axis=1)
            # ~x reverses the order of whole numbers, also of the smallest.
            order = np.lexsort((both_ids, -both if both.dtype == float else ~both), axis=1)[:, :top]
            scores[rows], found[rows] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)
    real = found != np.iinfo(np.int64).max
    return pa.table({"query_id": pa.array(np.repeat(query_ids, top).reshape(-1, top)[real], pa.int64()),
                     "vec_id": pa.array(found[real], pa.int64()), "score": pa.array(scores[real].astype(np.int64), pa.int64())})


def top_products(vectors: DataFrame, top: int = TOP, query_every: int = QUERY_EVERY) -> DataFrame:
    """``vectors(vec_id, embedding)`` → ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are the rows whose id is divisible by ``query_every``; every other row is a candidate. A
    component x counts as floor(256 x). Equal scores rank by id. Vectors that are null, or hold a null
    or non-finite component, take no part, nor do rows without an id. Vectors meet only those of
    their own length. Of rows that share an id the smallest vector counts.
    """
    whole = (vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
             .where("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))")
             .select(F.col("vec_id").cast("bigint").alias("vec_id"),
                     F.expr("transform(embedding, x -> CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT))").alias("v")))
    whole = save(whole.groupBy("vec_id").agg(F.min("v").alias("v")), "vectors")
    queries = whole.where(F.col("vec_id") % query_every == 0)
    strips, query_strips = (max(1, -(-df.count() // STRIP)) for df in (whole, queries))

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return df.select("vec_id", "v", F.size("v").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))).alias(other)) \
            .groupBy("length", "strip", "query_strip")

    best = dealt(queries, "query_strip", query_strips, "strip", strips).cogroup(
        dealt(whole, "strip", strips, "query_strip", query_strips)).applyInArrow(
        lambda q, v: _best(q, v, top), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products for every fiftieth row of ``embeddings``."""
    return top_products(read(spark, tables_dir, "embeddings"))
