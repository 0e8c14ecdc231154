"""Exact top-k search by inner product with MaxScore over shards of the vectors.

Each component of a vector is a term: a query's component times the largest (or, if it is
negative, smallest) value in a shard bounds what the term can add. Terms are taken by falling
bound. The first ones are essential: their postings are read for all vectors of the shard. The
rest are read only for vectors whose sum so far, plus the bounds of all terms still unread, can
reach the k best found. What remains in the end has exact scores, and the shards' k best are merged.

Queries and vectors meet in blocks of bounded size. Each pair of blocks is one group of a
cogroup, so no task or broadcast holds a whole side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 4096
# Each vector is sent once to every block of queries, so blocks are as large as a task can hold well.
BLOCK_QUERIES = 16_384
TERMS_AT_ONCE = 8
SCALE = 1024

FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and each component x as floor(scale * x). Vectors that are null, empty or hold a
    null or non-finite component are left out, and so are null ids."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.select("vec_id", x.alias("x")).where(F.col("vec_id").isNotNull())
            .where(F.coalesce(finite & (F.size("x") > 0), F.lit(False)))
            .select("vec_id", F.transform("x", lambda v: F.floor(v * scale)).alias("x")))


def best_of_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                  vec_ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of each query's k best in one shard, equal scores by smaller id.
    The vectors lie in the order of their ids."""
    high, low = vectors.max(axis=0), vectors.min(axis=0)
    found = []
    for query, query_id in zip(queries, query_ids):
        bounds = np.maximum(query * high, query * low)
        order = np.argsort(-np.abs(query * (high - low)), kind="stable")
        left = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        alive = np.flatnonzero(vec_ids != query_id)
        sums = np.zeros(len(alive), np.int64)
        least = np.minimum(query * high, query * low)
        sure = np.append(np.cumsum(least[order][::-1])[::-1], 0)
        for start in range(0, len(order), TERMS_AT_ONCE):
            terms = order[start:start + TERMS_AT_ONCE]
            sums += vectors[np.ix_(alive, terms)] @ query[terms]
            after = min(start + TERMS_AT_ONCE, len(order))
            if len(sums) > k:
                # At least k vectors end with this score or more.
                floor = np.partition(sums, -k)[-k] + sure[after]
                stay = sums + left[after] >= floor
                alive, sums = alive[stay], sums[stay]
        best = np.lexsort((alive, -sums))[:k]
        found += [(int(query_id), int(vec_ids[alive[i]]), int(sums[i])) for i in best]
    return found


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """Rows query_id, rank (from 1), vec_id and score: for each query its k highest inner
    products of whole-number components among all vectors but itself, or all if there are fewer.

    Equal scores are ordered by smaller vec_id. Vectors of another length than the query are no
    candidates. Both tables have vec_id and embedding, other columns are not read. Ids are
    distinct; invalid vectors take no part (see whole_numbers).
    """
    asked, given = whole_numbers(queries, scale), whole_numbers(vectors, scale)
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (rows.withColumn("n", F.size("x"))
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            right = right.sort_values("vec_id")
            found = best_of_shard(np.stack(left["x"]), left["vec_id"].to_numpy(),
                                  np.stack(right["x"]), right["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    keys = ["n", "block", "shard"]
    found = (dealt(asked, "block", blocks, "shard", shards).groupBy(*keys)
             .cogroup(dealt(given, "shard", shards, "block", blocks).groupBy(*keys))
             .applyInPandas(search, FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
