"""Exact nearest neighbours by inner product with the threshold algorithm.

Vectors are dealt into blocks of bounded size. In each block every dimension has its
rows in order of value. A query reads all lists in step from their best end, scores the
rows it meets in full, and stops once the best score that an unmet row could still have
is below its k-th result. The best rows of the blocks are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block, on either side.
BLOCK_ROWS = 4096
#: Entries that the first round reads from each list; every round doubles the depth.
FIRST_DEPTH = 16

RESULT = "query_id long, vec_id long, score long"


def quantized(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null for vectors that are null or empty or
    hold a null or non-finite component."""
    x = F.transform(vector, lambda v: v.cast("double"))
    fit = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(fit, F.transform(x, lambda v: F.floor(v * scale)))


def threshold_top(vectors: np.ndarray, ids: np.ndarray, order: np.ndarray, query: np.ndarray, own: int,
                  k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Row numbers and scores of the `k` best rows for one query, and how many were scored.

    `order` lists the rows of each dimension by ascending value. Ties go to smaller ids.
    """
    n = len(ids)
    use = np.flatnonzero(query)
    up = query[use] > 0
    seen = ids == own
    best, scores, scored, depth, start = np.empty(0, np.int64), np.empty(0, np.int64), 0, min(FIRST_DEPTH, n), 0
    while True:
        met = np.zeros(n, bool)
        if len(use):
            met[order[n - depth:n - start, use[up]].ravel()] = True
            met[order[start:depth, use[~up]].ravel()] = True
        else:  # a zero query scores every row alike
            met[:], depth = True, n
        fresh = np.flatnonzero(met & ~seen)
        seen |= met
        scored += len(fresh)
        best = np.concatenate([best, fresh])
        scores = np.concatenate([scores, vectors[fresh] @ query])
        top = np.lexsort((ids[best], -scores))[:k]
        best, scores = best[top], scores[top]
        if depth == n:
            return best, scores, scored
        last = np.where(up, order[n - depth, use], order[depth - 1, use])
        if len(best) == k and int(vectors[last, use] @ query[use]) < scores[-1]:
            return best, scores, scored
        start, depth = depth, min(2 * depth, n)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The `k` best rows of `vectors` for each row of `queries`: query_id, rank, vec_id, score.

    Both tables have `vec_id` and `vector`, an array of integers as `quantized` makes it.
    Rows without id or vector take no part. A query meets every row of another id whose
    vector is as long as its own; repeated rows each count. Queries with fewer than `k`
    such rows return all of them. Ties go to the smaller id. Scores are 64-bit integers.
    """
    def dealt(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        df = df.filter("vec_id is not null and vector is not null").select("vec_id", "vector")
        blocks = max(1, -(-df.count() // BLOCK_ROWS))
        return df.withColumn(name, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int")), blocks

    asked, query_blocks = dealt(queries, "q")
    known, known_blocks = dealt(vectors, "b")
    everywhere = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    asked = asked.select("*", F.size("vector").alias("d"), everywhere(known_blocks, "b"))
    known = known.select("*", F.size("vector").alias("d"), everywhere(query_blocks, "q"))

    def search(ask: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        if ask.num_rows and rows.num_rows:
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            v, ids = matrix(rows), rows["vec_id"].to_numpy()
            order = np.argsort(v, axis=0, kind="stable")
            for query, own in zip(matrix(ask), ask["vec_id"].to_pylist()):
                best, scores, _ = threshold_top(v, ids, order, query, own, k)
                found[0] += [own] * len(best)
                found[1] += ids[best].tolist()
                found[2] += scores.tolist()
        return pa.table([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    keys = ("d", "q", "b")
    merged = (asked.groupBy(*keys).cogroup(known.groupBy(*keys)).applyInArrow(search, RESULT)
              .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))))
    return merged.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
