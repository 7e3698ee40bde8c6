"""Exact nearest neighbours by inner product, with a pivot table that rules out
candidates.

Vectors are rounded to integers, so scores are exact.  Their distances to a few
dozen pivots are computed once.  By the triangle inequality, the largest
difference of two vectors' distances to a pivot is at most their distance,
which bounds their inner product from above.  Candidates are evaluated in the
order of that bound until no remaining one can reach the k-th score.

Queries and candidates meet in blocks: each vector is sent once to every block
row or column, and each task holds one block of either, whatever the table's
size.  Every block gives its k best per query, of which the k best remain.

Defined cases: vectors that are null, hold a null or a non-finite component,
have no id, or differ in length from the most common one take no part; equal
scores are ordered by the smaller id; a query never meets rows of its own id;
fewer than k candidates are all returned; rows that repeat an id are all
candidates, but one query, with the smallest of their vectors.  Scores are exact while they stay below 2**53."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.text import staged
from railyard.session import ship_package

PIVOTS = 24
BLOCK_QUERIES = 1_000
BLOCK_CANDIDATES = 20_000
SCALE = 64


def quantised(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """id and floor(64 * x) of every component, for the vectors that take part."""
    parts = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.col(key).isNotNull() & F.coalesce((F.size(vector) > 0) & finite, F.lit(False))
    usable = vectors.where(good)
    size = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size(vector) == (size[0] if size else 0)).select(F.col(key).cast("long").alias("id"), parts.alias("v"))


def _block_best(
    ids: np.ndarray, table: np.ndarray, norms: np.ndarray, far: np.ndarray, q_id: int, q: np.ndarray, q_far: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The k best candidates of one query in one block: their ids and scores."""
    apart = np.abs(far - q_far[:, None]).max(axis=0)
    bound = (norms + (q @ q) - np.square(np.maximum(apart - 1e-3, 0))) / 2
    bound[ids == q_id] = -np.inf
    todo = np.arange(len(ids))
    best_ids, best = np.empty(0, np.int64), np.empty(0)
    step = max(16 * k, 512)
    while len(todo):
        if len(todo) > step:  # the highest bounds first
            cut = np.argpartition(-bound[todo], step)
            now, todo = todo[cut[:step]], todo[cut[step:]]
        else:
            now, todo = todo, todo[:0]
        now = now[np.isfinite(bound[now])]
        ids_now = np.r_[best_ids, ids[now]]
        # Most of a block at once is quicker than picking its rows.
        scores = table[now] @ q if 4 * len(now) < len(ids) else (table @ q)[now]
        scores = np.r_[best, scores]
        top = np.lexsort((ids_now, -scores))[:k] if len(scores) <= 4 * step else _top(ids_now, scores, k)
        best_ids, best = ids_now[top], scores[top]
        if len(best) == k:
            todo = todo[bound[todo] >= best[-1]]
            step = max(len(todo), 1)  # all that can still matter
    return best_ids, best


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    among = np.flatnonzero(scores >= least)
    return among[np.lexsort((ids[among], -scores[among]))[:k]]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = PIVOTS) -> DataFrame:
    """The k best candidates of every query: query_id, rank, vec_id and score.

    vectors, queries: id and v, as quantised() gives them."""
    queries = queries.groupBy("id").agg(F.min("v").alias("v"))
    schema = "query_id long, vec_id long, score double"
    # Pivots: a fixed number of vectors, spread by hash.
    chosen = vectors.orderBy(F.xxhash64("v"), "id").limit(pivots).collect()
    pivot = np.array([r["v"] for r in chosen], dtype=np.float64)
    rows = -(-queries.count() // BLOCK_QUERIES) or 1
    columns = -(-vectors.count() // BLOCK_CANDIDATES) or 1

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        # The block is fixed before the row is copied to the other side's blocks.
        block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(own_blocks)).cast("int")
        placed = side.withColumn(own, block)
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    def matrix(v: pd.Series) -> np.ndarray:
        return np.stack(v.to_numpy()).astype(np.float64)

    def distances(m: np.ndarray) -> np.ndarray:
        square = np.square(m).sum(1) + np.square(pivot).sum(1)[:, None] - 2 * (pivot @ m.T)
        return np.sqrt(np.maximum(square, 0))

    def meet(_: tuple, ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, np.ndarray, np.ndarray]] = []
        if len(ours) and len(theirs):
            m, q = matrix(theirs["v"]), matrix(ours["v"])
            far, q_far = distances(m), distances(q)
            # Whole numbers this small stay exact in single precision.
            exact = np.float32 if max(np.square(m).sum(1).max(), np.square(q).sum(1).max()) < 2**23 else np.float64
            table, norms = m.astype(exact), np.square(m).sum(1).astype(exact)
            ids, q_ids = theirs["id"].to_numpy(), ours["id"].to_numpy()
            far, q_far, q = far.astype(exact), q_far.astype(exact), q.astype(exact)
            out = [(i, *_block_best(ids, table, norms, far, i, q[n], q_far[:, n], k)) for n, i in enumerate(q_ids)]
        return pd.DataFrame(
            {
                "query_id": np.repeat([x[0] for x in out], [len(x[1]) for x in out]).astype("int64"),
                "vec_id": np.concatenate([x[1] for x in out] or [[]]).astype("int64"),
                "score": np.concatenate([x[2] for x in out] or [[]]).astype("float64"),
            }
        )

    ship_package(vectors.sparkSession)
    asked = dealt(queries, "row", rows, "column", columns).groupBy("row", "column")
    held = dealt(vectors, "column", columns, "row", rows).groupBy("row", "column")
    found = asked.cogroup(held).applyInPandas(meet, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
    )


def nearest_to_every_twentieth(vectors: DataFrame, k: int = 20) -> DataFrame:
    """Neighbours of the vectors whose id is divisible by 20, among all."""
    table = staged(quantised(vectors), "vectors")
    return nearest(table, table.where(F.col("id") % 20 == 0), k)
