"""Helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables at or under this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the side; larger sides shuffle.

    Use on dimension tables whose plan is cheap to evaluate twice (a stored
    table, a small lookup file, or one persisted by dimension())."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def dimension(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Persist a small derived dimension, check its size once, and return it
    with a broadcast hint when it is within the limit.

    The persisted copy is recomputed from its lineage if an executor holding
    it is lost."""
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(kept) if kept.limit(max_rows + 1).count() <= max_rows else kept


def follow_links(starts: DataFrame, links: DataFrame, place: str) -> DataFrame:
    """The starts and every place reached from them.

    starts: key columns and place; links: the same columns and _next, the one
    place that follows in the same key.  From the places known so far, links that
    skip as many places lead to as many more; the links are then joined with
    themselves to skip twice as many.  A chain of n places takes log2(n) steps."""
    keys = [c for c in starts.columns if c != place]
    links = links.checkpoint()
    while not links.isEmpty():
        reached = starts.join(links, [*keys, place]).select(*keys, F.col("_next").alias(place))
        starts = starts.union(reached).checkpoint()
        onward = links.select(*keys, F.col(place).alias("_next"), F.col("_next").alias("_after"))
        links = links.join(onward, [*keys, "_next"]).select(*keys, place, F.col("_after").alias("_next")).checkpoint()
    return starts


def rank_worst_first(df: DataFrame, value: str, out: str, partition_by: list[str] | None = None) -> DataFrame:
    """rank() over the value, largest first, ties equal with gaps after them."""
    from pyspark.sql import Window

    w = Window.orderBy(F.desc(value))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.desc(value))
    return df.withColumn(out, F.rank().over(w).cast("int"))
