"""Packing of documents into training batches with little padding.

Documents are cut into pieces of at most `max_words` words.  A histogram of
piece lengths over the whole corpus goes to the driver: it has at most
`max_words` rows.  Dynamic programming chooses the bucket boundaries with the
least padding in total, and every bucket's pieces fill batches of a fixed
token budget.

Defined cases: texts that are null, empty or only white space hold nothing to
train on and give no piece; documents longer than `max_words` give several
pieces, which joined give the text again; repeated rows and ids are packed
like any others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.text import SPACE

MAX_WORDS = 2048
BUCKETS = 16
TOKEN_BUDGET = 16_384
# Batches of a bucket are formed in shards of about this many pieces.
SHARD_PIECES = 20_000


def cut(docs: DataFrame, key: str = "doc_id", text: str = "text", max_words: int = MAX_WORDS) -> DataFrame:
    """One row per piece: key, piece from 0, n_words and the piece's text.

    Every word keeps the white space after it, and the first one also what is
    before it, so no character is lost."""
    words = F.regexp_extract_all(
        F.coalesce(F.col(text), F.lit("")), F.lit(rf"(?:^[{SPACE}]++)?[^{SPACE}]++[{SPACE}]*+"), F.lit(0)
    )
    parts = docs.select(F.col(key), words.alias("words"))
    last = F.floor((F.size("words") - 1) / max_words).cast("int")
    pieces = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(
            i.alias("piece"),
            F.least(F.lit(max_words), F.size("words") - i * max_words).alias("n_words"),
            F.array_join(F.slice(F.col("words"), i * max_words + 1, max_words), "").alias("text"),
        ),
    )
    return parts.where(F.size("words") > 0).select(key, F.inline(pieces))


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most `buckets` buckets with the least padding when
    every item is padded to its bucket's upper length."""
    order = np.argsort(lengths)
    lengths, counts = lengths[order].astype(np.float64), counts[order].astype(np.float64)
    n = len(lengths)
    if not n:
        return []
    items = np.r_[0.0, np.cumsum(counts)]
    best = np.r_[0.0, np.full(n, np.inf)]  # least padded size of the first i lengths
    cuts = []
    for _ in range(min(buckets, n)):
        now, cut_at = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        for i in range(1, n + 1):
            padded = best[:i] + lengths[i - 1] * (items[i] - items[:i])
            cut_at[i] = padded.argmin()
            now[i] = padded[cut_at[i]]
        best = now
        cuts.append(cut_at)
    ends, i = [], n
    for cut_at in reversed(cuts):
        ends.append(int(lengths[i - 1]))
        i = cut_at[i]
    return sorted(ends)


def pack(
    docs: DataFrame, key: str = "doc_id", text: str = "text", max_words: int = MAX_WORDS, buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """One row per piece: key, piece, n_words, bucket_words (what it is padded
    to), shard and batch, which with bucket_words name its batch, place (from
    1) in the batch, and the piece's text.

    Batches are full but for the last one of each shard.  Shards keep a bucket
    that holds most of the corpus from being one task's work; they are dealt by
    row, so repeated keys do not gather."""
    pieces = cut(docs, key, text, max_words)
    histogram = pieces.groupBy("n_words").count().collect()  # at most max_words rows
    lengths, counts = (np.array([r[c] for r in histogram], dtype=np.int64) for c in ("n_words", "count"))
    ends = best_boundaries(lengths, counts, buckets)
    bucket, shards, low = F.lit(max_words), F.lit(1), 0
    for end in ends:
        held = int(counts[(lengths > low) & (lengths <= end)].sum())
        within = (F.col("n_words") > low) & (F.col("n_words") <= end)
        bucket = F.when(within, end).otherwise(bucket)
        shards = F.when(within, -(-held // SHARD_PIECES)).otherwise(shards)
        low = end
    placed = pieces.withColumns(
        {"bucket_words": bucket, "shard": F.pmod(F.xxhash64(F.monotonically_increasing_id()), shards).cast("int")}
    )
    rank = F.row_number().over(Window.partitionBy("bucket_words", "shard").orderBy(key, "piece")) - 1
    size = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("bucket_words"))).cast("int")
    return (
        placed.withColumn("rank", rank)
        .withColumns({"batch": F.floor(F.col("rank") / size).cast("int"), "place": (F.col("rank") % size + 1).cast("int")})
        .select(key, "piece", "n_words", "bucket_words", "shard", "batch", "place", "text")
    )
