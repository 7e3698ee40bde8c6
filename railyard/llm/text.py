"""Column helpers shared by the corpus operators: words, regex matches with
their positions, and tables staged in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.session import checkpoint_dir

# White space is the space and U+0009 to U+000D; a word is a run of anything else.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as Parquet to a fresh folder under the cluster's shared
    checkpoint folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs only the running tasks.  The files stay until the
    checkpoint folder is cleared."""
    path = f"{checkpoint_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def matches(text: Column, pattern: str) -> Column:
    """Non-overlapping matches, leftmost first, as array<struct<start, end,
    value>>: positions in code points, the end exclusive.

    The text is split at the matches, and the lengths of gaps and matches add
    up to the positions."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda p: p["hit"].isNotNull())
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda s: s["spans"])
    return F.when(F.size(hits) > 0, placed).otherwise(none)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined in the order given."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
