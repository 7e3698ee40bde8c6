"""Credentials in texts, told apart from published examples by who else has
them.

Patterns propose candidates.  The hash of every candidate is then counted over
the whole corpus by distinct owners and repositories.  A value that more than a
few owners hold, or that many repositories hold even if one owner has them all,
is a copied example; any other looks live.  Copies of one text count as one
repository, so copying a document doesn't make its credentials examples.  Every
candidate is reported with that verdict.

Defined cases: a null text is empty; a null owner or repository counts as one
of its own; repeated rows count once towards a value's owners and are each
reported; documents without candidates get zero counts and an empty list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.text import matches, span_list, staged

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++"""
ASSIGNED_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS_KEY = r"AKIA[A-Z0-9]++"
LONG_HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
# Issued with a fixed prefix, or mixing cases and digits at length.
KEY_LIKE = (
    r"(?<![A-Za-z0-9+/_=-])(?:gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{10,}+|eyJ[A-Za-z0-9_-]{10,}+"
    r"|(?=[A-Za-z+/_=-]{0,64}[0-9])(?=[^A-Z\s]{0,64}[A-Z])(?=[^a-z\s]{0,64}[a-z])[A-Za-z0-9+/_=-]{32,}+)"
)
BASE = ("assign", "access", "hex")
# A live value has at most so many owners, and repositories with different texts.
MAX_OWNERS = 2
MAX_REPOSITORIES = 10


def _candidates(text: Column) -> Column:
    """array<struct<start, order, kind, end, value>>, sorted by position."""

    def kind(order: int, name: str, found: Column, value=lambda m: m["value"]) -> Column:
        return F.transform(
            found,
            lambda m: F.struct(
                m["start"].alias("start"), F.lit(order).alias("order"), F.lit(name).alias("kind"), m["end"].alias("end"),
                F.sha2(value(m), 256).alias("value"),
            ),
        )

    held = lambda m: F.regexp_extract(m["value"], ASSIGNED_VALUE, 1)
    return F.sort_array(
        F.concat(
            kind(0, "assign", F.filter(matches(text, ASSIGNED), lambda m: F.length(held(m)) >= 6), held),
            kind(1, "access", F.filter(matches(text, ACCESS_KEY), lambda m: F.length(m["value"]) >= 20)),
            kind(2, "hex", matches(text, LONG_HEX)),
            kind(3, "key", matches(text, KEY_LIKE)),
        )
    )


def ownership(candidates: DataFrame) -> DataFrame:
    """Per value hash, its distinct owners, and its distinct repositories
    without those that only repeat another one's text.

    Distinct counts first reduce the rows to distinct combinations, so a value
    found everywhere is spread over many tasks until only counts are left."""
    distinct = lambda name: F.count_distinct(F.struct(name))  # a struct, so that null counts too
    return candidates.groupBy("value").agg(
        distinct("owner").alias("owners"), F.least(distinct("repository"), distinct("content")).alias("repositories")
    )


def find_secrets(
    docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id", max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """One row per input row: repository, and findings as array<struct<start,
    order, kind, end, owners, repositories, live>> by position."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(owner).alias("owner"), F.col(repository).alias("repository"),
            F.xxhash64(body).alias("content"), _candidates(body).alias("candidates"),
        ),
        "secret-candidates",
    )
    single = found.where(F.size("candidates") > 0).select("row", "owner", "repository", "content", F.inline("candidates"))
    judged = (
        single.join(ownership(single), "value")
        .withColumn("live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "order", "kind", "end", "owners", "repositories", "live"))).alias("findings"))
    )
    none = F.array().cast(judged.schema["findings"].dataType)
    return found.join(judged, "row", "left").select("repository", F.coalesce("findings", none).alias("findings"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Every document's secrets: doc_id, counts per usual form, a digest of
    those spans, all spans as text (kind:start:end by start), how many look
    live, and the findings themselves."""
    found = find_secrets(docs).withColumnRenamed("repository", "doc_id")
    of = lambda *kinds: F.filter("findings", lambda f: f["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE],
        F.sha2(span_list(of(*BASE)), 256).alias("base_sha256"), span_list(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda f: f["live"])).cast("long").alias("n_live"), "findings",
    )
