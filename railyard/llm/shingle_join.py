"""Documents that share most of their word n-grams, and the groups they form.

A document's set holds its distinct 5-word shingles.  Two sets link when their
Jaccard similarity reaches a limit.  Links are found by parity sketches:

1.  Every shingle's hash is XORed into one block of a sketch.  A block differs
    between two sets only if one of the shingles they do not share fell into
    it, so the number of differing blocks never exceeds the size of their
    symmetric difference, which a similarity and the sizes bound.
2.  By the pigeonhole principle, similar sets then agree in many blocks.  Sets
    of similar size (a band, and the next one up) are joined on equal blocks.
    Only blocks that got two or more shingles are used: one shingle that
    thousands of texts share does not bring them together.
3.  Every candidate is checked against the sets themselves.

Large sets put a fixed share of their shingles, chosen by hash, into the
sketch, and small sets fill several sketches, so that a document has about 64
blocks per band.  Two sets exactly at the limit agree in 17 or more blocks on
average and miss each other with a probability of about 1e-9; that falls
quickly with higher similarity.

Copies count as one set throughout.  Within a block's group, every set is first
compared with the group's first one and the one before it, and then, if it is
still apart, with one of the group's largest component; only sets that remain
unconnected after that are compared with each other.  A large group of
near copies therefore costs about two comparisons per member and block, not one
per pair.

Defined cases: A-Z are lower-cased; a text with fewer than five words has one
shingle, the whole sequence; null, empty and white-space texts have an empty
set and link with nothing.  Rows without an id take part in groups but do not
name them.  Rows that repeat an id are each judged by their own text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.components import connected
from railyard.llm.text import staged
from railyard.session import ship_package

WORDS = 5
PERCENT = 75
BLOCKS = 64
# Sets of 2**FULL_BAND shingles and more are thinned out to that size or twice it.
FULL_BAND = 7
# 64-bit words in the sketch that decides which sets of a block are compared.
WIDE = 16

MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: equal in, equal out; otherwise as good as random."""
    x = (x ^ (x >> np.uint64(30))) * MIX[1]
    x = (x ^ (x >> np.uint64(27))) * MIX[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    # Bytes split at the ASCII white space and lower-case A-Z only.
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        found = _mixed(found * MIX[0] + hashes[i : len(words) - width + 1 + i])
    return np.unique(found)


def bands(size: int) -> list[int]:
    """A set's own band and, if its largest partner may be in the next, that."""
    own, up = size.bit_length() - 1, (size * 100 // PERCENT).bit_length() - 1
    return [own] if own == up else [own, up]


def blocks(found: np.ndarray, band: int) -> np.ndarray:
    """The sketch of a set in a band: a key per block of two shingles or more."""
    if band >= FULL_BAND:
        kept = found[found & np.uint64((1 << (band - FULL_BAND)) - 1) == 0]
        place = (kept >> np.uint64(40)) % np.uint64(BLOCKS)
    else:
        copies = 1 << (FULL_BAND - band)
        seeds = np.repeat(np.arange(copies, dtype=np.uint64), len(found))
        kept = np.tile(found, copies)
        each = np.uint64(BLOCKS // copies)
        place = seeds * each + (_mixed(kept + seeds * MIX[0]) >> np.uint64(40)) % each
    if not len(kept):
        return kept
    order = np.argsort(place, kind="stable")
    kept, place = kept[order], place[order]
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    filled = np.diff(np.r_[starts, len(place)]) > 1
    parity = np.bitwise_xor.reduceat(kept, starts)[filled]
    return _mixed(parity + (place[starts[filled]] + np.uint64(band * BLOCKS + 1)) * MIX[0])


def parity_bits(found: np.ndarray, words: int) -> np.ndarray:
    """A sketch of 64 * words bits, each the parity of the shingles in its
    place.  The Hamming distance of two sketches never exceeds the size of the
    sets' symmetric difference."""
    place = (found >> np.uint64(40)) % np.uint64(64 * words)
    odd = (np.bincount(place.astype(np.int64), minlength=64 * words) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.uint64)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def digests(docs: DataFrame, key: str = "doc_id", text: str = "text", sketches: bool = True) -> DataFrame:
    """Per row: id, n (size of its set), a 128-bit digest of the set (high,
    low), and either its sketch (bits, blocks) or a wider one and the set
    itself (wide, shingles)."""
    last = ["bits", "blocks"] if sketches else ["wide", "shingles"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sets = [shingles(t) for t in part.column(1).to_pylist()]
                columns = [
                    part.column(0), pa.array(map(len, sets), pa.int32()),
                    pa.array(_signed(np.array([np.bitwise_xor.reduce(s, initial=np.uint64(0)) for s in sets], np.uint64))),
                    pa.array(_signed(np.array([_mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64))),
                ]
                if sketches:
                    columns.append(pa.array(_signed(np.array([parity_bits(s, 1)[0] for s in sets], np.uint64))))
                    lists = [np.concatenate([blocks(s, b) for b in bands(len(s))]) if len(s) > 2 else s[:0] for s in sets]
                else:
                    columns.append(pa.array([_signed(parity_bits(s, WIDE)) for s in sets], pa.list_(pa.int64())))
                    lists = sets
                columns.append(pa.array([_signed(x) for x in lists], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "high", "low", *last])

    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    tail = "bits long, blocks array<long>" if sketches else "wide array<long>, shingles array<long>"
    return docs.select(key, text).mapInArrow(run, f"id {kind}, n int, high long, low long, {tail}")


def _may_link(n: Column, bits: Column, other_n: Column, other_bits: Column) -> Column:
    """Whether sizes and parity bits allow a link: at the limit s, the
    symmetric difference is at most (1 - s) / (1 + s) of both sizes together."""
    sizes = (100 * n >= PERCENT * other_n) & (100 * other_n >= PERCENT * n)
    return sizes & _near(n, other_n, F.bit_count(bits.bitwiseXOR(other_bits)))


def _near(n: Column, other_n: Column, distance: Column) -> Column:
    return (100 + PERCENT) * distance <= (100 - PERCENT) * (n + other_n)


def _groups(sets: DataFrame) -> DataFrame:
    """Members of every block shared by two sets or more: key, node, n, bits,
    and those of the block's first set and the one before that may link with
    it (near).  One sorted pass, nothing gathered."""
    own = F.struct("node", "n", "bits")
    order = Window.partitionBy("key").orderBy("node")
    first, before = F.col("first"), F.col("before")

    def near(other: Column) -> Column:
        return F.when(_may_link(F.col("n"), F.col("bits"), other["n"], other["bits"]), other["node"])

    return (
        sets.select("node", "n", "bits", F.explode("blocks").alias("key"))
        .withColumns({
            "first": F.first(own).over(order.rowsBetween(Window.unboundedPreceding, 0)),
            "before": F.lag(own).over(order),
            "after": F.lead("node").over(order),
        })
        .where("before is not null or after is not null")
        .select("key", "node", "n", "bits", F.when(before.isNotNull(), F.array_compact(F.array_distinct(F.array(near(first), near(before))))).alias("near"))
    )


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets reach the limit, with all their columns."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    both = F.size(F.array_intersect("a_set", "b_set"))
    total = F.size("a_set") + F.size("b_set") - both
    return joined.where(100 * both >= PERCENT * total).select(pairs.columns)


def _open_blocks(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the blocks that hold several components: key, node, n, bits,
    component, in_largest, and pick, a set of the block's largest component,
    another one for each block."""
    now = groups.select("key", "node", "n", "bits").join(labels, "node")
    pick = F.min(F.struct(F.xxhash64("key", "node").alias("order"), "node", "n", "bits", "component")).alias("pick")
    sizes = now.groupBy("key", "component").agg(F.count("*").alias("size"), pick)
    largest = sizes.groupBy("key").agg(F.max(F.struct("size", "component", "pick"))["pick"].alias("pick"), F.count("*").alias("components"))
    return staged(
        now.join(largest.where("components > 1"), "key")
        .select("key", "node", "n", "bits", "component", (F.col("component") == F.col("pick.component")).alias("in_largest"), "pick"),
        "open-blocks",
    )


def _merged(labels: DataFrame, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The component of every node once those of linked pairs are one (a, b,
    and their components a_part, b_part)."""
    links = _verified(pairs.distinct(), sets).select(F.col("a_part").alias("a"), F.col("b_part").alias("b")).distinct()
    whole = connected(staged(links, "further-links")).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return staged(labels.join(whole, "component", "left").select("node", F.coalesce("whole", "component").alias("component")), "components")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: key, n_shingles, and component_id, the smallest
    key that its links reach."""
    found = staged(digests(docs, key, text), "sketches")
    same = ["n", "high", "low"]
    sets = staged(
        found.where("n > 0").groupBy(*same).agg(F.min("id").alias("id"), F.first("bits").alias("bits"), F.first("blocks").alias("blocks"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-sets",
    )
    groups = staged(_groups(sets), "shared-blocks")
    members = groups.select("node").distinct().join(sets.select("node", "id", *same), "node")
    texts = docs.select(key, text)
    # A set that only rows without an id hold is found among those rows.
    texts = texts.join(members.select(F.col("id").alias(key)).distinct(), key, "left_semi").union(texts.where(F.col(key).isNull()))
    wanted = members.select("node", F.col("id").alias("set_id"), *same)
    shingled = digests(texts, key, text, sketches=False).join(wanted, same)
    shingled = shingled.where(F.col("id").eqNullSafe(F.col("set_id"))).select("node", "wide", "shingles")
    shingled = staged(shingled.dropDuplicates(["node"]), "shingles")

    # Every set meets the first one of each of its blocks and the one before it.
    first = groups.select(F.explode("near").alias("a"), F.col("node").alias("b")).distinct()
    joined = connected(staged(_verified(first, shingled), "first-links"))
    labels = staged(sets.select("node").join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("component")), "components")

    # Sets still apart from their block's largest component meet one of its sets
    # in every block that they are in.
    open_blocks = _open_blocks(groups, labels)
    pick = F.col("pick")
    second = open_blocks.where(~F.col("in_largest") & _may_link(F.col("n"), F.col("bits"), pick["n"], pick["bits"])).select(
        F.col("node").alias("a"), pick["node"].alias("b"), F.col("component").alias("a_part"), pick["component"].alias("b_part")
    )
    labels = _merged(labels, second, shingled)

    # The few sets that share a block but are not connected yet meet each other.
    # At least one of two such sets is outside the block's largest component.
    open_blocks = _open_blocks(open_blocks, labels).join(shingled.select("node", "wide"), "node")
    a, b = open_blocks.where("not in_largest").alias("a"), open_blocks.alias("b")
    apart = (F.col("a.component") != F.col("b.component")) & (F.col("b.in_largest") | (F.col("a.node") < F.col("b.node")))
    distance = sum((F.bit_count(F.col("a.wide")[i].bitwiseXOR(F.col("b.wide")[i])) for i in range(WIDE)), F.lit(0))
    near = _may_link(F.col("a.n"), F.col("a.bits"), F.col("b.n"), F.col("b.bits")) & _near(F.col("a.n"), F.col("b.n"), distance)
    rest = a.join(b, (F.col("a.key") == F.col("b.key")) & apart & near).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("a.component").alias("a_part"), F.col("b.component").alias("b_part")
    )
    labels = _merged(labels, staged(rest, "open-pairs"), shingled)

    named = sets.select("node", "id", *same).join(labels, "node")
    names = named.groupBy("component").agg(F.min("id").alias("component_id"))
    by_set = named.join(names, "component").select(*same, "component_id")
    return found.select("id", *same).join(by_set, same, "left").select(
        F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row of every group of near duplicates, copies and repeated rows
    included, and every row without words; columns as they are.

    Rows are numbered and written first, so groups don't rest on ids that may
    be null or repeat."""
    rows = staged(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows, "__row", text)
    kept = groups.where("__row = component_id").select("__row")
    return rows.join(kept, "__row", "left_semi").select(docs.columns)
