"""Alignment of two tokenizers' tokens over the same texts by diagonal run
skipping.

Each tokenizer's tokens are given by the byte offsets at which they end.  While
the two lists of ends agree at the current shift between them, probes of
doubling length jump over the whole stretch, in which one token stands for one.
Where they differ, the group of tokens up to the next common end is resolved
step by step, and the shift is updated.

The last tokens of a group end together, which links their ids.  How often two
ids are linked in the whole corpus tells which id of one vocabulary stands for
an id of the other.  Of two linked tokens one's bytes end with the other's, so
the number of linked id pairs is bound by the vocabularies, whatever the size
of the corpus; their counts are sent to every task.

Defined cases: a null or empty text, and one that either tokenizer doesn't
give back unchanged, has no tokens; repeated rows give repeated results and
count each time; texts of any length are aligned whole."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.text import staged
from railyard.llm.word_encoding import ByteBpe, Pieces, text_runs
from railyard.session import ship_package


COLUMNS = ("a_ids", "b_ids", "a_ends", "b_ends")
# Text that is encoded at once: two vocabularies take longer for new words, so
# more text than usual shares them.
TEXT_BYTES = 8 << 20


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of a and of b lie before each byte offset at which both
    have a token end.  a and b: ascending ends, the last of both the same."""
    runs: list[int] = []  # of each stretch: tokens of a and b up to its first common end, common ends
    i = k = 0
    size = len(a)
    while i < size:
        start, step = i, 1
        while i + step <= size and a[i : i + step] == b[k : k + step]:
            i += step
            k += step
            step *= 2
        while step > 1:  # the difference lies inside the last probe
            step //= 2
            if i + step <= size and a[i : i + step] == b[k : k + step]:
                i += step
                k += step
        if i > start:
            runs += (start + 1, k - i + start + 1, i - start)
            if i == size:
                break
        x, y = a[i], b[k]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                k += 1
                y = b[k]
        i += 1
        k += 1
        runs += (i, k, 1)
    first_a, first_b, length = np.array(runs, dtype=np.int64).reshape(-1, 3).T
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(first_a, length) + within, np.repeat(first_b, length) + within


class Aligner:
    """Encodes texts with both vocabularies and aligns their tokens."""

    def __init__(self, bytes_path: str, pieces_path: str):
        # Byte-level tokens always give back the text; pieces may not.
        self.a, self.b = ByteBpe(bytes_path), Pieces(pieces_path, lossless=True)
        self.a_sizes, self.b_sizes = self.a.sizes, np.array([len(t) for t in self.b.exact_bytes], dtype=np.int64)

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Of each text: ids of both vocabularies, and the common ends."""
        spaced = [" " + t if t else "" for t in texts]
        for text, a, b in zip(spaced, self.a.encode(spaced), self.b.encode(spaced)):
            a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
            size = len(text.encode("utf-8", "replace"))
            if size and not (len(a) and len(b) and a_ends[-1] == b_ends[-1] == size):
                a, b, a_ends, b_ends = a[:0], b[:0], a_ends[:0], b_ends[:0]
            yield (a, b, *common_ends(a_ends.tolist(), b_ends.tolist()))


@lru_cache(maxsize=1)
def _aligner(bytes_path: str, pieces_path: str) -> Aligner:
    return Aligner(bytes_path, pieces_path)


def _ship(docs: DataFrame, bytes_path: str, pieces_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send both vocabularies to the executors; returns what aligns there the
    texts of batches of doc_id and text."""
    ship_package(docs.sparkSession)
    for path in (bytes_path, pieces_path):
        docs.sparkSession.sparkContext.addFile(path)
    names = [os.path.basename(p) for p in (bytes_path, pieces_path)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*map(SparkFiles.get, names))
        for batch in batches:
            for start, size in text_runs(batch.column(1), TEXT_BYTES):
                found = aligner.align(batch.column(1).slice(start, size).to_pylist())
                for at in range(start, start + size, 128):
                    part = batch.column(0).slice(at, min(128, start + size - at))
                    yield pa.RecordBatch.from_arrays([part, *map(_lists, zip(*islice(found, len(part))))], names=["doc_id", *COLUMNS])

    return align


def align_documents(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Tokens of every text in both vocabularies: doc_id, a_ids, b_ids, and
    a_ends and b_ends, the numbers of tokens before each common end.

    bytes_path: a byte-level BPE file, which encodes the text after a space;
    pieces_path: a SentencePiece model, which puts that space there itself."""
    align = _ship(docs, bytes_path, pieces_path)
    return docs.select("doc_id", "text").mapInArrow(align, "doc_id long, " + ", ".join(f"{c} array<int>" for c in COLUMNS))


def _lists(arrays: tuple[np.ndarray, ...], kind: type = np.int32) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays).astype(kind)))


def _items(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The lists of an Arrow column as numpy arrays."""
    offsets = column.offsets.to_pylist()
    values = column.values.to_numpy()
    return (values[x:y] for x, y in zip(offsets[:-1], offsets[1:]))


def linked_pairs(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of ids that a text links, packed into one number each,
    and how often it links them.  Texts link the same pairs again and again, so
    this takes a fraction of the room of all links."""
    return np.unique(a[a_ends - 1].astype(np.int64) << 32 | b[b_ends - 1], return_counts=True)


class GroupText:
    """Groups of tokens as text: a1,a2|b1;a3|b2,b3, in decimal ids."""

    def __init__(self) -> None:
        self.marked: dict[str, np.ndarray] = {}

    def _texts(self, ids: np.ndarray, ends: np.ndarray, mark: str) -> np.ndarray:
        """Each id with the mark after it at a group's end, else a comma."""
        size = len(self.marked.get(mark, ())) // 2
        if ids.max() >= size:
            size = 2 * int(ids.max()) + 1
            self.marked[mark] = np.array([f"{i}," for i in range(size)] + [f"{i}{mark}" for i in range(size)], dtype=object)
        last = np.zeros(len(ids), dtype=np.int64)
        last[ends - 1] = size
        return self.marked[mark][ids + last]

    def __call__(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> str:
        a_counts, b_counts = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
        out = np.empty(len(a) + len(b), dtype=object)
        out[np.arange(len(a)) + np.repeat(b_ends - b_counts, a_counts)] = self._texts(a, a_ends, "|")
        out[np.arange(len(b)) + np.repeat(a_ends, b_counts)] = self._texts(b, b_ends, ";")
        return "".join(out.tolist())[:-1]


def alignment_report(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Counts and a digest of every document's alignment: doc_id, n_a, n_b,
    n_groups, n_links, n_best, count_sum and groups_sha256.

    count_sum adds up how often the corpus links each linked pair of ids;
    n_best is the number of links whose pair is the most frequent one of its
    SentencePiece id."""

    align = _ship(docs, bytes_path, pieces_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_text = GroupText()
        for batch in align(batches):
            rows, links, times = [], [], []
            for a, b, a_ends, b_ends in zip(*map(_items, batch.columns[1:])):
                for found, part in zip((links, times), linked_pairs(a, b, a_ends, b_ends)):
                    found.append(part)
                text = group_text(a, b, a_ends, b_ends) if len(a) else ""
                rows.append((len(a), len(b), len(a_ends), hashlib.sha256(text.encode()).hexdigest() if text else ""))
            n_a, n_b, n_groups, sha = zip(*rows)
            counts = [pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(sha), _lists(tuple(links), np.int64), _lists(tuple(times))],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links", "times"],
            )

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, times array<int>"
    aligned = staged(docs.select("doc_id", "text").mapInArrow(digest, schema), "alignment")
    linked = aligned.select(F.inline(F.arrays_zip("links", "times")).alias("pair", "times"))
    counts = linked.groupBy("pair").agg(F.sum("times")).orderBy("pair").toArrow()
    pairs, totals = (counts.column(n).to_numpy() for n in (0, 1))
    highest = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, totals)
    table = aligned.sparkSession.sparkContext.broadcast((pairs, totals, totals == highest[pairs & 0xFFFFFFFF]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, totals, best = table.value
        for batch in batches:
            rows = []
            for links, times in zip(_items(batch.column(5)), _items(batch.column(6))):
                at = np.searchsorted(pairs, links)
                rows.append((int(times.sum()), int(times[best[at]].sum()), int((totals[at] * times).sum())))
            sums = [pa.array(x, pa.int64()) for x in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *sums, batch.column(4)],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return aligned.mapInArrow(
        score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
