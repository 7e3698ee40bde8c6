"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

A text is normalised, cut into words (runs that no vocabulary piece crosses),
and each distinct word is encoded once per batch.  All those words are laid
out in flat numpy arrays of symbols.  A round finds every word's best-ranked
neighbouring pair, merges its leftmost place in all words at once, and
compacts the arrays; words leave when no pair is left.

A pair's later places in the same word merge in the same round too, up to one
whose new symbol could at once form a better-ranked pair.  Long unbroken words
so need fewer rounds, and the result is that of merging one pair at a time.

Defined cases: a null or empty text has no ids and decodes to an empty text;
characters outside the vocabulary become their UTF-8 bytes; repeated rows give
repeated results.  The vocabulary must be a BPE model with byte pieces,
identity normalisation and no user-defined symbols."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from railyard.session import ship_package

SPACE = "▁"
# A word: spaces and what follows up to the next space.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words encoded and kept between batches, about 100 MB at most.
KEPT_WORDS = 200_000
NO_RANK = np.iinfo(np.int64).max


class BpeModel:
    """Encoder and decoder over the pieces and scores of a model file."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.byte_of = {i: int(self.pieces[i][3:5], 16) for i in range(size) if model.is_byte(i)}
        self.id_of_byte = {b: i for i, b in self.byte_of.items()}
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)}
        self.hidden = {i for i in special if model.is_control(i)}
        usable = [i for i in range(size) if i not in special and i not in self.byte_of]
        self.id_of = {self.pieces[i]: i for i in usable}
        scores = np.array([model.get_score(i) for i in range(size)], dtype=np.float64)
        _, rank = np.unique(-scores, return_inverse=True)  # equal scores share a rank
        self._merge_table(usable, rank)

    def _merge_table(self, usable: list[int], rank: np.ndarray) -> None:
        """Every pair of pieces that forms a piece, sorted by a packed key."""
        rows = []
        eager = set()  # pieces that can join a neighbour to a better-ranked one
        for whole in usable:
            piece = self.pieces[whole]
            for cut in range(1, len(piece)):
                left, right = self.id_of.get(piece[:cut]), self.id_of.get(piece[cut:])
                if left is not None and right is not None:
                    rows.append((left << 32 | right, rank[whole], whole))
                    eager.update(x for x in (left, right) if rank[x] >= rank[whole])
        table = np.array(sorted(rows) or [(-1, NO_RANK, 0)], dtype=np.int64)
        self.pair_keys, self.pair_ranks, self.pair_wholes = table.T.copy()
        self.eager = np.zeros(len(self.pieces), dtype=bool)
        self.eager[list(eager)] = True

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of pairs of symbols; NO_RANK where none."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[at], NO_RANK), self.pair_wholes[at]

    def _places(self, symbols: np.ndarray, word: np.ndarray, rank: np.ndarray, whole: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Where to merge in this round: each word's leftmost best pair, and
        the later ones up to the first that could form a better pair at once."""
        places = np.flatnonzero(rank == best)
        first = np.r_[True, word[places[1:]] != word[places[:-1]]]
        if first.all():
            return places
        # Within a run of overlapping places (aaa), every second one merges.
        run = np.flatnonzero(np.r_[True, np.diff(places) != 1])
        even = (np.arange(len(places)) - np.repeat(run, np.diff(np.r_[run, len(places)]))) % 2 == 0
        places, first = places[even | first], first[even | first]
        new = whole[places]
        better = np.zeros(len(places), dtype=bool)
        doubtful = np.flatnonzero(self.eager[new])
        at, made = places[doubtful], new[doubtful]
        ends = np.r_[symbols, -1, -1]
        beside = np.r_[np.full(2, -1), new, -1]
        joined = lambda step: np.r_[places, -9, -9][doubtful + step] == at + 2 * step
        for left, right in (
            (ends[at - 1], made), (made, ends[at + 2]),
            (np.where(joined(-1), beside[doubtful + 1], -1), made), (made, np.where(joined(1), beside[doubtful + 3], -1)),
        ):
            better[doubtful] |= self._pairs(left, right)[0] <= best[at]
        before = np.cumsum(better) - better
        since = before - np.repeat(before[first], np.diff(np.r_[np.flatnonzero(first), len(first)]))
        return places[since == 0]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is left.  symbols: ids, negative for characters
        outside the vocabulary; word: the index of each symbol's word."""

        def look(at: np.ndarray) -> None:
            """Refresh the pairs that start at these places."""
            at = at[(at >= 0) & (at < len(symbols) - 1)]
            rank[at], whole[at] = self._pairs(symbols[at], symbols[at + 1])
            rank[at[word[at] != word[at + 1]]] = NO_RANK

        done = []
        rank, whole = np.full(len(symbols), NO_RANK), np.zeros(len(symbols), dtype=np.int64)
        look(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(word)]))
            active = best != NO_RANK
            if not active.all():  # finished words leave
                done.append((symbols[~active], word[~active]))
                symbols, word, rank, whole, best = (x[active] for x in (symbols, word, rank, whole, best))
                if not len(symbols):
                    break
            places = self._places(symbols, word, rank, whole, best)
            symbols[places] = whole[places]
            keep = np.ones(len(symbols), dtype=bool)
            keep[places + 1] = False
            symbols, word, rank, whole = (x[keep] for x in (symbols, word, rank, whole))
            moved = places - np.arange(len(places))  # one symbol has gone for each earlier place
            rank[moved] = NO_RANK
            look(np.r_[moved - 1, moved])
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word; words hold spaces as the space piece."""
        if not words:
            return []
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        chars, where = np.unique(codes, return_inverse=True)
        # Characters outside the vocabulary keep their code point, negated.
        ids = np.array([self.id_of.get(chr(c), -1 - int(c)) for c in chars], dtype=np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols, word = self._merge(ids[where], word)
        ends = np.searchsorted(word, np.arange(len(words) + 1))
        flat = symbols.tolist()
        out = [flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        for n in np.unique(word[symbols < 0]).tolist():
            out[n] = list(chain.from_iterable([x] if x >= 0 else self._bytes(-1 - x) for x in out[n]))
        return out

    def _bytes(self, code: int) -> list[int]:
        return [self.id_of_byte[b] for b in chr(code).encode("utf-8", "replace")]

    @staticmethod
    def words(text: str) -> list[str]:
        """Normalised words of a text: a space goes before it, and spaces
        become the space piece."""
        return WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        words = [self.words(t) for t in texts]
        known = list(dict.fromkeys(chain.from_iterable(words)))
        ids = dict(zip(known, self.encode_words(known)))
        return [list(chain.from_iterable(map(ids.__getitem__, w))) for w in words]

    def decode_part(self, ids: list[int]) -> str:
        """The text of some ids, spaces first included; bytes that are not
        UTF-8 become replacement characters."""
        parts, raw = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                raw.append(self.byte_of[i])
                continue
            if raw:
                parts.append(raw.decode("utf-8", "replace"))
                raw.clear()
            if i not in self.hidden:
                parts.append(self.pieces[i])
        parts.append(raw.decode("utf-8", "replace"))
        return "".join(parts).replace(SPACE, " ")

    def decode(self, ids: list[int]) -> str:
        """The text of a whole list of ids, without the space put before it."""
        return self.decode_part(ids).removeprefix(" ")


@lru_cache(maxsize=2)
def _model(path: str) -> BpeModel:
    return BpeModel(path)


class _Words(dict):
    """Per distinct word: its ids as text, their number and the decoded text."""

    def __init__(self, model: BpeModel):
        super().__init__()
        self.model = model

    def add(self, words: set[str]) -> None:
        if len(self) > KEPT_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        for w, ids in zip(new, self.model.encode_words(new)):
            self[w] = (",".join(map(str, ids)), len(ids), self.model.decode_part(ids))


def encode_documents(docs: DataFrame, model_path: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every text: id_column and ids array<int>.  The model file is sent
    to the executors."""
    name = _ship(docs, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(SparkFiles.get(name))
        for batch in batches:
            ids = model.encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], names=[id_column, "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(run, f"`{id_column}` {kind}, ids array<int>")


def _ship(docs: DataFrame, model_path: str) -> str:
    ship_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(model_path)
    return os.path.basename(model_path)


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every document and decode its ids again: doc_id, n_tokens, and
    SHA-256 digests of the comma-joined ids and of the decoded text."""
    name = _ship(docs, model_path)
    sha = lambda text: hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(SparkFiles.get(name))
        known = _Words(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                words = [model.words(t) if t else [] for t in part.column(1).to_pylist()]
                known.add(set(chain.from_iterable(words)))
                found = [[known[w] for w in ws] for ws in words]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([sum(f[1] for f in fs) for fs in found], pa.int64()),
                        pa.array([sha(",".join([f[0] for f in fs])) for fs in found], pa.string()),
                        pa.array([sha("".join([f[2] for f in fs]).removeprefix(" ")) for fs in found], pa.string()),
                    ],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
