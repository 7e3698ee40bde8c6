"""Encoders that give the ids of the tokenizers and sentencepiece libraries, but
let the library encode each distinct word only once.

Both kinds of vocabulary end a token before a single space that stands between
two other characters, so words encoded apart give the ids of the whole text.
Texts whose spaces stand otherwise are cut more carefully or encoded whole."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text whose words are encoded together, each distinct one once.
TEXT_BYTES = 4 << 20
# Characters of the words kept from one run of texts to the next, each word
# counted as 20 more: about 200,000 usual words, or 50 MB, for each encoder.
KEPT_CHARACTERS = 6_000_000
# A space that is followed by white space or ends the text.
ODD_SPACE = re.compile(r" (?:\s|\Z)")
BEFORE_WORD = re.compile(r"(?= \S)")
# Stand between words, and between a word's parts, when all are cut at once.
# Texts that hold them are encoded whole.
BREAK, PART = "\0", "\1"
# Places where a byte-level vocabulary always ends a token inside a word: around
# line breaks and between a letter or digit and a symbol.  An apostrophe may
# belong to the letters after it.
WORD_PARTS = re.compile(r"(?=[!-&(-/:-@\[-`{-~\n])(?:(?<=[^\W_])|(?<=[.,;:!?])(?=\n))|(?<=\n)(?<=\S\n)(?=\S)")
# Parts of texts that keep their tokens as a line of a longer text.
LINE = re.compile(r" ?\S(?:.*\S)?", re.S)
LINES_AT_ONCE = 100
SPACE_PIECE = "▁"


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


def text_runs(texts: pa.StringArray, size: int = TEXT_BYTES) -> Iterator[tuple[int, int]]:
    """First row and number of rows of runs that hold about size bytes each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist() + [len(texts)]
    return ((a, b - a) for a, b in zip(cuts[:-1], cuts[1:]))


def _gather(ids: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ids holds strings' ids one after another, sizes how many each has: the
    same for the strings at the places in which."""
    starts, size = (np.cumsum(sizes) - sizes)[which], sizes[which]
    places = np.repeat(starts - np.cumsum(size) + size, size)
    places += np.arange(len(places))
    return ids[places], size


def _sums(sizes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the sizes between offsets."""
    return np.diff(np.r_[0, np.cumsum(sizes)][offsets])


class WordEncoder:
    """Ids of texts, as uint32 arrays, joined from the ids of their words.

    With lossless, words whose ids don't give back their exact bytes get no
    ids, so that a text's tokens are shorter than the text."""

    def __init__(self, lossless: bool = False) -> None:
        self.parts: dict[str, bytes] = {}
        self.weight = 0
        self.exact_bytes = self.token_bytes() if lossless else None

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        raise NotImplementedError

    def even(self, text: str) -> bool:
        """Whether each of a text's spaces begins a word that can be encoded apart."""
        raise NotImplementedError

    def cut(self, text: str) -> list[str]:
        """The words of any other text; none if it must be encoded whole."""
        return []

    def cut_words(self, words: str) -> str:
        """Put PART between the parts of words that can be encoded apart."""
        return words

    def _library(self, parts: list[str]) -> list[bytes]:
        """The ids of parts of texts."""
        raise NotImplementedError

    def _encode_new(self, parts: list[str]) -> list[bytes]:
        found = self._library(parts)
        if self.exact_bytes is None:
            return found
        table = self.exact_bytes
        same = lambda part, ids: b"".join([table[i] for i in array("I", ids)]) == part.encode("utf-8", "replace")
        return [ids if same(part, ids) else b"" for part, ids in zip(parts, found)]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids of distinct parts, of which those not kept are encoded."""
        if self.weight > KEPT_CHARACTERS:
            self.parts.clear()
            self.weight = 0
        found = list(map(self.parts.get, parts))
        new = [p for p, ids in zip(parts, found) if ids is None]
        encoded = self._encode_new(new)
        self.parts.update(zip(new, encoded))
        self.weight += sum(map(len, new)) + 20 * len(new)
        rest = iter(encoded)
        return [next(rest) if ids is None else ids for ids in found]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text.  The more texts at once, the fewer words are
        encoded again."""
        if not texts:
            return []
        texts = [t or "" for t in texts]
        clean = [BREAK not in t and PART not in t for t in texts]
        even = [c and self.even(t) for t, c in zip(texts, clean)]
        split = pc.split_pattern(pa.array([t if e else "" for t, e in zip(texts, even)], pa.string()), " ")
        # No space stands before a text's first word.  Other texts stand there too.
        first = split.offsets.to_numpy()[:-1]
        inner = np.ones(len(split.values), dtype=bool)
        inner[first] = False
        words = split.values.filter(pa.array(inner)).dictionary_encode()
        starts = [[w] if e else self.cut(t) if c else [] for t, e, c, w in zip(texts, even, clean, split.values.take(pa.array(first)).to_pylist())]

        # All distinct words are cut by one call, and each distinct part is encoded.
        n = len(words.dictionary)
        spaced = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), words.dictionary), BREAK + " ")[0].as_py()
        joined = BREAK.join([*([" " + spaced] if n else []), *chain.from_iterable(starts)])
        cut = pc.split_pattern(pc.split_pattern(pa.array([self.cut_words(joined)]), BREAK).values, PART)
        parts = cut.values.dictionary_encode()
        found = self._encode_parts(parts.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, sizes = _gather(np.frombuffer(b"".join(found), dtype=np.uint32), sizes, parts.indices.to_numpy())
        sizes = _sums(sizes, cut.offsets.to_numpy())

        # A text's first words are one entry, after those of all other words.
        sizes = np.r_[sizes[:n], _sums(sizes[n:], np.cumsum([0, *map(len, starts)]))]
        which = np.empty(len(inner), dtype=np.int64)
        which[inner], which[first] = words.indices.to_numpy(), np.arange(n, len(sizes))
        ids, sizes = _gather(ids, sizes, which)
        out = np.split(ids, np.cumsum(sizes)[first[1:] - 1])
        whole = [i for i, (t, start) in enumerate(zip(texts, starts)) if t and not start]
        for i, found in zip(whole, self._encode_new([texts[i] for i in whole])):
            out[i] = np.frombuffer(found, dtype=np.uint32)
        return out


class ByteBpe(WordEncoder):
    """A byte-level BPE vocabulary of the tokenizers library.  With special,
    special tokens' strings in a text become their ids, as by default in the
    library; without it they are plain text."""

    def __init__(self, path: str, special: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        self.size = self.tokenizer.get_vocab_size()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.whole = [t.content for t in added if special or not t.special]
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        split = settings["pre_tokenizer"] or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not settings["normalizer"]
        )
        self.spelling = {b: c for c, b in _byte_characters().items() if b != ord("\n")}
        self.sizes = np.array([len(t) for t in self.token_bytes()], dtype=np.int64)
        super().__init__()

    def _library(self, parts: list[str]) -> list[bytes]:
        """The ids of parts of texts.

        Letters alone are never cut up, so they go straight to the vocabulary's
        merges, which takes less than half the time.  For the others, the library
        takes half the time for a hundred words in one text, a line each, as for
        one by one; the lengths of the tokens tell them apart again."""
        encode = lambda texts: [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        fits = LINE.fullmatch if self.by_word else lambda part: None
        letters = [p for p in parts if p.removeprefix(" ").isalpha()] if self.by_word else []
        spelled = "\n".join(letters).encode().decode("latin-1").translate(self.spelling).split("\n")
        merge = self.tokenizer.model.tokenize
        found = {p: array("I", [t.id for t in merge(s)]).tobytes() for p, s in zip(letters, spelled)}
        rest = [p for p in parts if p not in found]
        lines = [p for p in rest if fits(p)]
        others = [p for p in rest if not fits(p)]
        found.update(zip(others, encode(others)))
        if lines:
            raw = b"".join(encode(["\n".join(lines[i : i + LINES_AT_ONCE]) + "\n" for i in range(0, len(lines), LINES_AT_ONCE)]))
            ends = self.sizes[np.frombuffer(raw, dtype=np.uint32)].cumsum()
            breaks = 4 * np.searchsorted(ends, np.cumsum([len(p.encode("utf-8", "replace")) + 1 for p in lines]))
            found.update((p, raw[a:b]) for p, a, b in zip(lines, [0, *(breaks[:-1] + 4).tolist()], breaks.tolist()))
        return [found[p] for p in parts]

    def _by_word(self, text: str) -> bool:
        return self.by_word and not any(s in text for s in self.whole)

    def even(self, text: str) -> bool:
        return self._by_word(text) and not ODD_SPACE.search(text)

    def cut(self, text: str) -> list[str]:
        return BEFORE_WORD.split(text) if self._by_word(text) else []

    def cut_words(self, words: str) -> str:
        return WORD_PARTS.sub(PART, words)

    def token_bytes(self) -> list[bytes]:
        byte = _byte_characters()
        out = [b""] * self.size
        for token, i in self.tokenizer.get_vocab().items():
            out[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        return out


class Pieces(WordEncoder):
    """A SentencePiece model, which puts a space before each text."""

    def __init__(self, path: str, lossless: bool = False):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()
        self.by_word = not any(SPACE_PIECE in self.model.id_to_piece(i).lstrip(SPACE_PIECE) for i in range(self.size))
        super().__init__(lossless)

    def even(self, text: str) -> bool:
        """Texts begin with the space that the model puts there."""
        return self.by_word and not ODD_SPACE.search(text) and SPACE_PIECE not in text

    def _library(self, parts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.model.encode([p[1:] for p in parts], num_threads=1)]

    def token_bytes(self) -> list[bytes]:
        model = self.model
        piece = lambda i: model.id_to_piece(i)
        return [bytes([int(piece(i)[3:5], 16)]) if model.is_byte(i) else piece(i).replace(SPACE_PIECE, " ").encode() for i in range(self.size)]
