"""Word-wise encoding, alignment and token files against the tokenizer
libraries, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from railyard.llm import token_files
from railyard.llm.token_alignment import align_documents, alignment_report, common_ends, linked_pairs
from railyard.llm.word_encoding import ByteBpe, Pieces, text_runs

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = [
    None, "", " ", "\n", "x", "Two words", "  lead", "trail  ", "a  b   c", "a \n\n b\n\nc\td", "it's we'll x.\ny.\n\nz!\n", "<|endoftext|> a  <|endoftext|>",
    "▁own piece ▁", "é😀 漢字　wide \x1c odd\xa0 \0 end", "aaaa " * 300, "z" * 3000, "Two words",
]


def tokenizer(special: bool) -> Tokenizer:
    found = Tokenizer.from_file(BYTES)
    found.encode_special_tokens = not special
    return found


def random_texts(n: int) -> list[str]:
    rng = random.Random(2)
    return ["".join(rng.choices(["a", "The", " ", " ", "  ", "\n", ".", ",", "'s", "é", "9", "_", "\t", "▁", "ing"], k=rng.randint(1, 40))) for _ in range(n)]


@pytest.mark.parametrize("special", [True, False])
def test_words_encode_like_whole_texts(special):
    texts = [t or "" for t in TEXTS] + random_texts(2000)
    want = [e.ids for e in tokenizer(special).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in ByteBpe(BYTES, special).encode(texts)] == want


def test_symbols_beside_words_are_encoded_once():
    words = ["night", "night###", "night***", "'night'", "don't", "x's,", "4,5", "a\nb", "²a", "日本,", "e\u0301a."]
    texts = [" ".join(words), "night*** night### night,", "\0night \0", "it's(night)[0] <|endoftext|>"]
    encoder = ByteBpe(BYTES, special=True)
    library = tokenizer(True)
    assert [ids.tolist() for ids in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    encoder = ByteBpe(BYTES, special=True)
    encoder.encode(["night night### night*** night,"])
    assert set(encoder.parts) == {"night", " night", "###", "***", ","}


def test_every_letter_stays_in_its_word():
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha()]
    texts = [" ".join(c + "a" + c + "-" for c in letters[i : i + 100]) for i in range(0, len(letters), 700)]
    want = [e.ids for e in tokenizer(True).encode_batch_fast(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in ByteBpe(BYTES, special=True).encode(texts)] == want


def test_pieces_encode_like_whole_texts():
    texts = [t or "" for t in TEXTS] + random_texts(2000)
    found = Pieces(PIECES).encode([" " + t if t else "" for t in texts])
    assert [ids.tolist() for ids in found] == sentencepiece.SentencePieceProcessor(model_file=PIECES).encode(texts)


def test_many_short_texts_are_encoded_at_once():
    assert list(text_runs(pa.array(["a word", None, ""] * 1000))) == [(0, 3000)]
    runs = list(text_runs(pa.array(["four"] * 10 + [None]), size=10))
    assert [r[0] for r in runs[1:]] == [a + n for a, n in runs[:-1]] and sum(n for _, n in runs) == 11 and max(n for _, n in runs) <= 4
    assert list(text_runs(pa.array([], pa.string()))) == []


def test_control_characters_in_texts():
    texts = ["a\0b c, d", "\1", "x \1 y.", "plain text", "\0 \0", None]
    assert [ids.tolist() for ids in ByteBpe(BYTES).encode(texts)] == [tokenizer(False).encode(t or "", add_special_tokens=False).ids for t in texts]


def test_common_ends():
    rng = np.random.default_rng(1)
    for density in (0.2, 0.5, 0.95):
        for size in (1, 2, 30, 500):
            a, b = ([*np.flatnonzero(rng.random(size) < density).tolist(), size] for _ in range(2))
            common = np.intersect1d(a, b)
            a_ends, b_ends = common_ends(a, b)
            assert a_ends.tolist() == (np.searchsorted(a, common) + 1).tolist()
            assert b_ends.tolist() == (np.searchsorted(b, common) + 1).tolist()
    assert [len(x) for x in common_ends([], [])] == [0, 0]


def test_links_are_kept_once_for_each_pair():
    ids, ends = np.array([5, 7] * 1000 + [5]), np.arange(1, 2002)
    pairs, times = linked_pairs(ids, ids + 1, ends, ends)
    assert pairs.tolist() == [5 << 32 | 6, 7 << 32 | 8] and times.tolist() == [1001, 1000]
    assert [len(x) for x in linked_pairs(ids[:0], ids[:0], ends[:0], ends[:0])] == [0, 0]


def plain_alignment(text: str | None, a_bytes: list[bytes], b_bytes: list[bytes]) -> list[tuple[list[int], list[int]]]:
    """Groups of ids, found by looking for each A end among the B ends."""
    if not text:
        return []
    a = tokenizer(False).encode(" " + text, add_special_tokens=False).ids
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES).encode(text)
    if b"".join(b_bytes[i] for i in b) != (" " + text).encode():
        return []
    ends = lambda ids, table: np.cumsum([len(table[i]) for i in ids]).tolist()
    a_ends, b_ends, groups, i, k = ends(a, a_bytes), ends(b, b_bytes), [], 0, 0
    for n, end in enumerate(a_ends):
        if end in b_ends:
            m = b_ends.index(end)
            groups.append((a[i : n + 1], b[k : m + 1]))
            i, k = n + 1, m + 1
    return groups


def test_alignment(spark):
    texts = TEXTS + random_texts(60)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, links int").repartition(3)
    tables = ByteBpe(BYTES).token_bytes(), Pieces(PIECES).token_bytes()
    groups = [plain_alignment(t, *tables) for t in texts]
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    found = {r["doc_id"]: r for r in alignment_report(docs, BYTES, PIECES).collect()}
    assert len(found) == len(texts)
    for i, g in enumerate(groups):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        links = [(a[-1], b[-1]) for a, b in g]
        best = sum(counts[x] == highest[x[1]] for x in links)
        assert tuple(found[i]) == (
            i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), best, sum(counts[x] for x in links),
            hashlib.sha256(text.encode()).hexdigest() if g else "",
        ), texts[i]
    assert alignment_report(docs.limit(0), BYTES, PIECES).count() == 0
    assert align_documents(docs, BYTES, PIECES).columns == ["doc_id", "a_ids", "b_ids", "a_ends", "b_ends"]


def test_token_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BATCH_IDS", 50)
    rows = [(i * 3, t, "x") for i, t in enumerate(TEXTS)] + [(3, "again", "x"), (None, "no id", "x"), (-5, "below zero", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    files = token_files.write_token_files(docs, f"{scratch_dir}/ids", BYTES, end_id=0)
    stored = token_files.read_token_files(spark, f"{scratch_dir}/ids").collect()
    encode = lambda t: tokenizer(True).encode(t or "", add_special_tokens=False).ids + [0]
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["ids"]) for r in stored) == sorted((i is not None, i or 0, encode(t)) for i, t, _ in rows)
    at = 0
    for r in sorted(stored, key=lambda r: r["start"]):
        assert r["start"] == at
        at += len(r["ids"])
    ids = [r["doc_id"] for r in sorted(stored, key=lambda r: r["start"])]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0)) and files.agg({"tokens": "sum"}).first()[0] == at
    some = token_files.read_documents(spark, f"{scratch_dir}/ids", [3, 15, 99]).collect()
    assert sorted(r["ids"] for r in some) == sorted(encode(t) for i, t, _ in rows if i in (3, 15))
    digests = {r["start"]: r for r in token_files.id_digests(token_files.read_token_files(spark, f"{scratch_dir}/ids")).collect()}
    for r in stored:
        assert tuple(digests[r["start"]]) == (r["doc_id"], r["start"], len(r["ids"]), zlib.crc32(np.array(r["ids"], dtype="<u4")))


def test_token_files_of_an_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.write_token_files(docs, f"{scratch_dir}/none", BYTES).count() == 0
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_token_files_need_their_dictionary(spark, scratch_dir):
    folder = f"{scratch_dir}/ids"
    name = token_files.write_token_files(spark.createDataFrame([(1, "text")], "doc_id long, text string"), folder, BYTES).first()["file"]
    assert len(list(token_files.TokenFile(folder, name).read(0, 1))) == 1
    with open(f"{folder}/dictionary", "ab") as f:
        f.write(b"changed")
    with pytest.raises(ValueError, match="another dictionary"):
        token_files.TokenFile(folder, name)
