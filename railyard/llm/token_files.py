"""Token ids in binary files that give any document without reading the others.

Each document's ids are one zstandard frame.  All frames use one dictionary,
trained on the ids of a sample of documents, so short documents compress well
although each stands alone.  A file holds, in little-endian order:

    magic (8 bytes), SHA-256 of the dictionary (32 bytes)
    the documents' frames
    the index: per document its id, whether it has one, where its frame ends,
        and its number of ids
    where the index begins (8 bytes), bytes per id (8 bytes)

Documents are stored in ascending order of doc_id.  A table beside the files,
written last, lists those that count: files of tasks that failed or ran twice
aren't in it.  The folder may be a path or a URI that pyarrow can open, and must
be shared by the cluster.

Defined cases: a null or empty text holds only the end id; documents without
doc_id come first; repeated rows are stored again; an empty table gives no
files; texts of any length are stored whole."""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.word_encoding import ByteBpe, text_runs
from railyard.session import ship_package

MAGIC = b"TOKENS01"
INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("end", "<u8"), ("n_tokens", "<u8")])
HEADER = len(MAGIC) + 32
# A task goes on to a new file after this many bytes.
FILE_BYTES = 512 << 20
# The dictionary is trained on the beginnings of the table's first documents.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 600, 4_000
DICTIONARY_BYTES = 64 << 10
# Ids that are read into one batch.
BATCH_IDS = 2_000_000
MANIFEST = "task int, number int, file string, documents long, tokens long, first_id long, last_id long"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("/"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if not folder.startswith("file://") else folder)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> ByteBpe:
    return ByteBpe(path, special=True)


def _width(vocabulary: int) -> int:
    return 2 if vocabulary <= 1 << 16 else 4


def train_dictionary(docs: DataFrame, tokenizer_path: str) -> bytes:
    """A dictionary for the ids of documents like these; empty without any text.
    Only the first documents are read."""
    sample = docs.where("text <> ''").select(F.left("text", F.lit(SAMPLE_CHARACTERS)).alias("text"))
    texts = [r["text"] for r in sample.limit(SAMPLE_DOCUMENTS).collect()]
    tokenizer = _tokenizer(tokenizer_path)
    ids = [i.astype(f"<u{_width(tokenizer.size)}").tobytes() for i in tokenizer.encode(texts)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they serve as they are
        return b"".join(ids)[-DICTIONARY_BYTES:]


class _Writer:
    """One file that is being written."""

    def __init__(self, folder: str, dictionary: bytes, width: int):
        system, path = _open(folder)
        self.name, self.width, self.index = f"{uuid.uuid4().hex}.tokens", width, []
        self.out = system.open_output_stream(f"{path}/{self.name}")
        self.out.write(MAGIC + hashlib.sha256(dictionary).digest())
        self.at = HEADER

    def add(self, doc_id: int | None, frame: bytes, n_tokens: int) -> None:
        self.out.write(frame)
        self.at += len(frame)
        self.index.append((doc_id or 0, doc_id is not None, self.at, n_tokens))

    def close(self) -> tuple:
        """Finish the file: its name, documents, ids, and first and last doc_id."""
        index = np.array(self.index, dtype=INDEX)
        self.out.write(index.tobytes() + np.array([self.at, self.width], dtype="<u8").tobytes())
        self.out.close()
        known = index["doc_id"][index["has_id"] == 1].tolist() or [None]
        return self.name, len(index), int(index["n_tokens"].sum()), known[0], known[-1]


class TokenFile:
    """A finished file, of which single documents can be read."""

    def __init__(self, folder: str, name: str):
        system, path = _open(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        if self.file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{name} is no token file")
        with system.open_input_stream(f"{path}/dictionary") as f:
            dictionary = f.read()
        if hashlib.sha256(dictionary).digest() != self.file.read_at(32, len(MAGIC)):
            raise ValueError(f"{name} was written with another dictionary")
        size = self.file.size()
        start, width = np.frombuffer(self.file.read_at(16, size - 16), dtype="<u8").tolist()
        self.index = np.frombuffer(self.file.read_at(size - 16 - start, start), dtype=INDEX)
        self.starts = np.r_[HEADER, self.index["end"]].astype(np.int64)
        self.kind = f"<u{width}"
        self.decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def read(self, first: int, last: int) -> Iterator[np.ndarray]:
        """The ids of the documents first to last - 1, read at once."""
        starts = self.starts[first : last + 1]
        raw = self.file.read_at(int(starts[-1] - starts[0]), int(starts[0]))
        for a, b in zip((starts[:-1] - starts[0]).tolist(), (starts[1:] - starts[0]).tolist()):
            yield np.frombuffer(self.decompressor.decompress(raw[a:b]), dtype=self.kind)

    def find(self, doc_id: int) -> list[int]:
        """The places of a document's copies."""
        known = int((self.index["has_id"] == 0).sum())
        ids = self.index["doc_id"][known:]
        return list(range(known + int(np.searchsorted(ids, doc_id)), known + int(np.searchsorted(ids, doc_id, "right"))))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Encode every text, append end_id and store the ids in a new folder.
    Returns the table of files: file, start (ids in the files before it),
    documents, tokens, first_id and last_id."""
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer_path)
    tokenizer_name = os.path.basename(tokenizer_path)
    dictionary = train_dictionary(docs, tokenizer_path)
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/dictionary") as f:
        f.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(SparkFiles.get(tokenizer_name))
        width = _width(tokenizer.size)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=shared)
        end = np.array([end_id], dtype=f"<u{width}")
        files, out = [], None
        for batch in batches:
            for run in text_runs(batch.column(1)):
                part = batch.slice(*run)
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).to_pylist())):
                    out = out or _Writer(folder, dictionary, width)
                    out.add(doc_id, compressor.compress(np.r_[ids.astype(end.dtype), end].tobytes()), len(ids) + 1)
                    if out.at > FILE_BYTES:
                        files.append(out.close())
                        out = None
        if out:
            files.append(out.close())
        task = TaskContext.get().partitionId()
        rows = [(task, n, *f) for n, f in enumerate(files)]
        if rows:
            names = [c.split()[0] for c in MANIFEST.split(", ")]
            kinds = [pa.int32(), pa.int32(), pa.string()] + [pa.int64()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    # The text's hash splits up documents that share an id or have none.
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    placed = keyed.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash", "text")
    placed.select("doc_id", "text").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/files")
    return token_files(spark, folder)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder in order, as write_token_files returns them."""
    # One row per file, so numbering them in one task is cheap.
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/files").select("file", start, "documents", "tokens", "first_id", "last_id")


def _read(files: DataFrame, folder: str, wanted: list[int] | None) -> DataFrame:
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stored = TokenFile(folder, row["file"])
                sizes = stored.index["n_tokens"].astype(np.int64)
                starts = row["start"] + np.cumsum(sizes) - sizes
                if wanted is None:  # runs of documents with about as many ids
                    cuts = np.flatnonzero(np.diff((starts - row["start"]) // BATCH_IDS, prepend=-1)).tolist() + [len(sizes)]
                    runs = list(zip(cuts[:-1], cuts[1:]))
                else:
                    runs = [(n, n + 1) for i in wanted for n in stored.find(i)]
                for first, last in runs:
                    ids = np.concatenate(list(stored.read(first, last))).astype(np.int32)
                    offsets = np.r_[0, np.cumsum(sizes[first:last])].astype(np.int32)
                    index = stored.index[first:last]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(index["doc_id"].copy(), mask=index["has_id"] == 0),
                            pa.array(starts[first:last]),
                            pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                        ],
                        names=["doc_id", "start", "ids"],
                    )

    return files.select("file", "start").mapInArrow(read, "doc_id long, start long, ids array<int>")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: doc_id, start (ids of all documents before
    it) and ids.  Each file is read by one task."""
    files = token_files(spark, folder)
    return _read(files.repartition(max(files.count(), 1)), folder, None)


def read_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """The given documents alone: only their files' indexes and their own frames
    are read."""
    files = token_files(spark, folder)
    holds = F.exists(F.lit(doc_ids).cast("array<long>"), lambda i: i.between(F.col("first_id"), F.col("last_id")))
    return _read(files.where(holds), folder, doc_ids)


def id_digests(stored: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens, and the CRC-32 of the ids as little-endian
    unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            counts = pa.array(np.diff(offsets).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), counts, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return stored.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
