"""Corpus jobs: each reads a folder of Parquet tables and returns the result of
one operator over a whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from railyard.llm import (
    length_buckets, license_scan, page_text, personal_data, pivot_search, quality_rules as rules, secret_scan, shingle_join,
    subword_bpe, token_alignment, token_files, url_filter,
)
from railyard.session import checkpoint_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, by limits of its language and source."""
    return rules.quality_verdicts(_table(spark, data_dir, "documents"))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, placed in batches of pieces of similar length."""
    return length_buckets.pack(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page's URL."""
    return url_filter.filter_urls(_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return shingle_join.near_duplicates(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_pages(_table(spark, data_dir, "pages"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, and whether they look live."""
    return secret_scan.secret_report(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return pivot_search.nearest_to_every_twentieth(_table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def subword_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to.  The
    model defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subword_bpe.round_trip_digests(_table(spark, data_dir, "documents"), path)


def aligned_tokens(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in every document.  The folder
    holding byte_bpe_50k.json and piece_bpe_32k.model defaults to TOKENIZER_DIR."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.alignment_report(_table(spark, data_dir, "documents"), *paths)


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, folder: str | None = None) -> DataFrame:
    """Write every document's ids to token files in a new folder, and read them
    back as digests.  The tokenizer defaults to byte_bpe_50k.json in the folder
    TOKENIZER_DIR, the new folder to one under the shared checkpoint folder."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = folder or f"{checkpoint_dir(spark)}/corpus/token-ids-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, path)
    return token_files.id_digests(token_files.read_token_files(spark, folder))
