"""Prepares a text corpus for training: quality rules, near duplicates, personal
data, and packing into batches.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All but the
last return the columns of the documents they got.

    python corpus_pipeline.py /path/to/tables /path/to/output
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from railyard.llm.length_buckets import pack
from railyard.llm.personal_data import mask_personal_data
from railyard.llm.quality_rules import keep_good
from railyard.llm.shingle_join import one_of_each_group
from railyard.llm.text import staged


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the rules for their language and source."""
    return keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def mask(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by a mask."""
    return mask_personal_data(docs)


def batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the texts into pieces and place them in batches of similar length."""
    return pack(docs)


STAGES = [("quality rules", quality), ("near duplicates", deduplicate), ("personal data", mask), ("packing", batches)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after another, over the table documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    from railyard.session import build_session

    source, target = sys.argv[1:]
    run(build_session(), source).write.parquet(target)
