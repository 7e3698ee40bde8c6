"""Readers for the raw inputs, one Parquet table per source.

Every reader takes the folder holding the tables; nothing here names a
particular data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "station_list",
    "location_codes",
    "timetable_journeys",
    "feed_messages",
    "customer_accounts",
    "admin_accounts",
    "registrations",
    "application_changes",
    "api_requests",
    "query_log",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_glob(path: str) -> str:
    """A glob naming exactly one file or folder, usable as a file stream source.

    Spark's file stream source wants a folder or a pattern; a single Parquet
    file becomes a pattern by bracketing its last character."""
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"
