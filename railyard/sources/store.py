"""Versioned Parquet tables.

Each write of a whole table goes to a new version folder named so that it
sorts after the earlier ones; readers take the newest version whose write
has committed (Spark's success marker), so a job never overwrites files that
a running query is reading and never deletes an earlier version.  Partition replacement (one service date at a time)
writes into the current version with dynamic partition overwrite and is used
only when the new rows do not come from the partitions being replaced."""

from __future__ import annotations

import itertools
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DONE_MARKER = "_SUCCESS"
# Folder of the markers that make tables written together visible at once.
TOGETHER = "_together"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


_sequence = itertools.count()


def new_version() -> str:
    """A version name that sorts after every earlier one (nanosecond clock,
    then a counter for writes within the same tick)."""
    return f"v{time.time_ns():020d}-{next(_sequence):08d}-{uuid.uuid4().hex[:8]}"


def versions(spark: SparkSession, folder: str) -> list[str]:
    """Completed version folders under folder, oldest first: those with Spark's
    success marker and, if written together with other tables, their marker."""
    fs, p = _jvm_fs(spark, folder)
    if not fs.exists(p):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    done = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        group = name.partition(".")[2]
        if (status.isDirectory() and name.startswith("v") and fs.exists(path(status.getPath(), DONE_MARKER))
                and (not group or fs.exists(path(f"{p.getParent()}/{TOGETHER}/{group}")))):
            done.append(name)
    return sorted(done)


def table_dir(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def current_version(spark: SparkSession, store: str, name: str) -> str | None:
    """Folder of the table's newest completed version, or None if never written."""
    done = versions(spark, table_dir(store, name))
    return f"{table_dir(store, name)}/{done[-1]}" if done else None


def exists(spark: SparkSession, store: str, name: str) -> bool:
    return current_version(spark, store, name) is not None


def read_table(spark: SparkSession, store: str, name: str, schema: StructType | None = None) -> DataFrame:
    """The current version of a stored table; empty with the given schema if none."""
    path = current_version(spark, store, name)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"table {name} has not been written under {store}")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_tables_together(tables: dict[str, DataFrame], store: str, partition_by: dict[str, list[str]] | None = None) -> None:
    """Write new versions of several tables that readers see all at once.

    Every version is written first; creating one marker file then switches all
    tables.  If any write fails, the earlier versions stay current."""
    group = uuid.uuid4().hex
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        write_table(df, store, name, (partition_by or {}).get(name), group)
    if spark is not None:
        fs, marker = _jvm_fs(spark, f"{store.rstrip('/')}/{TOGETHER}/{group}")
        fs.create(marker, False).close()


def write_table(df: DataFrame, store: str, name: str, partition_by: list[str] | None = None, group: str | None = None) -> str:
    """Write a new version of the whole table; readers switch to it once its
    write has committed, or its group's if it is written together with others."""
    path = f"{table_dir(store, name)}/{new_version()}" + (f".{group}" if group else "")
    if partition_by:
        # Rebalance lets adaptive execution size the files per partition value
        # and split a value that holds a large share of the rows.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, store: str, name: str, partition: str, loaded: list) -> str:
    """Replace the partitions of the loaded values, keeping the others.

    A loaded value without rows in df loses its stored rows: then, which is
    rare, the whole table is written anew.  The caller guarantees that df does
    not read the stored table."""
    spark = df.sparkSession
    path = current_version(spark, store, name)
    if path is None:
        return write_table(df, store, name, [partition])
    partition_by = [partition]
    stored = spark.read.schema(df.schema).parquet(path)
    held = {r[0] for r in stored.where(stored[partition].isin(loaded)).select(partition).distinct().collect()} if loaded else set()
    if held - {r[0] for r in df.select(partition).distinct().collect()}:
        return write_table(stored.where(~stored[partition].isin(loaded)).unionByName(df), store, name, partition_by)
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return path
