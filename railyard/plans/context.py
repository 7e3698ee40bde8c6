"""Where a job reads its raw tables and writes its stored ones."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from railyard.session import store_root
from railyard.sources.raw import read_raw


# Tables whose rows cost the most CPU to parse and flatten.
SPREAD_TABLES = ("timetable_journeys", "feed_messages")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame read in fewer splits than the cluster has cores.

    Large inputs already arrive in many splits and are returned unchanged, so
    this shuffles only inputs small enough for the shuffle not to matter."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass(frozen=True)
class Job:
    """A raw-table folder and the table store a job writes to."""

    spark: SparkSession
    data_dir: str
    store: str

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, store: str | None = None) -> "Job":
        if store is None:
            tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
            store = f"{store_root(spark)}/{tag}"
        return cls(spark, data_dir, store)

    def raw(self, name: str) -> DataFrame:
        """A raw table; the parsing-heavy ones are spread over the cores when
        they arrive in fewer splits than there are cores (small inputs only)."""
        df = read_raw(self.spark, self.data_dir, name)
        if name in SPREAD_TABLES:
            df = spread(df)
        return df

    def output_dir(self, name: str) -> str:
        """A fresh folder for one export run (earlier runs stay as they are)."""
        from railyard.sources.store import new_version

        return f"{self.store}/exports/{name}/{new_version()}"
