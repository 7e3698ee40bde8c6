"""Session helpers: building a session for command-line runs and finding the
shared folders a job may write to."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
STORE_KEY = "spark.railyard.store"


def build_session(master: str | None = None, app_name: str = "railyard") -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution and
    skew-join handling on, the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by spark.checkpoint.dir.

    On a cluster the setting must be present.  In local mode, when it is unset,
    a fresh folder is made and registered for this session."""
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        current = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a folder shared by the cluster")
    current = tempfile.mkdtemp(prefix="railyard-checkpoint-")
    spark.conf.set(CHECKPOINT_KEY, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def store_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write: spark.railyard.store when set,
    else a 'tables' folder beside the checkpoints."""
    root = spark.conf.get(STORE_KEY, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/tables"


def ensure_checkpoints(spark: SparkSession) -> str:
    """Register the shared checkpoint folder with the SparkContext, so that
    DataFrame.checkpoint() writes there."""
    folder = checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, for jobs whose
    tasks run Python; it need not be installed there."""
    _ship_package(spark.sparkContext.applicationId)


@lru_cache(maxsize=8)
def _ship_package(application_id: str) -> None:
    package = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="railyard-package-")) / package.name
    made = shutil.make_archive(str(archive), "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(made)
