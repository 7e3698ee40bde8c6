"""Strict loading: all tables are replaced, or none if any record is bad."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import feed, stations, timetable
from railyard.plans.context import Job
from railyard.plans.rail import feed_blocks, journeys_frame, replayed_stops_frame, stations_frame
from railyard.sources import store


class BadRecords(ValueError):
    """Raw files hold records that a strict load refuses."""


def strict_checks(job: Job) -> DataFrame:
    """One row per stage (stations, timetable, feed): whether it passes, how many
    records offend, and where the first one is."""
    nowhere = (F.lit(None).cast("string").alias("file"), F.lit(None).cast("long").alias("position"))
    rejects = stations.station_rejects(job.raw("station_list"), job.raw("location_codes")).select(*nowhere)
    findings = timetable.quarantine_findings(job.raw("timetable_journeys"))
    rows = findings.select(F.col("file_name").alias("file"), F.col("file_position").alias("position")).distinct()
    blocks = feed.feed_quarantine(feed_blocks(job)).select(F.col("file_name").alias("file"), F.col("message_no").alias("position"))

    def summary(offenders: DataFrame, order: int, stage: str) -> DataFrame:
        first = F.min(F.struct("file", "position"))
        return offenders.agg(F.count(F.lit(1)).alias("offending"), first.alias("first")).select(
            F.lit(order).alias("order"), F.lit(stage).alias("stage"), (F.col("offending") == 0).alias("passes"), "offending",
            F.col("first.file").alias("first_file"), F.col("first.position").alias("first_position"))

    stages = summary(rejects, 1, "stations").union(summary(rows, 2, "timetable")).union(summary(blocks, 3, "feed"))
    return stages.orderBy("order").drop("order")


def strict_load(spark: SparkSession, data_dir: str, report_only: bool = False, store_dir: str | None = None) -> DataFrame:
    """Load stations, journeys and stops if every record of every raw file is
    sound; returns the checks.

    All input is checked before anything is written.  A bad record raises
    BadRecords, which names the first failing stage and its first offender, and
    leaves the stored tables as they were; so does any failure while writing.
    With report_only nothing is written or raised."""
    job = Job.open(spark, data_dir, store_dir)
    checks = strict_checks(job)
    if report_only:
        return checks
    found = checks.collect()  # three rows
    for row in found:
        if not row.passes:
            place = f", first {row.first_file} #{row.first_position}" if row.first_file is not None else ""
            raise BadRecords(f"{row.stage}: {row.offending} bad records{place}")
    tables = {"stations": stations_frame(job), "journeys": journeys_frame(job), "stops": replayed_stops_frame(job)}
    store.write_tables_together(tables, job.store, {"journeys": ["service_date"], "stops": ["service_date"]})
    return spark.createDataFrame(found, checks.schema)


def strict_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What would stop a strict load of these raw files."""
    return strict_load(spark, data_dir, report_only=True)
