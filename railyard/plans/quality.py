"""Quality jobs: constraint checks over candidate tables, foreign-key orphans
and the archive calendar."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import accounts, quality, stations, timetable
from railyard.plans.context import Job
from railyard.plans.rail import build_all, journeys_frame, kept_timetable

TIMETABLE_RANGE = ("2026-01-01", "2026-01-31")
FEED_RANGE = ("2026-01-01", "2026-02-01")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate stations, journeys and stops, checked before any reject step:
    every matched directory record, every kept timetable copy and every
    planned stop."""
    job = Job.open(spark, data_dir)
    classified = stations.classify_station_records(job.raw("station_list"), job.raw("location_codes"))
    candidate_stations = classified.where("tiploc is not null").selectExpr(
        "tiploc", "national_location_code as nlc", "name", "crs_code as crs",
        "cast(location.latitude as float) as latitude", "cast(location.longitude as float) as longitude")
    kept = kept_timetable(job)
    candidate_journeys = kept.selectExpr("rid as id", "toc as train_operator_code")
    st = stations.build_stations(job.raw("station_list"), job.raw("location_codes"), quarantine=True)
    stops = timetable.planned_stops(kept, st)
    checks = [quality.constraint_violations(candidate_stations, "stations"),
              quality.constraint_violations(candidate_journeys, "journeys"),
              quality.constraint_violations(stops, "stops"),
              quality.constraint_violations(journeys_frame(job), "journeys")
              .withColumn("table", F.lit("journeys_upserted"))]
    return reduce(DataFrame.unionByName, checks)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    t = build_all(job)
    customers = job.raw("customer_accounts")
    changes = job.raw("application_changes")
    apps = accounts.application_snapshot(changes, customers)
    parts = [
        quality.orphans(t["stops"], "journey_id", t["journeys"], "id", "stops.journey_id"),
        quality.orphans(t["stops"], "station_tiploc", t["stations"], "tiploc", "stops.station_tiploc"),
        quality.orphans(t["stations_analysis"], "tiploc", t["stations"], "tiploc", "stations_analysis.tiploc"),
        quality.orphans(apps, "customer_id", customers, "id", "applications.customer_id"),
        quality.orphans(changes, "customer_id", customers, "id", "application_changes.customer_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def archive_manifest(spark: SparkSession, data_dir: str, timetable_range: tuple[str, str] = TIMETABLE_RANGE,
                     feed_range: tuple[str, str] = FEED_RANGE) -> DataFrame:
    job = Job.open(spark, data_dir)
    return quality.archive_manifest(job.raw("timetable_journeys").select("file_name"),
                                    job.raw("feed_messages").select("file_name"),
                                    timetable_range[0], timetable_range[1], feed_range[0], feed_range[1])
