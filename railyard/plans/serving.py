"""Serving jobs: published station views, exports, request-driven lookups
and ad-hoc SQL, each built from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.operators import prompts, serving
from railyard.plans.context import Job
from railyard.plans.rail import build_all, planned_stops_frame, stations_frame, write_stations
from railyard.sources import store

DEFAULT_ADHOC_SQL = ("select s.tiploc, s.name, a.service_count, a.delay_average, a.delay_rank "
                     "from stations s join stations_analysis a on a.tiploc = s.tiploc "
                     "order by a.delay_rank, s.tiploc")


def stations_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = build_all(Job.open(spark, data_dir))
    return serving.stations_with_metrics(t["stations"], t["stations_analysis"])


def delay_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features per station; also writes the FeatureCollection document to the store's exports."""
    job = Job.open(spark, data_dir)
    t = build_all(job)
    features = serving.delay_features(serving.stations_with_metrics(t["stations"], t["stations_analysis"]))
    doc = serving.feature_collection(features, [("id", "id"), ("service_count", "service-count"),
                                                ("average_delay", "average-delay"),
                                                ("average_delay_commute", "average-delay-commute")])
    serving.write_document(doc, job.output_dir("delay_geojson"))
    return features


def service_count_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    st = write_stations(job)
    features = serving.service_count_features(st, planned_stops_frame(job, st))
    doc = serving.feature_collection(features, [("id", "id"), ("value", "value")])
    serving.write_document(doc, job.output_dir("service_count_geojson"))
    return features


def station_analysis_export(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    records = serving.export_records(build_all(job)["stations_analysis"])
    out = job.output_dir("station_analysis_export")
    serving.write_json_lines(records, out)
    return spark.read.schema(records.schema).json(out)


def station_search(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    return serving.station_search(stations_frame(job), serving.search_terms(job.raw("api_requests")))


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    return serving.station_lookup(stations_frame(job), job.raw("api_requests"))


def station_analysis_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    return serving.station_analysis_lookup(build_all(job)["stations_analysis"], job.raw("api_requests"))


def adhoc_query(spark: SparkSession, data_dir: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    t = build_all(Job.open(spark, data_dir))
    return serving.adhoc_query(spark, sql, t["stations"], t["stations_analysis"])


def sql_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.sql_audit(Job.open(spark, data_dir).raw("query_log"))


def prompt_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer to every logged prompt, from running its generated SQL."""
    job = Job.open(spark, data_dir)
    build_all(job)
    # Statements run in a session of their own, which holds the two tables only.
    session = spark.newSession()
    for table in serving.PUBLISHED_TABLES:
        store.read_table(session, job.store, table).createOrReplaceTempView(table)
    audit = serving.sql_audit(job.raw("query_log"))
    return prompts.prompt_answers(audit, session, job.output_dir("prompt_answers"))
