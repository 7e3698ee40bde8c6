"""Rail jobs: stations, timetable loads, feed parsing and replay, and the
station analysis built from them.

The lazy builders (stations_frame, planned_stops_frame, ...) return plans
without writing; the job functions write the tables they own to the store
and return what they wrote, read back from storage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.columns import COMMUTE_END, COMMUTE_START
from railyard.operators import analysis, feed, forecast, running, stations, timetable, travel
from railyard.operators.common import dimension
from railyard.plans.context import Job
from railyard.schemas import JOURNEYS, STATIONS_ANALYSIS, STOPS
from railyard.sources import store
from railyard.sources.raw import read_raw


# ---------------------------------------------------------------- lazy builders

def stations_frame(job: Job, quarantine: bool = True) -> DataFrame:
    """The stations dimension, persisted and size-checked once per job."""
    return dimension(stations.build_stations(job.raw("station_list"), job.raw("location_codes"),
                                             quarantine=quarantine))


def kept_timetable(job: Job, quarantine: bool = True) -> DataFrame:
    return timetable.kept_rows(job.raw("timetable_journeys"), strict=not quarantine)


def journeys_frame(job: Job, quarantine: bool = True) -> DataFrame:
    """Journeys with the source columns of the winning copy."""
    return timetable.upsert_journeys(kept_timetable(job, quarantine))


def planned_stops_frame(job: Job, station_table: DataFrame | None = None, quarantine: bool = True) -> DataFrame:
    st = station_table if station_table is not None else stations_frame(job)
    return timetable.planned_stops(kept_timetable(job, quarantine), st)


def feed_blocks(job: Job) -> DataFrame:
    return feed.parse_blocks(job.raw("feed_messages"))


def feed_file_ranks(job: Job) -> DataFrame:
    """Replay order between feed files, from the file-name column alone."""
    return feed.file_ranks(read_raw(job.spark, job.data_dir, "feed_messages"))


def replayed_stops_frame(job: Job, planned: DataFrame | None = None, late_days: int = 0) -> DataFrame:
    """Planned stops with the feed's latest actuals applied."""
    planned = planned if planned is not None else planned_stops_frame(job)
    events = feed.time_events(feed_blocks(job), late_days=late_days, dedupe=False)
    return feed.apply_actuals(planned, feed.actuals_by_stop_key(events, feed_file_ranks(job)))


# ---------------------------------------------------------------- stored tables

def write_stations(job: Job, quarantine: bool = True) -> DataFrame:
    store.write_table(stations_frame(job, quarantine), job.store, "stations")
    return store.read_table(job.spark, job.store, "stations")


def write_journeys(job: Job, quarantine: bool = True) -> DataFrame:
    store.write_table(journeys_frame(job, quarantine), job.store, "journeys", ["service_date"])
    return store.read_table(job.spark, job.store, "journeys")


def write_stops(job: Job, stops: DataFrame, name: str = "stops") -> DataFrame:
    store.write_table(stops, job.store, name, ["service_date"])
    return store.read_table(job.spark, job.store, name)


def build_all(job: Job, late_days: int = 0, wrap_midnight: bool = False) -> dict[str, DataFrame]:
    """Stations, journeys, replayed stops and the station analysis, each
    written to the store and read back, so every later step starts from
    stored files rather than a long lineage."""
    st = write_stations(job)
    jn = write_journeys(job)
    planned = timetable.planned_stops(kept_timetable(job), st)
    stops = write_stops(job, replayed_stops_frame(job, planned, late_days))
    result = analysis.station_analysis(st, stops, wrap_midnight=wrap_midnight)
    store.write_table(result, job.store, "stations_analysis")
    return {"stations": st, "journeys": jn, "stops": stops,
            "stations_analysis": store.read_table(job.spark, job.store, "stations_analysis")}


def public_journeys(journeys: DataFrame) -> DataFrame:
    return journeys.select(*[F.col(f.name).cast(f.dataType) for f in JOURNEYS.fields])


# ---------------------------------------------------------------- job functions

def station_analysis_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files to the stored station analysis (stations, journeys and stops are written too)."""
    return build_all(Job.open(spark, data_dir))["stations_analysis"]


def station_analysis_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis with delays folded across midnight and a day's grace for overnight trains."""
    job = Job.open(spark, data_dir)
    st = stations_frame(job)
    planned = planned_stops_frame(job, st)
    return analysis.station_analysis(st, replayed_stops_frame(job, planned, late_days=1), wrap_midnight=True)


def stations_build(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The stations table.  Rejected records are stored with their reason in
    station_rejects; with strict, an unmatched record fails the job instead."""
    job = Job.open(spark, data_dir)
    built = write_stations(job, quarantine=not strict)
    store.write_table(station_rejects(spark, data_dir), job.store, "station_rejects")
    return built


def station_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    return stations.station_rejects(job.raw("station_list"), job.raw("location_codes"))


def timetable_journeys_load(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The journeys table.  Bad rows are stored with their reason in
    timetable_quarantine; with strict, a bad boolean fails the load instead."""
    job = Job.open(spark, data_dir)
    loaded = write_journeys(job, quarantine=not strict)
    store.write_table(timetable_quarantine(spark, data_dir), job.store, "timetable_quarantine")
    return public_journeys(loaded)


def timetable_stops_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned stops, replacing the stored planned stops of every loaded service date."""
    job = Job.open(spark, data_dir)
    loaded = _timetable_dates(read_raw(spark, data_dir, "timetable_journeys"))
    store.replace_partitions(planned_stops_frame(job), job.store, "planned_stops", "service_date", loaded)
    stops = store.read_table(spark, job.store, "planned_stops", STOPS).select(*STOPS.fieldNames())
    return stops.where(F.col("service_date").isin(loaded)) if loaded else stops.limit(0)


def timetable_flat_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return timetable.flat_stops(Job.open(spark, data_dir).raw("timetable_journeys"))


def timetable_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return timetable.quarantine_findings(Job.open(spark, data_dir).raw("timetable_journeys"))


def repeated_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return timetable.repeated_journeys(kept_timetable(Job.open(spark, data_dir)))


def timetable_daily_merge(spark: SparkSession, data_dir: str, dates: list[str] | None = None,
                          store_dir: str | None = None) -> DataFrame:
    """Merge daily timetable files one date at a time into stored journeys and
    planned stops.  Each date upserts journeys (a new table version) and
    replaces only that date's stop partition; reruns and any order give the
    full load."""
    job = Job.open(spark, data_dir, store_dir)
    # Each date reads only its own file's rows (the prefix filter reaches the
    # Parquet scan), so the raw table is not spread over the cores here.
    raw = read_raw(spark, data_dir, "timetable_journeys")
    if dates is None:
        dates = [str(d) for d in _timetable_dates(raw)]
    st = dimension(write_stations(job))
    for d in dates:
        merge_timetable_date(job, raw, st, d)
    return public_journeys(daily_journeys(job))


def daily_journeys(job: Job) -> DataFrame:
    from railyard.schemas import STORED_JOURNEYS

    return store.read_table(job.spark, job.store, "daily_journeys", STORED_JOURNEYS)


def daily_stops(job: Job) -> DataFrame:
    return store.read_table(job.spark, job.store, "daily_stops", STOPS)


def _timetable_dates(raw: DataFrame) -> list:
    from railyard.functions import file_date

    rows = raw.select(file_date("file_name").alias("d")).distinct().where(F.col("d").isNotNull()).collect()
    return sorted(r.d for r in rows)


def merge_timetable_date(job: Job, raw: DataFrame, st: DataFrame, day: str) -> None:
    """Upsert the journeys of one file date and replace that date's planned stops.

    Kept rows of a file all start on the file's date, so the stops of date
    `day` come from that file alone and are replaced without reading them."""
    from railyard.functions import file_date

    today = raw.where(F.col("file_name").startswith(str(day)) & (file_date("file_name") == F.lit(day).cast("date")))
    kept = timetable.kept_rows(today)
    merged = timetable.merge_journeys(daily_journeys(job), timetable.upsert_journeys(kept))
    store.write_table(merged, job.store, "daily_journeys")
    loaded = [date.fromisoformat(str(day))]
    store.replace_partitions(timetable.planned_stops(kept, st), job.store, "daily_stops", "service_date", loaded)


def feed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.locations(feed_blocks(Job.open(spark, data_dir))).drop("_loc")


def feed_time_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.time_events(feed_blocks(Job.open(spark, data_dir)))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    store.write_table(feed.feed_quarantine(feed_blocks(job)), job.store, "feed_quarantine")
    return store.read_table(spark, job.store, "feed_quarantine")


def feed_latest_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    return feed.latest_actuals(feed.time_events(feed_blocks(job), dedupe=False), feed_file_ranks(job))


def feed_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    return write_stops(job, replayed_stops_frame(job)).select(*[f.name for f in STOPS.fields])


def dropped_late_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.dropped_late_statuses(feed_blocks(Job.open(spark, data_dir)))


def unmatched_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    events = feed.time_events(feed_blocks(job))
    return feed.unmatched_events(events, planned_stops_frame(job), journeys_frame(job))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.feed_coverage(replayed_stops_frame(Job.open(spark, data_dir)))


def stop_delays(spark: SparkSession, data_dir: str, wrap_midnight: bool = False,
                start: int = COMMUTE_START, end: int = COMMUTE_END) -> DataFrame:
    return analysis.stop_delays(replayed_stops_frame(Job.open(spark, data_dir)), wrap_midnight, start, end)


def station_analysis_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    st = stations_frame(job)
    return analysis.station_analysis_by_date(st, replayed_stops_frame(job, planned_stops_frame(job, st)))


def station_peak_delay(spark: SparkSession, data_dir: str, window_start: str = "16:30:00",
                       window_end: str = "18:30:00") -> DataFrame:
    job = Job.open(spark, data_dir)
    st = stations_frame(job)
    return analysis.station_peak_delay(st, replayed_stops_frame(job, planned_stops_frame(job, st)),
                                       _seconds(window_start), _seconds(window_end))


def _seconds(text: str) -> int:
    parts = [int(p) for p in text.split(":")]
    while len(parts) < 3:
        parts.append(0)
    return parts[0] * 3600 + parts[1] * 60 + parts[2]


def operator_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    return analysis.operator_punctuality(journeys_frame(job), replayed_stops_frame(job))


def station_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.station_delay_quantiles(replayed_stops_frame(Job.open(spark, data_dir)))


def station_hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.station_hourly_delay(replayed_stops_frame(Job.open(spark, data_dir)))


def journey_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    return analysis.journey_punctuality(journeys_frame(job), replayed_stops_frame(job))


def station_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job.open(spark, data_dir)
    st = stations_frame(job)
    return analysis.station_cancellations(st, planned_stops_frame(job, st), journeys_frame(job))


def empty_analysis(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STATIONS_ANALYSIS)


def station_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned and actual dwell per station from the replayed stops."""
    return analysis.station_dwell_times(replayed_stops_frame(Job.open(spark, data_dir)))


def earliest_arrivals(spark: SparkSession, data_dir: str, origin: str = "VRNHLDJ", start: str = "08:00:00",
                      change_seconds: int = 300) -> DataFrame:
    """Earliest arrival at every station reachable from the origin, on each service date."""
    job = Job.open(spark, data_dir)
    calls = travel.public_calls(planned_stops_frame(job), journeys_frame(job))
    store.write_table(calls, job.store, "public_calls", ["service_date"])
    return travel.earliest_arrivals(store.read_table(spark, job.store, "public_calls"), origin, _seconds(start), change_seconds)


def section_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned running time and time lost between neighbouring stations."""
    return running.section_delays(replayed_stops_frame(Job.open(spark, data_dir)))


def station_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's delays per date against its seven days before."""
    return running.station_delay_trend(replayed_stops_frame(Job.open(spark, data_dir)))


def arrival_forecast(spark: SparkSession, data_dir: str, first_date: str = "2026-01-25") -> DataFrame:
    """Destination delays from first_date on, as forecast when the trains left."""
    job = Job.open(spark, data_dir)
    # The forecast reads both several times, so the feed is replayed once into the store.
    journeys, stops = write_journeys(job), write_stops(job, replayed_stops_frame(job))
    return forecast.arrival_forecast(journeys, stops, date.fromisoformat(first_date))
