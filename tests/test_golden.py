"""The whole rail pipeline on the hand-checked data set."""

from __future__ import annotations

import pytest

from railyard.operators import analysis, serving
from railyard.plans import rail
from tests import golden


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    return golden.write_raw(spark, str(tmp_path_factory.mktemp("golden")))


def test_stations_first_match(spark, raw_dir):
    st = {r.crs: r.tiploc for r in rail.stations_build(spark, raw_dir).collect()}
    assert st == {"ALD": "ALDRX", "BIR": "BIRCHV", "CED": "CEDARRD", "DAL": "DALE", "ELM": "ELMHALT"}


def test_journeys(spark, raw_dir):
    got = {r.id: (r.train_category, r.deleted, r.passenger_service)
           for r in rail.timetable_journeys_load(spark, raw_dir).collect()}
    assert got == {"R1": ("1A01", False, True), "R2": ("OO", True, True), "R3": ("2C03", False, True)}


def test_replayed_stops(spark, raw_dir):
    stops = rail.feed_replay(spark, raw_dir)
    delays = analysis.with_delay(stops)
    got = {(r.journey_id, r.stop_type, r.station_tiploc):
           (r.actual_arrival, r.actual_departure, r.actual_passing, r.delay_seconds) for r in delays.collect()}
    assert got == golden.EXPECTED_STOPS
    assert stops.select("id").distinct().count() == 9


def test_station_analysis(spark, raw_dir):
    got = {r.tiploc: (r.service_count, r.delay_average, r.delay_rank, r.delay_average_commute,
                      r.delay_rank_commute) for r in rail.station_analysis_build(spark, raw_dir).collect()}
    assert got == golden.EXPECTED_ANALYSIS


def test_rerun_changes_nothing(spark, raw_dir):
    first = sorted(tuple(r) for r in rail.station_analysis_build(spark, raw_dir).collect())
    second = sorted(tuple(r) for r in rail.station_analysis_build(spark, raw_dir).collect())
    assert first == second


def test_midnight_wrap(spark):
    df = spark.createDataFrame([(23 * 3600 + 58 * 60, 3 * 60), (60, 23 * 3600 + 59 * 60)],
                               "planned int, actual int")
    from railyard.functions import seconds_late
    plain = [r[0] for r in df.select(seconds_late("actual", "planned")).collect()]
    wrapped = [r[0] for r in df.select(seconds_late("actual", "planned", wrap_midnight=True)).collect()]
    assert plain == [0, 86280] and wrapped == [300, 0]


def test_search(spark, raw_dir):
    st = rail.stations_build(spark, raw_dir)
    terms = spark.createDataFrame([("le",), ("a_d",), ("",)], "term string")
    got = {}
    for r in serving.station_search(st, terms).collect():
        got.setdefault(r.term, []).append((r.rank, r.tiploc))
    assert sorted(got["le"]) == [(1, "DALE"), (2, "BIRCHV")]
    assert sorted(got["a_d"]) == [(1, "ALDRX"), (2, "DALE")]
    assert sorted(t for _, t in got[""]) == sorted(golden.EXPECTED_ANALYSIS)
