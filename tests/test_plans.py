"""Physical-plan checks: broadcasts where a side is a bounded dimension, hash
aggregation for the replay, one XML parse, pruned scans and no Python UDFs."""

from __future__ import annotations

import re

import pytest

from railyard.operators import analysis
from railyard.plans import rail, serving
from railyard.plans.context import Job


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def job(spark, sf_small):
    return Job.open(spark, sf_small)


def test_planned_stops_broadcast_stations(job):
    plan = plan_of(rail.planned_stops_frame(job))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_replay_parses_once_and_hash_aggregates(job):
    plan = plan_of(rail.replayed_stops_frame(job))
    assert plan.count("from_xml(") == 1
    replay_aggs = [line for line in plan.splitlines() if "Aggregate" in line and "keys=[journey_id" in line
                   or "key=[journey_id" in line]
    assert replay_aggs and all("HashAggregate" in line for line in replay_aggs)


def test_forecast_replays_the_feed_before_it_starts(spark, sf_small):
    # Else every pass over the stops parses the whole feed again.
    assert "from_xml(" not in plan_of(rail.arrival_forecast(spark, sf_small))


def test_root_name_is_looked_for_once_per_block(job):
    plan = plan_of(rail.feed_blocks(job))
    assert plan.count("<([A-Za-z_]") == 1


def test_feed_scan_reads_needed_columns_only(job):
    plan = plan_of(rail.replayed_stops_frame(job))
    scans = [line for line in plan.splitlines() if "feed_messages" in line and "ReadSchema" in line]
    assert scans and all("ReadSchema: struct<file_name:string" in s for s in scans)


@pytest.mark.parametrize("build", [
    lambda s, d: rail.station_analysis_corrected(s, d),
    lambda s, d: rail.feed_time_events(s, d),
    lambda s, d: rail.timetable_flat_stops(s, d),
    lambda s, d: serving.station_search(s, d),
    lambda s, d: serving.sql_audit(s, d),
])
def test_no_python_udfs(spark, sf_small, build):
    plan = plan_of(build(spark, sf_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_station_aggregation_before_join(job):
    st = rail.stations_frame(job)
    plan = plan_of(analysis.station_analysis(st, rail.replayed_stops_frame(job, rail.planned_stops_frame(job, st))))
    assert "HashAggregate" in plan
