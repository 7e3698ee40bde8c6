"""Timetable loads: quarantine, daily merges in any order, and stop ids."""

from __future__ import annotations

import random

from railyard.plans import rail
from railyard.plans.context import Job
from tests.conftest import rows_of


def test_daily_merge_any_order_equals_full_load(spark, odd, scratch_dir):
    full_journeys = rows_of(rail.timetable_journeys_load(spark, odd))
    full_stops = rows_of(rail.planned_stops_frame(Job.open(spark, odd)))
    days = [f"2026-01-{d:02d}" for d in range(1, 32)]
    order = days[::-1] + random.Random(7).sample(days, 5)
    got = rail.timetable_daily_merge(spark, odd, dates=order, store_dir=scratch_dir)
    assert rows_of(got) == full_journeys
    job = Job.open(spark, odd, scratch_dir)
    assert rows_of(rail.daily_stops(job)) == full_stops


def test_stop_ids_unique_and_stable(spark, odd):
    a = rail.planned_stops_frame(Job.open(spark, odd))
    ids = [r.id for r in a.select("id").collect()]
    assert len(ids) == len(set(ids))
    b = rail.planned_stops_frame(Job.open(spark, odd))
    assert sorted(ids) == sorted(r.id for r in b.select("id").collect())


def test_quarantined_rows_contribute_nothing(spark, odd):
    q = {(r.file_name, r.file_position) for r in rail.timetable_quarantine(spark, odd).collect()}
    kept = {(r.file_name, r.file_position) for r in rail.kept_timetable(Job.open(spark, odd)).collect()}
    assert q and not (q & kept)
