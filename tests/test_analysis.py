"""Punctuality reports recomputed in plain Python from the replayed stops,
and properties that tie the reports together."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from railyard.operators import analysis
from railyard.plans import rail
from railyard.plans.context import Job


@pytest.fixture(scope="module")
def replay(spark, odd):
    job = Job.open(spark, odd)
    stations = rail.stations_frame(job)
    stops = rail.replayed_stops_frame(job, rail.planned_stops_frame(job, stations)).persist()
    rows = [r.asDict() for r in stops.collect()]
    return job, stations, stops, rows


def delay(r, wrap=False):
    planned = r["working_departure"] if r["working_departure"] is not None else r["working_arrival"]
    if r["working_departure"] is not None:
        actual = r["actual_departure"]
    elif r["working_arrival"] is not None:
        actual = r["actual_arrival"]
    else:
        actual = None
    if planned is None or actual is None:
        return planned, None
    d = actual - planned
    if wrap:
        d = (d + 43200) % 86400 - 43200
    return planned, max(d, 0)


def test_peak_window_equals_commute_columns(spark, replay):
    _, stations, stops, _ = replay
    base = {r.tiploc: (r.delay_average_commute, r.delay_rank_commute)
            for r in analysis.station_analysis(stations, stops).collect()}
    peak = {r.tiploc: (r.delay_average_window, r.delay_rank_window)
            for r in analysis.station_peak_delay(stations, stops, 8 * 3600, 10 * 3600).collect()}
    assert peak == base


def test_by_date_equals_each_date_alone(spark, replay):
    _, stations, stops, _ = replay
    by_date = analysis.station_analysis_by_date(stations, stops)
    dates = [r[0] for r in stops.select("service_date").distinct().collect()]
    assert by_date.select("service_date").distinct().count() == len(dates)
    for d in dates[:5]:
        alone = {tuple(r) for r in analysis.station_analysis(stations, stops.where(F.col("service_date") == d))
                 .collect()}
        got = {tuple(x for i, x in enumerate(r) if i != 1)
               for r in by_date.where(F.col("service_date") == d).collect()}
        assert got == alone


def test_station_analysis_matches_python(spark, replay):
    _, stations, stops, rows = replay
    per = defaultdict(lambda: [0, [], []])
    for r in rows:
        planned, d = delay(r)
        p = per[r["station_tiploc"]]
        p[0] += 1
        if d is not None:
            p[1].append(d)
            if planned is not None and 28800 <= planned <= 36000:
                p[2].append(d)
    got = {r.tiploc: (r.service_count, r.delay_average, r.delay_average_commute)
           for r in analysis.station_analysis(stations, stops).collect()}
    for t, (n, avg, avg_c) in got.items():
        c, ds, dc = per.get(t, (0, [], []))
        assert n == c
        assert avg == pytest.approx(sum(ds) / len(ds) / 60 if ds else 0.0, rel=1e-12)
        assert avg_c == pytest.approx(sum(dc) / len(dc) / 60 if dc else 0.0, rel=1e-12)


def test_journey_punctuality_matches_python(spark, replay):
    job, _, stops, rows = replay
    want = defaultdict(lambda: [0, []])
    dest = defaultdict(list)
    for r in rows:
        _, d = delay(r)
        want[r["journey_id"]][0] += 1
        if d is not None:
            want[r["journey_id"]][1].append(d)
            if r["stop_type"] in ("DT", "OPDT"):
                dest[r["journey_id"]].append(d)
    got = analysis.journey_punctuality(rail.journeys_frame(job), stops).collect()
    assert len(got) == len(want)
    for r in got:
        n, ds = want[r.journey_id]
        assert (r.stops, r.reported, r.delay_max) == (n, len(ds), max(ds) if ds else None)
        assert r.destination_delay == (max(dest[r.journey_id]) if dest[r.journey_id] else None)
        assert r.delay_average == (pytest.approx(sum(ds) / len(ds) / 60) if ds else None)


def test_hourly_and_coverage_match_python(spark, replay):
    _, _, stops, rows = replay
    hourly = defaultdict(lambda: [0, []])
    cover = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        planned, d = delay(r)
        if planned is not None:
            h = hourly[(r["station_tiploc"], planned // 3600)]
            h[0] += 1
            if d is not None:
                h[1].append(d)
        c = cover[r["service_date"]]
        c[0] += 1
        c[1] += any(r[k] is not None for k in ("actual_arrival", "actual_departure", "actual_passing"))
        c[2] += d is not None
    got = {(r.tiploc, r.hour): (r.stops, r.delays, r.delay_average)
           for r in analysis.station_hourly_delay(stops).collect()}
    assert got == {k: (n, len(ds), pytest.approx(sum(ds) / len(ds) / 60) if ds else 0.0)
                   for k, (n, ds) in hourly.items()}
    cov = {r.service_date: (r.stops, r.with_actual, r.with_delay) for r in analysis.feed_coverage(stops).collect()}
    assert cov == {k: tuple(v) for k, v in cover.items()}


def test_quantiles_within_stated_rank_error(spark, replay):
    _, _, stops, rows = replay
    per = defaultdict(list)
    for r in rows:
        _, d = delay(r)
        if d is not None:
            per[r["station_tiploc"]].append(d)
    got = analysis.station_delay_quantiles(stops).collect()
    assert {r.tiploc for r in got} == set(per)
    for r in got:
        values = sorted(per[r.tiploc])
        n = len(values)
        assert r.delays == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_operator_punctuality_matches_python(spark, replay):
    job, _, stops, rows = replay
    journeys = {r.id: r.train_operator_code for r in rail.journeys_frame(job).collect()}
    per = defaultdict(lambda: [0, 0, [], []])
    for toc in journeys.values():
        per[toc][0] += 1
    for r in rows:
        toc = journeys.get(r["journey_id"])
        if r["journey_id"] not in journeys:
            continue
        planned, d = delay(r)
        per[toc][1] += 1
        if d is not None:
            per[toc][2].append(d)
            if 28800 <= planned <= 36000:
                per[toc][3].append(d)
    got = {r.train_operator_code: (r.journeys, r.stops, r.delay_average, r.delay_average_commute)
           for r in analysis.operator_punctuality(rail.journeys_frame(job), stops).collect()}
    assert got == {k: (j, s, pytest.approx(sum(a) / len(a) / 60) if a else 0.0,
                       pytest.approx(sum(c) / len(c) / 60) if c else 0.0) for k, (j, s, a, c) in per.items()}


def test_dwell_times_match_python(spark, replay):
    _, _, stops, rows = replay
    per = defaultdict(lambda: [[], [], []])
    for r in rows:
        if r["working_arrival"] is None or r["working_departure"] is None:
            continue
        p = per[r["station_tiploc"]]
        planned = r["working_departure"] - r["working_arrival"]
        p[0].append(planned)
        if r["actual_arrival"] is not None and r["actual_departure"] is not None:
            actual = r["actual_departure"] - r["actual_arrival"]
            p[1].append(actual)
            p[2].append(actual - planned)
    got = {r.tiploc: (r.calls, r.planned_dwell, r.reported, r.actual_dwell, r.extra_dwell)
           for r in analysis.station_dwell_times(stops).collect()}

    def mean(xs):
        return pytest.approx(sum(xs) / len(xs)) if xs else None
    assert got == {k: (len(a), mean(a), len(b), mean(b), mean(c)) for k, (a, b, c) in per.items()}
