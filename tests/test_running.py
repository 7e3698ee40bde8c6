"""Journey planning, sections, trends and forecasts against plain Python
versions, on random made-up timetables."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import mean, median

from railyard.operators import forecast, running, travel
from railyard.schemas import JOURNEYS, STOPS

FIRST = date(2026, 1, 1)
DAY = 86400


def stop(n, journey, kind, tiploc, day, cancelled=False, **times):
    """A row of the stops table."""
    row = {"id": n, "journey_id": journey, "stop_type": kind, "station_tiploc": tiploc, "cancelled": cancelled, "service_date": day, **times}
    return tuple(row.get(f) for f in STOPS.fieldNames())


def timetable(seed, journeys=60, stations=9, days=2):
    """Trains that stop at random stations, some past midnight, some twice at one."""
    rng, stops, trains = random.Random(seed), [], []
    for j in range(journeys):
        day, at, name = FIRST + timedelta(rng.randrange(days)), rng.randrange(6 * 3600, 24 * 3600, 60), f"J{j}"
        trains.append((name, "AA", "1A00", True, rng.random() < 0.1, day))
        length = rng.randint(2, 6)
        for n in range(length):
            kind = "OR" if n == 0 else "DT" if n == length - 1 else rng.choice(["IP", "IP", "PP"])
            arrival, departure = at, at + rng.choice([0, 60, 120])
            late = rng.choice([None, 0, 60, 300, -30])
            moved = lambda t: None if late is None else (t + late) % DAY
            times = {}
            if kind == "PP":
                times = {"working_passing": at % DAY, "actual_passing": moved(at)}
            if kind in ("IP", "DT"):
                times |= {"working_arrival": arrival % DAY, "public_arrival": arrival % DAY, "actual_arrival": moved(arrival)}
            if kind in ("IP", "OR"):
                times |= {"working_departure": departure % DAY, "public_departure": departure % DAY, "actual_departure": moved(departure)}
            stops.append(stop(len(stops), name, kind, f"S{rng.randrange(stations)}", day, rng.random() < 0.05, **times))
            at += rng.randrange(240, 1500, 30)
    return stops + stops[:3], trains


def frames(spark, data):
    return spark.createDataFrame(data[0], STOPS).repartition(3), spark.createDataFrame(data[1], JOURNEYS)


def rows(data):
    return [dict(zip(STOPS.fieldNames(), r)) for r in data[0]]


def plain_arrivals(data, origin, start, change):
    """All trips with one more train at a time, until no station is reached earlier."""
    deleted = {t[0] for t in data[1] if t[4]}
    calls = defaultdict(lambda: defaultdict(list))
    for r in rows(data):
        if not r["cancelled"] and r["journey_id"] not in deleted:
            calls[r["service_date"]][r["journey_id"]].append((r["station_tiploc"], r["public_arrival"], r["public_departure"]))
    found = {}
    for day, journeys in calls.items():
        best = {origin: (start, 0)}
        for trains in range(1, 50):
            before = dict(best)
            for stops in journeys.values():
                last = max((t for _, *ts in stops for t in ts if t is not None), default=0)
                fold = lambda t: None if t is None else t + DAY * (last - t > DAY // 2)
                for board, _, departure in stops:
                    ready = before.get(board, (10**9, 0))[0] + (0 if board == origin else change)
                    if departure is None or fold(departure) < ready:
                        continue
                    for leave, arrival, _ in stops:
                        if arrival is not None and fold(arrival) >= fold(departure) and fold(arrival) < best.get(leave, (10**9, 0))[0]:
                            best[leave] = (fold(arrival), trains)
            if before == best:
                break
        found |= {(day, station): reached for station, reached in best.items()}
    return found


def test_earliest_arrivals(spark):
    longest = 0
    for seed in (1, 2):
        data = timetable(seed, journeys=150, stations=25)
        calls = travel.public_calls(*frames(spark, data)).cache()
        found = travel.earliest_arrivals(calls, "S0", 8 * 3600, 300).collect()
        assert {(r.service_date, r.tiploc): (r.arrival, r.trains) for r in found} == plain_arrivals(data, "S0", 8 * 3600, 300)
        longest = max(longest, *(r.trains for r in found))
    assert longest > 2
    assert travel.earliest_arrivals(calls.limit(0), "S0", 0, 300).count() == 0


def plain_sections(data):
    journeys = defaultdict(dict)
    for r in rows(data):
        journeys[r["journey_id"]][r["station_tiploc"], r["working_arrival"], r["working_departure"], r["working_passing"]] = r
    sections = defaultdict(list)
    for stops in journeys.values():
        timed = []
        for r in stops.values():
            pick = lambda end: (r[f"working_{end}"], r[f"actual_{end}"]) if r[f"working_{end}"] is not None else (r["working_passing"], r["actual_passing"])
            (left, left_actual), (reached, reached_actual) = pick("departure"), pick("arrival")
            timed.append([left if left is not None else reached, r["station_tiploc"], left, left_actual, reached, reached_actual])
        last = max(t[0] for t in timed)
        timed.sort(key=lambda t: (t[0] + DAY * (last - t[0] > DAY // 2), t[1], -1 if t[4] is None else t[4]))
        for a, b in zip(timed, timed[1:]):
            if a[1] != b[1] and a[2] is not None and b[4] is not None:
                planned = (b[4] - a[2]) % DAY
                actual = None if a[3] is None or b[5] is None else (b[5] - a[3] + DAY // 2) % DAY - DAY // 2
                sections[a[1], b[1]].append((planned, None if actual is None else actual - planned))
    return {k: (len(v), sum(x is not None for _, x in v), mean(p for p, _ in v), mean(lost) if (lost := [x for _, x in v if x is not None]) else None) for k, v in sections.items()}


def test_section_delays(spark):
    data = timetable(3, journeys=200)
    found = running.section_delays(frames(spark, data)[0]).collect()
    want = plain_sections(data)
    assert {(r.from_tiploc, r.to_tiploc): tuple(r)[2:4] for r in found} == {k: v[:2] for k, v in want.items()}
    for r in found:
        planned, lost = want[r.from_tiploc, r.to_tiploc][2:]
        assert abs(r.planned_average - planned) < 1e-9 and (r.lost_average is lost or abs(r.lost_average - lost) < 1e-9)


def test_station_delay_trend(spark):
    """Gaps between dates neither stretch the window nor count as delays of 0."""
    late = {0: [60, 120], 1: [600], 6: [0], 7: [300], 8: [300, 300], 20: [30]}
    stops = [stop(i, "J", "IP", "S1", FIRST + timedelta(day), working_departure=1000, actual_departure=1000 + d) for day, ds in late.items() for i, d in enumerate(ds)]
    stops.append(stop(9, "J", "IP", "S1", FIRST + timedelta(3), working_departure=1000))
    found = {(r.service_date - FIRST).days: r for r in running.station_delay_trend(spark.createDataFrame(stops, STOPS)).collect()}
    assert set(found) == set(late)
    for day, r in found.items():
        before = [d for other, ds in late.items() if day - 7 <= other < day for d in ds]
        now, then = mean(late[day]) / 60, mean(before) / 60 if before else None
        assert (r.delays, r.delay_average, r.trailing_delays, r.trailing_average) == (len(late[day]), now, len(before), then)
        assert r.getting_worse is (None if then is None else now > then)


def test_forecast_learns_from_the_past_only(spark):
    """Trains gain 60 s a stop; the forecast must not see later arrivals."""
    rng = random.Random(4)
    split = FIRST + timedelta(10)

    def network(change):
        stops, trains = [], []
        for j in range(400):
            day, late, length = FIRST + timedelta(j % 14), rng.choice([0, 0, 60, 900]), 2 ** (1 + j % 3)
            trains.append((f"J{j}", "AA", "1A00", True, False, day))
            for n in range(length):
                kind, end = ("OR", "departure") if n == 0 else ("DT", "arrival") if n == length - 1 else ("IP", "departure")
                actual = 40_000 + 600 * n + late + 60 * n + (change if n and day >= split else 0)
                stops.append(stop(len(stops), f"J{j}", kind, f"S{n}", day, **{f"working_{end}": 40_000 + 600 * n, f"actual_{end}": actual}))
        return stops, trains

    state = rng.getstate()
    found = []
    for change in (0, 500):
        rng.setstate(state)
        stops, journeys = frames(spark, network(change))
        found.append({r.journey_id: r for r in forecast.arrival_forecast(journeys, stops, split).collect()})
    assert {k: r.predicted_delay for k, r in found[0].items()} == {k: r.predicted_delay for k, r in found[1].items()}
    assert len(found[0]) > 100 and all(r.service_date >= split for r in found[0].values())
    actual = [r.destination_delay for r in found[0].values()]
    missed = mean(abs(r.destination_delay - r.predicted_delay) for r in found[0].values())
    assert missed < 0.2 * mean(abs(d - median(actual)) for d in actual)
    nothing_known = forecast.arrival_forecast(journeys, stops, FIRST).collect()
    assert len(nothing_known) == 400 and all(r.predicted_delay in (0, 60, 900) for r in nothing_known)
