"""The replay stream replaces what a block contributed when it is read again, and
loses nothing when it stops between writes.  Blocks and stops are made up."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from railyard.schemas import STOPS
from railyard.sources import store
from railyard.streaming.feed import BLOCK_SCHEMA, replay_stream

FILE = "2026-01-03-08.pport"


def block(tiploc: str, *times: str) -> str:
    marks = "".join(f"<fc:arr {t}/>" for t in times)
    return (f'<?xml version="1.0"?><Pport xmlns="urn:example:feed" xmlns:fc="urn:example:forecast"><uR><TS rid="J1" ssd="2026-01-03">'
            f'<fc:Location tpl="{tiploc}">{marks}</fc:Location></TS></uR></Pport>')


class Replay:
    def __init__(self, spark, folder: str):
        self.spark, self.folder, self.files = spark, folder, 0
        stops = [{"id": i, "journey_id": "J1", "station_tiploc": t, "service_date": date(2026, 1, 3)} for i, t in enumerate("AB")]
        stops.append({"id": 9, "journey_id": "J2", "station_tiploc": "A", "service_date": date(2026, 1, 4)})
        self.planned = spark.createDataFrame([tuple(s.get(f) for f in STOPS.fieldNames()) for s in stops], STOPS)

    def land(self, *blocks: tuple[str, int, str]) -> None:
        self.files += 1
        self.spark.createDataFrame(list(blocks), BLOCK_SCHEMA).coalesce(1).write.parquet(f"{self.folder}/in/{self.files}")

    def run(self, **options) -> dict[int, int | None]:
        """Actual arrivals by stop id after all that has landed."""
        stops = replay_stream(self.spark, f"{self.folder}/in/*", self.planned, f"{self.folder}/out", f"{self.folder}/progress", **options)
        return {r.id: r.actual_arrival for r in stops.read().collect()}


@pytest.fixture()
def replay(spark, scratch_dir):
    return Replay(spark, scratch_dir)


def test_a_block_read_again_replaces_its_effect(replay):
    replay.land((FILE, 0, block("A", 'at="08:00"')), (FILE, 1, block("A", 'at="08:01"')), (FILE, 2, block("B", 'at="08:02"')))
    assert replay.run() == {0: 28860, 1: 28920, 9: None}
    replay.land((FILE, 1, block("A")))  # now without events
    assert replay.run() == {0: 28800, 1: 28920, 9: None}
    replay.land((FILE, 2, block("B", 'at="08:02"')[:-9]))  # now malformed
    assert replay.run() == {0: 28800, 1: None, 9: None}
    replay.land((FILE, 1, block("B", 'at="08:05"')))
    assert replay.run() == {0: 28800, 1: 29100, 9: None}


def test_an_older_file_brings_no_retracted_time_back(replay):
    replay.land((FILE, 5, block("A", 'atRemoved="true"')))
    assert replay.run()[0] is None
    replay.land((FILE, 4, block("A", 'at="08:00"')))
    assert replay.run()[0] is None


@pytest.mark.parametrize("stop_at", range(3))
def test_stops_between_writes_lose_nothing(replay, monkeypatch, stop_at):
    """The write that fails: the first planned stops, the first batch's, or what follows that batch."""
    replay.land((FILE, 0, block("A", 'at="08:00"')))
    write, writes, seen = store.write_table, [], []

    def failing(*args, **kwargs):
        writes.append(args)
        if stop_at < 2 and len(writes) == stop_at + 1:
            raise OSError("stopped")
        return write(*args, **kwargs)

    def follow(dates, stops, batch_id):
        if stop_at == 2 and not seen:
            seen.append(None)
            raise OSError("stopped")
        seen.append((dates, stops.count()))

    monkeypatch.setattr(store, "write_table", failing)
    with pytest.raises((OSError, StreamingQueryException)):
        replay.run(on_dates=follow)
    assert replay.run(on_dates=follow) == {0: 28800, 1: None, 9: None}
    assert seen[-1] == ([date(2026, 1, 3)], 2)
    replay.land((FILE, 1, block("A", 'at="08:03"')))
    assert replay.run(on_dates=follow)[0] == 28980
