"""Feed parsing, quarantine, time events and latest actuals against the
plain-Python rules, on the small tables and on hand-made odd blocks."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railyard.operators import feed
from tests import bruteforce as bf

DECL = '<?xml version="1.0" encoding="utf-8"?>'
NS = 'xmlns="urn:example:feed" xmlns:fc="urn:example:forecast"'

# Made-up feed blocks for the test: a prefix other than fc, two statuses in one
# update, a bad retraction flag, trailing junk, a second document, a blank block,
# a truncated block, a notice and a repeated block.
ODD_BLOCKS = [
    ("2026-01-03-08.pport", 0, DECL + f'<Pport {NS}><uR updateOrigin="TD" requestSource="r1" requestID="q1">'
     '<TS rid="J1" uid="U1" ssd="2026-01-03"><fc:Location tpl="AAA"><fc:arr at="08:01"/><fc:arr at="08:02:30"/>'
     '<fc:dep et="08:05"/></fc:Location></TS><TS rid="J2" ssd="2026-01-02"><fc:Location tpl="BBB">'
     '<fc:pass at="08:07"/></fc:Location></TS></uR></Pport>\n'),
    ("2026-01-03-08.pport", 1, DECL + '<Pport xmlns="urn:example:feed" xmlns:ns5="urn:example:forecast"><uR>'
     '<TS rid="J1" ssd="2026-01-03"><ns5:Location tpl="AAA"><ns5:arr atRemoved="true"/></ns5:Location>'
     '<ns5:Location tpl="CCC"><ns5:dep atRemoved="true" at="08:20"/></ns5:Location></TS></uR></Pport>'),
    ("2026-01-03-08.pport", 2, DECL + f'<Pport {NS}><uR><TS rid="J3" ssd="2026-01-03"><fc:Location tpl="DDD">'
     '<fc:arr atRemoved="yes"/></fc:Location></TS></uR></Pport>'),
    ("2026-01-03-08.pport", 3, DECL + f'<Pport {NS}><uR><TS rid="J4" ssd="2026-01-03"></TS></uR></Pport><x/>'),
    ("2026-01-03-08.pport", 4, DECL + f'<Pport {NS}><uR/></Pport>' + DECL + f'<Pport {NS}><uR/></Pport>'),
    ("2026-01-03-08.pport", 5, "  \n\t "),
    ("2026-01-03-08.pport", 6, DECL + f'<Pport {NS}><uR><TS rid="J5" ssd="2026-01-03"><fc:Location tpl="E'),
    ("2026-01-03-08.pport", 7, DECL + '<Pport xmlns="urn:example:feed"><uR updateOrigin="CIS"><OW id="1">'
     '<Msg>Buses replace trains &amp; more</Msg></OW></uR></Pport>'),
    ("2026-01-03-08.pport", 1, DECL + '<Pport xmlns="urn:example:feed" xmlns:ns5="urn:example:forecast"><uR>'
     '<TS rid="J1" ssd="2026-01-03"><ns5:Location tpl="AAA"><ns5:arr atRemoved="true"/></ns5:Location>'
     '<ns5:Location tpl="CCC"><ns5:dep atRemoved="true" at="08:20"/></ns5:Location></TS></uR></Pport>'),
    ("2026-01-03-09.pport", 0, DECL + f'<Pport {NS}><uR><TS rid="J1" ssd="2026-01-03"><fc:Location tpl="AAA">'
     '<fc:arr at="08:03"/></fc:Location></TS></uR></Pport>'),
]


def _rows_from(path):
    return pq.read_table(path).to_pylist()


def _datasets(sf_small, odd):
    return {"sf0.001": _rows_from(f"{sf_small}/feed_messages.parquet"),
            "odd": _rows_from(f"{odd}/feed_messages.parquet"),
            "made_up": [dict(file_name=a, message_no=b, message=c) for a, b, c in ODD_BLOCKS]}


@pytest.fixture(scope="module")
def datasets(sf_small, odd):
    return _datasets(sf_small, odd)


def _frame(spark, rows):
    return spark.createDataFrame([(r["file_name"], r["message_no"], r["message"]) for r in rows],
                                 "file_name string, message_no bigint, message string")


@pytest.mark.parametrize("name", ["sf0.001", "odd", "made_up"])
def test_quarantine(spark, datasets, name):
    rows = datasets[name]
    got = sorted(tuple(r) for r in feed.feed_quarantine(feed.parse_blocks(_frame(spark, rows))).collect())
    assert got == sorted(bf.quarantine(bf.unique_blocks(rows)))


@pytest.mark.parametrize("name", ["sf0.001", "odd", "made_up"])
def test_locations(spark, datasets, name):
    rows = datasets[name]
    cols = ["file_name", "message_no", "location_index", "update_origin", "request_source", "request_id",
            "rid", "uid", "ssd", "tpl"]
    got = sorted(tuple(r) for r in feed.locations(feed.parse_blocks(_frame(spark, rows))).select(*cols).collect())
    want = sorted(tuple(d[c] for c in cols) for d in bf.locations(bf.unique_blocks(rows)))
    assert got == want


@pytest.mark.parametrize("name", ["sf0.001", "odd", "made_up"])
@pytest.mark.parametrize("late_days", [0, 1])
def test_time_events(spark, datasets, name, late_days):
    rows = datasets[name]
    cols = ["file_name", "message_no", "location_index", "kind", "element_index", "journey_id", "tiploc",
            "action", "actual", "service_date"]
    got = feed.time_events(feed.parse_blocks(_frame(spark, rows)), late_days=late_days).select(*cols).collect()
    want = bf.time_events(bf.unique_blocks(rows), late_days)
    assert sorted(tuple(r) for r in got) == sorted(tuple(d[c] for c in cols) for d in want)


@pytest.mark.parametrize("name", ["sf0.001", "odd", "made_up"])
def test_latest_actuals_match_sequential_fold(spark, datasets, name):
    rows = datasets[name]
    events = feed.time_events(feed.parse_blocks(_frame(spark, rows)), dedupe=False)
    got = {(r.journey_id, r.tiploc, r.kind): (r.actual, r.file_name, r.message_no)
           for r in feed.latest_actuals(events).collect()}
    assert got == bf.latest_actuals(bf.time_events(bf.unique_blocks(rows)))


def test_made_up_blocks_classified(spark):
    rows = [dict(file_name=a, message_no=b, message=c) for a, b, c in ODD_BLOCKS]
    status = {(r.file_name, r.message_no): r.status for r in
              feed.parse_blocks(_frame(spark, rows)).select("file_name", "message_no", "status").collect()}
    f = "2026-01-03-08.pport"
    assert status[(f, 0)] == "ok" and status[(f, 1)] == "ok" and status[(f, 7)] == "ok"
    assert status[(f, 2)] == "bad_boolean"
    assert status[(f, 3)] == "malformed" and status[(f, 4)] == "malformed" and status[(f, 6)] == "malformed"
    assert status[(f, 5)] == "blank"


def test_dropped_late_statuses(spark, datasets):
    rows = datasets["made_up"] + datasets["odd"]
    got = {r.file_name: (r.statuses, r.time_elements, r.journeys)
           for r in feed.dropped_late_statuses(feed.parse_blocks(_frame(spark, rows))).collect()}
    want = {}
    for (fn, no), msg in bf.unique_blocks(rows).items():
        status, root = bf.parse_block(msg)
        if status != "ok":
            continue
        for ur in root:
            if bf.local(ur.tag) != "uR":
                continue
            for ts in ur:
                if bf.local(ts.tag) != "TS" or bf.to_date(ts.get("ssd")) == bf.file_day(fn):
                    continue
                n = sum(1 for loc in ts if bf.local(loc.tag) == "Location"
                        for el in loc if bf.local(el.tag) in ("arr", "dep", "pass"))
                s, e, j = want.get(fn, (0, 0, set()))
                want[fn] = (s + 1, e + n, j | {ts.get("rid")})
    assert got == {k: (s, e, len(j)) for k, (s, e, j) in want.items()}


def test_no_python_in_feed_plan(spark, datasets):
    events = feed.time_events(feed.parse_blocks(_frame(spark, datasets["made_up"])))
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert events.where(F.col("action") == "set").count() > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd", "made_up"])
def test_packed_replay_key_gives_same_latest(spark, datasets, name):
    frame = _frame(spark, datasets[name])
    events = feed.time_events(feed.parse_blocks(frame), dedupe=False)
    plain = sorted(tuple(r) for r in feed.latest_actuals(events).collect())
    keyed = feed.latest_actuals(events, feed.file_ranks(frame))
    assert sorted(tuple(r) for r in keyed.collect()) == plain
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_unmatched_events_count_repeated_blocks_once(spark, odd):
    from railyard.plans import rail

    rows = _rows_from(f"{odd}/feed_messages.parquet")
    events = [e for e in bf.time_events(bf.unique_blocks(rows)) if e["action"] in ("set", "retract")]
    stops = {(r.journey_id, r.station_tiploc) for r in rail.feed_replay(spark, odd).collect()}
    want = {}
    for e in events:
        k = (e["journey_id"], e["tiploc"])
        if k not in stops:
            want[k] = want.get(k, 0) + 1
    got = {(r.journey_id, r.tiploc): r.events for r in rail.unmatched_feed_events(spark, odd).collect()}
    assert got == want


def _status(spark, *messages):
    rows = [("2026-01-03-08.pport", i, m) for i, m in enumerate(messages)]
    blocks = feed.parse_blocks(spark.createDataFrame(rows, "file_name string, message_no long, message string"))
    return [r["status"] for r in blocks.orderBy("message_no").collect()]


def test_one_document_per_block(spark):
    """Made-up blocks: comments and CDATA are no structure, a second root is."""
    one = f'<Pport {NS}><uR/></Pport>'
    good = [one + "<!-- end -->", DECL + "<!-- <a> -->" + one,
            DECL + f'<Pport {NS}><uR><OW><Msg><![CDATA[<?xml <b>]]> atRemoved="yes"</Msg></OW></uR></Pport>',
            DECL + f'<Pport {NS}/>', DECL + f'<Pport {NS}><Pport a=">"><uR/></Pport></Pport>']
    assert _status(spark, *good) == ["ok"] * len(good)
    assert _status(spark, one + one, DECL + one + "<x/>", f"<Pport {NS}/>" + one) == ["malformed"] * 3


def test_large_blocks_replay_in_order(spark):
    """A made-up block of 5,000 locations at one station: the last one wins."""
    at = lambda i: f'<fc:Location tpl="AAA"><fc:arr at="{i // 3600:02}:{i // 60 % 60:02}:{i % 60:02}"/></fc:Location>'
    block = DECL + f'<Pport {NS}><uR><TS rid="J1" ssd="2026-01-03">{"".join(map(at, range(5000)))}</TS></uR></Pport>'
    frame = spark.createDataFrame([("2026-01-03-08.pport", 7, block)], "file_name string, message_no long, message string")
    events = feed.time_events(feed.parse_blocks(frame))
    found = feed.latest_actuals(events, feed.file_ranks(frame)).collect()
    assert [(r["actual"], r["file_name"], r["message_no"]) for r in found] == [(4999, "2026-01-03-08.pport", 7)]
