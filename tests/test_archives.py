"""Raw archive readers: the hand-checked data set written as JSON, XML and
feed-log files, read back into the raw table shapes."""

from __future__ import annotations

import json
import os

import pytest

from railyard.plans import rail
from railyard.sources import archives
from tests import golden


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("archives")
    stations = {"stations": [{"name": n, "crsCode": c, "nationalLocationCode": nlc,
                              "location": {"latitude": lat, "longitude": lon}}
                             for n, c, nlc, (lat, lon) in golden.STATIONS]}
    (root / "stations.json").write_text(json.dumps(stations, indent=1))
    corpus = {"TIPLOCDATA": [{"3ALPHA": a, "TIPLOC": t, "NLC": None, "STANOX": None, "NLCDESC": None}
                             for _, t, a in golden.CODES]}
    (root / "corpus.json").write_text(json.dumps(corpus, indent=1))
    os.makedirs(root / "timetable")
    xml = ['<?xml version="1.0" encoding="utf-8"?>', '<PportTimetable xmlns="urn:example:timetable">']
    for j in golden.JOURNEYS:
        rid, uid, train_id, ssd, toc, _, passenger, deleted = j[:8]
        attrs = {"rid": rid, "uid": uid, "trainId": train_id, "ssd": ssd, "toc": toc,
                 "isPassengerSvc": passenger, "deleted": deleted}
        xml.append("  <Journey " + " ".join(f'{k}="{v}"' for k, v in attrs.items() if v is not None) + ">")
        for column, element in (("or_stops", "OR"), ("opor_stops", "OPOR"), ("ip_stops", "IP"),
                                ("opip_stops", "OPIP"), ("pp_stops", "PP"), ("dt_stops", "DT"),
                                ("opdt_stops", "OPDT")):
            for s in j[11 + golden.LISTS.index(column)]:
                names = ("tpl", "act", "planAct", "can", "plat", "wta", "wtd", "wtp", "pta", "ptd", "fd", "rdelay")
                xml.append(f"    <{element} " + " ".join(f'{n}="{v}"' for n, v in zip(names, s) if v is not None)
                           + "/>")
        xml.append("  </Journey>")
    xml.append("</PportTimetable>")
    (root / "timetable" / "2026-01-01.xml").write_text("\n".join(xml))
    os.makedirs(root / "feed")
    by_file = {}
    for f, n, m in golden.FEED:
        by_file.setdefault(f, []).append((n, m))
    for f, blocks in by_file.items():
        (root / "feed" / f).write_text("".join(m for _, m in sorted(blocks)))
    return str(root)


def test_station_list_and_codes(spark, archive_dir):
    st = archives.read_station_list(spark, f"{archive_dir}/stations.json")
    assert sorted((r.name, r.crs_code, r.national_location_code, r.location.latitude) for r in st.collect()) == \
        sorted((n, c, nlc, lat) for n, c, nlc, (lat, _) in golden.STATIONS)
    codes = archives.read_location_codes(spark, f"{archive_dir}/corpus.json")
    assert [(r.position, r.tiploc, r.three_alpha) for r in codes.orderBy("position").collect()] == golden.CODES


def test_timetables(spark, archive_dir):
    tt = archives.read_timetables(spark, f"{archive_dir}/timetable/*.xml")
    got = {r.rid: r for r in tt.collect()}
    assert [got[j[0]].file_position for j in golden.JOURNEYS] == [j[10] for j in golden.JOURNEYS]
    r1 = got["R1"]
    assert r1.file_name == "2026-01-01.xml" and r1.train_id == "1A01" and r1.is_passenger_svc is None
    assert [(s.tpl, s.wtd, s.plat) for s in r1.or_stops] == [("ALDRX", "08:00", "01")]
    assert [s.tpl for s in r1.pp_stops] == ["JUNCTN", "DALE"]
    assert got["R2"].deleted == "true" and got["R2"].opip_stops[0].can == "true"


def test_feed_files(spark, archive_dir):
    feed = archives.read_feed_files(spark, f"{archive_dir}/feed/*.pport")
    got = sorted((r.file_name, r.message_no, r.message) for r in feed.collect())
    assert got == sorted(golden.FEED)


def test_pipeline_from_archives(spark, archive_dir, tmp_path):
    folder = str(tmp_path / "tables")
    archives.read_station_list(spark, f"{archive_dir}/stations.json").write.parquet(f"{folder}/station_list.parquet")
    archives.read_location_codes(spark, f"{archive_dir}/corpus.json").write.parquet(
        f"{folder}/location_codes.parquet")
    archives.read_timetables(spark, f"{archive_dir}/timetable/*.xml").write.parquet(
        f"{folder}/timetable_journeys.parquet")
    archives.read_feed_files(spark, f"{archive_dir}/feed/*.pport").write.parquet(f"{folder}/feed_messages.parquet")
    got = {r.tiploc: (r.service_count, r.delay_average, r.delay_rank, r.delay_average_commute,
                      r.delay_rank_commute) for r in rail.station_analysis_build(spark, folder).collect()}
    assert got == golden.EXPECTED_ANALYSIS


def test_gzipped_feed_files(spark, archive_dir, tmp_path):
    import gzip
    import shutil

    folder = tmp_path / "gz"
    folder.mkdir()
    for f in os.listdir(f"{archive_dir}/feed"):
        with open(f"{archive_dir}/feed/{f}", "rb") as src, gzip.open(folder / (f + ".gz"), "wb") as dst:
            shutil.copyfileobj(src, dst)
    feed = archives.read_feed_files(spark, f"{folder}/*.pport.gz")
    got = sorted((r.file_name, r.message_no, r.message) for r in feed.collect())
    assert got == sorted(golden.FEED)
