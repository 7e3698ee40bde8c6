"""A tiny hand-checked rail data set (five stations, five timetable rows,
three feed files) written as raw tables, and the results derived by hand
from the rules.  All names and codes are made up for the test."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

STOP_FIELDS = ("tpl", "act", "plan_act", "can", "plat", "wta", "wtd", "wtp", "pta", "ptd", "fd", "rdelay")
STOP = T.StructType([T.StructField(f, T.StringType()) for f in STOP_FIELDS])
LISTS = ("or_stops", "opor_stops", "ip_stops", "opip_stops", "pp_stops", "dt_stops", "opdt_stops")
TIMETABLE = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("rid", "uid", "train_id", "ssd", "toc", "status",
                                                "is_passenger_svc", "deleted", "is_charter", "file_name")]
    + [T.StructField("file_position", T.LongType())]
    + [T.StructField(c, T.ArrayType(STOP)) for c in LISTS])


def stop(tpl, **kw):
    return tuple(tpl if f == "tpl" else kw.get(f) for f in STOP_FIELDS)


def journey(rid, uid, train_id, ssd, toc, pos, passenger=None, deleted=None, **lists):
    return (rid, uid, train_id, ssd, toc, None, passenger, deleted, None, "2026-01-01.xml", pos,
            *[lists.get(c, []) for c in LISTS])


JOURNEYS = [
    journey("R1", "U1", "1A01", "2026-01-01", "AA", 0,
            or_stops=[stop("ALDRX", wtd="08:00", ptd="08:00", plat="01")],
            pp_stops=[stop("JUNCTN", wtp="08:04"), stop("DALE", wtp="08:15")],
            ip_stops=[stop("BIRCHV", wta="08:09", wtd="08:10:30", pta="08:09", ptd="08:10")],
            dt_stops=[stop("CEDARRD", wta="08:30", pta="08:30")]),
    journey("R2", "U2", None, "2026-01-01", "BB", 1, deleted="true",
            opor_stops=[stop("ALDRX", wtd="10:00")],
            opip_stops=[stop("BIRCHV", wta="10:09", wtd="10:10", can="true")],
            opdt_stops=[stop("ALDRX", wta="10:30")]),
    journey("R3", "U3", "2C03", "2026-01-01", "AA", 2,
            or_stops=[stop("BIRCHV", wtd="23:58")], dt_stops=[stop("CEDARRD", wta="00:20")]),
    journey("R4", "U4", "5Z04", "2026-01-01", "AA", 3, passenger="false", or_stops=[stop("ELMHALT", wtd="09:00")]),
    journey("R5", "U5", "1A05", "2026-01-02", "AA", 4, or_stops=[stop("ELMHALT", wtd="09:00")]),
]

DECL = '<?xml version="1.0" encoding="utf-8"?>'
HEAD = '<Pport xmlns="urn:example:feed" xmlns:fc="urn:example:forecast">'


def block(body):
    return DECL + HEAD + body + "</Pport>\n"


FEED = [
    ("2026-01-01-08.pport", 0, block('<uR updateOrigin="TD"><TS rid="R1" uid="U1" ssd="2026-01-01">\n'
                                     '<fc:Location tpl="ALDRX"><fc:dep at="08:03"/></fc:Location></TS></uR>')),
    ("2026-01-01-08.pport", 1, block('<uR><TS rid="R1" uid="U1" ssd="2026-01-01">\n'
                                     '<fc:Location tpl="ALDRX"><fc:dep at="08:02"/></fc:Location>\n'
                                     '<fc:Location tpl="BIRCHV"><fc:arr at="08:12"/><fc:dep at="08:13"/>'
                                     '</fc:Location></TS></uR>')),
    ("2026-01-01-08.pport", 2, block('<uR><TS rid="R1" uid="U1" ssd="2026-01-01">\n'
                                     '<fc:Location tpl="ALDRX"><fc:dep et="08:09"/></fc:Location>\n'
                                     '<fc:Location tpl="BIRCHV"><fc:dep atRemoved="true"/></fc:Location>\n'
                                     '<fc:Location tpl="DALE"><fc:pass at="08:19"/></fc:Location>\n'
                                     '<fc:Location tpl="CEDARRD"><fc:arr at="08:28"/></fc:Location></TS></uR>')),
    ("2026-01-01-10.pport", 0, block('<uR><TS rid="R2" uid="U2" ssd="2026-01-01">\n'
                                     '<fc:Location tpl="ALDRX"><fc:dep at="10:04"/></fc:Location>\n'
                                     '<fc:Location tpl="BIRCHV"><fc:dep atRemoved="true" at="10:16"/>'
                                     '</fc:Location>\n'
                                     '<fc:Location tpl="ALDRX"><fc:arr at="10:39"/></fc:Location></TS></uR>')),
    ("2026-01-02-00.pport", 0, block('<uR><TS rid="R3" uid="U3" ssd="2026-01-01">\n'
                                     '<fc:Location tpl="BIRCHV"><fc:dep at="00:03"/></fc:Location>\n'
                                     '<fc:Location tpl="CEDARRD"><fc:arr at="00:26"/></fc:Location></TS></uR>')),
]

STATIONS = [
    ("Alder Cross", "ALD", "100100", (53.5, -1.5)),
    ("Birch Vale", "BIR", "100200", (53.75, -1.25)),
    ("Cedar Road", "CED", "100300", (54.0, -1.0)),
    ("Dale Alder", "DAL", "100400", (54.25, -0.75)),
    ("Elm Halt", "ELM", "100500", (54.5, -0.5)),
]

CODES = [(0, "JUNCTN", " "), (1, "ALDRX", "ALD"), (2, "ALDRSDG", "ALD"), (3, "BIRCHV", "BIR"),
         (4, "CEDARRD", "CED"), (5, "DALE", "DAL"), (6, "ELMHALT", "ELM")]


def hm(text):
    h, m = text.split(":")[:2]
    return int(h) * 3600 + int(m) * 60


# (journey, type, station) -> (actual arrival, departure, passing, delay seconds)
EXPECTED_STOPS = {
    ("R1", "OR", "ALDRX"): (None, hm("08:02"), None, 120),
    ("R1", "IP", "BIRCHV"): (hm("08:12"), None, None, None),
    ("R1", "PP", "DALE"): (None, None, hm("08:19"), None),
    ("R1", "DT", "CEDARRD"): (hm("08:28"), None, None, 0),
    ("R2", "OPOR", "ALDRX"): (hm("10:39"), hm("10:04"), None, 240),
    ("R2", "OPIP", "BIRCHV"): (None, hm("10:16"), None, 360),
    ("R2", "OPDT", "ALDRX"): (hm("10:39"), hm("10:04"), None, 540),
    ("R3", "OR", "BIRCHV"): (None, None, None, None),
    ("R3", "DT", "CEDARRD"): (None, None, None, None),
}

EXPECTED_ANALYSIS = {
    "ALDRX": (3, 5.0, 2, 3.0, 1),
    "BIRCHV": (3, 6.0, 1, 0.0, 2),
    "CEDARRD": (2, 0.0, 3, 0.0, 2),
    "DALE": (1, 0.0, 3, 0.0, 2),
    "ELMHALT": (0, 0.0, 3, 0.0, 2),
}


def write_raw(spark: SparkSession, folder: str) -> str:
    """Write the data set as raw tables under folder and return it."""
    spark.createDataFrame(
        [(n, c, nlc, {"latitude": lat, "longitude": lon}) for n, c, nlc, (lat, lon) in STATIONS],
        "name string, crs_code string, national_location_code string, "
        "location struct<latitude:double,longitude:double>").write.parquet(f"{folder}/station_list.parquet")
    spark.createDataFrame([(p, t, a, None, None, None) for p, t, a in CODES],
                          "position bigint, tiploc string, three_alpha string, nlc string, stanox string, "
                          "description string").write.parquet(f"{folder}/location_codes.parquet")
    spark.createDataFrame(JOURNEYS, TIMETABLE).write.parquet(f"{folder}/timetable_journeys.parquet")
    spark.createDataFrame(FEED, "file_name string, message_no bigint, message string").write.parquet(
        f"{folder}/feed_messages.parquet")
    return folder
