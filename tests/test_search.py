"""Station search against a plain-Python version of its rules."""

from __future__ import annotations

import re
import urllib.parse

import pyarrow.parquet as pq
import pytest

from railyard.operators import serving
from railyard.plans import rail
from railyard.plans import serving as serving_jobs
from railyard.plans.context import Job

ESCAPES = re.compile(r"%(?![0-9A-Fa-f]{2})")


def decode(text):
    """Form decoding: '+' is a space, %XX a byte; a bad escape gives None."""
    if ESCAPES.search(text):
        return None
    return urllib.parse.unquote_plus(text, errors="replace")


def term_of(query):
    for pair in (query or "").split("&"):
        name, eq, value = pair.partition("=")
        k, v = decode(name), decode(value if eq else "")
        if k == "search" and v is not None:
            return v.strip()
    return ""


def like(term):
    pattern, out, i = "%" + term + "%", [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.compile("".join(out), re.I | re.S)


def search(stations, terms):
    out = {}
    for t in terms:
        if t == "":
            out[t] = {s: None for s, _ in stations}
            continue
        rx = like(t)
        hits = [(0 if rx.fullmatch(code) else 1, name, code) for code, name in stations
                if rx.fullmatch(code) or rx.fullmatch(name)]
        out[t] = {code: i + 1 for i, (_, _, code) in enumerate(sorted(hits)[:5])}
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_search_matches_python(spark, dataset):
    from tests.conftest import data_root

    folder = f"{data_root()}/{dataset}"
    stations = [(r.tiploc, r.name) for r in rail.stations_frame(Job.open(spark, folder)).collect()]
    requests = pq.read_table(f"{folder}/api_requests.parquet").to_pylist()
    terms = {term_of(r["query"]) for r in requests if r["path"] == "/station"}
    got = {}
    for r in serving_jobs.station_search(spark, folder).collect():
        got.setdefault(r.term, {})[r.tiploc] = r.rank
    assert got == {t: v for t, v in search(stations, terms).items() if v}


def test_made_up_terms(spark):
    # Made-up stations and search terms for the test.
    stations = [("ALDRX", "Alder Cross"), ("PCT", "100% Halt"), ("BSL", "Back\\Slash"), ("ELM", "Élan Mill")]
    df = spark.createDataFrame(stations, "tiploc string, name string")
    terms = ["%", "_", "100\\%", "k\\", "k\\\\s", "élan", "x_c", "ALD", "a%c", "zzz"]
    got = {}
    for r in serving.station_search(df, spark.createDataFrame([(t,) for t in terms], "term string")).collect():
        got.setdefault(r.term, {})[r.tiploc] = r.rank
    want = {t: v for t, v in search(stations, terms).items() if v}
    assert got == want
