"""Partition replacement, ad-hoc SQL and request parsing on made-up rows."""

from __future__ import annotations

import base64
from datetime import date

import pytest

from railyard.operators import serving
from railyard.sources import store

DAYS = [date(2026, 1, d) for d in (1, 2, 3)]


def test_loaded_dates_without_rows_are_cleared(spark, scratch_dir):
    frame = lambda rows: spark.createDataFrame(rows, "id long, service_date date")
    stored = lambda: sorted(tuple(r) for r in store.read_table(spark, scratch_dir, "stops", frame([]).schema).select("id", "service_date").collect())
    store.replace_partitions(frame([(1, DAYS[0]), (2, DAYS[1])]), scratch_dir, "stops", "service_date", DAYS[:2])
    store.replace_partitions(frame([(3, DAYS[1])]), scratch_dir, "stops", "service_date", DAYS[1:2])
    assert stored() == [(1, DAYS[0]), (3, DAYS[1])]
    store.replace_partitions(frame([(4, DAYS[2])]), scratch_dir, "stops", "service_date", DAYS[1:])
    assert stored() == [(1, DAYS[0]), (4, DAYS[2])]
    store.replace_partitions(frame([]), scratch_dir, "stops", "service_date", DAYS)
    assert stored() == []


@pytest.mark.parametrize("sql", [
    "select * from stations, parquet.`/some/file`", "select * from stations where tiploc in (select email from customers)",
    "select * from stations s, customers", "select (select max(email) from customers) from stations",
    "with t as (select * from json.`/x`) select * from stations, t",
])
def test_adhoc_query_reads_published_tables_only(spark, sql):
    table = spark.createDataFrame([("A",)], "tiploc string")
    with pytest.raises(ValueError):
        serving.adhoc_query(spark, sql, table, table)


def test_adhoc_query_runs(spark):
    table = spark.createDataFrame([("A",), ("B",)], "tiploc string")
    sql = "select s.tiploc from stations s join stations_analysis t on s.tiploc = t.tiploc where s.tiploc = (select min(tiploc) from stations)"
    assert [tuple(r) for r in serving.adhoc_query(spark, sql, table, table).collect()] == [("A",)]


def test_invalid_escapes_count_as_absent(spark):
    rows = [("/station", q) for q in ("search=%+1a", "search=a%2", "search=a%20b", "search=%zz&search=c")]
    found = serving.search_terms(spark.createDataFrame(rows, "path string, query string"))
    assert sorted(r["term"] for r in found.collect()) == ["", "a b", "c"]
