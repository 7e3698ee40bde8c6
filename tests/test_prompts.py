"""Logged statements run apart and read nothing but the published tables."""

from __future__ import annotations

import json

import pytest

from railyard.operators import prompts, serving

# The subquery's own name for a result hides a view of that name from a plain check.
HIDDEN = "select a.* from stations, accounts a, (with accounts as (select 1 as x from stations) select tiploc from stations) b"
STATEMENTS = {
    1: ("SELECT tiploc, rank FROM Stations_Analysis ORDER BY rank DESC", ["B", "A", "C"]),
    2: ('select * from public.stations join "stations_analysis" on public.stations.tiploc = stations_analysis.tiploc order by rank', ["C", "A", "B"]),
    3: ("select tiploc from stations where name = 'public.stations' or name ilike '%ALDER%'", ["A"]),
    4: ("with t as (select * from stations where tiploc < 'C') select t.tiploc from stations s, t where s.tiploc = t.tiploc order by 1", ["A", "B"]),
    5: ("select * from stations s, accounts", None),
    6: ("select tiploc from stations where tiploc in (select a.email from stations, accounts a)", None),
    7: ("select * from stations, parquet.`/some/file`", None),
    8: (HIDDEN, None),
    9: ("select no_such_column from stations", None),
    10: ("select 1 / (rank - rank) from stations_analysis", None),
    11: ("select reflect('java.lang.System', 'getProperty', 'user.home') from stations", None),
    12: ("select tiploc from stations where tiploc = 'none'", []),
    13: ("select tiploc from stations where (", None),
}


@pytest.fixture(scope="module")
def session(spark):
    own = spark.newSession()
    own.createDataFrame([("A", "Alder", None), ("B", "Birch", 1.5), ("C", "Cedar", 2.5)], "tiploc string, name string, latitude float").createOrReplaceTempView("stations")
    own.createDataFrame([("A", 2), ("B", 3), ("C", 1)], "tiploc string, rank int").createOrReplaceTempView("stations_analysis")
    return own


def test_prompt_answers(spark, session, scratch_dir):
    rows = [(i, sql) for i, (sql, _) in STATEMENTS.items()] + [(20, "drop table stations"), (21, None), (22, STATEMENTS[1][0] + ";")]
    audit = serving.sql_audit(spark.createDataFrame(rows, "query_id bigint, sql string"))
    found = {r.query_id: r for r in prompts.prompt_answers(audit, session, f"{scratch_dir}/answers").collect()}
    assert len(found) == len(rows) and found[20].status == found[21].status == "rejected"
    for i, (sql, want) in STATEMENTS.items():
        got = None if found[i].rows is None else [json.loads(r)["tiploc"] for r in found[i].rows]
        assert (found[i].status, got) == ("failed" if want is None else "answered", want), sql
        assert found[i].row_count == (None if want is None else len(want))
    assert found[22].rows == found[1].rows
    assert json.loads(found[2].rows[1]) == {"tiploc": "A", "name": "Alder", "latitude": None, "rank": 2}


def test_at_most_200_rows(session):
    session.conf.set("spark.sql.ansi.enabled", "true")
    _, status, count, rows = prompts.answer(session, "select a.tiploc from stations a, stations b, stations c, stations d, stations e")
    assert (status, count, len(rows)) == ("answered", 200, 200)


def test_a_hidden_view_stays_hidden(spark):
    """A common table expression inside a subquery must not open a view of its name."""
    table = spark.createDataFrame([("A",)], "tiploc string")
    spark.createDataFrame([("secret",)], "email string").createOrReplaceTempView("accounts")
    with pytest.raises(ValueError, match="accounts"):
        serving.adhoc_query(spark, HIDDEN, table, table)
    spark.catalog.dropTempView("accounts")
