"""Constraint checks and foreign-key orphans on made-up rows."""

from __future__ import annotations

from railyard.operators import quality


def test_each_rule_fires(spark):
    # Made-up station rows for the test: a null name, a long tiploc, a repeated key and a repeated crs.
    rows = [("AAA", "1", "A", "AAA", 1.0, 2.0), ("TOOLONG1", "2", None, "BBB", 1.0, 2.0),
            ("AAA", "3", "C", "CCC", 1.0, 2.0), ("DDD", "4", "D", "CCC", 1.0, 2.0)]
    df = spark.createDataFrame(rows, "tiploc string, nlc string, name string, crs string, latitude float, "
                                     "longitude float")
    got = {(r.rule, r.column, r.value, r.rows) for r in quality.constraint_violations(df, "stations").collect()}
    assert got == {("not_null", "name", None, 1), ("max_length_7", "tiploc", "TOOLONG1", 1),
                   ("primary_key", "tiploc", "AAA", 2), ("unique", "crs", "CCC", 2)}


def test_orphans(spark):
    child = spark.createDataFrame([("j1",), ("j2",), ("j2",), (None,)], "journey_id string")
    parent = spark.createDataFrame([("j1",)], "id string")
    got = [tuple(r) for r in quality.orphans(child, "journey_id", parent, "id", "stops.journey_id").collect()]
    assert got == [("stops.journey_id", "j2", 2)]
