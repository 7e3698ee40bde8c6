"""Times of day as numbers."""

from __future__ import annotations

from railyard.functions import time_of_day

TIMES = {
    "00:00": 0, "7:05": 25500, "07:05": 25500, "23:59:59": 86399, "7:05:09": 25509, "99:99:99": 362439, "10:20\n": 37200, "10:20:30\r\n": 37230,
    None: None, "": None, ":": None, "1:2": None, "10:20:3": None, "10:20:": None, "123:00": None, " 10:20": None, "10:20 ": None, "-1:20": None,
    "10:20:30:40": None, "10:2a": None, "١٠:٢٠": None,
}


def test_times_of_day(spark):
    rows = spark.createDataFrame([(t,) for t in TIMES], "t string")
    assert {r.t: r.s for r in rows.select("t", time_of_day("t").alias("s")).collect()} == TIMES


def test_times_are_not_split_into_lists(spark):
    # A list for each part of each time takes most of the work of a restore.
    assert "split" not in str(time_of_day("t"))
