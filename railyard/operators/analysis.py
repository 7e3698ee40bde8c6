"""Punctuality analysis over replayed stops.

Every aggregate is computed from integer seconds and divided last, so equal
averages compare equal and ranks tie exactly.  Stops are aggregated per key
before any join with stations or journeys (partial aggregation runs on the
map side, so a hub station holding a large share of stops costs nothing
extra), and only then joined to the small dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions import compared_actual, in_window, planned_time, seconds_late
from railyard.functions.columns import COMMUTE_END, COMMUTE_START
from railyard.operators.common import rank_worst_first


def with_delay(stops: DataFrame, wrap_midnight: bool = False) -> DataFrame:
    """Adds planned, actual and delay_seconds (floored at 0, null when either time is missing)."""
    planned = planned_time()
    actual = compared_actual()
    return stops.withColumn("planned", planned.cast("int")).withColumn("actual", actual.cast("int")).withColumn(
        "delay_seconds", seconds_late(F.col("actual"), F.col("planned"), wrap_midnight))


def stop_delays(stops: DataFrame, wrap_midnight: bool = False, start: int = COMMUTE_START,
                end: int = COMMUTE_END) -> DataFrame:
    """Per-stop delay with the planned and actual times it compares and a window flag."""
    d = with_delay(stops, wrap_midnight)
    return d.select("journey_id", "stop_type", "station_tiploc", "service_date", "planned", "actual",
                    "delay_seconds", in_window(F.col("planned"), start, end).alias("in_window"))


def _minutes(total: F.Column, n: F.Column) -> F.Column:
    return F.when(n > 0, total.cast("double") / n / 60.0).otherwise(F.lit(0.0))


def _delay_sums(d: DataFrame, keys: list[str], start: int, end: int) -> DataFrame:
    win = in_window(F.col("planned"), start, end)
    return d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("service_count"),
        F.sum("delay_seconds").cast("long").alias("_sum"),
        F.count("delay_seconds").alias("_n"),
        F.sum(F.when(win, F.col("delay_seconds"))).cast("long").alias("_sum_w"),
        F.count(F.when(win, F.col("delay_seconds"))).alias("_n_w"),
        F.sum(F.when(win, 1).otherwise(0)).cast("long").alias("_in_window"),
    )


def station_analysis(stations: DataFrame, stops: DataFrame, wrap_midnight: bool = False,
                     start: int = COMMUTE_START, end: int = COMMUTE_END) -> DataFrame:
    """Per station: stop rows, average delay and peak-window average delay in
    minutes (0 without delays), and worst-first ranks of both averages."""
    sums = _delay_sums(with_delay(stops, wrap_midnight), ["station_tiploc"], start, end)
    joined = stations.select("tiploc").join(sums, stations.tiploc == sums.station_tiploc, "left")
    out = joined.select(
        "tiploc",
        F.coalesce(F.col("service_count"), F.lit(0)).cast("long").alias("service_count"),
        _minutes(F.coalesce(F.col("_sum"), F.lit(0)), F.coalesce(F.col("_n"), F.lit(0))).alias("delay_average"),
        _minutes(F.coalesce(F.col("_sum_w"), F.lit(0)), F.coalesce(F.col("_n_w"), F.lit(0)))
        .alias("delay_average_commute"),
    )
    out = rank_worst_first(out, "delay_average", "delay_rank")
    out = rank_worst_first(out, "delay_average_commute", "delay_rank_commute")
    return out.select("tiploc", "service_count", "delay_average", "delay_rank", "delay_average_commute",
                      "delay_rank_commute")


def station_analysis_by_date(stations: DataFrame, stops: DataFrame) -> DataFrame:
    """The station analysis per service date, ranked within each date.

    Stops are first reduced to one row per (station, date); that small table
    is persisted and size-checked once, and the service dates are taken from
    it.  The output grid is every station for every such date: both sides are
    small dimensions and the grid is the output itself."""
    from railyard.operators.common import broadcast_if_small, dimension

    sums = dimension(_delay_sums(with_delay(stops), ["station_tiploc", "service_date"], COMMUTE_START,
                                 COMMUTE_END))
    dates = broadcast_if_small(sums.select("service_date").distinct(), 100_000)
    grid = stations.select("tiploc").crossJoin(dates)
    joined = grid.join(sums, (grid.tiploc == sums.station_tiploc) & (grid.service_date == sums.service_date),
                       "left")
    out = joined.select(
        "tiploc", grid.service_date,
        F.coalesce(F.col("service_count"), F.lit(0)).cast("long").alias("service_count"),
        _minutes(F.coalesce(F.col("_sum"), F.lit(0)), F.coalesce(F.col("_n"), F.lit(0))).alias("delay_average"),
        _minutes(F.coalesce(F.col("_sum_w"), F.lit(0)), F.coalesce(F.col("_n_w"), F.lit(0)))
        .alias("delay_average_commute"),
    )
    out = rank_worst_first(out, "delay_average", "delay_rank", ["service_date"])
    out = rank_worst_first(out, "delay_average_commute", "delay_rank_commute", ["service_date"])
    return out.select("tiploc", "service_date", "service_count", "delay_average", "delay_rank",
                      "delay_average_commute", "delay_rank_commute")


def station_peak_delay(stations: DataFrame, stops: DataFrame, window_start: int, window_end: int) -> DataFrame:
    """Average delay and rank per station over any time-of-day window."""
    sums = _delay_sums(with_delay(stops), ["station_tiploc"], window_start, window_end)
    joined = stations.select("tiploc").join(sums, stations.tiploc == sums.station_tiploc, "left")
    out = joined.select(
        "tiploc",
        F.coalesce(F.col("_in_window"), F.lit(0)).cast("long").alias("stops_in_window"),
        _minutes(F.coalesce(F.col("_sum_w"), F.lit(0)), F.coalesce(F.col("_n_w"), F.lit(0)))
        .alias("delay_average_window"),
    )
    return rank_worst_first(out, "delay_average_window", "delay_rank_window")


def operator_punctuality(journeys: DataFrame, stops: DataFrame) -> DataFrame:
    """Per train operator: journeys, stop rows and both averages with ranks.

    Stops are first reduced to one row per journey, then joined one-to-one
    with journeys and summed per operator."""
    per_journey = _delay_sums(with_delay(stops), ["journey_id"], COMMUTE_START, COMMUTE_END)
    j = journeys.select("id", "train_operator_code")
    joined = j.join(per_journey, j.id == per_journey.journey_id, "left")
    per_op = joined.groupBy("train_operator_code").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.coalesce(F.sum("service_count"), F.lit(0)).cast("long").alias("stops"),
        F.coalesce(F.sum("_sum"), F.lit(0)).alias("_sum"), F.coalesce(F.sum("_n"), F.lit(0)).alias("_n"),
        F.coalesce(F.sum("_sum_w"), F.lit(0)).alias("_sum_w"), F.coalesce(F.sum("_n_w"), F.lit(0)).alias("_n_w"),
    )
    out = per_op.select("train_operator_code", "journeys", "stops",
                        _minutes(F.col("_sum"), F.col("_n")).alias("delay_average"),
                        _minutes(F.col("_sum_w"), F.col("_n_w")).alias("delay_average_commute"))
    out = rank_worst_first(out, "delay_average", "delay_rank")
    out = rank_worst_first(out, "delay_average_commute", "delay_rank_commute")
    return out.select("train_operator_code", "journeys", "stops", "delay_average", "delay_rank",
                      "delay_average_commute", "delay_rank_commute")


def station_delay_quantiles(stops: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per station.

    percentile_approx returns values from the data with rank error at most
    n / accuracy; its sketches merge map-side, so no station's delays are
    gathered in one place."""
    d = with_delay(stops).where(F.col("delay_seconds").isNotNull())
    q = F.percentile_approx("delay_seconds", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy(F.col("station_tiploc").alias("tiploc")).agg(
        F.count(F.lit(1)).alias("delays"), q.alias("q")).select(
        "tiploc", "delays", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"))


def station_hourly_delay(stops: DataFrame) -> DataFrame:
    """Average delay per station and planned hour of day."""
    d = with_delay(stops).where(F.col("planned").isNotNull())
    return d.groupBy(F.col("station_tiploc").alias("tiploc"),
                     F.floor(F.col("planned") / 3600).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("stops"), F.count("delay_seconds").alias("delays"),
        _minutes(F.coalesce(F.sum("delay_seconds"), F.lit(0)), F.count("delay_seconds")).alias("delay_average"))


def journey_punctuality(journeys: DataFrame, stops: DataFrame) -> DataFrame:
    """Per journey with stops: operator, date, stop rows, reported delays, mean,
    largest and destination delay."""
    d = with_delay(stops)
    dest = F.col("stop_type").isin("DT", "OPDT")
    per = d.groupBy("journey_id").agg(
        F.count(F.lit(1)).alias("stops"), F.count("delay_seconds").alias("reported"),
        F.sum("delay_seconds").cast("long").alias("_sum"),
        F.max("delay_seconds").alias("delay_max"),
        F.max(F.when(dest, F.col("delay_seconds"))).alias("destination_delay"),
    )
    j = journeys.select("id", "train_operator_code", "service_date")
    joined = per.join(j, per.journey_id == j.id, "left")
    return joined.select(
        "journey_id", "train_operator_code", "service_date", "stops", "reported",
        F.when(F.col("reported") > 0, F.col("_sum").cast("double") / F.col("reported") / 60.0).alias("delay_average"),
        F.col("delay_max").cast("int"), F.col("destination_delay").cast("int"))


def station_cancellations(stations: DataFrame, stops: DataFrame, journeys: DataFrame) -> DataFrame:
    """Cancelled calls per station and their share of its stop rows."""
    deleted = journeys.where(F.col("deleted")).select(F.col("id").alias("_deleted_id"))
    s = stops.join(deleted, stops.journey_id == deleted._deleted_id, "left")
    per = s.groupBy("station_tiploc").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(F.when(F.col("cancelled"), 1).otherwise(0)).cast("long").alias("cancelled"),
        F.sum(F.when(F.col("_deleted_id").isNotNull(), 1).otherwise(0)).cast("long").alias("deleted_journey_stops"),
    )
    joined = stations.select("tiploc").join(per, stations.tiploc == per.station_tiploc, "left")
    n = F.coalesce(F.col("stops"), F.lit(0)).cast("long")
    c = F.coalesce(F.col("cancelled"), F.lit(0)).cast("long")
    return joined.select(
        "tiploc", n.alias("stops"), c.alias("cancelled"),
        F.coalesce(F.col("deleted_journey_stops"), F.lit(0)).cast("long").alias("deleted_journey_stops"),
        F.when(n > 0, c.cast("double") / n).otherwise(F.lit(0.0)).alias("cancelled_share"))


def feed_coverage(stops: DataFrame) -> DataFrame:
    """Per service date: stops, stops with any actual, stops with a delay, and the share with an actual."""
    d = with_delay(stops)
    any_actual = (F.col("actual_arrival").isNotNull() | F.col("actual_departure").isNotNull()
                  | F.col("actual_passing").isNotNull())
    return d.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(F.when(any_actual, 1).otherwise(0)).cast("long").alias("with_actual"),
        F.count("delay_seconds").alias("with_delay"),
    ).withColumn("actual_share", F.col("with_actual").cast("double") / F.col("stops"))


def station_dwell_times(stops: DataFrame) -> DataFrame:
    """How long trains stand at each station: per station, calls with a planned
    arrival and departure, the mean planned dwell, and over calls that also
    have both actual times the mean actual dwell and the mean extra dwell
    (actual minus planned), all in seconds."""
    planned = F.col("working_departure") - F.col("working_arrival")
    actual = F.col("actual_departure") - F.col("actual_arrival")
    calls = stops.where(F.col("working_arrival").isNotNull() & F.col("working_departure").isNotNull())
    both = F.col("actual_arrival").isNotNull() & F.col("actual_departure").isNotNull()
    return calls.groupBy(F.col("station_tiploc").alias("tiploc")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg(planned).alias("planned_dwell"),
        F.count(F.when(both, 1)).alias("reported"),
        F.avg(F.when(both, actual)).alias("actual_dwell"),
        F.avg(F.when(both, actual - planned)).alias("extra_dwell"))
