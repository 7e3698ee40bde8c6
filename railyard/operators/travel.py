"""Journey planning over the public timetable: where a passenger can get to from
one station, how soon, and with how few trains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.columns import HALF_DAY, SECONDS_PER_DAY
from railyard.session import ensure_checkpoints


def public_calls(stops: DataFrame, journeys: DataFrame) -> DataFrame:
    """Where passengers can board and leave trains that run: service_date,
    journey_id, tiploc, arrival and departure in seconds since the date's midnight.

    Cancelled stops and deleted journeys are left out.  A time more than 12 hours
    before the latest one of its journey is on the next day."""
    deleted = journeys.where("deleted").select(F.col("id").alias("journey_id"))
    running = stops.where(~F.col("cancelled")).join(deleted, "journey_id", "left_anti")
    calls = running.select(
        "service_date", "journey_id", F.col("station_tiploc").alias("tiploc"),
        F.col("public_arrival").alias("arrival"), F.col("public_departure").alias("departure"),
    )
    latest = F.max(F.greatest("arrival", "departure")).over(Window.partitionBy("service_date", "journey_id"))
    unwrapped = [F.when(latest - F.col(c) > HALF_DAY, F.col(c) + SECONDS_PER_DAY).otherwise(F.col(c)).alias(c) for c in ("arrival", "departure")]
    return calls.select("service_date", "journey_id", "tiploc", *unwrapped)


def earliest_arrivals(calls: DataFrame, origin: str, start: int, change: int) -> DataFrame:
    """Earliest arrival at every station reachable from the origin on each date,
    leaving at start or later, and the fewest trains that achieve it.

    calls: stored rows of public_calls, all dates at once.  Each round takes one
    more train: from the stations reached earlier than before it boards the
    first train that can be caught of every journey, and keeps the stations
    where that journey arrives earlier than any before.  There are as many
    rounds as trains in the longest best trip, plus one.  A station needs the
    change time between trains, the origin none."""
    ensure_checkpoints(calls.sparkSession)
    boarding = calls.where("departure is not null").select("service_date", "journey_id", "tiploc", "departure")
    leaving = calls.where("arrival is not null").select("service_date", "journey_id", "tiploc", "arrival")
    reached = calls.select("service_date").distinct().select(
        "service_date", F.lit(origin).alias("tiploc"), F.lit(start).alias("arrival"), F.lit(0).alias("trains")
    ).checkpoint()
    rounds = []
    while not reached.isEmpty():
        rounds.append(reached)
        best = _earliest(rounds)
        ready = reached.select("service_date", "tiploc", (F.col("arrival") + F.when(F.col("trains") == 0, 0).otherwise(change)).alias("ready"))
        boarded = (
            boarding.join(ready, ["service_date", "tiploc"]).where("departure >= ready")
            .groupBy("service_date", "journey_id").agg(F.min("departure").alias("boarded"))
        )
        arrivals = (
            leaving.join(boarded, ["service_date", "journey_id"]).where("arrival >= boarded")
            .groupBy("service_date", "tiploc").agg(F.min("arrival").alias("arrival"))
        )
        earlier = best.select("service_date", "tiploc", F.col("arrival").alias("known"))
        improved = arrivals.join(earlier, ["service_date", "tiploc"], "left").where("known is null or arrival < known")
        reached = improved.select("service_date", "tiploc", "arrival", F.lit(len(rounds)).alias("trains")).checkpoint()
    if not rounds:
        return reached
    return _earliest(rounds)


def _earliest(rounds: list[DataFrame]) -> DataFrame:
    first = F.min(F.struct("arrival", "trains")).alias("first")
    return reduce(DataFrame.union, rounds).groupBy("service_date", "tiploc").agg(first).select("service_date", "tiploc", "first.*")
