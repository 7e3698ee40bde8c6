"""Forecast of a train's delay at its destination when it leaves its origin."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.operators.analysis import journey_punctuality, with_delay
from railyard.session import ensure_checkpoints


def arrival_forecast(journeys: DataFrame, stops: DataFrame, first_date: date) -> DataFrame:
    """Predicted and actual destination delay, in seconds, of the journeys from
    first_date on that reported one.

    A train keeps the delay it leaves with and gains more on the way.  The gain is
    learnt from earlier dates alone: the median gain of trains with about as many
    stops (within a factor of two), apart for trains whose departure was not
    reported.  Without earlier trains of a kind, the median of all is used, and
    without any, no gain.  Medians suit the delays' long tail and are exact, so
    the same input gives the same forecast."""
    ensure_checkpoints(stops.sparkSession)
    delays = with_delay(stops)
    left = F.when(F.col("stop_type") == "OR", F.col("delay_seconds"))
    known = delays.groupBy("journey_id").agg(F.max(left).alias("origin_delay"), F.round(F.log2(F.count(F.lit(1)))).alias("length"))
    arrived = journey_punctuality(journeys, stops).where("destination_delay is not null and service_date is not null")
    trains = arrived.select("journey_id", "service_date", "destination_delay").join(known, "journey_id").select(
        "journey_id", "service_date", "destination_delay", "length", F.coalesce("origin_delay", F.lit(0)).alias("left_with"),
        F.col("origin_delay").isNotNull().alias("reported"),
    ).checkpoint()
    past = trains.where(F.col("service_date") < F.lit(first_date)).withColumn("gain", F.col("destination_delay") - F.col("left_with"))
    by_kind = past.groupBy("reported", "length").agg(F.median("gain").alias("kind_gain"))
    overall = past.agg(F.median("gain").alias("any_gain"))
    # Both are tiny whatever the timetable: a row per doubling of the stops, and one row.
    coming = trains.where(F.col("service_date") >= F.lit(first_date)).join(F.broadcast(by_kind), ["reported", "length"], "left").join(
        F.broadcast(overall), how="cross")
    predicted = F.col("left_with") + F.coalesce("kind_gain", "any_gain", F.lit(0.0))
    return coming.select("journey_id", "service_date", "destination_delay", F.greatest(predicted, F.lit(0.0)).alias("predicted_delay"))
