"""Where and when trains lose time: running times between neighbouring stations,
and each station's delays against its past week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.columns import HALF_DAY, SECONDS_PER_DAY
from railyard.operators.analysis import with_delay


def _mean(total: F.Column, n: F.Column, scale: float = 1.0) -> F.Column:
    """Null without rows; integer sums are divided once, so equal means are equal."""
    return F.when(n > 0, total.cast("double") / n / scale)


def section_delays(stops: DataFrame) -> DataFrame:
    """Planned running time and time lost between neighbouring stations.

    A journey's stops are ordered by the time they are left, else reached; times
    over 12 hours before its latest are on the next day.  Passing points count
    with their passing time.  A stop planned twice alike counts once.  Each
    journey is a window of its own, and the sections of a busy line are summed
    before they are shuffled."""
    planned = ("working_arrival", "working_departure", "working_passing")
    once = stops.dropDuplicates(["journey_id", "station_tiploc", *planned])

    def time_at(end: str) -> tuple[F.Column, F.Column]:
        """Planned time and the actual time of the same kind."""
        own = F.col(f"working_{end}")
        return F.coalesce(own, "working_passing"), F.when(own.isNotNull(), F.col(f"actual_{end}")).otherwise(F.col("actual_passing"))

    (left, left_actual), (reached, reached_actual) = time_at("departure"), time_at("arrival")
    timed = once.select(
        "journey_id", F.col("station_tiploc").alias("tiploc"), left.alias("left"), left_actual.alias("left_actual"),
        reached.alias("reached"), reached_actual.alias("reached_actual"),
    ).withColumn("at", F.coalesce("left", "reached"))
    journey = Window.partitionBy("journey_id")
    in_order = timed.withColumn("next_day", F.max("at").over(journey) - F.col("at") > HALF_DAY)
    order = journey.orderBy("next_day", "at", "tiploc", "reached")
    following = F.lead(F.struct("tiploc", "reached", "reached_actual")).over(order)
    sections = in_order.withColumn("to", following).where(
        (F.col("to.tiploc") != F.col("tiploc")) & F.col("left").isNotNull() & F.col("to.reached").isNotNull()
    )
    day = F.lit(SECONDS_PER_DAY)
    running = F.pmod(F.col("to.reached") - F.col("left"), day)
    actual = F.pmod(F.col("to.reached_actual") - F.col("left_actual") + HALF_DAY, day) - HALF_DAY
    measured = sections.select(
        F.col("tiploc").alias("from_tiploc"), F.col("to.tiploc").alias("to_tiploc"), running.alias("running"), (actual - running).alias("lost")
    )
    sums = measured.groupBy("from_tiploc", "to_tiploc").agg(
        F.count(F.lit(1)).alias("trains"), F.count("lost").alias("reported"), F.sum("running").alias("running"), F.sum("lost").alias("lost")
    )
    return sums.select(
        "from_tiploc", "to_tiploc", "trains", "reported", _mean(F.col("running"), F.col("trains")).alias("planned_average"),
        _mean(F.col("lost"), F.col("reported")).alias("lost_average"),
    )


def station_delay_trend(stops: DataFrame, days: int = 7) -> DataFrame:
    """Each station's average delay in minutes per date, against that of all its
    delays on the calendar days before.

    Stops are summed per station and date first, so the window sees one row per
    station and date, and every delay weighs the same."""
    daily = with_delay(stops).where("delay_seconds is not null").groupBy(F.col("station_tiploc").alias("tiploc"), "service_date").agg(
        F.count(F.lit(1)).alias("delays"), F.sum("delay_seconds").alias("total")
    )
    before = Window.partitionBy("tiploc").orderBy(F.unix_date("service_date")).rangeBetween(-days, -1)
    summed = daily.withColumn("trailing_delays", F.coalesce(F.sum("delays").over(before), F.lit(0))).withColumn(
        "trailing_total", F.sum("total").over(before)
    )
    averages = summed.select(
        "tiploc", "service_date", "delays", _mean(F.col("total"), F.col("delays"), 60.0).alias("delay_average"),
        "trailing_delays", _mean(F.col("trailing_total"), F.col("trailing_delays"), 60.0).alias("trailing_average"),
    )
    return averages.withColumn("getting_worse", F.col("delay_average") > F.col("trailing_average"))
