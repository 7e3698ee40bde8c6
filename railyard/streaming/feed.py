"""Feed streams: time events with quarantine, the replay onto stored stops,
and the station analysis kept current with it.

The replay stores, per stop key (journey, station, kind) and feed block, the
last event of that block, filed under the service date of the stops it
matches.  The latest actual is the contribution last in replay order.  Every
block read is recorded with its batch, and only its newest batch counts, so a
block read again replaces what it contributed before, also when it now has no
events or is malformed.  Neither arrival order nor batch sizes change the
result.  Copies of a block within one batch are taken to be equal.

Each batch rewrites only the dates it touched, and readers see all of its dates
change at once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.functions import file_date
from railyard.operators import analysis, feed
from railyard.schemas import STOPS
from railyard.streaming.tables import DatedTable, append_new, distinct_values, overwrite_partitions, read_or_empty, run_to_end, written_once

BLOCK_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("message_no", T.LongType()),
                             T.StructField("message", T.StringType())])

EVENT_KEYS = ["file_name", "message_no", "location_index", "kind", "element_index"]

CONTRIBUTION_SCHEMA = T.StructType([
    T.StructField("journey_id", T.StringType()), T.StructField("tiploc", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("message_no", T.LongType()), T.StructField("location_index", T.IntegerType()),
    T.StructField("element_index", T.IntegerType()), T.StructField("actual", T.IntegerType()),
    T.StructField("file_date", T.DateType()), T.StructField("service_date", T.DateType()),
    T.StructField("batch_id", T.LongType())])

READ_BLOCK_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("message_no", T.LongType()),
    T.StructField("file_date", T.DateType()), T.StructField("batch_id", T.LongType())])


def read_blocks(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BLOCK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _parsed(df: DataFrame) -> DataFrame:
    """A batch's blocks with their file date; the text is kept only of those not used."""
    return feed.parse_blocks(df).withColumn("message", F.when(F.col("status") != "ok", F.col("message"))).withColumn(
        "file_date", file_date("file_name"))


def events_stream(spark: SparkSession, source: str, root: str, events_path: str, quarantine_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Parse blocks as they arrive: time events and quarantined blocks are
    appended once each, whatever the batches and restarts."""
    def handle(df: DataFrame, batch_id: int) -> None:
        with written_once(_parsed(df), root) as blocks:
            events = feed.time_events(blocks).withColumn("file_date", file_date("file_name"))
            append_new(events, events_path, EVENT_KEYS, "file_date", batch_id)
            bad = feed.feed_quarantine(blocks).withColumn("file_date", file_date("file_name"))
            append_new(bad, quarantine_path, ["file_name", "message_no"], "file_date", batch_id)
    run_to_end(read_blocks(spark, source, max_files_per_trigger), checkpoint, handle, "feed_events")


def _contributions(blocks: DataFrame, stop_keys: DataFrame, late_days: int) -> DataFrame:
    """Per (journey, station, kind, block): the block's last set or retraction,
    filed under the service dates of the stops it matches."""
    ev = feed.time_events(blocks, late_days=late_days, dedupe=False).where(
        F.col("action").isin("set", "retract"))
    # (location, element) packed into one long so the per-block winner is a hash aggregation.
    last = ev.withColumn("_k", feed.position_in_block()).groupBy("journey_id", "tiploc", "kind", "file_name", "message_no").agg(
        F.max_by("actual", "_k").alias("actual"), F.max("_k").alias("_k"))
    last = last.select("journey_id", "tiploc", "kind", "file_name", "message_no",
                       F.shiftright("_k", feed._ELEMENT_BITS).cast("int").alias("location_index"),
                       F.col("_k").bitwiseAND((1 << feed._ELEMENT_BITS) - 1).cast("int").alias("element_index"),
                       F.col("actual").cast("int").alias("actual"))
    return last.join(stop_keys, ["journey_id", "tiploc"])


def _latest(contributions: DataFrame) -> DataFrame:
    """Latest arrival, departure and passing actual per stop key and date."""
    order = F.struct("file_name", "message_no", "location_index", "element_index")
    latest = contributions.groupBy("journey_id", "tiploc", "kind", "service_date").agg(
        F.max_by(F.col("actual"), order).alias("actual"))
    return latest.groupBy("journey_id", "tiploc", "service_date").agg(
        *[F.max(F.when(F.col("kind") == k, F.col("actual"))).alias(k) for k in feed.KINDS])


def _apply(planned: DataFrame, latest: DataFrame) -> DataFrame:
    keyed = latest.drop("service_date").dropDuplicates(["journey_id", "tiploc"])
    return feed.apply_actuals(planned, keyed)


def replay_stream(spark: SparkSession, source: str, planned: DataFrame, root: str, checkpoint: str,
                  late_days: int = 0, max_files_per_trigger: int | None = None,
                  on_dates: Callable[[list[date], DataFrame, int], None] | None = None) -> DatedTable:
    """Replay the feed stream onto stored stops.

    planned holds the static planned stops.  Before the first batch the
    stops table is the planned stops; each batch then replaces the dates
    whose keys it touched.  on_dates(dates, stops, batch_id) runs after each
    batch with the rewritten dates, and again if the batch is repeated."""
    contributions, read_blocks_path, quarantine = f"{root}/feed_contributions", f"{root}/feed_blocks_read", f"{root}/stream_feed_quarantine"
    stops = DatedTable(spark, root, "stream_stops", STOPS)
    if not stops.current():
        stops.replace(planned, -1)
    stop_keys = planned.select("journey_id", F.col("station_tiploc").alias("tiploc"), "service_date").distinct()
    block = ["file_name", "message_no"]

    def store_blocks(blocks: DataFrame, batch_id: int) -> list[date]:
        """Store what a batch's parsed blocks contribute; returns the service dates that change."""
        bad = feed.feed_quarantine(blocks).withColumn("file_date", file_date("file_name"))
        append_new(bad, quarantine, block, "file_date", batch_id)
        batch = F.lit(batch_id).cast("long").alias("batch_id")
        contributed = _contributions(blocks, stop_keys, late_days).select("*", file_date("file_name").alias("file_date"), batch)
        overwrite_partitions(contributed, contributions, ["service_date", "batch_id"])
        now = blocks.select(*block, "file_date").distinct()
        overwrite_partitions(now.select("*", batch), read_blocks_path, ["file_date", "batch_id"])
        file_dates = distinct_values(now, "file_date")
        earlier = F.col("file_date").isin(file_dates) & (F.col("batch_id") != batch_id)
        stored = read_or_empty(spark, contributions, CONTRIBUTION_SCHEMA)
        touched = set(distinct_values(stored.where(F.col("batch_id") == batch_id), "service_date"))
        again = read_or_empty(spark, read_blocks_path, READ_BLOCK_SCHEMA).where(earlier).join(now.select(*block), block, "left_semi")
        if not again.isEmpty():
            touched |= set(distinct_values(stored.where(earlier).join(again.select(*block).distinct(), block, "left_semi"), "service_date"))
        return sorted(touched)

    def replayed(dates: list[date]) -> DataFrame:
        """The planned stops of the dates with the latest actuals."""
        stored = read_or_empty(spark, contributions, CONTRIBUTION_SCHEMA).where(F.col("service_date").isin(dates))
        read = read_or_empty(spark, read_blocks_path, READ_BLOCK_SCHEMA).where(F.col("file_date").isin(distinct_values(stored, "file_date")))
        newest = read.groupBy(*block).agg(F.max("batch_id").alias("batch_id"))
        latest = _latest(stored.join(newest, [*block, "batch_id"], "left_semi"))
        return _apply(planned.where(F.col("service_date").isin(dates)), latest)

    def handle(df: DataFrame, batch_id: int) -> None:
        # A batch that stopped after its dates were switched isn't applied again.
        dates = [day for day, (_, by) in stops.current().items() if by == batch_id]
        if not dates:
            with written_once(_parsed(df), root) as blocks:
                dates = store_blocks(blocks, batch_id)
            if not dates:
                return
            stops.replace(replayed(dates), batch_id)
        if on_dates is not None:
            on_dates(dates, stops.read(dates), batch_id)

    run_to_end(read_blocks(spark, source, max_files_per_trigger), checkpoint, handle, "feed_replay")
    return stops


PARTIAL_SCHEMA = T.StructType([
    T.StructField("station_tiploc", T.StringType()), T.StructField("service_count", T.LongType()),
    T.StructField("_sum", T.LongType()), T.StructField("_n", T.LongType()), T.StructField("_sum_w", T.LongType()),
    T.StructField("_n_w", T.LongType()), T.StructField("_in_window", T.LongType()),
    T.StructField("service_date", T.DateType())])


def station_partials(stops: DataFrame) -> DataFrame:
    """Per station and service date: stop rows and the delay sums behind the averages."""
    from railyard.functions.columns import COMMUTE_END, COMMUTE_START

    return analysis._delay_sums(analysis.with_delay(stops), ["station_tiploc", "service_date"],
                                COMMUTE_START, COMMUTE_END).select(*[f.name for f in PARTIAL_SCHEMA.fields])


def analysis_from_partials(stations: DataFrame, partials: DataFrame) -> DataFrame:
    """The station analysis from per-date partial sums (sums of integer seconds
    add exactly, so the result equals the batch analysis)."""
    sums = partials.groupBy("station_tiploc").agg(
        *[F.sum(c).alias(c) for c in ("service_count", "_sum", "_n", "_sum_w", "_n_w")])
    joined = stations.select("tiploc").join(sums, stations.tiploc == sums.station_tiploc, "left")
    minutes = analysis._minutes
    out = joined.select(
        "tiploc", F.coalesce("service_count", F.lit(0)).cast("long").alias("service_count"),
        minutes(F.coalesce("_sum", F.lit(0)), F.coalesce("_n", F.lit(0))).alias("delay_average"),
        minutes(F.coalesce("_sum_w", F.lit(0)), F.coalesce("_n_w", F.lit(0))).alias("delay_average_commute"))
    from railyard.operators.common import rank_worst_first

    out = rank_worst_first(out, "delay_average", "delay_rank")
    out = rank_worst_first(out, "delay_average_commute", "delay_rank_commute")
    return out.select("tiploc", "service_count", "delay_average", "delay_rank", "delay_average_commute",
                      "delay_rank_commute")
