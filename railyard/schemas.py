"""Schemas of the stored tables.  Times of day are integer seconds since midnight."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STATIONS = _s(("tiploc", StringType()), ("nlc", StringType()), ("name", StringType()), ("crs", StringType()),
              ("latitude", FloatType()), ("longitude", FloatType()))

JOURNEYS = _s(("id", StringType()), ("train_operator_code", StringType()), ("train_category", StringType()),
              ("passenger_service", BooleanType()), ("deleted", BooleanType()), ("service_date", DateType()))

# Stored journeys also keep which timetable copy won, so later daily merges
# can compare against it.
STORED_JOURNEYS = StructType(JOURNEYS.fields + [StructField("source_date", DateType()),
                                                StructField("source_position", LongType())])

STOP_TIME_COLUMNS = ("working_arrival", "working_departure", "working_passing",
                     "public_arrival", "public_departure", "public_passing")
ACTUAL_COLUMNS = ("actual_arrival", "actual_departure", "actual_passing")

STOPS = StructType(
    [StructField("id", LongType()), StructField("journey_id", StringType()), StructField("stop_type", StringType()),
     StructField("station_tiploc", StringType())]
    + [StructField(c, IntegerType()) for c in STOP_TIME_COLUMNS]
    + [StructField("cancelled", BooleanType()), StructField("platform", StringType())]
    + [StructField(c, IntegerType()) for c in ACTUAL_COLUMNS]
    + [StructField("service_date", DateType())]
)

STATIONS_ANALYSIS = _s(("tiploc", StringType()), ("service_count", LongType()), ("delay_average", DoubleType()),
                       ("delay_rank", IntegerType()), ("delay_average_commute", DoubleType()),
                       ("delay_rank_commute", IntegerType()))

TIME_EVENTS = _s(("file_name", StringType()), ("message_no", LongType()), ("location_index", IntegerType()),
                 ("kind", StringType()), ("element_index", IntegerType()), ("journey_id", StringType()),
                 ("tiploc", StringType()), ("action", StringType()), ("actual", IntegerType()),
                 ("service_date", DateType()))

FEED_QUARANTINE = _s(("file_name", StringType()), ("message_no", LongType()), ("message", StringType()),
                     ("reason", StringType()))

APPLICATIONS = _s(("id", StringType()), ("name", StringType()), ("key", StringType()),
                  ("customer_id", StringType()), ("approved", BooleanType()))

CUSTOMERS = _s(("id", StringType()), ("email", StringType()), ("hash", StringType()),
               ("forename", StringType()), ("surname", StringType()))

APPLICATION_ITEM = ArrayType(APPLICATIONS)
