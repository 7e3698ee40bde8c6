"""The service's tables in their relational form: backup, restore and profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FloatType, IntegralType, StructField, StructType

from railyard.functions.columns import format_time, time_of_day
from railyard.schemas import ACTUAL_COLUMNS, APPLICATIONS, CUSTOMERS, JOURNEYS, STATIONS, STATIONS_ANALYSIS, STOP_TIME_COLUMNS, STOPS
from railyard.sources import store

TIMES = (*STOP_TIME_COLUMNS, *ACTUAL_COLUMNS)
# Averages are kept as 32-bit floats, and service dates not at all.
_FLOATS = ("delay_average", "delay_average_commute")


def _relational(schema: StructType) -> StructType:
    kind = lambda f: FloatType() if f.name in _FLOATS else f.dataType
    return StructType([StructField(f.name, kind(f)) for f in schema.fields if f.name != "service_date"])


TABLES = {
    "stations": _relational(STATIONS), "journeys": _relational(JOURNEYS), "stops": _relational(STOPS),
    "stations_analysis": _relational(STATIONS_ANALYSIS), "administrators": CUSTOMERS, "customers": CUSTOMERS, "applications": APPLICATIONS,
}
# What a column holds when a backup doesn't have it; others are then null.
DEFAULTS = {"train_category": "OO", "passenger_service": True, "deleted": False, "cancelled": False, "approved": False}


def back_up(tables: dict[str, DataFrame], folder: str) -> None:
    """Write all tables, empty ones included.  Times of day are written as
    'HH:MM:SS'.  An earlier backup in the folder stays current until every table
    of the new one is complete."""
    if set(tables) != set(TABLES):
        raise ValueError(f"a backup holds the tables {', '.join(TABLES)}")
    written = {}
    for name, schema in TABLES.items():
        columns = [format_time(f.name).alias(f.name) if f.name in TIMES else F.col(f.name).cast(f.dataType) for f in schema.fields]
        written[name] = tables[name].select(*columns)
    store.write_tables_together(written, folder)


def restore(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the newest complete backup, with its types; columns that the
    backup lacks get their defaults."""
    saved = store.read_table(spark, folder, name)

    def column(field: StructField) -> F.Column:
        if field.name not in saved.columns:
            return F.lit(DEFAULTS.get(field.name)).cast(field.dataType).alias(field.name)
        value = time_of_day(field.name) if field.name in TIMES else F.col(field.name)
        return value.cast(field.dataType).alias(field.name)

    return saved.select(*map(column, TABLES[name].fields))


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, and different non-null values.

    Numbers and flags are counted as numbers and all else as text, each kind in
    one pass.  Equal values are counted together before the shuffle, so a column
    with few values costs little whatever its skew."""
    parts = []
    for name, df in tables.items():
        numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, (IntegralType, BooleanType))]
        for kind, names in (("long", numbers), ("string", [c for c in df.columns if c not in numbers])):
            if not names:
                continue
            cells = F.posexplode(F.array(*(F.col(c).cast(kind) for c in names))).alias("place", "value")
            values = df.select(cells).groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
            counts = values.groupBy("place").agg(
                F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                F.count("value").alias("distinct_values"))
            columns = df.sparkSession.createDataFrame(
                [(name, c, place) for place, c in enumerate(names)], "table_name string, column_name string, place int")
            parts.append(columns.join(counts, "place", "left").select("table_name", "column_name", *(
                F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values"))))
    return reduce(DataFrame.union, parts)
