"""Stations: the station directory matched to the location-code corpus.

A directory record gets the TIPLOC of the corpus entry with the same CRS code
that comes first in file order.  Records that cannot become stations are
set aside with a reason instead of failing the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.schemas import STATIONS

REASONS = ("unmatched", "missing_value", "too_long", "duplicate_key")


def first_codes(location_codes: DataFrame) -> DataFrame:
    """One row per CRS code: the TIPLOC listed first in the corpus (smallest position)."""
    return (
        location_codes.where(F.col("three_alpha").isNotNull())
        .groupBy("three_alpha")
        .agg(F.min_by("tiploc", "position").alias("tiploc"))
    )


def classify_station_records(station_list: DataFrame, location_codes: DataFrame) -> DataFrame:
    """Each distinct directory record with its matched tiploc and its reject
    reason (null when it loads).

    Reasons apply in order: unmatched, missing_value, too_long, duplicate_key;
    duplicate_key looks only at records passing the first three checks."""
    records = station_list.select("name", "crs_code", "national_location_code", "location").dropDuplicates()
    codes = first_codes(location_codes)
    matched = records.join(codes, records.crs_code == codes.three_alpha, "left").drop("three_alpha")
    lat, lon = F.col("location.latitude"), F.col("location.longitude")
    missing = (
        F.col("name").isNull() | F.col("crs_code").isNull() | F.col("national_location_code").isNull()
        | F.col("location").isNull() | lat.isNull() | lon.isNull()
    )
    early = (
        F.when(F.col("tiploc").isNull(), F.lit("unmatched"))
        .when(missing, F.lit("missing_value"))
        .when((F.char_length("tiploc") > 7) | (F.char_length("crs_code") > 3), F.lit("too_long"))
    )
    staged = matched.withColumn("early_reason", early)
    passing = F.col("early_reason").isNull()

    def shared(key: str) -> F.Column:
        w = Window.partitionBy(key)
        return F.sum(F.when(passing, 1).otherwise(0)).over(w) > 1

    return staged.withColumn(
        "reason",
        F.when(~passing, F.col("early_reason")).when(
            shared("tiploc") | shared("crs_code") | shared("national_location_code"), F.lit("duplicate_key")),
    ).drop("early_reason")


def station_rejects(station_list: DataFrame, location_codes: DataFrame) -> DataFrame:
    """Directory records that cannot become stations, each once, with the reason."""
    classified = classify_station_records(station_list, location_codes)
    return classified.where(F.col("reason").isNotNull()).select(
        "name", "crs_code", "national_location_code",
        F.col("location.latitude").cast("double").alias("latitude"),
        F.col("location.longitude").cast("double").alias("longitude"),
        "reason",
    )


def build_stations(station_list: DataFrame, location_codes: DataFrame, quarantine: bool = False) -> DataFrame:
    """The stations table: tiploc, nlc, name, crs and 32-bit coordinates.

    Without quarantine, any unmatched record fails the build, as a strict
    load would; with it, rejects are left to station_rejects."""
    classified = classify_station_records(station_list, location_codes)
    if not quarantine:
        unmatched = classified.where(F.col("reason") == "unmatched").limit(1).count()
        if unmatched:
            raise ValueError("station directory has records with no location code; rerun with quarantine")
    return classified.where(F.col("reason").isNull()).select(
        F.col("tiploc").cast("string"),
        F.col("national_location_code").alias("nlc"),
        "name",
        F.col("crs_code").alias("crs"),
        F.col("location.latitude").cast("float").alias("latitude"),
        F.col("location.longitude").cast("float").alias("longitude"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in STATIONS.fields])
