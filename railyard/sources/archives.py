"""Readers for the raw archive formats, producing the raw table shapes the
jobs take: the station directory and location-code corpus (JSON), daily
timetable files (XML, one Journey element per row) and hourly live-feed logs
(messages back to back, each starting with an XML declaration).

Order within a file matters (the corpus's first match, a journey's file
position, the replay order of feed messages).  Rows are numbered within
each file from the split they were read in and their order inside it; the
per-split row counts are added up per file in a small aggregate, so no file
is gathered into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATION_RECORD = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("crsCode", T.StringType()),
    T.StructField("nationalLocationCode", T.StringType()),
    T.StructField("location", T.StructType([T.StructField("latitude", T.DoubleType()),
                                            T.StructField("longitude", T.DoubleType())]))])

CORPUS_RECORD = T.StructType([T.StructField(n, T.StringType()) for n in
                              ("3ALPHA", "TIPLOC", "NLC", "STANOX", "NLCDESC")])

_STOP_ATTRS = (("tpl", "_tpl"), ("act", "_act"), ("plan_act", "_planAct"), ("can", "_can"), ("plat", "_plat"),
               ("wta", "_wta"), ("wtd", "_wtd"), ("wtp", "_wtp"), ("pta", "_pta"), ("ptd", "_ptd"),
               ("fd", "_fd"), ("rdelay", "_rdelay"))
_STOP_ELEMENT = T.ArrayType(T.StructType([T.StructField(a, T.StringType()) for _, a in _STOP_ATTRS]))
_JOURNEY_ATTRS = (("rid", "_rid"), ("uid", "_uid"), ("train_id", "_trainId"), ("ssd", "_ssd"), ("toc", "_toc"),
                  ("status", "_status"), ("is_passenger_svc", "_isPassengerSvc"), ("deleted", "_deleted"),
                  ("is_charter", "_isCharter"))
_KIND_ELEMENTS = (("or_stops", "OR"), ("opor_stops", "OPOR"), ("ip_stops", "IP"), ("opip_stops", "OPIP"),
                  ("pp_stops", "PP"), ("dt_stops", "DT"), ("opdt_stops", "OPDT"))
JOURNEY_ELEMENT = T.StructType([T.StructField(a, T.StringType()) for _, a in _JOURNEY_ATTRS]
                               + [T.StructField(e, _STOP_ELEMENT) for _, e in _KIND_ELEMENTS])

DECLARATION = "<?xml"


def read_station_list(spark: SparkSession, path: str) -> DataFrame:
    """The station directory: {"stations": [{name, crsCode, nationalLocationCode, location}]}."""
    doc = spark.read.schema(T.StructType([T.StructField("stations", T.ArrayType(STATION_RECORD))])).json(
        path, multiLine=True)
    return doc.select(F.inline("stations")).select(
        "name", F.col("crsCode").alias("crs_code"), F.col("nationalLocationCode").alias("national_location_code"),
        "location")


def read_location_codes(spark: SparkSession, path: str) -> DataFrame:
    """The location-code corpus {"TIPLOCDATA": [...]}, with each entry's position in the file."""
    doc = spark.read.schema(T.StructType([T.StructField("TIPLOCDATA", T.ArrayType(CORPUS_RECORD))])).json(
        path, multiLine=True)
    return doc.select(F.posexplode("TIPLOCDATA").alias("position", "e")).select(
        F.col("position").cast("long"), F.col("e.TIPLOC").alias("tiploc"), F.col("e.3ALPHA").alias("three_alpha"),
        F.col("e.NLC").alias("nlc"), F.col("e.STANOX").alias("stanox"), F.col("e.NLCDESC").alias("description"))


def _file_name() -> F.Column:
    """The file's name without folders or a compression suffix (.gz, .bz2)."""
    return F.regexp_replace(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1), r"\.(gz|bz2)$", "")


def number_within_files(df: DataFrame, name: str) -> DataFrame:
    """Add a 0-based position per file, in read order.

    Expects columns file_name, _split (the split's start offset) and _row (a
    monotonically increasing id taken right after the scan, before any
    shuffle).  Rows of one split sit together in one partition with
    consecutive ids, so a row's place in its split is _row minus the split's
    first id; split sizes are summed per file in a small aggregate."""
    per_split = df.groupBy("file_name", "_split").agg(F.min("_row").alias("_first"),
                                                       F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    per_split = per_split.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    j = df.join(per_split.select("file_name", "_split", "_first", "_offset"), ["file_name", "_split"])
    return j.withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("long")).drop(
        "_split", "_row", "_first", "_offset")


def read_timetables(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Daily timetable files: one row per Journey, attributes as written (all
    text), the seven stop lists, the file name and the journey's position in
    its file."""
    raw = (spark.read.format("xml").schema(JOURNEY_ELEMENT).option("rowTag", "Journey")
           .option("ignoreNamespace", "true").option("ignoreSurroundingSpaces", "false").load(paths))
    staged = raw.select("*", _file_name().alias("file_name"),
                        F.col("_metadata.file_block_start").alias("_split"),
                        F.monotonically_increasing_id().alias("_row"))
    numbered = number_within_files(staged, "file_position")
    def stops(element: str) -> F.Column:
        converted = F.transform(F.col(element), lambda e: F.struct(*[e[a].alias(n) for n, a in _STOP_ATTRS]))
        return F.coalesce(converted, F.array().cast(T.ArrayType(_STOP_STRUCT)))
    return numbered.select(
        *[F.col(a).alias(n) for n, a in _JOURNEY_ATTRS], "file_name", "file_position",
        *[stops(e).alias(c) for c, e in _KIND_ELEMENTS])


_STOP_STRUCT = T.StructType([T.StructField(n, T.StringType()) for n, _ in _STOP_ATTRS])


def read_feed_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Hourly feed logs (plain or gzipped): one row per message block, from its
    XML declaration up to the next, with the file name and the block's
    number within its file."""
    raw = spark.read.option("lineSep", DECLARATION).text(paths)
    staged = raw.select(F.col("value"), _file_name().alias("file_name"),
                        F.col("_metadata.file_block_start").alias("_split"),
                        F.monotonically_increasing_id().alias("_row"))
    blocks = staged.where(F.length(F.regexp_replace("value", r"\s", "")) > 0)
    numbered = number_within_files(blocks, "message_no")
    return numbered.select("file_name", "message_no",
                           F.concat(F.lit(DECLARATION), F.col("value")).alias("message"))
