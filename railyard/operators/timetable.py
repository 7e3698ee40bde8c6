"""Timetable operators: flatten the seven stop kinds, quarantine rows with bad
booleans, upsert journeys and build planned stops at known stations.

All seven stop lists of a row are flattened in one expression and exploded
once, so the timetable is scanned a single time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions import file_date, is_strict_bool, or_default, strict_bool, time_of_day
from railyard.operators.common import broadcast_if_small
from railyard.schemas import STOPS

# Stop kinds in id order: (stop_type, list column, times taken as (attribute, stop column)).
STOP_KINDS = (
    ("OR", "or_stops", (("wta", "working_arrival"), ("wtd", "working_departure"),
                        ("pta", "public_arrival"), ("ptd", "public_departure"))),
    ("OPOR", "opor_stops", (("wta", "working_arrival"), ("wtd", "working_departure"))),
    ("IP", "ip_stops", (("wta", "working_arrival"), ("wtd", "working_departure"),
                        ("pta", "public_arrival"), ("ptd", "public_departure"))),
    ("OPIP", "opip_stops", (("wta", "working_arrival"), ("wtd", "working_departure"))),
    ("PP", "pp_stops", (("wtp", "working_passing"),)),
    ("DT", "dt_stops", (("wta", "working_arrival"), ("wtd", "working_departure"),
                        ("pta", "public_arrival"), ("ptd", "public_departure"))),
    ("OPDT", "opdt_stops", (("wta", "working_arrival"), ("wtd", "working_departure"))),
)

STOP_ATTRIBUTES = ("tpl", "act", "plan_act", "can", "plat", "wta", "wtd", "wtp", "pta", "ptd", "fd", "rdelay")
JOURNEY_BOOLEANS = ("is_passenger_svc", "deleted", "is_charter")

# Bit layout of stop ids: days since 2000-01-01 (15 bits), position in the
# daily file (32 bits), stop kind (3 bits), index within its list (12 bits).
_EPOCH = "1970-01-01"
_POSITION_BITS, _KIND_BITS, _INDEX_BITS = 24, 3, 20


def _tagged_elements() -> F.Column:
    """All stop elements of a row as one array of (stop_type, kind_no, list_index, element)."""
    def tagger(stop_type: str, kind_no: int):
        return lambda e, i: F.struct(F.lit(stop_type).alias("stop_type"), F.lit(kind_no).alias("kind_no"),
                                     i.alias("list_index"), e.alias("e"))

    parts = [F.transform(F.col(column), tagger(stop_type, kind_no))
             for kind_no, (stop_type, column, _) in enumerate(STOP_KINDS)]
    return F.flatten(F.array_compact(F.array(*parts)))


def flat_stops(timetable: DataFrame) -> DataFrame:
    """Every stop element of every timetable row, with all raw attributes as written."""
    exploded = timetable.select("rid", "uid", "file_name", "file_position",
                                F.explode(_tagged_elements()).alias("s"))
    return exploded.select(
        "rid", "uid", "file_name", "file_position", F.col("s.stop_type").alias("stop_type"),
        F.col("s.list_index").cast("int").alias("list_index"),
        *[F.col(f"s.e.{a}").alias(a) for a in STOP_ATTRIBUTES],
    )


def _bad_can_values(column: str) -> F.Column:
    return F.array_distinct(F.filter(F.transform(F.col(column), lambda e: e["can"]),
                                     lambda v: ~is_strict_bool(v)))


def quarantine_findings(timetable: DataFrame) -> DataFrame:
    """One row per timetable row, checked field and distinct offending value."""
    finding = "struct<field:string,value:string>"
    scalar = [F.when(~is_strict_bool(c), F.struct(F.lit(c).alias("field"), F.col(c).alias("value")))
              for c in JOURNEY_BOOLEANS]
    missing = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("field"), F.lit(None).cast("string").alias("value")))
               for c in ("rid", "toc")]
    def labeller(column: str):
        return lambda v: F.struct(F.lit(f"{column}.can").alias("field"), v.alias("value"))

    lists = [F.transform(_bad_can_values(column), labeller(column)) for _, column, _ in STOP_KINDS]
    findings = F.concat(F.array_compact(F.array(*scalar, *missing)).cast(f"array<{finding}>"),
                        *[F.coalesce(x, F.array().cast(f"array<{finding}>")) for x in lists])
    return timetable.select("file_name", "file_position", "rid", F.explode(findings).alias("f")).select(
        "file_name", "file_position", "rid", F.col("f.field").alias("field"), F.col("f.value").alias("value"))


def is_clean() -> F.Column:
    """True for rows that pass the quarantine checks."""
    ok = F.col("rid").isNotNull() & F.col("toc").isNotNull()
    for c in JOURNEY_BOOLEANS:
        ok = ok & is_strict_bool(c)
    for _, column, _ in STOP_KINDS:
        ok = ok & ~F.coalesce(F.exists(F.col(column), lambda e: ~is_strict_bool(e["can"])), F.lit(False))
    return ok


def kept_rows(timetable: DataFrame, strict: bool = False) -> DataFrame:
    """Rows that load: clean, passenger services, start date equal to the file date.

    With strict=True a row failing the boolean or key checks fails the job,
    as the original loader did; otherwise such rows are skipped (see
    quarantine_findings)."""
    clean = is_clean()
    if strict:
        timetable = timetable.withColumn(
            "_checked", F.when(clean, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("timetable row fails strict checks: "), F.col("file_name"),
                                       F.lit(" #"), F.col("file_position").cast("string")))))
        timetable = timetable.where(F.col("_checked")).drop("_checked")
    else:
        timetable = timetable.where(clean)
    return (
        timetable.withColumn("file_date", file_date("file_name"))
        .where(F.coalesce(strict_bool("is_passenger_svc", True), F.lit(False)))
        .where(F.try_to_date("ssd", "yyyy-MM-dd") == F.col("file_date"))
    )


def upsert_journeys(kept: DataFrame) -> DataFrame:
    """One journey per rid; the copy with the largest (file date, file position) wins.

    Keeps source_date and source_position so stored journeys can take part in
    later merges."""
    order = F.struct(F.col("file_date"), F.col("file_position"))
    attrs = F.struct(
        F.col("toc").alias("train_operator_code"),
        or_default("train_id", "OO").alias("train_category"),
        strict_bool("is_passenger_svc", True).alias("passenger_service"),
        strict_bool("deleted", False).alias("deleted"),
        F.try_to_date("ssd", "yyyy-MM-dd").alias("service_date"),
        F.col("file_date").alias("source_date"),
        F.col("file_position").alias("source_position"),
    )
    return kept.groupBy(F.col("rid").alias("id")).agg(F.max_by(attrs, order).alias("j")).select("id", "j.*")


def merge_journeys(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming journeys (with source columns) into stored ones by id."""
    both = stored.unionByName(incoming)
    order = F.struct("source_date", "source_position")
    cols = [c for c in both.columns if c != "id"]
    return both.groupBy("id").agg(F.max_by(F.struct(*cols), order).alias("j")).select("id", "j.*")


def _stop_id() -> F.Column:
    days = F.datediff(F.col("file_date"), F.lit(_EPOCH).cast("date")).cast("long")
    pos = F.col("file_position").cast("long")
    raw = (F.shiftleft(days, _POSITION_BITS + _KIND_BITS + _INDEX_BITS)
           + F.shiftleft(pos, _KIND_BITS + _INDEX_BITS)
           + F.shiftleft(F.col("s.kind_no").cast("long"), _INDEX_BITS)
           + F.col("s.list_index").cast("long"))
    fits = ((days >= 0) & (days < (1 << 16)) & (pos >= 0) & (pos < (1 << _POSITION_BITS))
            & (F.col("s.list_index") < (1 << _INDEX_BITS)))
    return F.when(fits, raw).otherwise(F.raise_error(F.lit("timetable position out of range for stop ids")))


def _has_broadcast_hint(df: DataFrame) -> bool:
    return "broadcast" in df._jdf.queryExecution().logical().toString().lower()


def planned_stops(kept: DataFrame, stations: DataFrame) -> DataFrame:
    """Planned stops of kept rows at known stations (exact TIPLOC match).

    A repeated rid adds its stops again.  Ids are unique and depend only on
    the file date, file position, stop kind and list index, so every run and
    every daily merge gives the same ids."""
    exploded = kept.select("rid", "ssd", "file_date", "file_position", F.explode(_tagged_elements()).alias("s"))
    known = stations.select(F.col("tiploc").alias("tpl"))
    if not _has_broadcast_hint(stations):
        known = broadcast_if_small(known.distinct())
    at_stations = exploded.join(known, exploded["s.e.tpl"] == known.tpl, "left_semi")
    times = {c: F.lit(None).cast("int") for c in
             ("working_arrival", "working_departure", "working_passing", "public_arrival", "public_departure")}
    cols = {}
    for col in times:
        branches = None
        for stop_type, _, taken in STOP_KINDS:
            for attr, target in taken:
                if target == col:
                    cond = F.col("s.stop_type") == stop_type
                    value = time_of_day(F.col(f"s.e.{attr}"))
                    branches = F.when(cond, value) if branches is None else branches.when(cond, value)
        cols[col] = branches.cast("int") if branches is not None else times[col]
    out = at_stations.select(
        _stop_id().alias("id"),
        F.col("rid").alias("journey_id"),
        F.col("s.stop_type").alias("stop_type"),
        F.col("s.e.tpl").alias("station_tiploc"),
        cols["working_arrival"].alias("working_arrival"),
        cols["working_departure"].alias("working_departure"),
        cols["working_passing"].alias("working_passing"),
        cols["public_arrival"].alias("public_arrival"),
        cols["public_departure"].alias("public_departure"),
        F.lit(None).cast("int").alias("public_passing"),
        F.coalesce(strict_bool(F.col("s.e.can"), False), F.lit(False)).alias("cancelled"),
        F.col("s.e.plat").alias("platform"),
        F.lit(None).cast("int").alias("actual_arrival"),
        F.lit(None).cast("int").alias("actual_departure"),
        F.lit(None).cast("int").alias("actual_passing"),
        F.try_to_date("ssd", "yyyy-MM-dd").alias("service_date"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in STOPS.fields])


def repeated_journeys(kept: DataFrame) -> DataFrame:
    """Run ids kept more than once, with the copy whose attributes win."""
    order = F.struct("file_date", "file_position")
    return (
        kept.groupBy("rid")
        .agg(F.count(F.lit(1)).alias("copies"),
             F.max_by(F.struct("file_name", "file_position"), order).alias("w"))
        .where(F.col("copies") > 1)
        .select("rid", "copies", F.col("w.file_name").alias("file_name"),
                F.col("w.file_position").alias("winning_position"))
    )
