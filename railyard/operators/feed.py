"""Live-feed operators.

A feed block is the raw text of one message, from its XML declaration up to
the next.  Blocks are parsed with Spark's XML reader (namespace prefixes
ignored, every attribute read as text) into train statuses, locations and
time elements; blocks that are not one well-formed document, or carry an
atRemoved other than 'true'/'false', are quarantined.

Replay order is (file_name, message_no, location_index, element_index): the
hourly file names sort in time order and no message timestamp is read.  The
last set or retraction per (journey, location, kind) decides the actual
time, so the replay parallelises by key instead of running file by file."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.functions import file_date, time_of_day

KINDS = ("arr", "dep", "pass")

_TIME = T.ArrayType(T.StructType([T.StructField("_at", T.StringType()),
                                  T.StructField("_atRemoved", T.StringType())]))
_LOCATION = T.StructType([T.StructField("_tpl", T.StringType())] + [T.StructField(k, _TIME) for k in KINDS])
_STATUS = T.StructType([T.StructField("_rid", T.StringType()), T.StructField("_uid", T.StringType()),
                        T.StructField("_ssd", T.StringType()),
                        T.StructField("Location", T.ArrayType(_LOCATION))])
_UPDATE = T.StructType([T.StructField("_updateOrigin", T.StringType()),
                        T.StructField("_requestSource", T.StringType()),
                        T.StructField("_requestID", T.StringType()),
                        T.StructField("TS", T.ArrayType(_STATUS))])
MESSAGE_SCHEMA = T.StructType([T.StructField("uR", T.ArrayType(_UPDATE)),
                               T.StructField("_corrupt_record", T.StringType())])

_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

_COMMENTS = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>"


def _root_name(text: F.Column) -> F.Column:
    return F.regexp_extract(text, r"<([A-Za-z_][-A-Za-z0-9_.:]*)", 1)


def _one_document(body: F.Column, root: F.Column) -> F.Column:
    """Whether a text without comments, CDATA and white space at its end is one
    element named root, after an optional declaration and before nothing else."""
    end = F.concat(F.lit("</"), root, F.lit(">"))
    # Nearly all blocks: the root's tags stand once, the end tag last.
    start = F.concat(F.lit("<"), root)
    again = F.instr(F.substring(body, F.instr(body, start) + 1, F.lit(1 << 30)), start) > 0
    plain = (root != "") & F.endswith(body, end) & (F.instr(body, end) == F.length(body) - F.length(end) + 1) & ~again
    # Else the depth of elements named like the root must return to 0 once, at the end.
    tag = F.concat(F.lit("</?\\Q"), root, F.lit("\\E(?=[\\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>"))
    none = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("ends"))

    def step(s, t):
        depth = s["depth"] + F.when(t.startswith("</"), -1).when(t.endswith("/>"), 0).otherwise(1)
        return F.struct(depth.alias("depth"), (s["ends"] + F.when(depth == 0, 1).otherwise(0)).alias("ends"))

    state = F.aggregate(F.regexp_extract_all(body, tag, F.lit(0)), none, step)
    last = body.rlike(r"(?:</[^<>]*|/)>\z") & (F.regexp_extract(body, r"<(/?[^\s/<>]+)[^<>]*>\z", 1).isin(root, F.concat(F.lit("/"), root)))
    return F.when(root == "", False).when(plain, True).otherwise(last & (state["depth"] == 0) & (state["ends"] == 1))


def _removed_values() -> F.Column:
    """Every atRemoved value of the parsed time elements."""
    values = F.transform(_flat_locations(), lambda x: F.flatten(F.array_compact(F.array(
        *[F.transform(x["loc"][k], lambda e: e["_atRemoved"]) for k in KINDS]))))
    return F.flatten(values)


def parse_blocks(messages: DataFrame) -> DataFrame:
    """Each feed block with its parsed message and a status: 'ok', 'malformed',
    'bad_boolean' or 'blank'.

    Spark's XML parser reads the block; it stops at the end of the root
    element, so a block is also malformed when anything but white space
    follows that element or a second declaration appears."""
    msg = F.col("message")
    trimmed = F.rtrim(msg, F.lit(" \t\r\n"))
    text = F.when(F.instr(msg, "<!") > 0, F.regexp_replace(msg, _COMMENTS, "")).otherwise(msg)
    second_declaration = F.instr(F.substring(text, F.instr(text, "<?xml") + 1, F.lit(1 << 30)), "<?xml") > 0
    removed = F.when(F.instr(msg, "atRemoved") > 0, _removed_values())
    doc = F.from_xml(msg, MESSAGE_SCHEMA, _XML_OPTIONS)
    # The parse is produced by a generator so that filters on the status are
    # not pushed below it, which would inline (and repeat) the XML parse.  The
    # texts that the status looks at many times are produced there too.
    once = F.struct(doc.alias("doc"), F.rtrim(text, F.lit(" \t\r\n")).alias("_body"), _root_name(text).alias("_root"))
    staged = messages.select("file_name", "message_no", "message", F.inline(F.array(once)))
    status = (
        F.when(F.length(trimmed) == 0, F.lit("blank")).when(msg.rlike(r"(?U)^\s*$"), F.lit("blank"))
        .when(F.col("doc").isNull() | F.col("doc._corrupt_record").isNotNull() | ~_one_document(F.col("_body"), F.col("_root"))
              | second_declaration, F.lit("malformed"))
        .when(F.coalesce(F.exists(removed, lambda v: v.isNotNull() & ~v.isin("true", "false")), F.lit(False)), F.lit("bad_boolean"))
        .otherwise(F.lit("ok"))
    )
    return staged.select("file_name", "message_no", "message", "doc", status.alias("status"))


def feed_quarantine(blocks: DataFrame) -> DataFrame:
    """Blocks set aside as 'malformed' or 'bad_boolean', each (file, message) once."""
    return (blocks.where(F.col("status").isin("malformed", "bad_boolean"))
            .select("file_name", "message_no", "message", F.col("status").alias("reason"))
            .dropDuplicates(["file_name", "message_no"]))


def _flat_locations() -> F.Column:
    """All Location elements under uR/TS in document order, with their update and status attributes."""
    def per_update(u):
        def per_status(t):
            return F.transform(t["Location"], lambda loc: F.struct(
                u["_updateOrigin"].alias("update_origin"), u["_requestSource"].alias("request_source"),
                u["_requestID"].alias("request_id"), t["_rid"].alias("rid"), t["_uid"].alias("uid"),
                t["_ssd"].alias("ssd"), loc.alias("loc")))
        return F.flatten(F.array_compact(F.transform(u["TS"], per_status)))
    return F.flatten(F.array_compact(F.transform(F.col("doc.uR"), per_update)))


def _count(arr: F.Column) -> F.Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def _statuses() -> F.Column:
    """All TS elements under uR, with the number of their time elements."""
    empty = F.array().cast(T.ArrayType(_LOCATION))

    def per_update(u):
        return F.transform(u["TS"], lambda t: F.struct(
            t["_rid"].alias("rid"), t["_ssd"].alias("ssd"),
            F.aggregate(F.coalesce(t["Location"], empty), F.lit(0),
                        lambda acc, loc: acc + _count(loc["arr"]) + _count(loc["dep"]) + _count(loc["pass"])
                        ).alias("time_elements")))
    return F.flatten(F.array_compact(F.transform(F.col("doc.uR"), per_update)))


def used_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.where(F.col("status") == "ok")


def locations(blocks: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per train-status Location of every used block, before any date filter."""
    out = used_blocks(blocks).select("file_name", "message_no", F.posexplode(_flat_locations()).alias("pos", "l"))
    out = out.select(
        "file_name", "message_no", F.col("pos").cast("int").alias("location_index"),
        F.col("l.update_origin").alias("update_origin"), F.col("l.request_source").alias("request_source"),
        F.col("l.request_id").alias("request_id"), F.col("l.rid").alias("rid"), F.col("l.uid").alias("uid"),
        F.col("l.ssd").alias("ssd"), F.col("l.loc._tpl").alias("tpl"), F.col("l.loc").alias("_loc"),
    )
    if dedupe:
        out = out.dropDuplicates(["file_name", "message_no", "location_index"])
    return out


def _kept_status(late_days: int) -> F.Column:
    """Train statuses whose start date is the file's date, or up to late_days earlier."""
    ssd = F.try_to_date(F.col("ssd"), "yyyy-MM-dd")
    lag = F.datediff(file_date("file_name"), ssd)
    return lag.between(0, late_days) if late_days else (lag == 0)


def time_events(blocks: DataFrame, late_days: int = 0, dedupe: bool = True) -> DataFrame:
    """Arrival, departure and passing elements of kept train statuses, classed
    as 'set' (at present), 'retract' (atRemoved true, no at) or 'none'.

    Repeated blocks give identical rows; dedupe=False keeps them, which the
    latest-actual compaction tolerates because copies tie on replay order."""
    locs = locations(blocks, dedupe=False).where(_kept_status(late_days))
    def tag(kind):
        return F.transform(F.col(f"_loc.{kind}"), lambda e, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("element_index"), e["_at"].alias("at"),
            e["_atRemoved"].alias("removed")))
    elements = F.flatten(F.array_compact(F.array(*[tag(k) for k in KINDS])))
    ev = locs.select("file_name", "message_no", "location_index", "rid", "tpl", "ssd",
                     F.explode(elements).alias("e"))
    action = (F.when(F.col("e.at").isNotNull(), F.lit("set"))
              .when(F.col("e.removed") == "true", F.lit("retract")).otherwise(F.lit("none")))
    out = ev.select(
        "file_name", "message_no", "location_index", F.col("e.kind").alias("kind"),
        F.col("e.element_index").cast("int").alias("element_index"), F.col("rid").alias("journey_id"),
        F.col("tpl").alias("tiploc"), action.alias("action"),
        F.when(action == "set", time_of_day(F.col("e.at"))).cast("int").alias("actual"),
        F.try_to_date(F.col("ssd"), "yyyy-MM-dd").alias("service_date"),
    )
    if dedupe:
        out = out.dropDuplicates(["file_name", "message_no", "location_index", "kind", "element_index"])
    return out


def replay_order() -> F.Column:
    return F.struct("file_name", "message_no", "location_index", "element_index")


# The replay key is one whole number: (file rank, message number) times this,
# plus (location index, element index).  Each pair is packed into 63 bits.
_BLOCK = 1 << 63
_MESSAGE_BITS, _ELEMENT_BITS = 40, 31


def position_in_block() -> F.Column:
    """location_index and element_index packed into one long, in their order."""
    return F.shiftleft(F.col("location_index").cast("long"), _ELEMENT_BITS) + F.col("element_index").cast("long")


def file_ranks(messages: DataFrame) -> DataFrame:
    """Dense rank of the feed's file names in name order (hourly names sort in
    time order): one row per file, a small dimension."""
    from pyspark.sql import Window

    from railyard.operators.common import dimension

    names = messages.select("file_name").distinct()
    return dimension(names.withColumn("file_rank", (F.row_number().over(Window.orderBy("file_name")) - 1)
                                      .cast("long")))


def with_replay_key(events: DataFrame, ranks: DataFrame) -> DataFrame:
    """Adds replay_key, a decimal that orders events exactly as (file_name,
    message_no, location_index, element_index) do.

    With a number as key, the latest-actual aggregation can use hash
    aggregation instead of sorting every event."""
    block = F.shiftleft("file_rank", _MESSAGE_BITS) + F.col("message_no").cast("long")
    key = block.cast("decimal(19,0)") * F.lit(Decimal(_BLOCK)) + position_in_block().cast("decimal(19,0)")
    return events.join(ranks, "file_name").withColumn("replay_key", key.cast("decimal(38,0)")).drop("file_rank")


def latest_actuals(events: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """The final actual per (journey, location, kind): the last set or
    retraction in replay order wins, whatever time it carries; a final
    retraction leaves null.  Events of kind 'none' are ignored.

    With file ranks the winner is found by hash aggregation on the packed
    replay key, and its file and message are decoded from that key."""
    acting = events.where(F.col("action").isin("set", "retract"))
    if ranks is None:
        return (
            acting.groupBy("journey_id", "tiploc", "kind")
            .agg(F.max_by(F.struct("actual", "file_name", "message_no"), replay_order()).alias("w"))
            .select("journey_id", "tiploc", "kind", F.col("w.actual").cast("int").alias("actual"),
                    F.col("w.file_name").alias("file_name"), F.col("w.message_no").alias("message_no"))
        )
    keyed = with_replay_key(acting.drop("replay_key") if "replay_key" in acting.columns else acting, ranks)
    best = keyed.groupBy("journey_id", "tiploc", "kind").agg(
        F.max_by("actual", "replay_key").alias("actual"), F.max("replay_key").alias("k"))
    block = F.expr(f"k div {_BLOCK}BD")
    decoded = best.select(
        "journey_id", "tiploc", "kind", F.col("actual").cast("int").alias("actual"),
        F.shiftright(block, _MESSAGE_BITS).alias("file_rank"),
        block.bitwiseAND((1 << _MESSAGE_BITS) - 1).alias("message_no"))
    return decoded.join(ranks, "file_rank").select("journey_id", "tiploc", "kind", "actual", "file_name",
                                                   "message_no")


def actuals_by_stop_key(events: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Latest arrival, departure and passing actuals per (journey, location) in
    one aggregation; a kind without events gives null, as does a retraction."""
    acting = events.where(F.col("action").isin("set", "retract"))
    if ranks is None:
        order = replay_order()
    else:
        acting = with_replay_key(acting, ranks)
        order = F.col("replay_key")
    aggs = [F.max_by(F.col("actual"), F.when(F.col("kind") == k, order)).alias(k) for k in KINDS]
    return acting.groupBy("journey_id", "tiploc").agg(*aggs)


def apply_actuals(stops: DataFrame, actuals: DataFrame) -> DataFrame:
    """Set the three actual times of every stop with that journey and station.

    Stops without events keep null actuals; events without a stop change nothing."""
    a = actuals.select(F.col("journey_id").alias("_j"), F.col("tiploc").alias("_t"),
                       *[F.col(k).alias(f"_{k}") for k in KINDS])
    joined = stops.join(a, (stops.journey_id == a._j) & (stops.station_tiploc == a._t), "left")
    cols = []
    for c in stops.columns:
        if c == "actual_arrival":
            cols.append(F.col("_arr").cast("int").alias(c))
        elif c == "actual_departure":
            cols.append(F.col("_dep").cast("int").alias(c))
        elif c == "actual_passing":
            cols.append(F.col("_pass").cast("int").alias(c))
        else:
            cols.append(stops[c])
    return joined.select(*cols)


def dropped_late_statuses(blocks: DataFrame) -> DataFrame:
    """Per feed file: train statuses whose start date differs from the file date,
    their time elements and distinct journeys.  Repeated blocks count once."""
    st = (used_blocks(blocks).select("file_name", "message_no", F.posexplode(_statuses()).alias("pos", "t"))
          .dropDuplicates(["file_name", "message_no", "pos"]))
    ssd = F.try_to_date(F.col("t.ssd"), "yyyy-MM-dd")
    differs = ~F.coalesce(ssd == file_date("file_name"), F.lit(False))
    return (st.where(differs).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("statuses"), F.sum("t.time_elements").cast("long").alias("time_elements"),
                 F.countDistinct("t.rid").alias("journeys")))


def unmatched_events(events: DataFrame, stops: DataFrame, journeys: DataFrame) -> DataFrame:
    """(journey, location) pairs with set or retract events but no planned stop,
    flagged by whether the journey is known."""
    acting = (events.where(F.col("action").isin("set", "retract"))
              .groupBy("journey_id", "tiploc").agg(F.count(F.lit(1)).alias("events")))
    keys = stops.select(F.col("journey_id").alias("_j"), F.col("station_tiploc").alias("_t")).distinct()
    unmatched = acting.join(keys, (acting.journey_id == keys._j) & (acting.tiploc == keys._t), "left_anti")
    known = journeys.select(F.col("id").alias("_id")).distinct()
    return (unmatched.join(known, unmatched.journey_id == known._id, "left")
            .select("journey_id", "tiploc", "events", F.col("_id").isNotNull().alias("journey_known")))
