"""Data-quality checks that a relational store would enforce on insert, run
over whole tables instead: not-null, length, primary-key and unique rules,
foreign keys, and the calendar of expected archive files."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableRules:
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()


# Rules of the stored tables.
RULES = {
    "stations": TableRules(("tiploc", "nlc", "name", "crs", "latitude", "longitude"),
                           {"tiploc": 7, "crs": 3}, ("tiploc",), ("nlc", "crs")),
    "journeys": TableRules(("id", "train_operator_code"), {}, ("id",)),
    "stops": TableRules(("id", "journey_id", "stop_type", "station_tiploc"),
                        {"stop_type": 4, "station_tiploc": 7, "platform": 3}, ("id",)),
    "stations_analysis": TableRules(("tiploc", "service_count", "delay_average_commute", "delay_rank_commute",
                                     "delay_average", "delay_rank"), {}, ("tiploc",)),
    "customers": TableRules(("id", "email", "hash", "forename", "surname"), {}, ("id",)),
    "administrators": TableRules(("id", "email", "hash", "forename", "surname"), {}, ("id",)),
    "applications": TableRules(("id", "name", "key", "customer_id"), {}, ("id",)),
}


def constraint_violations(df: DataFrame, table: str, rules: TableRules | None = None) -> DataFrame:
    """Rows breaking the table's rules: (table, rule, column, value, rows).

    Not-null and length findings group by offending value; key findings
    group by the repeated key.  One pass over the rows checks all rules."""
    rules = rules or RULES[table]

    def finding(rule: str, column: str, broken: F.Column, value: F.Column) -> F.Column:
        return F.when(broken, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column"), value.cast("string").alias("value")))

    found = [finding("not_null", c, F.col(c).isNull(), F.lit(None)) for c in rules.not_null]
    found += [finding(f"max_length_{n}", c, F.char_length(c) > n, F.col(c)) for c, n in rules.max_length.items()]
    # Every key is counted; only repeated ones break a rule.
    for rule, cols in [("primary_key", rules.primary_key)] + [("unique", (c,)) for c in rules.unique]:
        if cols:
            whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            found.append(finding(rule, ",".join(cols), whole, F.concat_ws("|", *[F.col(c).cast("string") for c in cols])))
    counted = df.select(F.inline(F.array_compact(F.array(*found)))).groupBy("rule", "column", "value").agg(F.count(F.lit(1)).alias("rows"))
    broken = counted.where(~F.col("rule").isin("primary_key", "unique") | (F.col("rows") > 1))
    return broken.select(F.lit(table).alias("table"), "rule", "column", "value", "rows")


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    """Child key values with no parent row: (relation, key, rows).  Exact comparison."""
    counts = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("key")).agg(
        F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return counts.join(parents, counts.key == parents._pk, "left_anti").select(
        F.lit(relation).alias("relation"), F.col("key").cast("string"), "rows")


def archive_manifest(timetable: DataFrame, feed: DataFrame, timetable_start: str, timetable_end: str,
                     feed_start: str, feed_end: str) -> DataFrame:
    """Expected daily timetable and hourly feed files, flagged present or missing,
    plus any file found but not expected.  rows counts every row, repeats included."""
    spark = timetable.sparkSession
    days = F.explode(F.sequence(F.lit(timetable_start).cast("date"), F.lit(timetable_end).cast("date")))
    tt = spark.range(1).select(days.alias("d")).select(
        F.concat(F.date_format("d", "yyyy-MM-dd"), F.lit(".xml")).alias("file_name"), F.lit("timetable").alias("kind"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23)))
    fd = spark.range(1).select(
        F.explode(F.sequence(F.lit(feed_start).cast("date"), F.lit(feed_end).cast("date"))).alias("d")).select(
        "d", hours.alias("h")).select(
        F.concat(F.date_format("d", "yyyy-MM-dd"), F.lit("-"), F.lpad(F.col("h").cast("string"), 2, "0"),
                 F.lit(".pport")).alias("file_name"), F.lit("feed").alias("kind"))
    expected = tt.unionByName(fd).withColumn("expected", F.lit(True))
    found = (timetable.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("timetable"))
             .unionByName(feed.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
                          .withColumn("kind", F.lit("feed"))))
    found = found.groupBy("file_name").agg(F.sum("rows").alias("rows"), F.first("kind").alias("found_kind"))
    j = expected.join(found, "file_name", "full")
    return j.select("file_name", F.coalesce("kind", "found_kind").alias("kind"),
                    F.coalesce("expected", F.lit(False)).alias("expected"),
                    F.col("rows").isNotNull().alias("present"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
