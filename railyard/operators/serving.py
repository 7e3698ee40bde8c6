"""Published views of the stations and their analysis: metrics, GeoJSON and
JSON exports, search and lookups driven by the request log, and ad-hoc SQL
behind a read-only gate."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.functions import trim_unicode
from railyard.operators.common import broadcast_if_small

# Public field names of the analysis export, in output order.
EXPORT_NAMES = (("service_count", "serviceCount"), ("delay_average", "averageDelay"),
                ("delay_rank", "averageDelayRank"), ("delay_average_commute", "averageDelayCommute"),
                ("delay_rank_commute", "averageDelayCommuteRank"))

SEARCH_LIMIT = 5
ADHOC_LIMIT = 200
PUBLISHED_TABLES = ("stations", "stations_analysis")


def stations_with_metrics(stations: DataFrame, analysis: DataFrame) -> DataFrame:
    """Stations with double coordinates, count and both averages (0 without an analysis row)."""
    a = analysis.select(F.col("tiploc").alias("_t"), "service_count", "delay_average", "delay_average_commute")
    j = stations.join(a, stations.tiploc == a._t, "left")
    return j.select(
        "tiploc", F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.coalesce("service_count", F.lit(0)).cast("long").alias("service_count"),
        F.coalesce("delay_average", F.lit(0.0)).cast("double").alias("delay_average"),
        F.coalesce("delay_average_commute", F.lit(0.0)).cast("double").alias("delay_average_commute"))


def delay_features(metrics: DataFrame) -> DataFrame:
    """One map feature per station: id, [longitude, latitude] and the three metrics."""
    return metrics.select(
        F.col("tiploc").alias("id"), F.array(F.col("longitude"), F.col("latitude")).alias("coordinates"),
        "service_count", F.col("delay_average").alias("average_delay"),
        F.col("delay_average_commute").alias("average_delay_commute"))


def service_count_features(stations: DataFrame, stops: DataFrame) -> DataFrame:
    """One map feature per station with its number of planned stop rows."""
    counts = stops.groupBy(F.col("station_tiploc").alias("_t")).agg(F.count(F.lit(1)).alias("value"))
    j = stations.join(counts, stations.tiploc == counts._t, "left")
    return j.select(F.col("tiploc").alias("id"),
                    F.array(F.col("longitude").cast("double"), F.col("latitude").cast("double")).alias("coordinates"),
                    F.coalesce("value", F.lit(0)).cast("long").alias("value"))


def feature_collection(features: DataFrame, properties: list[tuple[str, str]]) -> DataFrame:
    """One row holding the GeoJSON FeatureCollection text.

    properties maps feature columns to property names.  Features are built
    per row in parallel; only the finished feature texts of the (bounded)
    station dimension meet in the final document."""
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.col("coordinates").alias("coordinates")).alias("geometry"),
        F.struct(*[F.col(c).alias(name) for c, name in properties]).alias("properties")),
        {"ignoreNullFields": "false"})
    texts = features.select(feature.alias("f"))
    return texts.agg(F.concat(F.lit('{"type":"FeatureCollection","features":['),
                              F.coalesce(F.array_join(F.collect_list("f"), ","), F.lit("")),
                              F.lit("]}")).alias("value"))


def write_document(doc: DataFrame, path: str) -> None:
    doc.coalesce(1).write.mode("errorifexists").text(path)


def export_records(analysis: DataFrame) -> DataFrame:
    """Analysis rows under their public names; averages narrowed to 32-bit float."""
    cols = [F.col("tiploc")]
    for src, dst in EXPORT_NAMES:
        c = F.col(src)
        if src.startswith("delay_average"):
            c = c.cast("float").cast("double")
        cols.append(c.alias(dst))
    return analysis.select(*cols)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


# ---------------------------------------------------------------- request-driven lookups

def search_terms(requests: DataFrame) -> DataFrame:
    """Distinct trimmed search terms of '/station' requests ('' without a search parameter)."""
    r = requests.where(F.col("path") == "/station").select("query")
    # A pair with a percent sign that two hex digits don't follow counts as absent.
    pairs = F.filter(F.split(F.coalesce(F.col("query"), F.lit("")), "&"), lambda p: ~p.rlike("%(?![0-9A-Fa-f]{2})"))
    decoded = F.transform(pairs, lambda p: F.struct(
        F.try_url_decode(F.substring_index(p, "=", 1)).alias("k"),
        F.try_url_decode(F.regexp_extract(p, r"^[^=]*=(.*)$", 1)).alias("v")))
    named = F.filter(decoded, lambda kv: (kv["k"] == "search") & kv["v"].isNotNull())
    value = F.coalesce(F.try_element_at(named, F.lit(1))["v"], F.lit(""))
    return r.select(trim_unicode(value).alias("term")).distinct()


def _like_pattern(term: F.Column) -> F.Column:
    """The ILIKE pattern a search term stands for: '%' + term + '%'."""
    return F.concat(F.lit("%"), term, F.lit("%"))


def _like_tokens(pattern: F.Column) -> F.Column:
    """Pattern tokens: a backslash with the character it makes literal, or one character."""
    return F.regexp_extract_all(pattern, F.lit(r"(?s)\\.|."), 0)


def _like_regex(term: F.Column) -> F.Column:
    """Anchored Java regex equal to ILIKE '%' + term + '%': % any run, _ any one
    character, a backslash makes the next character literal."""
    def piece(t):
        literal = F.when((F.char_length(t) == 2), F.substring(t, 2, 1)).otherwise(t)
        quoted = F.regexp_replace(literal, r"([\\\[\]{}()*+?.^$|])", r"\\$1")
        return F.when(t == "%", F.lit(".*")).when(t == "_", F.lit(".")).otherwise(quoted)
    body = F.array_join(F.transform(_like_tokens(_like_pattern(term)), piece), "")
    return F.concat(F.lit("(?isu)^"), body, F.lit(r"\z"))


def _probe_gram(term: F.Column) -> F.Column:
    """Lower-cased first (up to) three characters of the pattern's longest literal run."""
    chars = F.transform(_like_tokens(_like_pattern(term)),
                        lambda t: F.when(F.char_length(t) == 2, F.substring(t, 2, 1))
                        .when(t.isin("%", "_"), F.lit("\u0000")).otherwise(t))
    runs = F.split(F.array_join(chars, ""), "\u0000")
    longest = F.aggregate(runs, F.lit(""), lambda acc, r: F.when(F.char_length(r) > F.char_length(acc), r)
                          .otherwise(acc))
    return F.substring(F.lower(longest), 1, 3)


def _station_grams(stations: DataFrame) -> DataFrame:
    """Every 1-, 2- and 3-character lower-cased substring of each station's
    tiploc and name, plus an empty gram that matches every station."""
    s = stations.select("tiploc", F.lower("tiploc").alias("lt"), F.lower("name").alias("ln"))

    def grams(text, n):
        return F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text) - n + 1, F.lit(1))),
                           lambda i: F.substring(text, i, n))
    all_grams = F.array_distinct(F.concat(
        F.array(F.lit("")), *[grams(c, n) for c in (F.col("lt"), F.col("ln")) for n in (1, 2, 3)]))
    return s.select("tiploc", F.explode(all_grams).alias("gram")).where(
        (F.col("gram") == "") | (F.char_length("gram") >= 1)).distinct()


def station_search(stations: DataFrame, terms: DataFrame, limit: int = SEARCH_LIMIT) -> DataFrame:
    """Top matches per term: tiploc matches first, then name-only matches,
    each by name then tiploc; a blank term lists every station unranked.

    Candidates come from an equi-join on one n-gram of the term's longest
    literal run against the stations' n-gram index, then the full pattern is
    checked; a term without literal characters probes the empty gram."""
    st = stations.select("tiploc", "name")
    blank = terms.where(F.col("term") == "")
    everything = blank.join(broadcast_if_small(st), how="cross").select(
        "term", F.lit(None).cast("int").alias("rank"), "tiploc", "name")
    probes = terms.where(F.col("term") != "").select(
        "term", _probe_gram(F.col("term")).alias("gram"), _like_regex(F.col("term")).alias("rx"))
    grams = broadcast_if_small(_station_grams(st))
    cand = probes.join(grams, "gram").select("term", "rx", "tiploc").distinct()
    cand = cand.join(broadcast_if_small(st), "tiploc")
    by_code = F.regexp_like(F.col("tiploc"), F.col("rx"))
    by_name = F.regexp_like(F.col("name"), F.col("rx"))
    matched = cand.where(by_code | by_name).withColumn("tier", F.when(by_code, 0).otherwise(1))
    w = Window.partitionBy("term").orderBy("tier", "name", "tiploc")
    ranked = matched.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("term", F.col("rank").cast("int"), "tiploc", "name").unionByName(everything)


def requested_ids(requests: DataFrame, pattern: str) -> DataFrame:
    """Distinct ids captured by group 1 of a path pattern, as written."""
    return (requests.where(F.col("path").rlike(pattern))
            .select(F.regexp_extract("path", pattern, 1).alias("rid")).distinct())


def station_lookup(stations: DataFrame, requests: DataFrame) -> DataFrame:
    ids = requested_ids(requests, r"^/station/([^/]+)\z")
    j = stations.join(ids, stations.tiploc == ids.rid, "left_semi")
    return j.select("tiploc", "nlc", "name", "crs", F.col("latitude").cast("double").alias("latitude"),
                    F.col("longitude").cast("double").alias("longitude"))


def station_analysis_lookup(analysis: DataFrame, requests: DataFrame) -> DataFrame:
    ids = requested_ids(requests, r"^/station/([^/]+)/analysis\z")
    return analysis.join(ids, analysis.tiploc == ids.rid, "left_semi")


# ---------------------------------------------------------------- SQL gate and ad-hoc queries

# Words that make generated SQL a write or session statement; matched as whole ASCII words.
BLOCKED_KEYWORDS = ("insert", "update", "delete", "drop", "alter", "create", "truncate", "grant", "revoke",
                    "copy", "call", "do", "execute", "prepare", "deallocate", "vacuum", "analyze", "refresh",
                    "set", "show", "begin", "commit", "rollback", "lock")

_TABLE_REF = r"(?<![a-z0-9_])(?:from|join)[\t\n\f\r ]+([a-z0-9_.\"]+)"


def cleaned_sql(sql: F.Column) -> F.Column:
    """Trim, strip a Markdown fence and one trailing ';'."""
    s = trim_unicode(F.coalesce(sql, F.lit("")))
    s = F.regexp_replace(s, r"^```sql", "")
    s = F.regexp_replace(s, r"^```", "")
    s = F.regexp_replace(s, r"```\z", "")
    s = trim_unicode(s)
    s = F.regexp_replace(s, r";\z", "")
    return trim_unicode(s)


def gate_reason(cleaned: F.Column) -> F.Column:
    """First failing rule of the read-only gate, or null when allowed."""
    s = F.lower(cleaned)
    keywords = r"(?<![A-Za-z0-9_])(" + "|".join(BLOCKED_KEYWORDS) + r")(?![A-Za-z0-9_])"
    names = F.regexp_extract_all(s, F.lit(_TABLE_REF), 1)
    bare = F.transform(names, lambda n: F.try_element_at(F.split(F.regexp_replace(n, r'^"+|"+$', ""), r"\."), F.lit(-1)))
    foreign = F.exists(bare, lambda n: ~n.isin(*PUBLISHED_TABLES))
    return (F.when(trim_unicode(s) == "", F.lit("empty"))
            .when(F.instr(s, ";") > 0, F.lit("semicolon"))
            .when(~(s.startswith("select") | s.startswith("with")), F.lit("not_select"))
            .when(s.rlike(keywords), F.lit("keyword"))
            .when(F.size(names) == 0, F.lit("no_table"))
            .when(foreign, F.lit("table")))


def sql_audit(query_log: DataFrame) -> DataFrame:
    c = cleaned_sql(F.col("sql"))
    return query_log.select("query_id", c.alias("cleaned_sql")).withColumn(
        "reason", gate_reason(F.col("cleaned_sql"))).select(
        "query_id", "cleaned_sql", F.col("reason").isNull().alias("allowed"), "reason")


def foreign_relations(spark: SparkSession, sql: str) -> set[str]:
    """Relations that a statement reads, subqueries and joins included, other
    than the published tables and its own common table expressions.

    A common table expression that shares its name with another table or view
    counts too: outside its scope the name would mean that table."""
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql).toString()
    named = {n.lower() for n in re.findall(r"UnresolvedRelation \[(.*?)\], ", plan)}
    own = {n.strip().lower() for names in re.findall(r"CTE \[(.*?)\]", plan) for n in names.split(",")} - set(PUBLISHED_TABLES)
    hiding = {n for n in own if spark.catalog.tableExists("`" + n.replace("`", "``") + "`")}
    return (named - own - set(PUBLISHED_TABLES)) | hiding


def adhoc_query(spark: SparkSession, sql: str, stations: DataFrame, analysis: DataFrame,
                limit: int = ADHOC_LIMIT) -> DataFrame:
    """Run a read-only SELECT over the published tables, at most `limit` rows.

    The statement must pass the same gate as sql_audit, and its parsed plan may
    name no other relation; views are named after the published tables."""
    checked = spark.createDataFrame([(sql,)], "sql string").select(
        cleaned_sql(F.col("sql")).alias("c")).select("c", gate_reason(F.col("c")).alias("r")).first()
    if checked.r is not None:
        raise ValueError(f"statement rejected by the read-only gate: {checked.r}")
    foreign = foreign_relations(spark, checked.c)
    if foreign:
        raise ValueError(f"statement reads relations that are not published: {', '.join(sorted(foreign))}")
    stations.createOrReplaceTempView("stations")
    analysis.createOrReplaceTempView("stations_analysis")
    return spark.sql(checked.c).limit(limit)
