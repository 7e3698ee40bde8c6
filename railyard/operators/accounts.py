"""Account tables: the account directory, sign-up batches and the
applications table folded from its change log.

Ids, keys and hashes arrive as input columns; nothing here generates or
verifies a secret."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import simple_upper
from railyard.operators.common import broadcast_if_small, follow_links
from railyard.schemas import APPLICATIONS
from railyard.session import ensure_checkpoints


def account_directory(customers: DataFrame, admins: DataFrame, emails: DataFrame | None = None,
                      ids: DataFrame | None = None) -> DataFrame:
    """Customer and administrator accounts without hashes.

    emails, when given, is a one-column DataFrame of probes; an account is
    kept when its stored email equals a probe upper-cased with simple case
    mappings, untrimmed.  ids, likewise, keeps the accounts with these ids."""
    cols = ["id", "email", "forename", "surname"]
    both = (customers.select(F.lit("customer").alias("role"), *cols)
            .unionByName(admins.select(F.lit("administrator").alias("role"), *cols)))
    if emails is not None:
        probes = emails.select(simple_upper(F.col(emails.columns[0])).alias("_probe")).distinct()
        both = both.join(probes, both.email == probes._probe, "left_semi")
    if ids is not None:
        both = both.join(ids.toDF("id"), "id", "left_semi").select("role", *cols)
    return both


def _blank(c: F.Column) -> F.Column:
    return c.isNull() | (c == "")


def classify_registrations(customers: DataFrame, registrations: DataFrame) -> DataFrame:
    """Each registration with its normalised email and reject reason (null when accepted).

    A public sign-up needs an email held by no stored customer and by no
    sign-up accepted before it; the first valid sign-up of an email is always
    the first accepted one, and admin sign-ups skip the check."""
    r = registrations.withColumn("email_n", simple_upper(F.col("email")))
    invalid = _blank(F.col("email_n")) | _blank(F.col("forename")) | _blank(F.col("surname")) | _blank(F.col("hash"))
    r = r.withColumn("_valid", ~invalid)
    stored = customers.select(F.col("email").alias("_stored")).distinct()
    r = r.join(stored, r.email_n == stored._stored, "left")
    # Invalid sign-ups can't be an email's first valid one, so each stands alone;
    # the many without an email then don't gather in one task.
    w = Window.partitionBy("email_n", F.when(~F.col("_valid"), F.col("seq"))).orderBy("seq")
    first_valid = F.min(F.when(F.col("_valid"), F.col("seq"))).over(w.rowsBetween(Window.unboundedPreceding,
                                                                                   Window.unboundedFollowing))
    reason = (F.when(~F.col("_valid"), F.lit("empty_field"))
              .when(F.col("channel") == "admin", F.lit(None).cast("string"))
              .when(F.col("_stored").isNotNull(), F.lit("email_registered"))
              .when(F.col("seq") != first_valid, F.lit("email_registered")))
    return r.withColumn("reason", reason).drop("_stored", "_valid")


def accepted_registrations(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "id", F.col("email_n").alias("email"), "hash", "forename", "surname", "seq")


def rejected_registrations(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("seq", "id", "channel", "email", "reason")


# ---------------------------------------------------------------- applications
#
# An application is absent until a valid create makes it live with that
# create's customer as owner; it stays live until a delete by the owner.
# Approvals and key rotations count only from the owner while live; every
# other change does nothing.  Each valid create is linked to the one that would
# open the next live period, and the periods are found by following these links.
# Keys and approval inside each period come from running windows, so no
# application's history is gathered in one value.

def _changes(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Changes once each (a retried write repeats its seq), flagged by whether
    the customer exists."""
    ids = broadcast_if_small(customers.select(F.col("id").alias("_cid")).distinct())
    ch = changes.dropDuplicates(["seq"])
    return ch.join(ids, ch.customer_id == ids._cid, "left").withColumn(
        "customer_known", F.col("_cid").isNotNull()).drop("_cid")


def live_periods(ch: DataFrame) -> DataFrame:
    """(application_id, start_seq, owner, end_seq): each period an application
    is live, from its valid create to the owner's delete (null while live)."""
    ensure_checkpoints(ch.sparkSession)
    owners_later = Window.partitionBy("application_id", "customer_id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    end = F.min(F.when(F.col("op") == "delete", F.col("seq"))).over(owners_later)
    valid = (F.col("op") == "create") & (F.col("name") != "") & F.col("key").isNotNull() & F.col("customer_known")
    creates = ch.where(F.col("op").isin("create", "delete")).withColumn("end_seq", end).where(valid).select(
        "application_id", F.col("seq").alias("start_seq"), F.col("customer_id").alias("owner"), "end_seq").checkpoint()
    # Creates and ends sorted together, latest first: the smallest create met so far is the next one.
    marks = creates.select("application_id", "start_seq", F.col("start_seq").alias("_at"), F.col("start_seq").alias("_create")).union(
        creates.where("end_seq is not null").select("application_id", "start_seq", "end_seq", F.lit(None).cast("long")))
    later = Window.partitionBy("application_id").orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, 0)
    links = marks.withColumn("_next", F.min("_create").over(later)).where("_create is null and _next is not null").select(
        "application_id", "start_seq", "_next")
    first = creates.groupBy("application_id").agg(F.min("start_seq").alias("start_seq"))
    return creates.join(follow_links(first, links, "start_seq"), ["application_id", "start_seq"], "left_semi")


def application_versions(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """The state of every application after each change that alters it, in seq
    order, with the interval [valid_from, valid_to) in which that state holds.

    Rows: application_id, live, name, key, customer_id, approved, seq,
    valid_from, valid_to."""
    ch = _changes(changes, customers)
    periods = live_periods(ch)
    # Each change belongs to the latest period started at or before it.
    marks = periods.select("application_id", F.col("start_seq").alias("seq"), F.lit(True).alias("_starts"))
    flagged = ch.join(marks, ["application_id", "seq"], "left")
    so_far = Window.partitionBy("application_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn("start_seq", F.max(F.when(F.col("_starts"), F.col("seq"))).over(so_far))
    inside = flagged.join(periods, ["application_id", "start_seq"]).where(
        F.col("end_seq").isNull() | (F.col("seq") <= F.col("end_seq")))
    owner_change = F.col("customer_id") == F.col("owner")
    effective = ((F.col("seq") == F.col("start_seq")) | (F.col("seq") == F.col("end_seq"))
                 | (owner_change & F.col("op").isin("approve", "rotate") & F.col("key").isNotNull()))
    eff = inside.where(effective)
    period = Window.partitionBy("application_id", "start_seq").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, 0)
    is_delete = F.col("seq") == F.col("end_seq")
    states = eff.select(
        "application_id", "seq", "ts",
        (~F.coalesce(is_delete, F.lit(False))).alias("live"),
        F.first(F.when(F.col("seq") == F.col("start_seq"), F.col("name")), ignorenulls=True).over(period)
        .alias("name"),
        F.last(F.when(~F.coalesce(is_delete, F.lit(False)), F.col("key")), ignorenulls=True).over(period)
        .alias("key"),
        F.max(F.when(F.col("op") == "approve", 1).otherwise(0)).over(period).cast("boolean").alias("approved"),
        F.col("owner").alias("customer_id"))
    following = Window.partitionBy("application_id").orderBy("seq")
    return states.select(
        "application_id", "live", "name", "key", "customer_id", "approved", "seq",
        F.col("ts").alias("valid_from"), F.lead("ts").over(following).alias("valid_to"))


def application_snapshot(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Live applications after every change: id, name, key, customer_id, approved."""
    v = application_versions(changes, customers)
    last = Window.partitionBy("application_id").orderBy(F.desc("seq"))
    final = v.withColumn("_n", F.row_number().over(last)).where((F.col("_n") == 1) & F.col("live"))
    return final.select(F.col("application_id").alias("id"), "name", "key", "customer_id", "approved").select(
        *[F.col(f.name).cast(f.dataType) for f in APPLICATIONS.fields])


def customer_applications(apps: DataFrame, customers: DataFrame, mask: bool = True) -> DataFrame:
    """Applications of existing customers; with mask, keys are '' until approved."""
    ids = broadcast_if_small(customers.select(F.col("id").alias("_cid")).distinct())
    a = apps.join(ids, apps.customer_id == ids._cid, "left_semi")
    key = F.when(F.col("approved"), F.col("key")).otherwise(F.lit("")) if mask else F.col("key")
    return a.select("id", "name", key.alias("key"), "customer_id", "approved")


def customers_with_applications(customers: DataFrame, apps: DataFrame) -> DataFrame:
    """Each customer with the array of their (masked) applications, [] when none."""
    visible = customer_applications(apps, customers, mask=True)
    per = visible.groupBy(F.col("customer_id").alias("_cid")).agg(
        F.collect_list(F.struct("id", "name", "key", "customer_id", "approved")).alias("applications"))
    j = customers.join(per, customers.id == per._cid, "left")
    empty = F.array().cast("array<struct<id:string,name:string,key:string,customer_id:string,approved:boolean>>")
    return j.select("id", "email", "forename", "surname", F.coalesce("applications", empty).alias("applications"))


def application_owners(credentials: DataFrame, prompts: DataFrame, apps: DataFrame, customers: DataFrame,
                       ids: DataFrame | None = None) -> DataFrame:
    """Every application seen in the request and prompt logs with its owner's
    account, how often and when last it was seen.

    credentials and prompts hold application_id and ts per request and prompt.
    Owner columns are null for unknown and deleted applications.  ids, a
    one-column DataFrame, asks for these applications instead, seen or not."""
    uses = credentials.select("application_id", "ts", F.lit(1).alias("_request")).union(prompts.select("application_id", "ts", F.lit(0)))
    seen = uses.groupBy("application_id").agg(
        F.sum("_request").alias("requests"), F.count_if(F.col("_request") == 0).alias("prompts"), F.max("ts").alias("last_seen"))
    if ids is not None:
        seen = ids.toDF("application_id").distinct().join(seen, "application_id", "left").fillna(0, ["requests", "prompts"])
    known = apps.select(F.col("id").alias("application_id"), "name", "approved", "customer_id")
    owners = customers.select(F.col("id").alias("customer_id"), "email", "forename", "surname")
    return seen.join(known, "application_id", "left").join(owners, "customer_id", "left").select(
        "application_id", "name", "approved", "customer_id", "email", "forename", "surname", "requests", "prompts", "last_seen")
