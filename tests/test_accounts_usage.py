"""Accounts, credentials, request labels, the rate limit and the SQL gate,
checked against hand-worked cases and plain-Python folds of the rules."""

from __future__ import annotations

import base64
import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from railyard.functions import simple_upper
from railyard.operators import accounts, serving

UTC = timezone.utc


def b64(text: str, pad: bool = True) -> str:
    s = base64.b64encode(text.encode()).decode()
    return s if pad else s.rstrip("=")


def _requests(spark, headers):
    rows = [(i, datetime(2026, 1, 1, tzinfo=UTC), "GET", "/stations", None, h) for i, h in enumerate(headers)]
    return spark.createDataFrame(rows, "request_id bigint, ts timestamp, method string, path string, "
                                       "query string, authorization string")


AUDIT = [
    ("SELECT name FROM stations;", True, None),
    ("```sql\nSELECT name FROM stations;\n```", True, None),
    ('select * from public.stations join "stations_analysis" using (tiploc)', True, None),
    ("select * from stations, customers", True, None),
    ("select 1", False, "no_table"),
    ("select * from stops", False, "table"),
    ("with t as (select * from stations) select * from t", False, "table"),
    ("select * from stations where name = 'lock'", False, "keyword"),
    ("select * from stations; select 1", False, "semicolon"),
    (None, False, "empty"),
    ("  　 ", False, "empty"),
    ("explain select * from stations", False, "not_select"),
    ("select created_at from stations", True, None),
]


def test_sql_gate(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(AUDIT)], "query_id bigint, sql string")
    got = {r.query_id: (r.allowed, r.reason) for r in serving.sql_audit(df).collect()}
    assert got == {i: (a, r) for i, (_, a, r) in enumerate(AUDIT)}


def test_simple_upper(spark):
    df = spark.createDataFrame([("straße",), ("ᾳx",), ("abc",), ("ﬁ",)], "s string")
    assert [r[0] for r in df.select(simple_upper("s")).collect()] == ["STRAßE", "ᾼX", "ABC", "ﬁ"]


# ---------------------------------------------------------------- plain-Python folds

def py_upper(s):
    out = []
    for ch in s:
        u, t = ch.upper(), ch.title()
        out.append(u if len(u) == 1 else t if len(t) == 1 else ch)
    return "".join(out)


def fold_changes(changes, customer_ids, until=None):
    state = {}
    seen = set()
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["seq"] in seen or (until is not None and c["ts"] > until):
            continue
        seen.add(c["seq"])
        app, cur = c["application_id"], state.get(c["application_id"])
        if c["op"] == "create":
            if cur is None and c["name"] and c["key"] is not None and c["customer_id"] in customer_ids:
                state[app] = dict(name=c["name"], key=c["key"], customer_id=c["customer_id"], approved=False)
        elif cur is not None and c["customer_id"] == cur["customer_id"]:
            if c["op"] == "approve" and c["key"] is not None:
                cur.update(approved=True, key=c["key"])
            elif c["op"] == "rotate" and c["key"] is not None:
                cur["key"] = c["key"]
            elif c["op"] == "delete":
                del state[app]
    return state


def py_credentials(h):
    parts = h.split(" ", 1)
    if len(parts) != 2 or parts[0] != "Bearer":
        return None
    rest = parts[1].replace("\r", "").replace("\n", "")
    raw = None
    try:
        raw = base64.b64decode(rest, validate=True)
    except ValueError:
        if "=" not in rest and len(rest) % 4 != 1:
            try:
                raw = base64.b64decode(rest + "=" * (-len(rest) % 4), validate=True)
            except ValueError:
                raw = None
    if raw is None:
        return None
    text = raw.decode("utf-8", errors="replace")
    if ":" not in text:
        return None
    a, k = text.split(":", 1)
    return (a, k) if a and k else None


@pytest.fixture(params=["sf0.001", "odd"])
def dataset(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def _table(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pylist()


def test_registration_rules(spark):
    customers = spark.createDataFrame([("c1", "TAKEN@X", "h", "A", "B")],
                                      "id string, email string, hash string, forename string, surname string")
    # Made-up sign-ups for the test.
    regs = spark.createDataFrame([
        (1, "public", "r1", "taken@x", "A", "B", "h"), (2, "public", "r2", "new@x", "A", "B", "h"),
        (3, "public", "r3", "NEW@x", "A", "B", "h"), (4, "admin", "r4", "taken@x", "A", "B", "h"),
        (5, "public", "r5", "", "A", "B", "h"), (6, "public", "r6", "straße@x", "A", None, "h"),
        (7, "public", "r7", " new@x", "A", "B", "h"), (0, "admin", "r0", "first@x", "A", "B", "h"),
        (8, "public", "r8", "first@x", "A", "B", "h")],
        "seq bigint, channel string, id string, email string, forename string, surname string, hash string")
    got = {r.id: r.email for r in accounts.accepted_registrations(
        accounts.classify_registrations(customers, regs)).collect()}
    assert got == {"r2": "NEW@X", "r4": "TAKEN@X", "r7": " NEW@X", "r0": "FIRST@X"}


def test_application_lifecycle_cases(spark):
    customers = spark.createDataFrame([("c1", "A@X", "h", "A", "B"), ("c2", "B@X", "h", "C", "D")],
                                      "id string, email string, hash string, forename string, surname string")
    t0 = datetime(2026, 1, 1, tzinfo=UTC)
    # Made-up change log for the test (ids, names and keys are invented).
    log = [
        (1, "create", "a1", "c1", "App", "k1"), (2, "create", "a1", "c2", "Other", "kx"),
        (3, "approve", "a1", "c2", None, "k2"), (4, "rotate", "a1", "c1", None, None),
        (5, "approve", "a1", "c1", None, "k3"), (6, "delete", "a1", "c2", None, None),
        (7, "delete", "a1", "c1", None, None), (8, "rotate", "a1", "c1", None, "k4"),
        (9, "create", "a1", "c2", "Again", "k5"), (9, "create", "a1", "c2", "Again", "k5"),
        (10, "create", "a2", "c9", "Unknown owner", "k6"), (11, "create", "a3", "c1", "", "k7"),
        (12, "create", "a4", "c1", "Kept", "k8"), (13, "rotate", "a4", "c1", None, "k9"),
        (14, "approve", "zz", "c1", None, "k0"),
    ]
    changes = spark.createDataFrame(
        [(seq, t0 + timedelta(minutes=seq), op, a, c, n, k) for seq, op, a, c, n, k in log],
        "seq bigint, ts timestamp, op string, application_id string, customer_id string, name string, key string")
    got = {r.id: (r.name, r.key, r.customer_id, r.approved)
           for r in accounts.application_snapshot(changes, customers).collect()}
    assert got == {"a1": ("Again", "k5", "c2", False), "a4": ("Kept", "k9", "c1", False)}
    versions = accounts.application_versions(changes, customers).where("application_id = 'a1'").orderBy("seq")
    assert [(r.seq, r.live, r.key, r.approved) for r in versions.collect()] == [
        (1, True, "k1", False), (5, True, "k3", True), (7, False, "k3", True), (9, True, "k5", False)]


def test_many_live_periods_match_fold(spark):
    """Made-up change log: applications created and deleted hundreds of times by several customers."""
    rng = random.Random(5)
    t0 = datetime(2026, 1, 1, tzinfo=UTC)
    ops = ["create", "create", "delete", "delete", "approve", "rotate"]
    log = [dict(seq=i, ts=t0 + timedelta(minutes=i), op=rng.choice(ops), application_id=f"a{rng.randrange(3)}", customer_id=f"c{rng.randrange(3)}",
                name=rng.choice(["App", "App", "", None]), key=rng.choice([f"k{i}", f"k{i}", None])) for i in range(3000)]
    changes = spark.createDataFrame([tuple(c.values()) for c in log], ", ".join((
        "seq bigint, ts timestamp, op string", "application_id string, customer_id string", "name string, key string")))
    customers = spark.createDataFrame([("c0",), ("c1",)], "id string")
    versions = accounts.application_versions(changes, customers).collect()
    assert sum(not v.live for v in versions) > 100
    for until in [*range(0, 3000, 97), 2999]:
        now = {v.application_id: v for v in sorted(versions, key=lambda v: v.seq) if v.seq <= until}
        got = {a: (v.name, v.key, v.customer_id, v.approved) for a, v in now.items() if v.live}
        want = fold_changes(log, {"c0", "c1"}, until=t0 + timedelta(minutes=until))
        assert got == {a: (v["name"], v["key"], v["customer_id"], v["approved"]) for a, v in want.items()}
