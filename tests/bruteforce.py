"""Plain-Python versions of the feed rules, written from the rules and not
from the library, used to check the Spark jobs on small tables.

Blocks are parsed with ElementTree, which accepts only well-formed XML."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from datetime import date

DECLARATION = re.compile(r"^\s*<\?xml.*?\?>", re.S)


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def parse_block(message: str):
    """(status, root) for one block: 'blank', 'malformed', 'bad_boolean' or 'ok'."""
    if not message.strip():
        return "blank", None
    body = DECLARATION.sub("", message, count=1)
    try:
        root = ET.fromstring(body.strip())
    except ET.ParseError:
        return "malformed", None
    for el in root.iter():
        v = el.attrib.get("atRemoved")
        if v is not None and v not in ("true", "false"):
            return "bad_boolean", None
    return "ok", root


def unique_blocks(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["file_name"], r["message_no"]), r["message"])
    return seen


def file_day(name: str):
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})", name)
    return date(int(m[1]), int(m[2]), int(m[3])) if m else None


def to_date(text):
    try:
        return date.fromisoformat(text) if text and re.fullmatch(r"\d{4}-\d{2}-\d{2}", text) else None
    except ValueError:
        return None


def seconds(text):
    m = re.fullmatch(r"(\d{1,2}):(\d{2})(?::(\d{2}))?", text or "")
    if not m:
        return None
    return int(m[1]) * 3600 + int(m[2]) * 60 + int(m[3] or 0)


def locations(blocks):
    out = []
    for (fn, no), msg in blocks.items():
        status, root = parse_block(msg)
        if status != "ok":
            continue
        i = 0
        for ur in root:
            if local(ur.tag) != "uR":
                continue
            for ts in ur:
                if local(ts.tag) != "TS":
                    continue
                for loc in ts:
                    if local(loc.tag) != "Location":
                        continue
                    out.append(dict(file_name=fn, message_no=no, location_index=i,
                                    update_origin=ur.get("updateOrigin"), request_source=ur.get("requestSource"),
                                    request_id=ur.get("requestID"), rid=ts.get("rid"), uid=ts.get("uid"),
                                    ssd=ts.get("ssd"), tpl=loc.get("tpl"), _el=loc))
                    i += 1
    return out


def time_events(blocks, late_days=0):
    out = []
    for loc in locations(blocks):
        ssd, fd = to_date(loc["ssd"]), file_day(loc["file_name"])
        if ssd is None or fd is None or not (0 <= (fd - ssd).days <= late_days):
            continue
        counters = {"arr": 0, "dep": 0, "pass": 0}
        for el in loc["_el"]:
            kind = local(el.tag)
            if kind not in counters:
                continue
            idx = counters[kind]
            counters[kind] += 1
            at, removed = el.get("at"), el.get("atRemoved")
            action = "set" if at is not None else ("retract" if removed == "true" else "none")
            out.append(dict(file_name=loc["file_name"], message_no=loc["message_no"],
                            location_index=loc["location_index"], kind=kind, element_index=idx,
                            journey_id=loc["rid"], tiploc=loc["tpl"], action=action,
                            actual=seconds(at) if action == "set" else None, service_date=ssd))
    return out


def latest_actuals(events):
    """Sequential fold in replay order: the last set or retraction wins."""
    state = {}
    acting = [e for e in events if e["action"] in ("set", "retract")]
    for e in sorted(acting, key=lambda e: (e["file_name"], e["message_no"], e["location_index"],
                                           e["element_index"])):
        state[(e["journey_id"], e["tiploc"], e["kind"])] = (e["actual"], e["file_name"], e["message_no"])
    return state


def quarantine(blocks):
    out = []
    for (fn, no), msg in blocks.items():
        status, _ = parse_block(msg)
        if status in ("malformed", "bad_boolean"):
            out.append((fn, no, msg, status))
    return out
