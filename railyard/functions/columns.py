"""Scalar column functions: times of day, strict booleans, defaults, delays
and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'HH:MM' or 'HH:MM:SS', the two forms timetables and the feed use.
TIME_PATTERN = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$"

SECONDS_PER_DAY = 86400
HALF_DAY = 43200

# Default peak window, 08:00:00 to 10:00:00 inclusive.
COMMUTE_START = 8 * 3600
COMMUTE_END = 10 * 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_of_day(c: Column | str) -> Column:
    """Seconds since midnight of an 'HH:MM[:SS]' text; null if absent or unreadable."""
    c = _col(c)
    colon = F.instr(c, ":")
    number = lambda start, length: F.substring(c, start, length).try_cast("int")
    seconds = F.coalesce(number(colon + 4, F.lit(2)), F.lit(0))
    return F.when(c.rlike(TIME_PATTERN), number(F.lit(1), colon - 1) * 3600 + number(colon + 1, F.lit(2)) * 60 + seconds).cast("int")


def format_time(c: Column | str) -> Column:
    """Seconds since midnight back to 'HH:MM:SS'."""
    c = _col(c)
    return F.when(
        c.isNotNull(),
        F.format_string("%02d:%02d:%02d", F.floor(c / 3600), F.floor((c % 3600) / 60), c % 60),
    )


def is_strict_bool(c: Column | str) -> Column:
    """True when the text is null (takes the default) or exactly 'true' or 'false'."""
    c = _col(c)
    return c.isNull() | c.isin("true", "false")


def strict_bool(c: Column | str, default: bool) -> Column:
    """'true'/'false' to a boolean, null to the default; any other text gives null.

    Callers quarantine rows failing is_strict_bool before relying on the value."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(default)).when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def or_default(c: Column | str, default: str) -> Column:
    """Missing or empty text becomes the default; other text is kept as written."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def file_date(file_name: Column | str) -> Column:
    """The YYYY-MM-DD date at the start of an archive file name."""
    return F.try_to_date(F.regexp_extract(_col(file_name), r"^(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def planned_time(working_departure: Column | str = "working_departure",
                 working_arrival: Column | str = "working_arrival") -> Column:
    """The planned time a stop's delay is measured against: departure, else arrival."""
    return F.coalesce(_col(working_departure), _col(working_arrival))


def compared_actual(prefix: str = "") -> Column:
    """The actual time compared with planned_time: departure when a departure is
    planned, else arrival.  There is no fallback to arrival when the departure
    actual is missing."""
    wd, wa = F.col(prefix + "working_departure"), F.col(prefix + "working_arrival")
    return F.when(wd.isNotNull(), F.col(prefix + "actual_departure")).when(
        wa.isNotNull(), F.col(prefix + "actual_arrival"))


def seconds_late(actual: Column | str, planned: Column | str, wrap_midnight: bool = False) -> Column:
    """Seconds late, floored at 0; null when either time is null.

    Without wrap_midnight the difference is taken as is, so 23:58 to 00:03 is 0.
    With it the difference is folded into [-12 h, 12 h) first."""
    d = _col(actual) - _col(planned)
    if wrap_midnight:
        d = F.pmod(d + HALF_DAY, F.lit(SECONDS_PER_DAY)) - HALF_DAY
    return F.when(d.isNotNull(), F.greatest(d, F.lit(0))).cast("int")


def in_window(planned: Column | str, start: int = COMMUTE_START, end: int = COMMUTE_END) -> Column:
    """Planned time within [start, end] seconds, both ends inclusive; false when null."""
    p = _col(planned)
    return F.coalesce(p.between(start, end), F.lit(False))


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (Spark's trim strips only spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def simple_upper(c: Column | str) -> Column:
    """Upper-case character by character with simple case mappings.

    Spark's upper applies full mappings (so 'ß' becomes 'SS').  Characters whose
    full upper case is one character keep it; otherwise the one-character title
    case is used when there is one (for example Greek letters with a subscript
    iota); otherwise the character stays as it is, as 'ß' does."""
    c = _col(c)
    per_char = F.array_join(
        F.transform(
            F.regexp_extract_all(c, F.lit(r"(?s)(.)"), 1),
            lambda ch: F.when(F.char_length(F.upper(ch)) == 1, F.upper(ch))
            .when(F.char_length(F.initcap(ch)) == 1, F.initcap(ch))
            .otherwise(ch),
        ),
        "",
    )
    return F.when(c.rlike(r"^[\x00-\x7F]*$"), F.upper(c)).otherwise(per_char)
