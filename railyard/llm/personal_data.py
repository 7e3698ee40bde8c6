"""Personal data in texts: patterns propose spans, checksums and ranges confirm
them, and nearby words adjust their score.

E-mail addresses, IP addresses, payment cards (Luhn), phone numbers and bank
account numbers (mod-97) count whenever their own checks pass.  National
identity numbers have no checksum and look like other codes too often; they
count only when their score, raised by words such as "ssn" nearby, reaches a
limit.

Account numbers, and cards beside other digits, have no clear end in the text.
Their patterns find where one may start; it is then cut to the lengths that
exist, and every cut is checked.

Defined cases: a null text is empty and has no spans; spans may overlap, and
are then all reported but masked once; repeated rows give
repeated results.  Other columns of the input may have any names: results are
in one struct column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.text import matches, span_list

# A match starts at a run of the characters it can start with, or where the
# match before it ended.  Stating so, with possessive repeats, keeps matching
# linear on long unbroken texts.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Cards as printed in groups, with the first digits that issuers use for each
# layout, so that lists of years or amounts are seldom taken for one.
GROUPS_OF_FOUR = r"(?:2[2-7]|[3-6][0-9]|8[12]|97)[0-9]{2}(?:[\x20-][0-9]{4}){3}"
GROUPED_CARDS = (
    GROUPS_OF_FOUR, GROUPS_OF_FOUR + r"[\x20-][0-9]{3}",
    r"3[47][0-9]{2}[\x20-][0-9]{6}[\x20-][0-9]{5}", r"3[0689][0-9]{2}[\x20-][0-9]{6}[\x20-][0-9]{4}",
)
# The start of a card next to other digits, which the plain pattern takes for one long number.
JOINED_CARD = (
    r"(?<=[0-9][\x20-])[0-9]{13,19}+(?![0-9])|(?<![0-9])[0-9]{13,19}+(?=[\x20-][0-9])"
    rf"|(?<=[0-9][\x20-])(?=(?:{'|'.join(GROUPED_CARDS)})(?![0-9]))[0-9]{{4}}"
    rf"|(?<![0-9])(?=(?:{'|'.join(GROUPED_CARDS)})[\x20-][0-9])[0-9]{{4}}"
)
# A phone number in brackets style with further digits after it.
JOINED_PHONE = r"\+[0-9]{1,3}\x20?\([0-9]{2,4}\)\x20?[0-9]{3,4}-?[0-9]{3,4}(?=[\x20.-]+[0-9])"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?:\x20?[A-Z0-9]){11})"
# Characters of an account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL FK SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_BY_COUNTRY = tuple(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, countries in IBAN_LENGTHS.items()
)
# Countries without a listed length: everything up to the end of the capitals and digits.
IBAN_ELSEWHERE = rf"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}(?![A-Za-z0-9])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

CONTEXT_CHARS = 40
LONGEST = 70  # characters of the longest account number, spaces included, and some more
MIN_SCORE = 0.7


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _ip_ok(value: Column) -> Column:
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _card_ok(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _phone_ok(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _iban_ok(value: Column) -> Column:
    """ISO 13616: the first four characters go last, letters count from 10,
    and the number leaves 1 when divided by 97."""
    code = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4))), "")

    def add(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) >= 65
        return (rest * F.when(letter, 100).otherwise(10) + F.ascii(char) - F.when(letter, 55).otherwise(48)) % 97

    chars = F.filter(turned, lambda c: c != "")
    return F.length(code).between(15, 34) & (F.aggregate(chars, F.lit(0), add) == 1)


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    confirmed: object  # value column -> boolean column
    score: float
    context: str  # words that raise the score when near
    least: float = 0.0  # spans scored lower are dropped
    cuts: tuple[str, ...] = ()  # what may stand where the pattern matches, when that is only a start


KINDS = (
    Kind("email", EMAIL, lambda v: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", IP, _ip_ok, 0.6, r"\bip\b|address|host|server"),
    Kind("card", CARD, _card_ok, 0.7, "card|visa|master|amex|payment|pay"),
    Kind("phone", PHONE, _phone_ok, 0.7, "phone|tel|call|mobile|fax"),
    Kind(
        "joined_card", JOINED_CARD, _card_ok, 0.7, "card|visa|master|amex|payment|pay",
        cuts=tuple(rf"^(?:{p})(?![0-9])" for p in ("[0-9]{13,19}", *GROUPED_CARDS)),
    ),
    Kind("joined_phone", JOINED_PHONE, _phone_ok, 0.7, "phone|tel|call|mobile|fax"),
    Kind(
        "iban", IBAN, _iban_ok, 0.7, "iban|account|bank|konto|compte|cuenta",
        cuts=(rf"^(?:{'|'.join(IBAN_BY_COUNTRY)}|{IBAN_ELSEWHERE})",),
    ),
    Kind("national_id", NATIONAL_ID, lambda v: F.lit(True), 0.4, r"\bssn\b|social security|national id|identity", MIN_SCORE),
)
CONTEXT_BONUS = 0.3


def _proposed(text: Column, kind: Kind) -> Column:
    """What a kind's pattern proposes: array<struct<start, end, value>>."""
    found = matches(text, kind.pattern)
    if not kind.cuts:
        return found

    def cut(start: Column) -> Column:
        rest = F.substring(text, start + 1, F.lit(LONGEST))
        values = F.filter(F.array(*[F.regexp_extract(rest, p, 0) for p in kind.cuts]), lambda v: v != "")
        return F.transform(values, lambda v: F.struct(start.alias("start"), (start + F.length(v)).alias("end"), v.alias("value")))

    return F.flatten(F.transform(found, lambda m: cut(m["start"])))


def _scored(text: Column, kind: Kind) -> Column:
    """Spans of one kind: array<struct<kind, start, end, score>> by position."""

    def score(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substring(text, first + 1, span["start"] - first)
        after = F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS))
        near = F.lower(F.concat_ws(" ", before, after)).rlike(kind.context)
        return F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)

    found = F.filter(_proposed(text, kind), lambda m: kind.confirmed(m["value"]))
    scored = F.transform(
        found,
        lambda m: F.struct(F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), score(m).alias("score")),
    )
    return F.filter(scored, lambda s: s["score"] >= kind.least) if kind.least else scored


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "personal") -> DataFrame:
    """Add a struct column with one array of scored spans per kind."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(out, F.struct(*[_scored(body, k).alias(k.name) for k in KINDS]))


def mask_personal_data(docs: DataFrame, text: str = "text", mask: str = "[PERSONAL]") -> DataFrame:
    """Replace every span, or group of overlapping spans, by a mask.  Texts
    without personal data stay as they are; so do all other columns."""
    found = find_personal_data(docs, text, "__personal")
    every = F.concat(*[F.col("__personal")[k.name] for k in KINDS])
    found = found.withColumn("__spans", F.sort_array(F.transform(every, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))))
    body, spans = F.col(text), F.col("__spans")

    def cover(state: Column, span: Column) -> Column:
        gap = F.substring(body, state["at"] + 1, span["start"] - state["at"])
        apart = (span["start"] >= state["at"]) | (state["at"] == 0)
        grown = F.when(apart, F.concat(state["parts"], F.array(gap))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), grown.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(
        spans, start, cover,
        lambda s: F.array_join(F.concat(s["parts"], F.array(F.substr(body, s["at"] + 1))), mask),
    )
    return found.withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(body)).select(docs.columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Every document's personal data: doc_id, counts of e-mail addresses, IP
    addresses, cards and phone numbers, a digest of those spans, all spans as
    text (kind:start:end by kind, then start), and the spans with scores."""
    found = find_personal_data(docs.select("doc_id", "text"))
    base = KINDS[:4]
    spans = lambda kinds: F.concat(*[F.col("personal")[k.name] for k in kinds])
    found = found.select("doc_id", "personal", spans(KINDS).alias("scored"), span_list(spans(base)).alias("base"))
    return found.select(
        "doc_id", *[F.size(F.col("personal")[k.name]).cast("long").alias(f"n_{k.name}") for k in base],
        F.sha2("base", 256).alias("base_sha256"), span_list(F.col("scored")).alias("spans"), "scored",
    )
