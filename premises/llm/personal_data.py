"""Personal data in text, as column expressions only.

Regular expressions propose spans, checksums confirm those that carry one
(Luhn for payment cards, modulo 97 for bank accounts), and words near a span
raise or lower its score. Four kinds are always reported: e-mail and IPv4
addresses, payment cards and international phone numbers. Two more, bank
accounts and phone numbers in local notation, are reported only when
checksum and context lift their score to a threshold.

A span's place comes from one split and one extraction with the same pattern:
the texts between the matches and the matches themselves alternate.
Patterns are possessive and start only where a run of their characters does,
so each takes time in proportion to the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.6
CONTEXT_CHARS = 40
SPAN = "struct<kind:string,start:int,end:int,score:double>"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Signs that a number of the local phone pattern is something else.
OTHER_NUMBERS = r"(?i)\b(order|invoice|item|part|serial|ref|id|no)\b\W*$"

# Characters of a bank account number by country code.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ DZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def account_pattern() -> str:
    """Account numbers, in groups of four or unbroken.

    The country code fixes the length, so a number ends before a word or
    number that follows it. Only with other codes the longest run counts.
    """
    known = []
    for length, codes in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        known.append(rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}")
    listed = "|".join(" ".join(ACCOUNT_LENGTHS.values()).split())
    other = rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}+(?:\x20?[A-Z0-9]{{1,3}})?+"
    return rf"(?<![A-Za-z0-9])(?:{'|'.join(known)}|{other})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``needs`` is a quick pattern found in every text with a confirmed match:
    other texts are not searched. ``prior`` is the score of a match that passes its check,
    ``context`` a pattern of nearby words that add 0.3.
    """

    name: str
    pattern: str
    needs: str
    prior: float
    context: str
    always: bool = True


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, r"mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+", r"[0-9]\.[0-9]", 0.7, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"(?:[0-9][\x20-]?){12}[0-9]", 0.8, r"card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.8, r"phone|call|tel|mobile|fax"),
    Kind("iban", account_pattern(), "[A-Z]{2}[0-9]{2}", 0.7, r"iban|account|bank|transfer", False),
    Kind("local_phone", r"(?<![0-9A-Za-z+.-])(?<!\+[0-9]{1,3}[\x20-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9A-Za-z-])", "[0-9]{3}[.-][0-9]{4}", 0.4, r"phone|call|tel|mobile|fax", False),
)
# The kinds reported whatever their score.
BASE = tuple(k.name for k in KINDS if k.always)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    numbers = F.reverse(F.split(digits, "(?<=.)(?=.)"))

    def weighed(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (1 + i % 2)
        return value - F.when(value > 9, 9).otherwise(0)

    return F.aggregate(F.transform(numbers, weighed), F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number leaves 1 modulo 97 once its first four characters stand last and letters count from 10."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    characters = F.split(F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4)), "(?<=.)(?=.)")

    def step(rest: Column, c: Column) -> Column:
        value = F.ascii(c)
        return F.when(value >= 65, rest * 100 + value - 55).otherwise(rest * 10 + value - 48) % 97

    return F.aggregate(characters, F.lit(0), step) == 1


def _passes(kind: str, value: Column) -> Column:
    """The kind's own check of a match."""
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(13, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return F.when(F.length(F.replace(value, F.lit(" "), F.lit(""))).between(15, 34), mod97_valid(value)).otherwise(False)
    return F.lit(True)


def _spans(text: Column, kind: Kind) -> Column:
    """The kind's confirmed spans with their scores, in order of place."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def with_neighbours(between: Column) -> Column:
        return F.transform(
            matches,
            lambda m, i: F.struct(
                m.alias("value"),
                F.length(m).alias("size"),
                F.length(between[i]).alias("gap"),
                F.right(between[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(between[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    # As a lambda's argument, the split text is computed once and not for each match.
    found = F.transform(F.array(F.split(text, kind.pattern, -1)), with_neighbours)[0]
    empty = F.struct(F.lit(0).alias("at"), F.expr(f"CAST(ARRAY() AS ARRAY<{SPAN}>)").alias("spans"))

    def place(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        near = F.lower(F.concat(m["before"], F.lit(" "), m["after"])).rlike(kind.context)
        score = F.lit(kind.prior) + F.when(near, 0.3).otherwise(0.0)
        if kind.name == "local_phone":
            score = score - F.when(m["before"].rlike(OTHER_NUMBERS), 0.4).otherwise(0.0)
        score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), score))
        keep = _passes(kind.name, m["value"]) if kind.always else (score >= THRESHOLD) & _passes(kind.name, m["value"])
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + m["size"]).alias("end"), score.alias("score"))
        return F.struct((start + m["size"]).alias("at"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(found, empty, place, lambda state: state["spans"])
    return F.when(text.rlike(kind.needs), spans).otherwise(empty["spans"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``found``, an array of kind, start, end and score, for every row.

    Spans go by kind as listed, then by place; positions count code points, ends
    excluded. Matches of one kind never overlap; those of different kinds may.
    A NULL or empty text has none.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.concat(*(_spans(text, k) for k in KINDS)).alias("found"))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
