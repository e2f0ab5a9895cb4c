"""Finding personal data in texts.

Regular expressions propose spans; checksums and digit counts confirm them; a
word nearby that names the kind of datum raises a span's score. Spans of the
four basic kinds (email, ip, card, phone) are kept whenever they are confirmed.
Other kinds are weaker signals and are kept from a score on.

Everything is a column expression, so texts are searched where they lie.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,text:string>>"
#: How many characters on each side of a span are searched for a context word, and what one adds.
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.4
KEEP_SCORE = 0.5

#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items()
)


@dataclass(frozen=True)
class Kind:
    """One kind of personal datum.

    ``pattern`` must match as its plain form would: possessive repeats and the
    anchors before a match only keep long runs of characters from being
    searched again from each of their characters. ``needs`` is a character
    without which a text can't hold a match.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    basic: bool = False
    needs: str = ""


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _card(found: Column) -> Column:
    return F.length(_digits(found)).between(14, 19) & F.call_function("luhn_check", _digits(found))


def _phone(found: Column) -> Column:
    return F.length(_digits(found)).between(10, 15)


def _ip(found: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return found.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _mod_97(found: Column) -> Column:
    """Whether an account number's check digits hold: letters count from 10, the first four characters last."""
    compact = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def add(rest: Column, character: Column) -> Column:
        digit = character.between("0", "9")
        value = F.when(digit, F.ascii(character) - 48).otherwise(F.ascii(character) - 55)
        return ((rest * F.when(digit, 10).otherwise(100) + value) % 97).cast("int")

    return F.length(compact).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), add) == 1)


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
        0.9,
        "mail|contact|write to",
        basic=True,
        needs="@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip, 0.6, r"\bip\b|address|host|server", basic=True, needs="."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _card, 0.7, "card|visa|master|credit|karte|tarjeta|carte", basic=True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone, 0.6, "phone|call|tel|mobile|fax", basic=True, needs="+"),
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBANS})\b", _mod_97, 0.8, "iban|account|konto|cuenta|compte"),
    Kind("ssn", r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b", lambda found: F.lit(True), 0.3, r"\bssn\b|social security"),
)


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` with their places in characters, from left to right.

    What lies between the matches tells where they are.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    state = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(seen: Column, match: Column) -> Column:
        start = seen["at"] + F.length(match["gap"])
        end = start + F.length(match["text"])
        span = F.struct(start.alias("start"), end.alias("end"), match["text"].alias("text"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    matches = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda t, g: F.struct(t.alias("text"), g.alias("gap")))
    return F.aggregate(matches, state, add)["spans"]


def _confirmed(text: Column, proposed: Column, rank: int, kind: Kind) -> Column:
    """The proposed spans that hold for their kind, with their scores."""

    def scored(span: Column) -> Column:
        from_char = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substr(text, from_char + 1, span["start"] - from_char)
        after = F.substr(text, span["end"] + 1, F.lit(CONTEXT_CHARS))
        nearby = F.lower(F.concat(before, F.lit("\n"), after))
        score = F.lit(kind.score) + F.when(nearby.rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(
            span["start"].alias("start"),
            F.lit(rank).alias("rank"),
            span["end"].alias("end"),
            F.lit(kind.name).alias("kind"),
            span["text"].alias("text"),
            F.least(score, F.lit(1.0)).alias("score"),
        )

    confirmed = F.transform(F.filter(proposed, lambda s: kind.confirm(s["text"])), scored)
    return confirmed if kind.basic else F.filter(confirmed, lambda s: s["score"] >= KEEP_SCORE)


def find_personal_data(documents: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``personal_data``: the spans found in ``text``, by start and then by order of ``kinds``.

    Each has ``start`` and ``end`` (characters, end exclusive), ``rank`` (place
    in ``kinds``), ``kind``, ``text`` and ``score``. Null and empty texts have
    none. Matches of one kind don't overlap, those of different kinds may.
    """
    column = F.coalesce(F.col(text), F.lit(""))
    has_digit = column.rlike("[0-9]")
    spans = []
    for rank, kind in enumerate(kinds):
        possible = column.contains(kind.needs) if kind.needs not in ("", ".") else has_digit
        proposed = F.when(possible, located(column, kind.pattern)).otherwise(F.array().cast(SPANS))

        spans.append(_confirmed(column, proposed, rank, kind))
    return documents.withColumn("personal_data", F.array_sort(F.concat(*spans)))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
