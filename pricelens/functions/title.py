"""Title parsing: term filters, brand rules and specification extractors.

All of these are built-in Spark expressions (``contains``, ``rlike``,
``regexp_extract``, ``try_cast``), so they run inside whole-stage code
generation and never leave the JVM.

The extractors are deliberately literal: patterns are case-sensitive, take the
first match and read only ASCII digits, so ``"64gb"`` has no storage and
``"12.2MP"`` is a 2 MP camera. Every pattern is a parameter.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accessory terms: a title containing any of them (as a substring of its
# lower-case form) is not a phone listing.
ACCESSORY_TERMS = (
    "adapter",
    "battery",
    "cable",
    "case",
    "charger",
    "cover",
    "earphone",
    "headphone",
    "holder",
    "mount",
    "pen",
    "screen protector",
    "stand",
    "stylus",
    "tempered glass",
)

# Phone terms: a title must contain at least one of them to count as a phone.
PHONE_TERMS = (
    "galaxy",
    "huawei",
    "iphone",
    "lg",
    "mobile phone",
    "motorola",
    "nokia",
    "oneplus",
    "pixel",
    "samsung",
    "smartphone",
    "sony",
    "xiaomi",
)

# Brand rules in priority order: (brand, substrings of the lower-case title).
# The first rule with a matching substring wins.
BRAND_RULES = (
    ("Apple", ("iphone",)),
    ("Samsung", ("samsung",)),
    ("Google", ("pixel",)),
    ("OnePlus", ("oneplus",)),
    ("Xiaomi", ("xiaomi", "redmi", "poco")),
    ("Huawei", ("huawei", "honor")),
    ("Motorola", ("motorola", "moto")),
    ("LG", ("lg ",)),
    ("Sony", ("sony", "xperia")),
    ("Nokia", ("nokia",)),
)
NO_BRAND = "Other"
NO_TITLE_BRAND = "Unknown"

# White space as the extractors understand it: space, tab, LF, VT, FF, CR.
# A non-breaking space is not white space.
WS = r"[ \t\n\x0B\f\r]"
DIGITS = "[0-9]"

STORAGE_TB_PATTERN = rf"({DIGITS}+){WS}*TB"
STORAGE_GB_PATTERN = rf"({DIGITS}+){WS}*GB"
RAM_PATTERNS = (rf"({DIGITS}+){WS}*GB{WS}*RAM", rf"RAM{WS}*({DIGITS}+){WS}*GB")
CAMERA_PATTERN = rf"({DIGITS}+){WS}*MP"
SCREEN_PATTERN = rf"({DIGITS}+\.?{DIGITS}*){WS}*(\"|'|inch)"

# Literal text every match of each default pattern contains (any one of a
# tuple): a title without it cannot match, so the regex is skipped.
GUARDS = {
    STORAGE_TB_PATTERN: ("TB",),
    STORAGE_GB_PATTERN: ("GB",),
    RAM_PATTERNS[0]: ("RAM",),
    RAM_PATTERNS[1]: ("RAM",),
    CAMERA_PATTERN: ("MP",),
    SCREEN_PATTERN: ('"', "'", "inch"),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_lower(title: Column | str, fn) -> Column:
    """``fn(lower(title))`` with the lower-case title computed once per row.

    Catalyst would otherwise copy ``lower(title)`` into every term test; a
    one-element ``transform`` binds it like a local variable.
    """
    return F.transform(F.array(F.lower(_col(title))), fn)[0]


def mentions_any(title: Column | str, terms: Iterable[str], whole_words: bool = False) -> Column:
    """True when the lower-case title contains any term.

    By default terms match anywhere, so ``pen`` matches "Open Box". With
    ``whole_words`` a term must stand between word boundaries. A null title
    gives null, which a filter treats as false.
    """
    terms = list(terms)
    if not terms:
        return F.lit(False)
    if whole_words:
        pattern = r"\b(" + "|".join(re.escape(t) for t in terms) + r")\b"
        return F.lower(_col(title)).rlike(pattern)

    def any_term(lowered: Column) -> Column:
        cond = lowered.contains(terms[0])
        for term in terms[1:]:
            cond = cond | lowered.contains(term)
        return cond

    return with_lower(title, any_term)


def brand_of(
    title: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = BRAND_RULES,
    other: str = NO_BRAND,
    unknown: str = NO_TITLE_BRAND,
) -> Column:
    """Brand by the first matching rule on the lower-case title."""
    t = _col(title)

    def first_rule(lowered: Column) -> Column:
        expr = None
        for brand, needles in rules:
            cond = lowered.contains(needles[0])
            for needle in needles[1:]:
                cond = cond | lowered.contains(needle)
            expr = F.when(cond, F.lit(brand)) if expr is None else expr.when(cond, F.lit(brand))
        return F.lit(other) if expr is None else expr.otherwise(F.lit(other))

    return F.when(t.isNull(), F.lit(unknown)).otherwise(with_lower(t, first_rule))


def _first_int(title: Column, pattern: str) -> Column:
    # regexp_extract yields '' on no match; try_cast turns that, and numbers
    # beyond a 32-bit integer, into null instead of failing under ANSI mode.
    return _extract(title, pattern, 1).try_cast("int")


def _extract(title: Column, pattern: str, group: int) -> Column:
    """``regexp_extract`` run only on titles holding a literal that every
    match of a default pattern contains; others give '' exactly as a failed
    match would. Patterns without a known literal always run the regex."""
    needles = GUARDS.get(pattern, ())
    found = F.regexp_extract(title, pattern, group)
    if not needles:
        return found
    cond = title.contains(needles[0])
    for n in needles[1:]:
        cond = cond | title.contains(n)
    return F.when(cond, found).otherwise(F.lit(""))


def storage_gb_of(
    title: Column | str,
    tb_pattern: str = STORAGE_TB_PATTERN,
    gb_pattern: str = STORAGE_GB_PATTERN,
) -> Column:
    """Storage in GB: the first terabyte figure times 1024, else the first GB figure.

    The digit group never matches empty text, so an empty extract means the
    pattern did not match; each pattern is evaluated once per title.
    """
    t = _col(title)
    tb = _extract(t, tb_pattern, 1)
    in_gb = F.try_multiply(tb.try_cast("int"), F.lit(1024))
    return F.when(tb != "", in_gb).otherwise(_first_int(t, gb_pattern))


def ram_gb_of(title: Column | str, patterns: Sequence[str] = RAM_PATTERNS) -> Column:
    """RAM in GB from the first pattern that matches."""
    t = _col(title)
    expr = None
    for pattern in reversed(patterns):
        found = _extract(t, pattern, 1)
        value = found.try_cast("int")
        expr = value if expr is None else F.when(found != "", value).otherwise(expr)
    return expr


def camera_mp_of(title: Column | str, pattern: str = CAMERA_PATTERN) -> Column:
    """Camera megapixels: digits of the first ``<digits> MP`` match."""
    return _first_int(_col(title), pattern)


def screen_inches_of(
    title: Column | str, pattern: str = SCREEN_PATTERN, accept_inch: bool = False
) -> Column:
    """Screen size from the leftmost number followed by a quote mark or ``inch``.

    Only a quote-mark match yields a size by default; a leftmost ``inch`` match
    gives null. ``accept_inch`` reads the number in that case too.
    """
    t = _col(title)
    unit = _extract(t, pattern, 2)
    number = _extract(t, pattern, 1).try_cast("double")
    accepted = unit.isin('"', "'", "inch") if accept_inch else unit.isin('"', "'")
    return F.when(accepted, number)
