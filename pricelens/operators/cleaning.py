"""Cleaning: latest-fetch deduplication, title filters, price range, validation.

Deduplication is the one row-level shuffle of the cleaning stage. It is
written as a grouped ``max`` over a struct that leads with ``fetched_at``, so
Spark aggregates partially on the map side before the shuffle: an item fetched
a million times sends one row per map task, not a million rows to one task.
Ties on ``fetched_at`` are broken by the remaining columns, which makes the
survivor deterministic and the operator idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.title import ACCESSORY_TERMS, PHONE_TERMS, mentions_any

PRICE_LOW = 50.0
PRICE_HIGH = 5000.0


def latest_per_key(
    df: DataFrame, key: str = "item_id", order: str = "fetched_at", columns: list[str] | None = None
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Ties are broken by the other columns in their table order. When only some
    ``columns`` are wanted, the struct carries the column prefix up to the last
    wanted one, which selects the same values as the full row while letting the
    scan skip every later column.
    """
    others = [c for c in df.columns if c not in (key, order)]
    if columns is not None:
        wanted = [c for c in columns if c not in (key, order)]
        last = max((others.index(c) for c in wanted), default=-1)
        others = others[: last + 1]
        out_cols = [c for c in df.columns if c in columns or c in (key,)]
        if order in columns:
            out_cols = out_cols if order in out_cols else out_cols + [order]
    else:
        out_cols = df.columns
    packed = F.struct(F.col(order).alias(order), *[F.col(c) for c in others])
    latest = df.groupBy(key).agg(F.max(packed).alias("_latest"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in out_cols])


def listing_dedup(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep each listing's latest fetch (one row per exact ``item_id``)."""
    return latest_per_key(df, "item_id", "fetched_at", columns)


def accessory_exclude(
    df: DataFrame, terms: Iterable[str] = ACCESSORY_TERMS, whole_words: bool = False
) -> DataFrame:
    """Drop titled rows naming an accessory term, and rows without a title."""
    title = F.col("title")
    return df.where(title.isNotNull() & ~F.coalesce(mentions_any(title, terms, whole_words), F.lit(False)))


def phone_include(
    df: DataFrame, terms: Iterable[str] = PHONE_TERMS, whole_words: bool = False
) -> DataFrame:
    """Keep rows whose title names a phone term."""
    return df.where(F.coalesce(mentions_any(F.col("title"), terms, whole_words), F.lit(False)))


def in_price_range(price: Column, low: float = PRICE_LOW, high: float = PRICE_HIGH) -> Column:
    return price.isNotNull() & ~F.isnan(price) & (price >= low) & (price <= high)


def price_range_filter(df: DataFrame, low: float = PRICE_LOW, high: float = PRICE_HIGH) -> DataFrame:
    """Keep known prices from ``low`` to ``high``, both included."""
    return df.where(in_price_range(F.col("price"), low, high))


def has_price(price: Column) -> Column:
    """Price present, a number and not zero; negative prices pass."""
    return price.isNotNull() & ~F.isnan(price) & (price != 0.0)


def priced_filter(df: DataFrame) -> DataFrame:
    """Drop listing records whose price is missing or zero."""
    return df.where(has_price(F.col("price")))


def clean_listings(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Dedup, then both title filters, then the price range, in that order.

    Filtering after deduplication matters: filtering first would change which
    fetch of an item survives. ``columns`` narrows the output (and the scan).
    """
    if columns is not None:
        columns = list(dict.fromkeys([*columns, "title", "price"]))
    return price_range_filter(phone_include(accessory_exclude(listing_dedup(raw, columns))))


def stage_flags(deduped: DataFrame) -> DataFrame:
    """Add boolean stage flags to deduplicated rows (for one-pass funnels)."""
    title = F.col("title")
    titled = (
        title.isNotNull()
        & ~F.coalesce(mentions_any(title, ACCESSORY_TERMS), F.lit(False))
        & F.coalesce(mentions_any(title, PHONE_TERMS), F.lit(False))
    )
    return deduped.withColumns(
        {"_title_ok": titled, "_price_ok": titled & in_price_range(F.col("price"))}
    )


ITEM_ID_PATTERN = r"^v1\|[0-9]+\|[0-9]+\z"
BLANK_PATTERN = r"^[ \t\n\x0B\f\r]*\z"


def validate_raw_listings(raw: DataFrame, condition_codes: DataFrame) -> DataFrame:
    """Mark each raw row valid or give the first rule it breaks.

    Rules, in order: ``bad_item_id`` (not ``v1|<digits>|<digits>``),
    ``no_price`` (null, NaN or 0), ``no_title`` (null or blank) and
    ``unknown_condition`` (a condition id missing from the code table). Spark
    broadcasts the code table when its size allows.
    """
    codes = condition_codes.select(F.col("condition_id").alias("_known_id")).distinct()
    joined = raw.join(codes, raw["condition_id"] == codes["_known_id"], "left")
    price = F.col("price")
    reason = (
        F.when(~F.coalesce(F.col("item_id").rlike(ITEM_ID_PATTERN), F.lit(False)), F.lit("bad_item_id"))
        .when(price.isNull() | F.isnan(price) | (price == 0.0), F.lit("no_price"))
        .when(F.col("title").isNull() | F.col("title").rlike(BLANK_PATTERN), F.lit("no_title"))
        .when(F.col("condition_id").isNotNull() & F.col("_known_id").isNull(), F.lit("unknown_condition"))
    )
    return joined.select(*[F.col(c) for c in raw.columns], reason.isNull().alias("valid"), reason.alias("reason"))
