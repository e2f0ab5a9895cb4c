"""Jobs about phones on offer: relistings, time on offer, price ranges and the dashboard's price table.

Each takes ``(spark, folder)`` and returns a DataFrame. The ``*_SQL`` constants
state the same results in plain SQL; tests run them with DuckDB and compare.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.scores import train_test_label
from pricelens.functions.title import brand_of, storage_gb_of
from pricelens.operators import cleaning, price_ranges, relisting, survival
from pricelens.plans import pipeline
from pricelens.plans.listing_jobs import _BRAND_SQL, _CLEAN_CTE, _STORAGE_SQL
from pricelens.session import run_dir
from pricelens.sources.tables import raw_listings

log = logging.getLogger("pricelens")

#: Days without a fetch after which a listing is taken to be gone.
GONE_AFTER_DAYS = 7


def _with_fetches(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Cleaned listings with the first and last time that each was fetched."""
    fetches = raw.groupBy("item_id").agg(F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    return cleaning.clean_listings(raw, ["item_id", *columns]).join(fetches, "item_id")


def relisted_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Phones that their seller had on offer before under another item id, and what changed."""
    return relisting.relisted(_with_fetches(raw_listings(spark, folder), ["seller_username"]))


RELISTED_PHONES_SQL = rf"""
WITH {_CLEAN_CTE}, fetches AS (SELECT item_id, min(fetched_at) AS f, max(fetched_at) AS l FROM raw_listings GROUP BY item_id),
o AS (SELECT c.item_id, seller_username, price, f, l, list_distinct(regexp_extract_all(lower(title), '[\p{{L}}\p{{N}}]+')) AS w
  FROM cleaned c JOIN fetches USING (item_id) WHERE seller_username IS NOT NULL),
p AS (SELECT b.item_id, b.seller_username, a.item_id AS original_item_id,
    len(list_intersect(a.w, b.w)) / (len(a.w) + len(b.w) - len(list_intersect(a.w, b.w))) AS similarity,
    (epoch_us(b.f) - epoch_us(a.l)) / 86400000000.0 AS gap_days, b.price - a.price AS price_change, a.l
  FROM o b JOIN o a ON a.seller_username = b.seller_username AND a.l < b.f)
SELECT * EXCLUDE l FROM p WHERE similarity >= 0.85
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, l DESC, original_item_id) = 1
"""


def listing_survival(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each brand's phones that stay on offer for so many days."""
    raw = raw_listings(spark, folder)
    newest = raw.agg(F.unix_micros(F.max("fetched_at"))).first()[0] or 0
    first, last = F.unix_micros("first_fetch"), F.unix_micros("last_fetch")
    days = F.floor((last - first) / relisting.MICROSECONDS_PER_DAY)
    gone = last < newest - GONE_AFTER_DAYS * relisting.MICROSECONDS_PER_DAY
    offers = _with_fetches(raw, []).select(brand_of("title").alias("brand"), days.alias("days"), gone.alias("gone"))
    return survival.survival_curves(offers, "brand")


LISTING_SURVIVAL_SQL = f"""
WITH {_CLEAN_CTE}, fetches AS (SELECT item_id, min(fetched_at) AS f, max(fetched_at) AS l FROM raw_listings GROUP BY item_id),
o AS (SELECT {_BRAND_SQL} AS brand, (epoch_us(l) - epoch_us(f)) // 86400000000 AS days,
    l < (SELECT max(fetched_at) FROM raw_listings) - INTERVAL {GONE_AFTER_DAYS} DAY AS gone FROM cleaned JOIN fetches USING (item_id)),
d AS (SELECT brand, days, count(*) FILTER (WHERE gone) AS gone, count(*) FILTER (WHERE NOT gone) AS still_offered FROM o GROUP BY ALL),
r AS (SELECT brand, days, (sum(gone + still_offered) OVER (PARTITION BY brand ORDER BY days DESC))::BIGINT AS at_risk, gone, still_offered FROM d)
SELECT *, product(1 - gone / at_risk) OVER (PARTITION BY brand ORDER BY days) AS survival FROM r
"""


def price_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, sellers and mean price by brand, condition and storage, with all subtotals.

    The ``all_*`` flags tell a subtotal from listings whose value is missing.
    Prices are summed as decimals, so that a mean doesn't depend on their order.
    """
    listings = cleaning.clean_listings(raw_listings(spark, folder), ["item_id", "condition", "seller_username"])
    listings = listings.select(
        brand_of("title").alias("brand"), "condition", storage_gb_of("title").cast("int").alias("storage_gb"), "seller_username", "price"
    )
    flags = {"all_brands": "brand", "all_conditions": "condition", "all_storage": "storage_gb"}
    mean = F.sum(F.col("price").cast("decimal(28,9)")).cast("double") / F.count("price")
    return listings.cube("brand", "condition", "storage_gb").agg(
        *[(F.grouping(column) == 1).alias(flag) for flag, column in flags.items()],
        F.count("*").alias("listings"), F.countDistinct("seller_username").alias("sellers"), mean.alias("avg_price"),
    )


PRICE_CUBE_SQL = f"""
WITH {_CLEAN_CTE}, l AS (SELECT {_BRAND_SQL} AS brand, condition, ({_STORAGE_SQL})::INT AS storage_gb, seller_username, price FROM cleaned)
SELECT brand, condition, storage_gb, grouping(brand) = 1 AS all_brands, grouping(condition) = 1 AS all_conditions,
  grouping(storage_gb) = 1 AS all_storage, count(*) AS listings, count(DISTINCT seller_username) AS sellers,
  sum(price::DECIMAL(28, 9))::VARCHAR::DOUBLE / count(price) AS avg_price
FROM l GROUP BY CUBE (brand, condition, storage_gb)
"""


def unseen_price_ranges(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """A price range for every test listing, from a model of the train listings that is saved under ``models``."""
    models = models or run_dir(spark, "price-ranges")
    specs = pipeline.cleaned_specs(raw_listings(spark, folder)).withColumn("split", train_test_label("item_id"))
    train, test = specs.filter("split = 'train'"), specs.filter("split = 'test'")
    if train.isEmpty():
        unknown = F.lit(None).cast("double")
        return test.select("item_id", "brand", "price", unknown.alias("low"), unknown.alias("high"))
    price_ranges.fit_price_ranges(train).save(spark, models)
    ranges = price_ranges.price_ranges(test, price_ranges.load_price_ranges(spark, models))
    inside = F.avg(F.col("price").between(F.col("low"), F.col("high")).cast("int")).alias("inside")
    for row in ranges.rollup("brand").agg(F.count("*").alias("n"), inside, F.grouping("brand").alias("all")).collect():
        log.info("price ranges, %s: %.3f of %d listings inside", "all" if row["all"] else row["brand"], row["inside"] or 0, row["n"])
    return ranges
