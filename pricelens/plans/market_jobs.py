"""Jobs that follow the market: listing histories, price indices, advice to sellers, keyword quality.

Each takes ``(spark, folder)`` and returns a DataFrame. The ``*_SQL`` constants
state the same results in plain SQL; tests run them with DuckDB and compare.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.times import utc_day
from pricelens.functions.title import brand_of, ram_gb_of, storage_gb_of
from pricelens.operators import advice, backtest, cleaning, drift, history, ingest, regression, reports, title_words
from pricelens.operators.features import fit_labels, with_title_specs
from pricelens.plans.listing_jobs import _BRAND_SQL, _CLEAN_CTE, _PRICE_OK_SQL, _RAM_SQL, _STORAGE_SQL, _TITLE_OK_SQL
from pricelens.plans.ingest_jobs import _PAGE_DECISIONS_SQL
from pricelens.session import materialize, run_dir
from pricelens.sources import model_store
from pricelens.sources.tables import raw_listings, read_table, search_pages

log = logging.getLogger("pricelens")


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing's versions: the periods in which title, price, currency and condition stayed the same."""
    return history.listing_versions(raw_listings(spark, folder))


LISTING_HISTORY_SQL = """
WITH r AS (SELECT item_id, fetched_at, title, CASE WHEN NOT isnan(price) THEN price END AS price, currency, condition FROM raw_listings),
o AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY item_id, fetched_at
  ORDER BY price NULLS LAST, title NULLS LAST, currency NULLS LAST, condition NULLS LAST) = 1),
c AS (SELECT *, CASE WHEN lag(fetched_at) OVER w IS NULL OR lag(title) OVER w IS DISTINCT FROM title
    OR lag(price) OVER w IS DISTINCT FROM price OR lag(currency) OVER w IS DISTINCT FROM currency
    OR lag(condition) OVER w IS DISTINCT FROM condition THEN 1 ELSE 0 END AS changed
  FROM o WINDOW w AS (PARTITION BY item_id ORDER BY fetched_at)),
v AS (SELECT *, sum(changed) OVER (PARTITION BY item_id ORDER BY fetched_at) AS version FROM c)
SELECT item_id, version::BIGINT AS version, any_value(title) AS title, any_value(price) AS price, any_value(currency) AS currency,
  any_value(condition) AS condition, min(fetched_at) AS valid_from,
  lead(min(fetched_at)) OVER (PARTITION BY item_id ORDER BY version) AS valid_to, count(*) AS fetches
FROM v GROUP BY item_id, version
"""


def listing_context(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each cleaned listing's seller and past when it was fetched."""
    raw = raw_listings(spark, folder)
    cleaned = cleaning.clean_listings(raw, ["item_id", "fetched_at", "seller_username"])
    return history.with_context(cleaned, raw)


LISTING_CONTEXT_SQL = f"""
WITH {_CLEAN_CTE}
SELECT item_id, fetched_at, seller_username,
  (SELECT max(seller_feedback_score) FROM raw_listings r WHERE r.seller_username = c.seller_username AND r.fetched_at =
    (SELECT max(fetched_at) FROM raw_listings s WHERE s.seller_username = c.seller_username
      AND s.fetched_at <= c.fetched_at AND s.seller_feedback_score IS NOT NULL)) AS seller_feedback,
  CASE WHEN seller_username IS NOT NULL THEN (SELECT count(DISTINCT item_id) FROM raw_listings r
    WHERE r.seller_username = c.seller_username AND r.fetched_at <= c.fetched_at) END AS seller_items,
  (SELECT (epoch_us(c.fetched_at) - epoch_us(min(r.fetched_at))) / 86400000000.0 FROM raw_listings r WHERE r.item_id = c.item_id)
    AS listing_age_days,
  (SELECT count(DISTINCT r.fetched_at) FROM raw_listings r WHERE r.item_id = c.item_id) AS fetches
FROM cleaned c
"""


def brand_index(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly price index per brand, over the same listings from week to week."""
    raw = raw_listings(spark, folder).select("item_id", "title", "price", "fetched_at")
    return history.brand_price_index(cleaning.price_range_filter(cleaning.phone_include(cleaning.accessory_exclude(raw))))


BRAND_INDEX_SQL = f"""
WITH r AS (SELECT {_BRAND_SQL} AS brand, date_trunc('week', fetched_at AT TIME ZONE 'UTC')::DATE AS week, item_id, fetched_at, price
  FROM raw_listings WHERE {_TITLE_OK_SQL} AND {_PRICE_OK_SQL}),
p AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY brand, week, item_id ORDER BY fetched_at DESC, price) = 1),
w AS (SELECT brand, week, lag(week) OVER (PARTITION BY brand ORDER BY week) AS before FROM p GROUP BY brand, week),
c AS (SELECT w.brand, w.week, count(*) AS items, count(q.price) AS matched, exp(avg(ln(p.price / q.price))) AS change
  FROM w JOIN p USING (brand, week) LEFT JOIN p q ON q.brand = w.brand AND q.week = w.before AND q.item_id = p.item_id
  GROUP BY w.brand, w.week)
SELECT *, 100 * product(coalesce(change, 1)) OVER (PARTITION BY brand ORDER BY week) AS index FROM c
"""


def seller_advice(spark: SparkSession, folder: str) -> DataFrame:
    """For each cleaned listing, the price range that other sellers ask for comparable phones."""
    cleaned = cleaning.clean_listings(raw_listings(spark, folder), ["item_id", "condition", "seller_username"])
    return advice.price_advice(cleaned.withColumns({"brand": brand_of("title"), "storage_gb": storage_gb_of("title")}))


SELLER_ADVICE_SQL = f"""
WITH {_CLEAN_CTE}, l AS (SELECT s.*, c.seller_username FROM specs s JOIN cleaned c USING (item_id))
SELECT a.item_id, any_value(a.price) AS price, count(b.price) AS comparables, quantile_cont(b.price, 0.25) AS low,
  quantile_cont(b.price, 0.5) AS suggested, quantile_cont(b.price, 0.75) AS high
FROM l a LEFT JOIN l b ON a.brand = b.brand AND a.storage_gb IS NOT DISTINCT FROM b.storage_gb
  AND a.condition IS NOT DISTINCT FROM b.condition AND a.item_id <> b.item_id
  AND (a.seller_username IS NULL OR a.seller_username IS DISTINCT FROM b.seller_username)
GROUP BY a.item_id
"""


def keyword_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each keyword's items are of the brand that the keyword asks for.

    A keyword without a brand keeps its row, with nulls.
    """
    items = ingest.flatten(ingest.stage(search_pages(spark, folder)))
    found = items.groupBy("keyword", brand_of("title").alias("found")).agg(F.count(F.lit(1)).alias("n"))
    asked = read_table(spark, folder, "keyword_brands").select("keyword", "brand")
    per_keyword = found.join(asked, "keyword", "left").groupBy("keyword", "brand").agg(
        F.sum("n").alias("items"), F.sum(F.when(F.col("brand").isNotNull(), F.when(F.col("found") == F.col("brand"), F.col("n")).otherwise(0))).alias("matching")
    )
    return per_keyword.withColumn("share", 100.0 * F.col("matching") / F.col("items"))


KEYWORD_QUALITY_SQL = (
    _PAGE_DECISIONS_SQL
    + f"""
, titles AS (SELECT keyword, json_extract_string(arr, '$[' || pos || '].title') AS title FROM taken, range(CAST(n_items AS BIGINT)) AS r(pos)),
b AS (SELECT keyword, {_BRAND_SQL} AS found FROM titles)
SELECT keyword, any_value(k.brand) AS brand, count(*) AS items,
  CASE WHEN any_value(k.brand) IS NOT NULL THEN count(*) FILTER (WHERE found = k.brand) END AS matching,
  100.0 * CASE WHEN any_value(k.brand) IS NOT NULL THEN count(*) FILTER (WHERE found = k.brand) END / count(*) AS share
FROM b LEFT JOIN keyword_brands k USING (keyword) GROUP BY keyword
"""
)


def daily_backtest(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Error of the price model on each day's listings when it is trained on the days before.

    Each day's weights and feature state are kept under ``models``, one folder
    per day. The listings are read a fixed number of times, however many days there are.
    """
    models = models or run_dir(spark, "daily-models")
    raw = raw_listings(spark, folder).withColumn("day", utc_day("fetched_at"))
    newest = F.max(F.struct("fetched_at", "title", "price", "condition")).alias("_newest")
    daily = raw.groupBy("item_id", "day").agg(newest).select("item_id", "day", "_newest.*")
    kept = cleaning.price_range_filter(cleaning.phone_include(cleaning.accessory_exclude(daily)))
    together = kept.repartitionByRange("day", "item_id").sortWithinPartitions("day")
    listings = materialize(with_title_specs(together), "daily-listings")
    labels = fit_labels(listings)
    parts = backtest.with_parts(listings, labels)
    trained, by_day = {}, []
    for day, n, state, weights, of_parts in backtest.daily_models(listings, parts, labels):
        model_store.save_model(spark, weights, state.slots, f"{models}/{day}/weights")
        model_store.save_feature_state(spark, state, f"{models}/{day}/features")
        trained[day] = n
        by_day.append((day, of_parts.tolist()))
    scored = parts.join(F.broadcast(spark.createDataFrame(by_day, "day date, weights array<double>")), "day")
    residual = F.avg(F.col("predicted_price") - F.col("actual_price")).alias("mean_residual")
    errors = regression.score(scored, F.col("weights"), ["day"]).groupBy("day").agg(*regression.metric_aggs(), residual)
    results = []
    for e in errors.orderBy("day").collect():
        log.info("model of %s: rmse %.2f over %d listings", e["day"], e["rmse"], e["n"])
        results.append((e["day"], trained[e["day"]], e["n"], e["rmse"], e["mae"], e["r2"], e["mean_residual"]))
    return spark.createDataFrame(
        results, "day date, n_train bigint, n_test bigint, rmse double, mae double, r2 double, mean_residual double"
    )


def snapshot_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each snapshot's phones and prices differ from all earlier ones; warns where a price model may no longer fit."""
    raw = raw_listings(spark, folder)
    latest = raw.groupBy("snapshot", "item_id").agg(F.max(F.struct("fetched_at", "title", "price", "condition")).alias("latest"))
    phones = latest.select("snapshot", "latest.*")
    phones = cleaning.price_range_filter(cleaning.phone_include(cleaning.accessory_exclude(phones)))
    features = {
        "brand": brand_of("title"), "condition": F.col("condition"), "storage_gb": storage_gb_of("title"),
        "ram_gb": ram_gb_of("title"), "price": reports.price_band(F.col("price")),
    }
    rows = phones.select("snapshot", *[value.alias(name) for name, value in features.items()])
    report = materialize(drift.snapshot_drift(rows, list(features)), "snapshot-drift")
    for row in report.where("drifted").orderBy("snapshot", "feature").toLocalIterator():
        log.warning("snapshot %s: %s differs from earlier snapshots (index %.3f)", row["snapshot"], row["feature"], row["psi"])
    return report


SNAPSHOT_DRIFT_SQL = f"""
WITH l AS (SELECT * FROM raw_listings QUALIFY row_number() OVER (PARTITION BY snapshot, item_id
  ORDER BY fetched_at DESC, title DESC NULLS LAST, price DESC NULLS LAST, condition DESC NULLS LAST) = 1),
c AS (SELECT * FROM l WHERE {_TITLE_OK_SQL} AND {_PRICE_OK_SQL}),
f AS (SELECT snapshot, 'brand' AS feature, {_BRAND_SQL} AS value FROM c UNION ALL SELECT snapshot, 'condition', condition FROM c
  UNION ALL SELECT snapshot, 'storage_gb', ({_STORAGE_SQL})::VARCHAR FROM c UNION ALL SELECT snapshot, 'ram_gb', ({_RAM_SQL})::VARCHAR FROM c
  UNION ALL SELECT snapshot, 'price', CASE WHEN price < 200 THEN 'a' WHEN price < 400 THEN 'b' WHEN price < 600 THEN 'c'
    WHEN price < 1000 THEN 'd' ELSE 'e' END FROM c),
v AS (SELECT s.snapshot, f.feature, value, count(*) FILTER (WHERE f.snapshot = s.snapshot) AS now, count(*) FILTER (WHERE f.snapshot < s.snapshot) AS before
  FROM (SELECT DISTINCT snapshot FROM c) s JOIN f ON f.snapshot <= s.snapshot GROUP BY ALL),
t AS (SELECT *, sum(now) OVER w AS n, sum(before) OVER w AS n_before, count(*) OVER w AS k FROM v WINDOW w AS (PARTITION BY snapshot, feature)),
p AS (SELECT *, (now + 0.5::DOUBLE) / (n + 0.5 * k) AS p, (before + 0.5::DOUBLE) / (n_before + 0.5 * k) AS q FROM t WHERE n_before > 0)
SELECT snapshot, feature, n::BIGINT AS n, n_before::BIGINT AS n_before, sum((p - q) * ln(p / q)) AS psi, psi > 0.2 AS drifted FROM p GROUP BY snapshot, feature, n, n_before
"""


def title_word_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Title words, and how much dearer phones with them are than comparable ones."""
    listings = cleaning.clean_listings(raw_listings(spark, folder), ["item_id", "condition"])
    specs = listings.select("title", "price", "condition", brand_of("title").alias("brand"), storage_gb_of("title").alias("storage_gb"))
    return title_words.word_prices(specs, ["brand", "condition", "storage_gb"])


TITLE_WORD_PRICES_SQL = rf"""
WITH {_CLEAN_CTE}, r AS (SELECT title, ln(price) - avg(ln(price)) OVER (PARTITION BY brand, condition, storage_gb) AS relative FROM specs),
w AS (SELECT unnest(list_distinct(regexp_extract_all(lower(title), '[\p{{L}}\p{{N}}]+'))) AS word, relative FROM r)
SELECT word, count(*) AS listings, exp(avg(relative)) AS price_ratio FROM w GROUP BY word
"""
