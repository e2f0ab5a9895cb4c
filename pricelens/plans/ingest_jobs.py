"""Jobs over landed search pages: flattening, normalising, ingesting into the
raw listing store, the per-keyword run log, resuming an interrupted run, and
the whole chain from pages to prediction records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.operators import ingest, regression
from pricelens.plans import pipeline
from pricelens.plans.store_jobs import export_splits
from pricelens.session import run_dir
from pricelens.sources import model_store, predictions_store, processed_store, raw_store, training_text
from pricelens.sources.tables import read_table, search_pages

log = logging.getLogger("pricelens")


def flattened_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item of every page the stop rule takes."""
    items = ingest.flatten(ingest.stage(search_pages(spark, folder)))
    return items.select("page_id", "position", "snapshot", "keyword", "page", "item_id")


def normalized_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of every parsable page flattened to the raw listing fields."""
    return ingest.normalize(ingest.stage(search_pages(spark, folder)))


def priced_items(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised items with a usable, non-zero price."""
    return ingest.priced(normalized_items(spark, folder))


def write_ingested(rows: DataFrame, store: str, log_path: str | None = None) -> int:
    """Append ingested rows to the store, one folder per snapshot, then mark
    each written snapshot committed. Logs items per page and the total."""
    spark = rows.sparkSession
    raw_store.write_snapshots(rows, store)
    written = rows.groupBy("snapshot", "page_id").agg(F.count(F.lit(1)).alias("items"))
    if log_path:
        written.write.mode("overwrite").parquet(log_path)
        written = spark.read.parquet(log_path)
    per_snapshot = written.groupBy("snapshot").agg(F.sum("items").alias("items")).collect()
    total = sum(int(r["items"]) for r in per_snapshot)
    for r in per_snapshot:
        log.info("ingested snapshot %s: %d items", r["snapshot"], r["items"])
    log.info("ingested %d items in total", total)
    raw_store.mark_committed(spark, store, [r["snapshot"] for r in per_snapshot])
    return total


def ingest_pages(pages: DataFrame, store: str) -> DataFrame:
    """Ingest landed pages into the raw store and return the stored rows."""
    spark = pages.sparkSession
    write_ingested(ingest.ingested_rows(ingest.stage(pages)), store, f"{store}/_ingest_log")
    return raw_store.read_snapshots(spark, store, schema=schemas.INGESTED_LISTING)


def ingested_listings(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Flatten the landed pages into priced raw listing rows, append them to
    the raw listing store and return what the store holds."""
    return ingest_pages(search_pages(spark, folder), store or run_dir(spark, "raw-store"))


def resume_ingest(pages: DataFrame, store: str) -> DataFrame:
    """Finish an interrupted ingestion into ``store``.

    Snapshots with a commit marker are left untouched and their pages aren't
    parsed. Of the others, those stored in full only get their marker; the rest
    are rewritten whole. Running it again changes nothing.
    """
    spark = pages.sparkSession
    done = raw_store.committed_snapshots(spark, store)
    rows = ingest.ingested_rows(ingest.stage(pages.where(~F.col("snapshot").isin(sorted(done))) if done else pages))
    wanted = rows.groupBy("snapshot").agg(F.count(F.lit(1)).alias("wanted"))
    stored = raw_store.read_snapshots(spark, store, schema=schemas.INGESTED_LISTING)
    stored = stored.groupBy("snapshot").agg(F.count(F.lit(1)).alias("stored"))
    counts = wanted.join(stored, "snapshot", "left").collect()
    partial = [r["snapshot"] for r in counts if r["wanted"] != r["stored"]]
    if partial:
        (
            rows.where(F.col("snapshot").isin(partial))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("ignoreNullFields", "false")
            .json(store)
        )
    raw_store.mark_committed(spark, store, [r["snapshot"] for r in counts])
    log.info("resumed ingestion: kept %d snapshots, wrote %d", len(done) + len(counts) - len(partial), len(partial))
    return raw_store.read_snapshots(spark, store, schema=schemas.INGESTED_LISTING)


def keyword_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Pages landed and taken, items read and kept, and the stop reason per
    snapshot and keyword, with the keyword's configured state."""
    return ingest.run_log(ingest.stage(search_pages(spark, folder)), read_table(spark, folder, "search_terms"))


def price_run_from_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole chain from landed pages to stored prediction records.

    ingest → raw store → preprocess → split tables → training text →
    train (from the train text) → model file → score (test text) →
    prediction records and reports. Every stage reads what the previous
    stage wrote.
    """
    from pricelens.plans.model_jobs import write_reports

    out = out or run_dir(spark, "price-run")
    ingest_pages(search_pages(spark, folder), f"{out}/raw")
    raw = raw_store.read_snapshots(spark, f"{out}/raw")
    pre = pipeline.preprocess(raw, log_counts=True)
    processed_store.write_splits(pre.processed, f"{out}/processed")
    stored = processed_store.read_all(spark, f"{out}/processed")
    export_splits(stored, f"{out}/text")
    train = training_text.read_training_text(spark, f"{out}/text/train", "strict")
    width = pre.features.width
    mom = regression.moments(train, width).get(None, regression.Moments.zero(width))
    w, history = regression.gradient_descent(mom)
    for i in range(0, len(history), 10):
        log.info("iteration %d: train rmse %.4f", i + 1, history[i])
    model_store.save_model(spark, w, pre.features.slots, f"{out}/model")
    weights = model_store.load_weights(spark, f"{out}/model")
    test = training_text.read_training_text(spark, f"{out}/text/test", "lenient")
    scored = regression.score(test, weights)
    predictions_store.save_predictions(scored, f"{out}/predictions")
    preds = predictions_store.load_predictions(spark, f"{out}/predictions")
    write_reports(preds, f"{out}/reports")
    return preds


# Page outline and stop rule in SQL: status, item count and limit per landed
# page; first landing per page number; pages taken in order from 0.
_PAGE_DECISIONS_SQL = """
WITH p AS (
  SELECT page_id, snapshot, keyword, page,
    CASE WHEN body IS NOT NULL AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
         THEN json_extract(body, '$.itemSummaries') END AS arr,
    CASE WHEN body IS NOT NULL AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
          AND json_type(json_extract(body, '$.limit')) IN ('INTEGER', 'UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(body, '$.limit') AS INTEGER) END AS lim
  FROM search_pages),
o AS (
  SELECT page_id, snapshot, keyword, page, arr, coalesce(lim, 200) AS lim,
    CASE WHEN arr IS NULL OR json_type(arr) <> 'ARRAY' THEN 'failed'
         WHEN json_array_length(arr) = 0 THEN 'empty' ELSE 'ok' END AS status,
    CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) ELSE 0 END AS n_items
  FROM p),
once AS (
  SELECT * FROM o WHERE page >= 0
  QUALIFY row_number() OVER (PARTITION BY snapshot, keyword, page ORDER BY page_id) = 1),
f AS (SELECT *, row_number() OVER (PARTITION BY snapshot, keyword ORDER BY page) - 1 AS rn FROM once),
d AS (
  SELECT *,
    max(CASE WHEN page <> rn OR status <> 'ok' OR page > 199 THEN 1 ELSE 0 END)
      OVER (PARTITION BY snapshot, keyword ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bad,
    coalesce(max(CASE WHEN n_items < lim THEN 1 ELSE 0 END)
      OVER (PARTITION BY snapshot, keyword ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS short_before
  FROM f),
taken AS (SELECT * FROM d WHERE bad = 0 AND short_before = 0)
"""

TAKEN_ITEMS_SQL = (
    _PAGE_DECISIONS_SQL
    + """
SELECT page_id, CAST(pos AS INTEGER) AS position, snapshot, keyword, page,
       json_extract_string(arr, '$[' || pos || '].itemId') AS item_id
FROM taken, range(CAST(n_items AS BIGINT)) AS r(pos)
"""
)

KEYWORD_RUN_LOG_PAGES_SQL = (
    _PAGE_DECISIONS_SQL
    + """
, landed AS (SELECT snapshot, keyword, count(DISTINCT page) AS pages_landed FROM search_pages GROUP BY ALL),
t AS (SELECT snapshot, keyword, count(*) AS pages_taken, sum(n_items) AS items, max(page) AS last_page,
             arg_max(n_items < lim, page) AS last_short FROM taken GROUP BY ALL),
nxt AS (SELECT d.snapshot, d.keyword, min(d.page) AS next_page FROM d WHERE NOT (bad = 0 AND short_before = 0) GROUP BY ALL),
g AS (
  SELECT l.snapshot, l.keyword, l.pages_landed, coalesce(t.pages_taken, 0) AS pages_taken, coalesce(t.items, 0) AS items,
    CASE WHEN t.last_short THEN 'short'
         WHEN t.last_page = 199 THEN 'max_pages'
         WHEN s.status IN ('failed', 'empty') AND s.page = coalesce(t.pages_taken, 0) THEN s.status
         ELSE 'missing' END AS stop
  FROM landed l
  LEFT JOIN t USING (snapshot, keyword)
  LEFT JOIN nxt USING (snapshot, keyword)
  LEFT JOIN d AS s ON s.snapshot = l.snapshot AND s.keyword = l.keyword AND s.page = nxt.next_page)
SELECT snapshot, keyword, pages_landed, pages_taken, items, stop FROM g
"""
)

# Item price rules in SQL: a present ``price`` object gives its value (0 when
# it has none), else the bid; an amount that is not a decimal number drops the
# item; a missing, NaN or zero price is not kept.
_KEPT_SQL = """
, elems AS (SELECT snapshot, keyword, json_extract(arr, '$[' || pos || ']') AS e
            FROM taken, range(CAST(n_items AS BIGINT)) AS r(pos)),
priced AS (
  SELECT snapshot, keyword,
    coalesce(json_type(json_extract(e, '$.price')) = 'OBJECT', false) AS has_price,
    json_extract_string(e, '$.price.value') AS pv,
    json_extract_string(e, '$.currentBidPrice.value') AS bv
  FROM elems),
valued AS (
  SELECT snapshot, keyword,
    CASE WHEN has_price THEN pv ELSE bv END AS chosen,
    CASE WHEN has_price THEN CASE WHEN pv IS NULL THEN 0.0 ELSE TRY_CAST(pv AS DOUBLE) END
         ELSE TRY_CAST(bv AS DOUBLE) END AS price
  FROM priced),
kept AS (
  SELECT snapshot, keyword, count(*) AS kept FROM valued
  WHERE (chosen IS NULL OR regexp_full_match(chosen, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*'))
    AND price IS NOT NULL AND NOT isnan(price) AND price <> 0
  GROUP BY ALL)
"""

KEYWORD_RUN_LOG_SQL = (
    KEYWORD_RUN_LOG_PAGES_SQL.replace("SELECT snapshot, keyword, pages_landed, pages_taken, items, stop FROM g", "")
    + _KEPT_SQL
    + """
SELECT g.snapshot, g.keyword, g.pages_landed, g.pages_taken, g.items, coalesce(k.kept, 0) AS kept, g.stop,
       st.active
FROM g LEFT JOIN kept k USING (snapshot, keyword) LEFT JOIN search_terms st ON st.keyword = g.keyword
"""
)
