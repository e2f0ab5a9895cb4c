"""Streaming jobs run to the end of their input, returning the final table.

A table is one Parquet file or a folder of part files. A file stream takes
folders or patterns, so its source is a pattern that matches just the table,
which covers both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.plans import pipeline
from pricelens.plans.listing_jobs import _PRICE_OK_SQL, _TITLE_OK_SQL
from pricelens.session import run_dir
from pricelens.sources import model_store
from pricelens.sources.tables import raw_listings
from pricelens.streaming import (
    hourly_counts,
    ingest_stream,
    price_alerts,
    price_scoring,
    seller_sessions,
    stale_listings,
    upsert_stream,
)


def stream_source(folder: str, table: str) -> str:
    """A path pattern that matches the table ``table`` of ``folder`` and nothing else."""
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def streamed_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed pages as a stream; the emitted raw listing rows."""
    work = run_dir(spark, "page-stream")
    return ingest_stream.run_to_end(spark, stream_source(folder, "search_pages"), f"{work}/state", f"{work}/out")


def streamed_current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert raw listings read as a stream into the current-listings table."""
    work = run_dir(spark, "listing-stream")
    return upsert_stream.run_to_end(spark, stream_source(folder, "raw_listings"), f"{work}/table", f"{work}/checkpoint")


def streamed_keyword_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Listings per keyword and hour, counted from the streamed ingestion."""
    work = run_dir(spark, "hourly-stream")
    ingest_stream.run_to_end(spark, stream_source(folder, "search_pages"), f"{work}/ingest-state", f"{work}/rows")
    return hourly_counts.run_to_end(spark, f"{work}/rows", f"{work}/count-state")


def streamed_price_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Phones whose price fell by a tenth or more between two fetches, from listings read as a stream."""
    work = run_dir(spark, "price-alerts")
    return price_alerts.run_to_end(spark, stream_source(folder, "raw_listings"), f"{work}/state", f"{work}/alerts")


def streamed_stale_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that weren't fetched for a week, and when they were seen again, from listings read as a stream."""
    return stale_listings.run_to_end(spark, stream_source(folder, "raw_listings"), run_dir(spark, "stale-listings"))


STALE_LISTINGS_SQL = """
WITH f AS (SELECT DISTINCT item_id, fetched_at FROM raw_listings),
n AS (SELECT *, lead(fetched_at) OVER (PARTITION BY item_id ORDER BY fetched_at) AS again, max(fetched_at) OVER () AS newest FROM f)
SELECT item_id, fetched_at AS last_fetched_at, fetched_at + INTERVAL 168 HOUR AS stale_at, again AS seen_again_at
FROM n WHERE coalesce(again, newest) > fetched_at + INTERVAL 168 HOUR
"""


def streamed_seller_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """When sellers put batches of new phones on offer, from listings read as a stream."""
    return seller_sessions.run_to_end(spark, stream_source(folder, "raw_listings"), run_dir(spark, "seller-sessions"))


SELLER_SESSIONS_SQL = f"""
WITH a AS (SELECT seller_username, item_id, fetched_at AS seen, min(price) AS price FROM raw_listings
  WHERE seller_username IS NOT NULL AND {_TITLE_OK_SQL} AND {_PRICE_OK_SQL} GROUP BY seller_username, item_id, fetched_at
  QUALIFY row_number() OVER (PARTITION BY seller_username, item_id ORDER BY fetched_at) = 1),
g AS (SELECT *, CASE WHEN seen - lag(seen) OVER w <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS starts
  FROM a WINDOW w AS (PARTITION BY seller_username ORDER BY seen)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY seller_username ORDER BY seen) AS session FROM g)
SELECT seller_username, min(seen) AS session_start, max(seen) AS session_end, count(*) AS new_listings, min(price) AS lowest_price
FROM s GROUP BY seller_username, session
"""


def save_price_model(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Train the price model on raw listings; save its weights and feature state under ``path``."""
    prepared = pipeline.preprocess(raw)
    fitted = pipeline.fit_price_model(prepared.processed, prepared.features.width, prepared.features.slots)
    model_store.save_model(spark, fitted.weights, fitted.slots, f"{path}/weights")
    model_store.save_feature_state(spark, prepared.features, f"{path}/features")


def streamed_price_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a price model, then score every phone on the search pages as they stream in."""
    work = run_dir(spark, "price-scoring")
    save_price_model(spark, raw_listings(spark, folder), f"{work}/model")
    pages = stream_source(folder, "search_pages")
    return price_scoring.run_to_end(spark, pages, f"{work}/model", f"{work}/checkpoint", f"{work}/scored")
