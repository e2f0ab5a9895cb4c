"""Jobs that land, store and read back data: raw snapshots, validated rows,
processed splits, training text exports and the current-listings table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens import schemas
from pricelens.operators import cleaning
from pricelens.plans import pipeline
from pricelens.session import run_dir
from pricelens.sources import processed_store, raw_store, training_text
from pricelens.sources.tables import raw_listings, read_table

log = logging.getLogger("pricelens")

VALIDATED = T.StructType(
    schemas.RAW_LISTING.fields + [T.StructField("valid", T.BooleanType()), T.StructField("reason", T.StringType())]
)


def validate_and_route(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check raw rows; write valid rows to a clean store and invalid rows with
    their reason to a quarantine folder; log the count per reason."""
    checked = cleaning.validate_raw_listings(raw_listings(spark, folder), read_table(spark, folder, "condition_codes"))
    out = out or run_dir(spark, "validated")
    # valid=true is the clean store, valid=false the quarantine (with reasons).
    checked.write.mode("overwrite").partitionBy("valid").parquet(f"{out}/routed")
    routed = spark.read.schema(VALIDATED).parquet(f"{out}/routed")
    for r in routed.groupBy("reason").count().collect():
        log.info("validation: %s = %d rows", r["reason"] or "valid", r["count"])
    return routed.select(*schemas.RAW_COLUMNS, "valid", "reason")


def landed_raw_snapshots(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Land raw listings in a snapshot store (append) and read them back."""
    store = store or run_dir(spark, "raw-store")
    raw_store.write_snapshots(raw_listings(spark, folder), store)
    return raw_store.read_snapshots(spark, store)


def scanned_raw_snapshots(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Land the raw listings as snapshots, then scan every snapshot folder
    matching ``pattern`` back as one table with the declared schema."""
    store = run_dir(spark, "raw-store")
    raw_store.write_snapshots(raw_listings(spark, folder), store)
    return raw_store.read_snapshots(spark, store, pattern=pattern, layout="lines")


def written_splits(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the processed splits and read them back."""
    path = path or run_dir(spark, "processed")
    pre = pipeline.preprocess(raw_listings(spark, folder))
    processed_store.write_splits(pre.processed, path)
    return processed_store.read_all(spark, path).select("item_id", "split", "price", "features")


def scanned_split(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    """One stored split's id, features and price."""
    path = run_dir(spark, "processed")
    pre = pipeline.preprocess(raw_listings(spark, folder))
    processed_store.write_splits(pre.processed, path)
    return processed_store.read_split(spark, path, split)


def preprocess_and_write(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Preprocess raw listings, overwrite the split outputs, log the funnel,
    and return the processed rows as stored."""
    path = path or run_dir(spark, "processed")
    pre = pipeline.preprocess(raw_listings(spark, folder), log_counts=True)
    processed_store.write_splits(pre.processed, path)
    return processed_store.read_all(spark, path).select(*pipeline.PROCESSED_COLUMNS)


def export_splits(processed: DataFrame, out: str) -> dict[str, int]:
    """One headerless TSV folder per split; returns lines written per split."""
    counts = {}
    for split in ("train", "test"):
        rows = processed.where(F.col("split") == split)
        counts[split] = training_text.write_training_text(rows, f"{out}/{split}")
        log.info("training text %s: %d lines", split, counts[split])
    return counts


def exported_training_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export both splits as training text; rows written per split."""
    out = out or run_dir(spark, "training-text")
    pre = pipeline.preprocess(raw_listings(spark, folder))
    counts = export_splits(pre.processed, out)
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "split string, rows bigint")


def scanned_training_text(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    """Export one split as training text and parse it back."""
    out = run_dir(spark, "training-text")
    pre = pipeline.preprocess(raw_listings(spark, folder))
    training_text.write_training_text(pre.processed.where(F.col("split") == split), out)
    return training_text.read_training_text(spark, out, "strict")


def merged_current_listings(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert raw snapshots, in label order, into a current-listings table."""
    from pricelens.operators.merge import merge_snapshots_in_order

    table = table or run_dir(spark, "current-listings")
    return merge_snapshots_in_order(raw_listings(spark, folder), table)
