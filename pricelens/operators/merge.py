"""Upserting raw snapshots into a current-listings table keyed by item id.

The table is stored as versioned Parquet folders (``v00001``, ``v00002``, …);
each merge reads the current version and the incoming rows, keeps each
item's latest fetch, and writes the next version. A version is only read once
its ``_SUCCESS`` marker exists, so an interrupted merge leaves the previous
version current. A stored row is replaced only by a strictly later fetch, so
merging the same rows again changes nothing and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.operators.cleaning import latest_per_key
from pricelens.session import materialize


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, table: str) -> list[int]:
    """Completed versions of the table, ascending."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def current(spark: SparkSession, table: str) -> DataFrame:
    done = versions(spark, table)
    if not done:
        return spark.createDataFrame([], schemas.RAW_LISTING)
    return spark.read.schema(schemas.RAW_LISTING).parquet(f"{table}/v{done[-1]:05d}")


def merge_batch(spark: SparkSession, table: str, batch: DataFrame) -> int:
    """Upsert ``batch``; returns the version that holds its rows (0 for none).

    Only new items and later fetches count. If there are none, as when a batch
    is merged again, no version is written.
    """
    done = versions(spark, table)
    version = done[-1] if done else 0
    stored = current(spark, table)
    latest = latest_per_key(batch.select(*schemas.RAW_COLUMNS), "item_id", "fetched_at")
    known = stored.select(F.col("item_id").alias("_item"), F.col("fetched_at").alias("_fetched"))
    newer = (
        latest.join(known, F.col("item_id").eqNullSafe(F.col("_item")), "left")
        .where(F.col("_fetched").isNull() | (F.col("fetched_at") > F.col("_fetched")))
        .select(*schemas.RAW_COLUMNS)
    )
    newer = materialize(newer, "newer-listings")
    if newer.isEmpty():
        return version
    kept = stored.join(newer.select(F.col("item_id").alias("_item")), F.col("item_id").eqNullSafe(F.col("_item")), "left_anti")
    kept.unionByName(newer).write.mode("overwrite").parquet(f"{table}/v{version + 1:05d}")
    return version + 1


def merge_snapshots_in_order(raw: DataFrame, table: str) -> DataFrame:
    """Upsert the snapshots of ``raw``; return the table.

    Keeping the later fetch per item is a maximum, so all snapshots merged
    together give the same table as one after another in label order. Rows
    appended to a snapshot that was merged before are merged like any others.
    """
    spark = raw.sparkSession
    merge_batch(spark, table, raw)
    return current(spark, table)
