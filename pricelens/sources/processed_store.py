"""Processed listings stored as Parquet, partitioned by split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import schemas


def write_splits(processed: DataFrame, path: str) -> None:
    """Overwrite both splits; no earlier rows remain."""
    processed.write.mode("overwrite").partitionBy("split").parquet(path)


def read_all(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PROCESSED_LISTING).parquet(path)


def read_split(spark: SparkSession, path: str, split: str = "train") -> DataFrame:
    """One split's ``item_id, features, price``; the filter prunes the other folder."""
    return read_all(spark, path).where(F.col("split") == split).select("item_id", "features", "price")
