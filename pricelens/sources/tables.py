"""Reading the landed input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing records, columns in their declared order."""
    return read_table(spark, folder, "raw_listings").select(*schemas.RAW_COLUMNS)


def search_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_pages").select(*schemas.SEARCH_PAGE.fieldNames())
