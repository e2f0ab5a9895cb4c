"""Headerless tab-separated training text: ``item_id<TAB>f1,f2,...<TAB>price``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.vectors import text_to_vector, vector_to_text


def training_lines(rows: DataFrame) -> DataFrame:
    """One ``value`` text line per row; a null vector gives an empty field."""
    return rows.select(
        F.concat_ws(
            "\t",
            F.coalesce(F.col("item_id"), F.lit("")),
            vector_to_text("features"),
            F.coalesce(F.col("price").cast("string"), F.lit("")),
        ).alias("value")
    )


def write_training_text(rows: DataFrame, path: str) -> int:
    """Overwrite one headerless TSV folder; returns the number of lines written.

    The count is observed while writing, so the data is scanned once.
    """
    obs = Observation()
    training_lines(rows).observe(obs, F.count(F.lit(1)).alias("lines")).write.mode("overwrite").text(path)
    return int(obs.get.get("lines", 0) or 0)


def read_training_text(spark: SparkSession, path: str, mode: str = "strict") -> DataFrame:
    """Parse the text back by position, skipping malformed lines.

    Lines with an empty or blank id, or fewer than two fields, are skipped.
    """
    fields = F.split(F.col("value"), "\t")
    lines = spark.read.text(path).select(fields.alias("f"))
    blank_id = F.col("f")[0].rlike(r"^[ \t\n\x0B\f\r]*$")
    kept = lines.where((F.size("f") >= 2) & ~blank_id)
    return kept.select(
        F.col("f")[0].alias("item_id"),
        text_to_vector(F.col("f")[1], mode).alias("features"),
        F.get(F.col("f"), 2).try_cast("double").alias("price"),
    )
