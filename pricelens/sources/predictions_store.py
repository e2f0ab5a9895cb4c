"""Prediction records stored as JSON Lines with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens import schemas


def save_predictions(predictions: DataFrame, path: str) -> None:
    predictions.select(*schemas.PREDICTION.fieldNames()).write.mode("overwrite").option(
        "ignoreNullFields", "false"
    ).json(path)


def load_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PREDICTION).json(path)
