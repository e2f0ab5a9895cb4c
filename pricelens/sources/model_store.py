"""The fitted price model and its feature state as small JSON documents, and the coefficient table."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.operators.features import ListingFeatures


def save_model(spark: SparkSession, weights: Sequence[float], slot_names: Sequence[str], path: str) -> str:
    """Overwrite the model: weights (intercept first), names, count, save time."""
    stamp = datetime.now(timezone.utc).isoformat()
    names = ["intercept", *slot_names]
    if len(names) != len(weights):
        raise ValueError("one name per weight is required")
    row = ([float(w) for w in weights], names, len(weights), stamp)
    spark.createDataFrame([row], schemas.MODEL).coalesce(1).write.mode("overwrite").json(path)
    return stamp


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.MODEL).json(path)


def coefficient_table(model: DataFrame) -> DataFrame:
    """One row per weight: position (0 = intercept), feature, weight, n_features."""
    return model.select(
        F.posexplode(F.arrays_zip(F.col("weights").alias("w"), F.col("features").alias("f"))).alias("position", "z"),
        "n_features",
    ).select(
        F.col("position").cast("int"),
        F.col("z.f").alias("feature"),
        F.col("z.w").alias("weight"),
        F.col("n_features").cast("int"),
    )


def load_weights(spark: SparkSession, path: str) -> list[float]:
    """The weights as a driver-side list (model-sized)."""
    row = load_model(spark, path).first()
    if row is None:
        raise ValueError(f"no model at {path}")
    return list(row["weights"])


def save_feature_state(spark: SparkSession, state: ListingFeatures, path: str) -> None:
    """Overwrite the fitted feature state that belongs to a model."""
    spark.createDataFrame([(json.dumps(asdict(state)),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_feature_state(spark: SparkSession, path: str) -> ListingFeatures:
    return ListingFeatures(**json.loads(spark.read.text(path, wholetext=True).first()[0]))
