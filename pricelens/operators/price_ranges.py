"""Price ranges that hold for a stated share of unseen listings.

A price model is fitted on some training listings, and its errors on the others
say how far prices stray from it. As those listings were unseen too, the same
distances hold for new ones, whatever the model's faults (split conformal
prediction). Distances are taken per brand where it has enough listings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.scores import hash_unit
from pricelens.operators import regression
from pricelens.operators.cleaning import PRICE_HIGH, PRICE_LOW
from pricelens.operators.features import NUMERIC_FEATURES_WITHOUT_PRICE, SPEC_COLUMNS, ListingFeatures
from pricelens.operators.quantiles import exact_quantiles
from pricelens.session import materialize
from pricelens.sources import model_store

COVERAGE = 0.9
#: Share of the training listings whose errors are measured, and how many of a brand are enough for distances of its own.
MEASURED_SHARE, ENOUGH = 0.3, 200


@dataclass
class PriceRanges:
    """A price model and the distances from it: ``brand`` (null for all brands), ``below`` and ``above``."""

    features: ListingFeatures
    weights: np.ndarray
    distances: DataFrame

    def save(self, spark: SparkSession, path: str) -> None:
        model_store.save_model(spark, self.weights, self.features.slots, f"{path}/weights")
        model_store.save_feature_state(spark, self.features, f"{path}/features")
        self.distances.write.mode("overwrite").parquet(f"{path}/distances")


def load_price_ranges(spark: SparkSession, path: str) -> PriceRanges:
    weights = np.array(model_store.load_weights(spark, f"{path}/weights"))
    return PriceRanges(model_store.load_feature_state(spark, f"{path}/features"), weights, spark.read.parquet(f"{path}/distances"))


def fit_price_ranges(listings: DataFrame, coverage: float = COVERAGE) -> PriceRanges:
    """Fit on cleaned ``listings`` with their title specs. The price is the label only, never a feature."""
    features = ListingFeatures.fit(listings, numeric=NUMERIC_FEATURES_WITHOUT_PRICE, median_fallback=dict.fromkeys(SPEC_COLUMNS, 0.0))
    rows = features.transform(listings)
    measured = hash_unit("item_id", "price-ranges") < MEASURED_SHARE
    both = regression.moments(rows, features.width, group=F.when(measured, 1).otherwise(0))
    # With hardly any listings all of them serve for both.
    part = both.get(0) or both[1]
    weights = regression.least_squares(part)
    unseen = rows.where(measured) if len(both) == 2 else rows
    errors = regression.score(unseen, weights, keep=["brand"]).withColumn("off", F.col("actual_price") - F.col("predicted_price"))
    errors = materialize(errors.select("brand", "off"), "price-range-errors")
    tail = (1 - coverage) / 2
    outer = {"probs": [tail, 1 - tail], "names": ["below", "above"]}
    # The outer neighbours of each quantile, so that few listings give wider ranges.
    low, high = (exact_quantiles(errors, "off", keys=["brand"], interpolation=i, **outer) for i in ("lower", "upper"))
    per_brand = low.select("brand", "n", "below").join(high.select("brand", "above"), "brand").filter(F.col("n") >= ENOUGH).drop("n")
    overall = exact_quantiles(errors, "off", interpolation="linear", **outer).select(F.lit(None).cast("string").alias("brand"), "below", "above")
    return PriceRanges(features, weights, materialize(per_brand.unionByName(overall), "price-range-distances"))


def price_ranges(listings: DataFrame, model: PriceRanges) -> DataFrame:
    """``item_id``, ``brand``, ``price``, ``low`` and ``high`` of cleaned listings with their title specs."""
    overall = model.distances.filter("brand IS NULL").first()
    scored = regression.score(model.features.transform(listings), model.weights, keep=["brand"])
    joined = scored.join(model.distances.dropna(subset=["brand"]), "brand", "left")

    def bound(distance: str) -> Column:
        price = F.col("predicted_price") + F.coalesce(distance, F.lit(overall[distance]))
        return F.least(F.greatest(price, F.lit(float(PRICE_LOW))), F.lit(float(PRICE_HIGH)))

    return joined.select("item_id", "brand", F.col("actual_price").alias("price"), bound("below").alias("low"), bound("above").alias("high"))
