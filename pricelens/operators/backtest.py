"""The price model of every day, trained on all days before it, from sums that add up over days.

A missing spec is filled with the median of the days before, so its features
change from day to day. The sums are therefore taken over ``parts``: the known
values, flags for missing ones, and a slot per label. Any day's features are
linear in them, so the sums of its training rows give its means, deviations and
weights without reading these rows again.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators import regression
from pricelens.operators.features import (
    CATEGORICAL_COLUMNS,
    NUMERIC_FEATURES,
    SPEC_COLUMNS,
    ListingFeatures,
    one_hot,
    with_derived,
)

#: Features that are missing where a spec is.
_DERIVED_FROM = {"price_per_gb": "storage_gb", "camera_score": "camera_mp"}
#: Where the parts hold flags for missing specs, the price where storage is missing, and the labels.
_MISSING, _PRICE, _LABELS = 8, 8 + len(SPEC_COLUMNS), 9 + len(SPEC_COLUMNS)


def with_parts(listings: DataFrame, labels: dict[str, list[str]]) -> DataFrame:
    """Add ``features``: the parts that every day's feature vector is made of."""
    known = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES]
    missing = [F.col(c).isNull().cast("double") for c in SPEC_COLUMNS]
    price = F.when(F.col("storage_gb").isNull(), F.col("price")).otherwise(0.0)
    slots = [one_hot(c, labels[c]) for c in CATEGORICAL_COLUMNS]
    return with_derived(listings).withColumn("features", F.concat(F.array(*known, *missing, price), *slots))


def medians_before(listings: DataFrame) -> dict[date, dict[str, float]]:
    """Lower median of each spec over the days before each day; 0 where they have no value."""
    pairs = ", ".join(f"'{c}', cast({c} as double)" for c in SPEC_COLUMNS)
    counts = listings.selectExpr("day", f"stack({len(SPEC_COLUMNS)}, {pairs}) as (column, value)").dropna()
    counts = counts.groupBy("column", "value", "day").agg(F.count("*").alias("n"))
    every = counts.select("column", "value").distinct().crossJoin(listings.select("day").distinct())
    earlier = Window.partitionBy("column", "value").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = every.join(counts, ["column", "value", "day"], "left").withColumn("before", F.sum("n").over(earlier)).dropna(subset=["before"])
    of_day = Window.partitionBy("column", "day")
    ranked = before.withColumns({"upto": F.sum("before").over(of_day.orderBy("value")), "all": F.sum("before").over(of_day)})
    found = ranked.filter(F.col("upto") * 2 >= F.col("all")).groupBy("day", "column").agg(F.min("value").alias("median"))
    medians: dict[date, dict[str, float]] = {}
    for day, column, median in found.collect():
        medians.setdefault(day, dict.fromkeys(SPEC_COLUMNS, 0.0))[column] = median
    return medians


def _extremes(parts: DataFrame) -> dict[date, np.ndarray]:
    """Per day, the least and greatest known value of each feature, and of prices where storage is missing."""
    known = [F.when(F.col(_DERIVED_FROM.get(c, c)).isNotNull(), F.col(c).cast("double")) for c in NUMERIC_FEATURES]
    columns = [*known, F.when(F.col("storage_gb").isNull(), F.col("price"))]
    rows = parts.groupBy("day").agg(F.array(*map(F.min, columns)), F.array(*map(F.max, columns))).collect()
    return {day: np.array([low, high], float) for day, low, high in rows}


def _feature_state(
    sums: regression.Moments, extremes: np.ndarray, medians: dict[str, float], labels: dict[str, list[str]]
) -> tuple[ListingFeatures, np.ndarray]:
    """The features fitted on the rows behind ``sums``, and the matrix that makes them from ``[1, parts]``."""
    filled = [medians[c] for c in SPEC_COLUMNS]
    storage, camera = medians["storage_gb"], medians["camera_mp"]
    rows = np.eye(len(NUMERIC_FEATURES), len(sums.b), 1)
    rows[range(len(filled)), range(_MISSING, _PRICE)] = filled
    rows[NUMERIC_FEATURES.index("price_per_gb"), _PRICE] = 1 / storage if storage > 0 else 0.0
    rows[NUMERIC_FEATURES.index("camera_score"), _MISSING + SPEC_COLUMNS.index("camera_mp")] = max(camera, 0.0) / 100

    # A missing value is constant too if it is filled with what all others are.
    values = np.vstack([extremes[:, :-1], np.full((2, len(NUMERIC_FEATURES)), np.nan)])
    for i, column in enumerate(SPEC_COLUMNS):
        if sums.G[0, _MISSING + i] > 0:
            values[2, i] = medians[column]
            if column == "storage_gb":
                values[2:, NUMERIC_FEATURES.index("price_per_gb")] = extremes[:, -1] / storage if storage > 0 else 0.0
            if column == "camera_mp":
                values[2, NUMERIC_FEATURES.index("camera_score")] = max(camera, 0.0) / 100
    varies = list(np.nanmin(values, axis=0) < np.nanmax(values, axis=0))

    seen, at = {}, _LABELS
    for column in CATEGORICAL_COLUMNS:
        counts = [(-round(sums.G[0, at + i]), label, at + i) for i, label in enumerate(labels[column])]
        ordered = sorted(c for c in counts if c[0])
        seen[column] = [label for _, label, _ in ordered]
        rows = np.vstack([rows, np.eye(len(sums.b))[[place for *_, place in ordered]]])
        varies += [-n < sums.n for n, *_ in ordered]
        at += len(labels[column])

    means = rows @ sums.G[0] / sums.n
    centred = rows - np.outer(means, np.eye(len(sums.b))[0])
    squares = np.einsum("ij,jk,ik->i", centred, sums.G, centred)
    stds = np.where(varies, np.sqrt(np.maximum(squares, 0.0) / max(sums.n - 1, 1)), 0.0)
    scaled = np.divide(centred, stds[:, None], out=np.zeros_like(centred), where=stds[:, None] > 0)
    state = ListingFeatures(medians, seen, means.tolist(), stds.tolist())
    return state, np.vstack([np.eye(len(sums.b))[:1], scaled])


def daily_models(listings: DataFrame, parts: DataFrame, labels: dict[str, list[str]]) -> Iterator[tuple]:
    """For each day but the first: ``day``, training rows, feature state, weights, and the same weights for ``parts``.

    ``listings`` has a ``day`` and the title specs; rows of one day should lie
    together. The sums kept per day are as large as the model's, squared.
    """
    medians, extremes = medians_before(listings), _extremes(parts)
    width = _LABELS - 1 + sum(map(len, labels.values()))
    by_day = regression.moments(parts, width, group=F.unix_date("day"))
    sums, reached = regression.Moments.zero(width), np.full((2, len(NUMERIC_FEATURES) + 1), np.nan)
    for day in sorted(extremes):
        if sums.n:
            state, scaled = _feature_state(sums, reached, medians.get(day, dict.fromkeys(SPEC_COLUMNS, 0.0)), labels)
            training = regression.Moments(sums.n, scaled @ sums.G @ scaled.T, scaled @ sums.b, sums.c)
            weights, _ = regression.gradient_descent(training)
            yield day, sums.n, state, weights, weights @ scaled
        sums = sums + by_day[(day - date(1970, 1, 1)).days]
        reached = np.array([np.fmin(reached[0], extremes[day][0]), np.fmax(reached[1], extremes[day][1])])

