"""The price pipeline: preprocess, export, train and evaluate, score and report.

Each stage is a function over DataFrames; the writing variants store their
outputs where the next stage reads them, as the batch jobs of a data team
would hand over through storage.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.functions.scores import train_test_label
from pricelens.operators import cleaning, regression
from pricelens.operators.features import ListingFeatures, with_title_specs
from pricelens.session import materialize

log = logging.getLogger("pricelens")

PROCESSED_COLUMNS = tuple(schemas.PROCESSED_LISTING.fieldNames())
SPEC_SOURCE_COLUMNS = ("item_id", "title", "price", "condition")


def cleaned_specs(
    raw: DataFrame, checkpoint: bool = True, accept_inch: bool = False, counts: Observation | None = None
) -> DataFrame:
    """Cleaned listings (one row per item) with brand and raw title specs.

    With ``checkpoint`` the result is written once as a Parquet table in the
    shared checkpoint folder, so the several fits that follow scan it (reading
    only the columns each needs) instead of repeating the deduplication
    shuffle, and a lost executor does not replay it. ``counts`` observes the
    stage counts on the way.
    """
    staged = _staged_listings(raw, SPEC_SOURCE_COLUMNS)
    if counts is not None:
        staged = staged.observe(counts, *_stage_counts())
    specs = with_title_specs(staged.where("_price_ok").select(*SPEC_SOURCE_COLUMNS), accept_inch=accept_inch)
    if checkpoint:
        specs = materialize(specs, "cleaned-listings")
    return specs


def _staged_listings(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each listing's latest fetch, how many rows it stands for, and which cleaning stages keep it."""
    # The struct carries the column prefix up to the last wanted column, which
    # picks the same values as the full row.
    order = [c for c in raw.columns if c not in ("item_id", "fetched_at")]
    others = order[: max(order.index(c) for c in columns if c in order) + 1]
    packed = F.struct(F.col("fetched_at").alias("fetched_at"), *[F.col(c) for c in others])
    latest = raw.groupBy("item_id").agg(F.max(packed).alias("_latest"), F.count(F.lit(1)).alias("_rows"))
    flat = latest.select("item_id", "_rows", "_latest.*")
    return cleaning.stage_flags(flat).withColumn("_split", train_test_label("item_id"))


def _stage_counts() -> list[Column]:
    price_ok = F.col("_price_ok")
    return [
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("loaded"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(F.col("_title_ok")).alias("title_filtered"),
        F.count_if(price_ok).alias("price_filtered"),
        F.count_if(price_ok & (F.col("_split") == "train")).alias("train"),
        F.count_if(price_ok & (F.col("_split") == "test")).alias("test"),
    ]


def cleaning_funnel(raw: DataFrame) -> dict[str, int]:
    """Rows at each stage (loaded, deduplicated, title- and price-filtered,
    train, test), counted in one pass and logged."""
    return log_funnel(_staged_listings(raw, ("title", "price")).agg(*_stage_counts()).first().asDict())


def log_funnel(counts: dict[str, int]) -> dict[str, int]:
    for stage, rows in counts.items():
        log.info("cleaning funnel: %s = %d rows", stage, rows)
    return counts


@dataclass
class Preprocessed:
    processed: DataFrame
    features: ListingFeatures
    funnel: dict = field(default_factory=dict)


def preprocess(
    raw: DataFrame,
    checkpoint: bool = True,
    approximate_medians: bool = False,
    accept_inch: bool = False,
    log_counts: bool = False,
    camera: str = "linear",
    condition_scores: tuple | None = None,
    numeric_features: tuple | None = None,
    fit_on: str = "all",
) -> Preprocessed:
    """Clean, extract, impute, derive, encode, assemble, scale and split.

    By default every fitted statistic is taken over all cleaned rows before
    the split (so test rows influence them); ``fit_on='train'`` fits them on
    the train rows only and applies them to both splits.
    ``camera`` and ``condition_scores`` select the alternative derived
    features, and ``numeric_features`` the numeric slots — for example
    ``NUMERIC_FEATURES_WITHOUT_PRICE``, which drops ``price_per_gb`` (a
    feature computed from the label itself; see
    ``pricelens.operators.features``).
    """
    if log_counts and not checkpoint:
        raise ValueError("stages are counted while the cleaned listings are written")
    counts = Observation("cleaning funnel") if log_counts else None
    specs = cleaned_specs(raw, checkpoint=checkpoint, accept_inch=accept_inch, counts=counts)
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    fit_rows = specs if fit_on == "all" else specs.where(train_test_label("item_id") == "train")
    extra = {"numeric": numeric_features} if numeric_features is not None else {}
    state = ListingFeatures.fit(
        fit_rows, approximate_medians=approximate_medians, camera=camera, condition_scores=condition_scores, **extra
    )
    processed = state.transform(specs).withColumn("split", train_test_label("item_id")).select(*PROCESSED_COLUMNS)
    funnel = log_funnel(counts.get) if counts is not None else {}
    return Preprocessed(processed, state, funnel)


@dataclass
class FittedModel:
    weights: np.ndarray
    history: list[float]
    slots: list[str]
    train: regression.Moments
    test: regression.Moments | None = None


def fit_price_model(
    processed: DataFrame,
    width: int,
    slots: list[str],
    iterations: int = regression.ITERATIONS,
    rate: float = regression.LEARNING_RATE,
    penalty: float = 0.0,
) -> FittedModel:
    """Moments of both splits in one pass, then gradient descent on train."""
    split_code = F.when(F.col("split") == "train", 0).otherwise(1)
    mom = regression.moments(processed, width, group=split_code)
    train = mom.get(0, regression.Moments.zero(width))
    test = mom.get(1, regression.Moments.zero(width))
    w, history = regression.gradient_descent(train, iterations, rate, penalty)
    return FittedModel(w, history, slots, train, test)


def score_split(processed: DataFrame, weights, split: str = "test", keep=()) -> DataFrame:
    rows = processed.where(F.col("split") == split)
    return regression.score(rows, list(weights), keep=keep)

