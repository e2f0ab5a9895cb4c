"""Linear price model: moments, gradient descent, prediction and metrics.

Squared-loss gradient descent touches the data only through second moments.
With ``z = [1, x, y]`` the single matrix ``Σ z zᵀ`` holds ``G = Σ x xᵀ``,
``b = Σ x y``, ``c = Σ y²`` and ``n``. One distributed pass builds it (each
Arrow batch contributes a NumPy ``ZᵀZ``; Spark sums the partial matrices with
map-side combine), and every gradient step after that is exact arithmetic on a
(W+1)×(W+1) matrix on the driver. Fifty iterations cost one scan instead of
fifty, and the per-step iterates are the same as a row-level loop's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.vectors import dot_with

ITERATIONS = 50
LEARNING_RATE = 0.01
RIDGE_PENALTY = 0.1


@dataclass
class Moments:
    """Sums over rows of z zᵀ with z = [1, x, y]."""

    n: int
    G: np.ndarray  # Σ x xᵀ, x prefixed by 1
    b: np.ndarray  # Σ x y
    c: float  # Σ y²

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.n + other.n, self.G + other.G, self.b + other.b, self.c + other.c)

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.n - other.n, self.G - other.G, self.b - other.b, self.c - other.c)

    @classmethod
    def zero(cls, width: int) -> Moments:
        return cls(0, np.zeros((width + 1, width + 1)), np.zeros(width + 1), 0.0)

    def mse(self, w: np.ndarray) -> float:
        """Mean of (w·x − y)² over the rows, from the moments."""
        if self.n == 0:
            return float("nan")
        with np.errstate(over="ignore", invalid="ignore"):
            val = (w @ self.G @ w - 2.0 * (w @ self.b) + self.c) / self.n
        return float(max(val, 0.0)) if np.isfinite(val) else float(val)

    def rmse(self, w: np.ndarray) -> float:
        m = self.mse(w)
        return math.sqrt(m) if np.isfinite(m) else m


def _moment_batches(width: int, has_group: bool):
    k = width + 2

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        iu, ju = np.triu_indices(k)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            feats = batch.column("_x")
            flat = feats.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            rows = batch.num_rows
            if flat.size != rows * width:
                raise ValueError(f"feature vectors must all have {width} slots")
            X = flat.reshape(rows, width)
            y = batch.column("_y").to_numpy(zero_copy_only=False).astype(np.float64)
            Z = np.empty((rows, k))
            Z[:, 0] = 1.0
            Z[:, 1 : width + 1] = X
            Z[:, width + 1] = y
            if has_group:
                groups = batch.column("_g").to_numpy(zero_copy_only=False)
                keys = np.unique(groups)
            else:
                groups, keys = None, [0]
            for g in keys:
                Zg = Z if groups is None else Z[groups == g]
                M = Zg.T @ Zg
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(iu.size, g)),
                        pa.array(iu.astype(np.int32)),
                        pa.array(ju.astype(np.int32)),
                        pa.array(M[iu, ju]),
                    ],
                    names=["_g", "i", "j", "v"],
                )

    return fn


def moments(
    df: DataFrame,
    width: int,
    features: str = "features",
    label: str = "price",
    group: Column | str | None = None,
) -> dict:
    """Second moments of ``[1, features, label]``, per value of ``group``.

    Returns ``{group_value: Moments}`` (key ``None`` when ungrouped). Rows with
    a null label are skipped. The result has (W+2)² numbers per group.
    """
    cols = [F.col(features).alias("_x"), F.col(label).cast("double").alias("_y")]
    has_group = group is not None
    if has_group:
        cols.append((F.col(group) if isinstance(group, str) else group).cast("long").alias("_g"))
    data = df.select(*cols).where(F.col("_y").isNotNull() & F.col("_x").isNotNull())
    schema = "_g long, i int, j int, v double"
    partial = data.mapInArrow(_moment_batches(width, has_group), schema)
    summed = partial.groupBy("_g", "i", "j").agg(F.sum("v").alias("v")).collect()
    k = width + 2
    mats: dict = {}
    for r in summed:
        g = r["_g"] if has_group else None
        M = mats.setdefault(g, np.zeros((k, k)))
        M[r["i"], r["j"]] = r["v"]
        M[r["j"], r["i"]] = r["v"]
    out = {}
    for g, M in mats.items():
        out[g] = Moments(int(round(M[0, 0])), M[: width + 1, : width + 1].copy(), M[: width + 1, width + 1].copy(), float(M[width + 1, width + 1]))
    return out


def gradient_descent(
    m: Moments,
    iterations: int = ITERATIONS,
    rate: float = LEARNING_RATE,
    penalty: float = 0.0,
) -> tuple[np.ndarray, list[float]]:
    """Full-batch descent from zero; returns final weights and the RMSE history.

    Step t records the training RMSE of the weights before update t, then sets
    ``w ← w − rate·((G w − b)/n + penalty·w')``, where w' is w with the
    intercept zeroed.
    """
    if m.n == 0:
        raise ValueError("no training rows")
    G = m.G / m.n
    b = m.b / m.n
    w = np.zeros(G.shape[0])
    history = []
    with np.errstate(over="ignore", invalid="ignore"):
        for _ in range(iterations):
            history.append(m.rmse(w))
            shrink = penalty * w
            shrink[0] = 0.0
            w = w - rate * (G @ w - b + shrink)
    return w, history


def least_squares(m: Moments, rcond: float = 1e-10) -> np.ndarray:
    """Minimum-norm minimiser of Σ(w·x − y)² from the normal equations."""
    if m.n == 0:
        raise ValueError("no training rows")
    w, *_ = np.linalg.lstsq(m.G / m.n, m.b / m.n, rcond=rcond)
    return w


def gradient_sums(df: DataFrame, weights: Sequence[float], features: str = "features", label: str = "price"):
    """One row: ``grad`` = Σ e·x (x prefixed by 1), ``sse`` = Σ e², ``n``.

    ``e = w·x − y`` is computed per row, so this is the exact row-level sum.
    """
    w = [float(x) for x in weights]
    e = dot_with(features, w) - F.col(label)
    x = F.col(features)
    scored = df.select(e.alias("_e"), x.alias("_x"))
    aggs = [F.sum(F.col("_e")).alias("g0")]
    aggs += [F.sum(F.col("_e") * F.col("_x")[j - 1]).alias(f"g{j}") for j in range(1, len(w))]
    aggs += [F.sum(F.col("_e") * F.col("_e")).alias("sse"), F.count(F.lit(1)).alias("n")]
    sums = scored.agg(*aggs)
    return sums.select(
        F.array(*[F.coalesce(F.col(f"g{j}"), F.lit(0.0)) for j in range(len(w))]).alias("grad"),
        F.coalesce(F.col("sse"), F.lit(0.0)).alias("sse"),
        F.col("n").cast("bigint").alias("n"),
    )


def score(df: DataFrame, weights: Sequence[float] | Column, keep: Sequence[str] = ()) -> DataFrame:
    """Prediction records: actual, unclamped prediction, absolute and percent error."""
    pred = dot_with("features", weights)
    scored = df.select("item_id", *keep, F.col("price").alias("actual_price"), pred.alias("predicted_price"))
    err = F.abs(F.col("predicted_price") - F.col("actual_price"))
    return scored.withColumn("error", err).withColumn(
        "error_percent",
        F.when(F.col("actual_price") > 0, F.lit(100.0) * F.col("error") / F.col("actual_price")).otherwise(
            F.lit(0.0)
        ),
    )


def metric_aggs(actual: str = "actual_price", predicted: str = "predicted_price") -> list[Column]:
    """rmse, mae, r2, n as aggregate expressions (r2 is 0 for a constant label)."""
    a, p = F.col(actual), F.col(predicted)
    sq = (p - a) * (p - a)
    n = F.count(a)
    ss_tot = F.var_pop(a) * n
    return [
        F.sqrt(F.avg(sq)).alias("rmse"),
        F.avg(F.abs(p - a)).alias("mae"),
        F.when(n == 0, F.lit(None).cast("double"))
        .when(ss_tot == 0, F.lit(0.0))
        .otherwise(F.lit(1.0) - F.sum(sq) / ss_tot)
        .alias("r2"),
        n.cast("bigint").alias("n"),
    ]


def regression_metrics(scored: DataFrame) -> DataFrame:
    return scored.agg(*metric_aggs())


def contributions(df: DataFrame, weights, slots: list[str], label_features=()) -> DataFrame:
    """One row per listing and feature: what the feature adds to the predicted price.

    The slots of one feature are named after it, up to an equals sign, and lie
    side by side; their products with the weights are added up.
    ``label_features`` without any slot contribute 0.
    """
    names = [slot.split("=", 1)[0] for slot in slots]
    parts = []
    for name in dict.fromkeys([*names, *label_features]):
        width = names.count(name)
        at = names.index(name) if width else 0
        added = dot_with(F.slice("features", at + 1, width), [0.0, *weights[at + 1 : at + 1 + width]])
        parts.append(F.struct(F.lit(name).alias("feature"), added.alias("contribution")))
    return df.select(
        "item_id", F.inline(F.array(*parts)), F.lit(float(weights[0])).alias("base_price"), dot_with("features", weights).alias("predicted_price")
    )
