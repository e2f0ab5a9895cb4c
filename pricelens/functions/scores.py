"""Derived listing scores, display clamping and deterministic hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Condition scores: the first label substring (case-sensitive) that the
# condition contains decides the score; anything else, or null, scores 0.3.
CONDITION_SCORES = (("New", 1.0), ("Refurbished", 0.7), ("Used", 0.5))
DEFAULT_CONDITION_SCORE = 0.3

SPLIT_SEED = "42"
TRAIN_FRACTION = 0.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def condition_score(
    condition: Column | str,
    scores: Sequence[tuple[str, float]] = CONDITION_SCORES,
    default: float = DEFAULT_CONDITION_SCORE,
) -> Column:
    c = _col(condition)
    expr = None
    for label, score in scores:
        cond = c.contains(label)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(default)).cast("double")


def price_per_gb(price: Column | str, storage_gb: Column | str) -> Column:
    """Price over storage when storage is positive, else 0. Carries the label."""
    s = _col(storage_gb).cast("double")
    return F.when(s > 0, _col(price) / s).otherwise(F.lit(0.0))


def camera_score(camera_mp: Column | str) -> Column:
    """Megapixels over 100 when positive, else 0; not capped at 1."""
    c = _col(camera_mp).cast("double")
    return F.when(c > 0, c / 100.0).otherwise(F.lit(0.0))


def clip_price(predicted: Column | str, low: float = 50.0, high: float = 5000.0) -> Column:
    """Clamp a prediction into [low, high] for display; null stays null."""
    p = _col(predicted)
    return F.when(p < low, F.lit(low)).when(p > high, F.lit(high)).otherwise(p)


def hash_unit(key: Column | str, seed: str = SPLIT_SEED) -> Column:
    """A number in [0, 1) fixed by ``md5(seed || ':' || key)``.

    The first 8 hex digits of the digest, read as an unsigned integer, over
    2**32. It depends only on the key, so it is stable across runs, row order
    and partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def train_test_label(
    item_id: Column | str, seed: str = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION
) -> Column:
    return F.when(hash_unit(item_id, seed) < train_fraction, F.lit("train")).otherwise(F.lit("test"))
