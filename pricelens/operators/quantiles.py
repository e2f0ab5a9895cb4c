"""Exact order statistics without sorting a whole column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a global window sorts everything in one partition.
Neither survives a column of billions of distinct prices. This operator finds
exact ranks in four distributed steps:

1. Count rows per distinct value (partial aggregation absorbs hot values).
2. Cut each group's distinct values into ranges by approximate quantile
   bounds, as many as the data needs, and sum the row counts per range (a tiny table).
3. Running sums over those ranges locate the range holding each target rank.
4. Only the ranges holding a target are sorted, each in its own task.

The answer is exact whatever the approximate bounds are; they only balance the
work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import materialize


def _target_ranks(n, q: float, interpolation: str):
    """(rank columns, weights) giving the q-quantile from 1-based ranks."""
    if interpolation == "lower":
        # Smallest value whose cumulative share reaches q (percentile_disc).
        r = F.greatest(F.lit(1).cast("bigint"), F.ceil(n * F.lit(q)).cast("bigint"))
        return [(r, None)]
    if interpolation == "upper":
        r = F.least(n, F.floor(n * F.lit(q)).cast("bigint") + 1)
        return [(r, None)]
    if interpolation == "linear":
        pos = (n - 1) * F.lit(q)
        lo = F.floor(pos).cast("bigint")
        hi = F.ceil(pos).cast("bigint")
        frac = pos - lo
        return [(lo + 1, F.lit(1.0) - frac), (hi + 1, frac)]
    raise ValueError(f"unknown interpolation {interpolation!r}")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    keys: Sequence[str] = (),
    interpolation: str = "linear",
    range_values: int = 1_000_000,
    accuracy: int = 10000,
) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``.

    ``interpolation`` is ``linear`` (value at fractional index q·(n−1)),
    ``lower`` (rank ceil(q·n), always an observed value) or ``upper`` (rank
    floor(q·n)+1). Nulls and NaN are ignored. Output: ``keys``, ``n`` and one
    column per name. Groups with no values are absent.

    A null key is a group like any other. No range holds many more than
    ``range_values`` distinct values, so the sorted pieces stay small.
    """
    user_keys = list(keys)
    if len(probs) != len(names):
        raise ValueError("probs and names differ in length")
    v = F.col(value).cast("double")
    # One text per group, never null, so that groups with null keys can be joined.
    group = F.to_json(F.struct(F.lit(0).alias("_"), *user_keys), {"ignoreNullFields": "false"})
    base = df.select(group.alias("_group"), *user_keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    # Written once to the shared work folder: it is scanned two or three times.
    distinct = materialize(base.groupBy("_group", *user_keys, "_v").agg(F.count(F.lit(1)).alias("_c")), "distinct-values")
    ranges = distinct.count() // range_values + 1
    result = _bucketed(distinct.drop(*user_keys), ["_group"], probs, interpolation, ranges, accuracy)
    wide = result.groupBy("_group", "n").pivot("_q", list(range(len(probs)))).agg(F.first("_value"))
    groups = distinct.select("_group", *user_keys).distinct()
    return wide.join(groups, "_group").select(
        *user_keys, F.col("n").cast("bigint"), *[F.col(str(i)).alias(name) for i, name in enumerate(names)]
    )


def _targets(df: DataFrame, carry: list[str], probs, interpolation: str) -> DataFrame:
    """One row per (input row, quantile, rank part) with the wanted rank."""
    targets = []
    for i, q in enumerate(probs):
        for j, (rank, weight) in enumerate(_target_ranks(F.col("n"), q, interpolation)):
            targets.append(
                F.struct(
                    F.lit(i).alias("_q"),
                    F.lit(j).alias("_part"),
                    rank.alias("_rank"),
                    (weight if weight is not None else F.lit(1.0)).alias("_w"),
                )
            )
    return df.select(*carry, "n", F.explode(F.array(*targets)).alias("_t")).select(*carry, "n", "_t.*")


def _pick(cand: DataFrame, keys: list[str]) -> DataFrame:
    """Within each (group, bucket, target), the value whose running count covers the rank."""
    within = Window.partitionBy(*keys, "_bucket", "_q", "_part").orderBy("_v")
    cand = cand.withColumn(
        "_cum", F.col("_start") + F.sum("_c").over(within.rowsBetween(Window.unboundedPreceding, 0))
    )
    hit = cand.where((F.col("_rank") <= F.col("_cum")) & (F.col("_rank") > F.col("_cum") - F.col("_c")))
    return hit.groupBy(*keys, "n", "_q").agg(F.sum(F.col("_v") * F.col("_w")).alias("_value"))


def _bucketed(distinct: DataFrame, keys: list[str], probs, interpolation: str, buckets: int, accuracy: int):
    splits = [i / buckets for i in range(1, buckets)] or [1.0]
    group_stats = distinct.groupBy(*keys).agg(
        F.sum("_c").alias("n"),
        F.percentile_approx("_v", splits, accuracy).alias("_bounds"),
    )
    group_stats = group_stats
    bucketed = distinct.join(group_stats.select(*keys, "_bounds"), keys).select(
        *keys, "_v", "_c", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))).alias("_bucket")
    )
    per_bucket = bucketed.groupBy(*keys, "_bucket").agg(F.sum("_c").alias("_bc"))
    per_bucket = per_bucket.withColumn(
        "_end",
        F.sum("_bc").over(Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)),
    ).withColumn("_start", F.col("_end") - F.col("_bc"))
    wanted = _targets(group_stats.select(*keys, "n"), keys, probs, interpolation)
    located = wanted.join(per_bucket, keys).where(
        (F.col("_rank") > F.col("_start")) & (F.col("_rank") <= F.col("_end"))
    ).select(*keys, "n", "_q", "_part", "_rank", "_w", "_bucket", "_start")
    cand = bucketed.join(located, [*keys, "_bucket"])
    return _pick(cand, keys)
