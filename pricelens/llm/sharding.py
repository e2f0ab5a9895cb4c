"""Dealing rows out to weighted shards by rendezvous hashing.

Every shard scores every key with a hash of its own, and the highest score
wins. Adding a shard therefore moves only the keys that the new shard wins, and
removing one moves only the keys it held. Weights shift the expected share of
each shard without disturbing that property.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import materialize


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard number (from 0) of ``key`` among ``len(weights)`` weighted shards.

    A narrow expression: no shuffle, no state. Equal keys share a shard, and so
    do all null keys.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        scores.append(F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"]


def with_slots(rows: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    Rows are numbered inside (shard, block) pieces, a block being one partition
    of ``rows``, and each piece starts where the pieces before it end. A hot
    shard or a key repeated in a third of the rows is thus split over as many
    tasks as it has blocks. ``rows`` is written once, so that blocks stay the
    same when a task is repeated; pass only the columns that are needed.
    Rows equal in ``order`` are numbered in any order within their block.
    """
    stored = materialize(rows.withColumn("__block", F.spark_partition_id()), "shard-slots")
    earlier = Window.partitionBy("__shard").orderBy("__from").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        stored.groupBy(F.col(shard).alias("__shard"), F.col("__block").alias("__from"))
        .agg(F.count("*").alias("__rows"))
        .select("__shard", "__from", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start"))
    )
    piece = Window.partitionBy(shard, "__block").orderBy(*order)
    return (
        stored.withColumn(slot, F.row_number().over(piece) - 1)
        .join(starts, (F.col(shard) == F.col("__shard")) & (F.col("__block") == F.col("__from")))
        .withColumn(slot, (F.col(slot) + F.col("__start")).cast("long"))
        .drop("__shard", "__from", "__start", "__block")
    )
