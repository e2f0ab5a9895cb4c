"""Price advice: what other sellers ask for comparable phones.

A seller's own listings must not count, so each seller has its own set of
comparables. Those sets are never built. A group's prices are counted once, and
quantiles of "all but this seller's" are found by rank: the k-th price without
the seller's own is the price at rank k + j of the whole group, where j is how
many of the seller's own come before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import materialize

ADVICE = {"low": 0.25, "suggested": 0.5, "high": 0.75}


def price_advice(listings: DataFrame, alike: Sequence[str] = ("brand", "storage_gb", "condition")) -> DataFrame:
    """Number and price quartiles of every listing's comparables.

    ``listings`` has one row per ``item_id``, with ``price``, ``seller_username``
    and the columns ``alike``, in which comparables agree (null equals null). A
    listing without a seller is a seller of its own. Quartiles are interpolated
    linearly, and null without comparables. One task orders the distinct prices
    of a group, or of a seller in it, never their rows.
    """
    alone = F.when(F.col("seller_username").isNull(), F.col("item_id"))
    keyed = listings.select(
        "item_id", "price", F.struct(*alike).alias("_group"), F.struct("seller_username", alone.alias("item")).alias("_seller")
    )
    keyed = materialize(keyed, "advice-listings")

    up_to = Window.partitionBy("_group").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    prices = keyed.groupBy("_group", "price").agg(F.count(F.lit(1)).alias("_c")).withColumn("_end", F.sum("_c").over(up_to))
    prices = materialize(prices.withColumn("_start", F.col("_end") - F.col("_c")), "group-prices")
    groups = prices.groupBy("_group").agg(F.sum("_c").alias("_all"))

    seller = Window.partitionBy("_group", "_seller").orderBy("price")
    own = keyed.groupBy("_group", "_seller", "price").agg(F.count(F.lit(1)).alias("_own"))
    own = own.join(prices.select("_group", "price", "_start"), ["_group", "price"])
    own_before = F.coalesce(F.sum("_own").over(seller.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # How many of the others' listings come before each own price.
    own = own.withColumn("_others", F.col("_start") - own_before)
    sellers = own.groupBy("_group", "_seller").agg(
        F.sum("_own").alias("_n_own"), F.collect_list(F.struct("_others", "_own")).alias("_places")
    )
    sellers = sellers.join(groups, "_group").withColumn("comparables", F.col("_all") - F.col("_n_own"))

    def rank_of(place: Column) -> Column:
        """Rank in the whole group of the others' listing at a 0-based place."""
        own_first = F.filter("_places", lambda own: own["_others"] <= place)
        return place + 1 + F.aggregate(own_first, F.lit(0).cast("long"), lambda n, own: n + own["_own"])

    wanted = []
    for name, share in ADVICE.items():
        at = (F.col("comparables") - 1) * F.lit(share)
        for place, weight in ((F.floor(at), 1 - (at - F.floor(at))), (F.ceil(at), at - F.floor(at))):
            wanted.append(F.struct(F.lit(name).alias("name"), weight.alias("weight"), rank_of(place).alias("rank")))
    wanted = sellers.where("comparables > 0").select("_group", "_seller", F.explode(F.array(*wanted)).alias("_w"))
    wanted = materialize(wanted.select("_group", "_seller", "_w.*"), "advice-ranks")

    # The price at a rank is the smallest one whose last rank reaches it.
    asked = wanted.select("_group", "rank").distinct().withColumn("price", F.lit(None).cast("double"))
    downwards = Window.partitionBy("_group").orderBy(F.desc("rank"), F.desc_nulls_last("price"))
    found = prices.select("_group", F.col("_end").alias("rank"), "price").unionByName(asked)
    found = found.withColumn("_found", F.last("price", ignorenulls=True).over(downwards.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.where(F.col("price").isNull()).select("_group", "rank", "_found")
    part = F.col("weight") * F.col("_found")
    quartiles = wanted.join(found, ["_group", "rank"]).groupBy("_group", "_seller").agg(
        *[F.sum(F.when(F.col("name") == name, part)).alias(name) for name in ADVICE]
    )
    advice = sellers.select("_group", "_seller", "comparables").join(quartiles, ["_group", "_seller"], "left")
    return keyed.join(advice, ["_group", "_seller"]).select("item_id", "price", "comparables", *ADVICE)
