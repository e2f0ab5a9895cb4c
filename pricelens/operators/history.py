"""What repeated fetches tell: listing versions, seller and item context, and a price index.

Repeated rows are combined before anything is put in order, so the windows here
see an item's distinct fetch times, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.times import utc_day, utc_week
from pricelens.functions.title import brand_of
from pricelens.session import materialize

#: A change in any of these starts a new version. Their order decides between rows of one fetch time.
VERSIONED = ("price", "title", "currency", "condition")


def listing_versions(raw: DataFrame) -> DataFrame:
    """One row per period in which an item's title, price, currency and condition stayed the same.

    Rows of one item and fetch time are one observation: the smallest of them,
    nulls last. NaN prices count as null. ``valid_to`` is the start of the next
    version, null for the newest.
    """
    clean = raw.withColumn("price", F.when(~F.isnan("price"), F.col("price")))
    values = F.struct(*[c for name in VERSIONED for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    observed = clean.groupBy("item_id", "fetched_at").agg(F.min(values).alias("_values"))
    in_time = Window.partitionBy("item_id").orderBy("fetched_at")
    changed = observed.withColumn("_new", ~F.col("_values").eqNullSafe(F.lag("_values").over(in_time)))
    numbered = changed.withColumn("version", F.sum(F.col("_new").cast("long")).over(in_time))
    versions = numbered.groupBy("item_id", "version").agg(
        F.any_value("_values").alias("_values"), F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("fetches")
    )
    return versions.select(
        "item_id",
        "version",
        *[F.col(f"_values.{name}").alias(name) for name in ("title", "price", "currency", "condition")],
        "valid_from",
        F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("version")).alias("valid_to"),
        "fetches",
    )


def seller_timeline(raw: DataFrame) -> DataFrame:
    """What was known of each seller at each of its fetch times.

    ``seller_items`` counts the items seen so far, ``seller_feedback`` is the
    newest score. Running values are taken within a day and added to those of
    the days before, so no task orders more than one day of a large seller.
    """
    raw = raw.where(F.col("seller_username").isNotNull()).withColumnRenamed("fetched_at", "at")
    scores = raw.groupBy("seller_username", "at").agg(F.max("seller_feedback_score").alias("score"))
    first_seen = raw.groupBy("seller_username", "item_id").agg(F.min("at").alias("at"))
    new_items = first_seen.groupBy("seller_username", "at").agg(F.count(F.lit(1)).alias("new"))
    moments = scores.join(new_items, ["seller_username", "at"], "left").withColumn("day", utc_day("at"))
    moments = materialize(moments, "seller-moments")

    days = moments.groupBy("seller_username", "day").agg(
        F.sum("new").alias("new"), F.max_by("score", F.when(F.col("score").isNotNull(), F.col("at"))).alias("score")
    )
    earlier = Window.partitionBy("seller_username").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "seller_username",
        "day",
        F.coalesce(F.sum("new").over(earlier), F.lit(0)).alias("_items"),
        F.last("score", ignorenulls=True).over(earlier).alias("_score"),
    )
    so_far = Window.partitionBy("seller_username", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    within = moments.withColumns(
        {"new": F.coalesce(F.sum("new").over(so_far), F.lit(0)), "score": F.last("score", ignorenulls=True).over(so_far)}
    )
    return within.join(days, ["seller_username", "day"]).select(
        "seller_username",
        F.col("at").alias("fetched_at"),
        F.coalesce("score", "_score").alias("seller_feedback"),
        (F.col("new") + F.col("_items")).alias("seller_items"),
    )


def with_context(listings: DataFrame, raw: DataFrame) -> DataFrame:
    """Add to ``listings`` (each item's latest fetch) what ``raw`` knew of seller and item by then."""
    items = raw.groupBy("item_id").agg(
        F.min("fetched_at").alias("_first"), F.count_distinct("fetched_at").alias("fetches")
    )
    age = (F.unix_micros("fetched_at") - F.unix_micros("_first")) / F.lit(86_400_000_000.0)
    return (
        listings.join(items, "item_id")
        .join(seller_timeline(raw), ["seller_username", "fetched_at"], "left")
        .select(
            "item_id",
            "fetched_at",
            "seller_username",
            F.col("seller_feedback").cast("long").alias("seller_feedback"),
            "seller_items",
            age.alias("listing_age_days"),
            "fetches",
        )
    )


def brand_price_index(listings: DataFrame) -> DataFrame:
    """Weekly price index per brand over items priced in two weeks running.

    An item's price in a week is that of its latest fetch (the lowest, if there
    are several). ``change`` is the geometric mean of the matched items' price
    ratios; the index starts at 100 and stays where it is in a week without
    matched items. So a changing mix of offers doesn't move it.
    """
    newest = F.max(F.struct("fetched_at", (-F.col("price")).alias("minus_price")))
    weekly = (
        listings.groupBy(brand_of("title").alias("brand"), utc_week("fetched_at").alias("week"), "item_id")
        .agg(newest.alias("_newest"))
        .select("brand", "week", "item_id", (-F.col("_newest.minus_price")).alias("price"))
    )
    weekly = materialize(weekly, "weekly-prices")
    by_week = Window.partitionBy("brand").orderBy("week")
    weeks = weekly.select("brand", "week").distinct().withColumn("_before", F.lag("week").over(by_week))
    per_item = Window.partitionBy("brand", "item_id").orderBy("week")
    moves = weekly.withColumns({"_last_week": F.lag("week").over(per_item), "_last_price": F.lag("price").over(per_item)})
    ratio = F.when(F.col("_last_week") == F.col("_before"), F.log(F.col("price") / F.col("_last_price")))
    changes = moves.join(weeks, ["brand", "week"]).groupBy("brand", "week").agg(
        F.count(F.lit(1)).alias("items"), F.count(ratio).alias("matched"), F.avg(ratio).alias("_log_change")
    )
    return changes.select(
        "brand",
        "week",
        "items",
        "matched",
        F.exp("_log_change").alias("change"),
        (100.0 * F.exp(F.sum(F.coalesce("_log_change", F.lit(0.0))).over(by_week))).alias("index"),
    )
