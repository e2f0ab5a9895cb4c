"""Alerts for listings that haven't been fetched for a week, from raw listings read as a stream.

The newest fetch so far is the clock: as it moves on, alerts fall due for items
without any further rows. A late row can add, change or withdraw alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.streaming import revisions

STALE_AFTER = 7 * 86_400_000_000  # microseconds

ALERT = "last_fetched_at timestamp, stale_at timestamp, seen_again_at timestamp"


def fetch_weeks(rows: DataFrame) -> DataFrame:
    """The first and last fetch of each item in each week.

    Fetches within a week are never too far apart, so that gaps only lie
    between the last fetch of one week and the first of the item's next.
    """
    at = F.unix_micros("fetched_at")
    fetches = rows.select("item_id", at.alias("at"), (at - F.pmod(at, F.lit(STALE_AFTER))).alias("week"))
    return fetches.groupBy("item_id", "week").agg(F.min("at").alias("first"), F.max("at").alias("last"))


def revised_alerts(known: DataFrame, batch_id: int) -> DataFrame:
    """All alerts of the items that the batch fetched, or that fell due with it."""
    earlier = F.max(F.when(F.col("batch") < batch_id, F.col("last")))
    now, before = known.where(F.col("batch") <= batch_id).agg(F.max("last"), earlier).first()
    now, before = F.lit(now).cast("bigint"), F.lit(before).cast("bigint")
    stale_at = F.col("last") + STALE_AFTER
    fell_due = (stale_at >= before) & (stale_at < now)
    items = known.where((F.col("batch") == batch_id) | fell_due).select("item_id").distinct()
    weeks = known.join(items, "item_id", "left_semi").groupBy("item_id", "week")
    weeks = weeks.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    again = F.lead("first").over(Window.partitionBy("item_id").orderBy("week"))
    stale = (stale_at < now) & (F.col("again").isNull() | (F.col("again") > stale_at))
    alert = F.struct(
        F.timestamp_micros("last").alias("last_fetched_at"),
        F.timestamp_micros(stale_at).alias("stale_at"),
        F.timestamp_micros("again").alias("seen_again_at"),
    )
    return weeks.withColumn("again", again).groupBy("item_id").agg(F.collect_list(F.when(stale, alert)).alias("results"))


def run_to_end(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Read what has landed since the last run; every alert that holds now."""
    revisions.finish(revisions.start(spark, source, work, fetch_weeks, revised_alerts, max_files))
    return revisions.current(spark, f"{work}/revisions", "item_id", ALERT)
