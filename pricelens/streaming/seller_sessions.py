"""Batches of new phones that sellers put on offer, from raw listings read as a stream.

A seller's new phones belong to one session until a day passes without another.
A late row can shift, split or merge sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators.cleaning import accessory_exclude, phone_include, price_range_filter
from pricelens.streaming import revisions

SESSION_GAP = 86_400_000_000  # microseconds

SESSION = "session_start timestamp, session_end timestamp, new_listings bigint, lowest_price double"


def appearances(rows: DataFrame) -> DataFrame:
    """When each seller's phones were first seen, and the lowest price at that time."""
    phones = price_range_filter(phone_include(accessory_exclude(rows))).where(F.col("seller_username").isNotNull())
    seen = F.struct(F.unix_micros("fetched_at").alias("at"), "price")
    return phones.groupBy("seller_username", "item_id").agg(F.min(seen).alias("seen"))


def revised_sessions(known: DataFrame, batch_id: int) -> DataFrame:
    """All sessions of the sellers in the batch.

    Phones that appear within a day of each other are summed up first: only
    the last of one day and the first of the next can lie in two sessions. So a
    seller with very many phones is ordered by days, not by phones.
    """
    sellers = known.where(F.col("batch") == batch_id).select("seller_username").distinct()
    first = known.join(sellers, "seller_username", "left_semi").groupBy("seller_username", "item_id")
    first = first.agg(F.min("seen").alias("seen")).select("seller_username", "seen.at", "seen.price")
    days = first.groupBy("seller_username", (F.col("at") - F.pmod("at", F.lit(SESSION_GAP))).alias("day")).agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("items"), F.min("price").alias("price")
    )
    in_order = Window.partitionBy("seller_username").orderBy("day")
    pause = F.col("start") - F.lag("end").over(in_order)
    numbered = days.withColumn("starts", F.when(pause <= SESSION_GAP, 0).otherwise(1))
    numbered = numbered.withColumn("session", F.sum("starts").over(in_order))
    sessions = numbered.groupBy("seller_username", "session").agg(
        F.struct(
            F.timestamp_micros(F.min("start")).alias("session_start"),
            F.timestamp_micros(F.max("end")).alias("session_end"),
            F.sum("items").alias("new_listings"),
            F.min("price").alias("lowest_price"),
        ).alias("result")
    )
    return sessions.groupBy("seller_username").agg(F.collect_list("result").alias("results"))


def run_to_end(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Read what has landed since the last run; every session as it stands now."""
    revisions.finish(revisions.start(spark, source, work, appearances, revised_sessions, max_files))
    return revisions.current(spark, f"{work}/revisions", "seller_username", SESSION)
