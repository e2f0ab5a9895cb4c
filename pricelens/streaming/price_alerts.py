"""Price-drop alerts from raw listings read as a stream.

Each batch is reduced to the lowest price per item and fetch time. When rows of
an item arrive, in time or late, all its alerts are worked out anew from these
prices and written as a revision, which replaces the item's earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators.cleaning import accessory_exclude, phone_include, price_range_filter
from pricelens.streaming import revisions

MIN_DROP_PERCENT = 10.0

ALERT = "fetched_at timestamp, price double, previous_fetched_at timestamp, previous_price double, drop_percent double"


def lowest_prices(rows: DataFrame) -> DataFrame:
    """The lowest price of each phone at each fetch time."""
    phones = price_range_filter(phone_include(accessory_exclude(rows)))
    return phones.groupBy("item_id", "fetched_at").agg(F.min("price").alias("price"))


def revised_alerts(known: DataFrame, batch_id: int) -> DataFrame:
    """All price drops of the items that the batch fetched."""
    items = known.where(F.col("batch") == batch_id).select("item_id").distinct()
    observed = known.join(items, "item_id", "left_semi").groupBy("item_id", "fetched_at").agg(F.min("price").alias("price"))
    in_time = Window.partitionBy("item_id").orderBy("fetched_at")
    before = {f"previous_{c}": F.lag(c).over(in_time) for c in ("fetched_at", "price")}
    drop = 100.0 * (F.col("previous_price") - F.col("price")) / F.col("previous_price")
    observed = observed.withColumns(before).withColumn("drop_percent", drop)
    alert = F.struct("fetched_at", "price", "previous_fetched_at", "previous_price", "drop_percent")
    alerts = F.collect_list(F.when(F.col("drop_percent") >= MIN_DROP_PERCENT, alert))
    return observed.groupBy("item_id").agg(alerts.alias("results"))


def start(spark: SparkSession, source: str, state: str, out: str, max_files: int | None = None) -> StreamingQuery:
    """Watch the raw listings that ``source`` names; write revisions to ``out``."""
    return revisions.start(spark, source, state, lowest_prices, revised_alerts, max_files, out)


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts of each item's newest revision."""
    return revisions.current(spark, out, "item_id", ALERT)


def run_to_end(spark: SparkSession, source: str, state: str, out: str, max_files: int | None = None) -> DataFrame:
    revisions.finish(start(spark, source, state, out, max_files))
    return current_alerts(spark, out)
