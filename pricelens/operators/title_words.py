"""Title words that go with higher or lower prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize


def word_prices(listings: DataFrame, comparable: list[str]) -> DataFrame:
    """How much dearer listings with a word are than comparable ones.

    Listings with equal values of the ``comparable`` columns (null equals null)
    are compared by their price over the group's geometric mean. A word's
    ``price_ratio`` is the geometric mean of that over its listings.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    priced = materialize(listings.select(*comparable, words.alias("words"), F.log("price").alias("log_price")), "word-prices")
    usual = priced.groupBy(*comparable).agg(F.avg("log_price").alias("usual"))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"u.{c}")) for c in comparable]
    relative = priced.alias("l").join(usual.alias("u"), same).select("words", (F.col("log_price") - F.col("usual")).alias("relative"))
    return relative.select(F.explode("words").alias("word"), "relative").groupBy("word").agg(
        F.count("*").alias("listings"), F.exp(F.avg("relative")).alias("price_ratio")
    )
