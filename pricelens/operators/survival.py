"""How long listings stay on offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curves(offers: DataFrame, by: str) -> DataFrame:
    """The share of listings still on offer after so many days, for each value of ``by``.

    ``offers`` has ``days`` on offer and whether a listing is ``gone``. One
    still on offer counts as at risk up to its present age and says nothing
    about later days, so that young listings don't make the curve fall
    (Kaplan and Meier's estimate).
    """
    gone = F.count_if("gone").alias("gone")
    daily = offers.groupBy(by, F.col("days").cast("bigint").alias("days")).agg(gone, F.count_if(~F.col("gone")).alias("still_offered"))
    longer = Window.partitionBy(by).orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy(by).orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = daily.withColumn("at_risk", F.sum(F.col("gone") + F.col("still_offered")).over(longer))
    survival = F.product(1 - F.col("gone") / F.col("at_risk")).over(so_far)
    return at_risk.select(by, "days", "at_risk", "gone", "still_offered", survival.alias("survival"))
