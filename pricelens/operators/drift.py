"""How far the values of a new snapshot differ from those of all earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import materialize

#: A population stability index above this counts as drift.
DRIFT_LIMIT = 0.2


def snapshot_drift(rows: DataFrame, features: list[str], limit: float = DRIFT_LIMIT) -> DataFrame:
    """The population stability index of each feature in each snapshot but the first.

    Rows are only counted, in one pass; snapshots are then compared by these
    counts. Half a row is added to every value, so that one that is new, or
    gone, has a finite weight. Null is a value like any other.
    """
    named = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features]
    long = rows.select("snapshot", F.inline(F.array(*named)))
    counts = materialize(long.groupBy("snapshot", "feature", "value").agg(F.count("*").alias("rows")), "drift-counts")

    # Each value in every snapshot since it was first seen, also where it has no rows.
    values = counts.groupBy("feature", "value").agg(F.min("snapshot").alias("since"))
    grid = counts.select("snapshot", "feature").distinct().join(values, "feature").where("snapshot >= since")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("snapshot", "feature", "value")]
    now = F.coalesce("c.rows", F.lit(0)).alias("now")
    filled = grid.alias("g").join(counts.alias("c"), same, "left").select("g.snapshot", "g.feature", "g.value", now)
    earlier = Window.partitionBy("feature", "value").orderBy("snapshot").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.withColumn("before", F.coalesce(F.sum("now").over(earlier), F.lit(0)))

    report = Window.partitionBy("snapshot", "feature")
    k = F.count("*").over(report)
    p = (F.col("now") + 0.5) / (F.sum("now").over(report) + 0.5 * k)
    q = (F.col("before") + 0.5) / (F.sum("before").over(report) + 0.5 * k)
    weighed = filled.select("snapshot", "feature", "now", "before", ((p - q) * F.log(p / q)).alias("part"))
    psi = weighed.groupBy("snapshot", "feature").agg(
        F.sum("now").alias("n"), F.sum("before").alias("n_before"), F.sum("part").alias("psi")
    )
    return psi.where("n_before > 0").withColumn("drifted", F.col("psi") > limit)
