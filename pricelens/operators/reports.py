"""Reports over cleaned listings and scored predictions.

Every report is computed from real rows with built-in aggregates. Scalars a
report needs from an earlier pass (a minimum and maximum, quartile fences, a
standard deviation) come back to the driver as a handful of numbers and go
into the next pass as literals, so no report joins its input to anything.
Bucketed counts are a single ``agg`` of conditional counts unpivoted with
``stack``, so empty buckets are listed without a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.quantiles import exact_quantiles
from pricelens.operators.regression import metric_aggs
from pricelens.session import materialize

ERROR_BUCKETS = (
    ("$0-50", 0.0),
    ("$50-100", 50.0),
    ("$100-200", 100.0),
    ("$200-300", 200.0),
    ("$300-500", 300.0),
    ("$500+", 500.0),
)
PRICE_BANDS = (
    ("$50-200", 50.0),
    ("$200-400", 200.0),
    ("$400-600", 400.0),
    ("$600-1000", 600.0),
    ("$1000+", 1000.0),
)
CORRELATION_COLUMNS = (
    "price",
    "storage_gb",
    "ram_gb",
    "camera_mp",
    "screen_inches",
    "price_per_gb",
    "camera_score",
)


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _edges(buckets):
    out = []
    for i, (label, low) in enumerate(buckets):
        high = buckets[i + 1][1] if i + 1 < len(buckets) else None
        out.append((label, low, high))
    return out


def _in_range(v: Column, low: float, high: float | None) -> Column:
    cond = v >= low
    return cond if high is None else cond & (v < high)


def error_buckets(scored: DataFrame, buckets=ERROR_BUCKETS) -> DataFrame:
    """Count and percent of absolute errors per dollar range, empty ranges listed."""
    v = F.col("error")
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, (_, low, high) in enumerate(_edges(buckets)):
        aggs.append(F.count_if(_in_range(v, low, high)).alias(f"_c{i}"))
    row = scored.agg(*aggs)
    entries = ", ".join(f"{_sql_str(label)}, cast({low} as double), _c{i}" for i, (label, low, _) in enumerate(_edges(buckets)))
    long = row.selectExpr("_total", f"stack({len(buckets)}, {entries}) as (bucket, lower, count)")
    return long.select(
        "bucket",
        "lower",
        F.col("count").cast("bigint").alias("count"),
        F.when(F.col("_total") > 0, F.lit(100.0) * F.col("count") / F.col("_total")).otherwise(F.lit(0.0)).alias("percent"),
    )


def price_band(price: Column) -> Column:
    """The label of the band that a price lies in; null below the lowest."""
    label = F.lit(None).cast("string")
    for name, low in PRICE_BANDS:
        label = F.when(price >= low, name).otherwise(label)
    return label


def error_by_price_band(scored: DataFrame, bands=PRICE_BANDS) -> DataFrame:
    """Mean absolute error per band of actual price (lower edge included)."""
    a = F.col("actual_price")
    aggs = []
    for i, (_, low, high) in enumerate(_edges(bands)):
        inside = _in_range(a, low, high)
        aggs += [F.count_if(inside).alias(f"_n{i}"), F.avg(F.when(inside, F.col("error"))).alias(f"_m{i}")]
    row = scored.agg(*aggs)
    entries = ", ".join(f"{_sql_str(label)}, _n{i}, _m{i}" for i, (label, _, _) in enumerate(_edges(bands)))
    return row.selectExpr(f"stack({len(bands)}, {entries}) as (band, n, mae)").select(
        "band", F.col("n").cast("bigint"), F.col("mae").cast("double")
    )


def histogram(df: DataFrame, value: Column | str, bins: int = 50, extra: dict | None = None) -> DataFrame:
    """Equal-width bins from min to max, last bin closed, empty bins listed.

    Output ``bin, lower, upper, count`` plus any ``extra`` aggregate columns
    (the same on every row). No rows in, no rows out.
    """
    spark = df.sparkSession
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(v.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    extra = extra or {}
    stats = vals.agg(F.min("_v").alias("m"), F.max("_v").alias("M"), *[e.alias(k) for k, e in extra.items()]).first()
    if stats is None or stats["m"] is None:
        return spark.createDataFrame([], f"bin int, lower double, upper double, count bigint{''.join(f', {k} double' for k in extra)}")
    m, M = float(stats["m"]), float(stats["M"])
    width = M - m
    if width > 0:
        idx = F.least(F.floor((F.col("_v") - F.lit(m)) / F.lit(width) * F.lit(bins)), F.lit(bins - 1))
    else:
        idx = F.lit(0)
    counts = vals.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(counts, "bin", "left").select(
        "bin",
        (F.lit(m) + F.col("bin") * F.lit(width) / F.lit(bins)).alias("lower"),
        (F.lit(m) + (F.col("bin") + 1) * F.lit(width) / F.lit(bins)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        *[F.lit(stats[k]).cast("double").alias(k) for k in extra],
    )
    return out.orderBy("bin")


def box_stats(df: DataFrame, value: str = "price", whisker: float = 1.5) -> DataFrame:
    """n, mean, min, quartiles (linear), max, whiskers and outlier count."""
    spark = df.sparkSession
    v = F.col(value).cast("double")
    vals = df.select(v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    q = exact_quantiles(vals, "_v", [0.25, 0.5, 0.75], ["q1", "median", "q3"]).first()
    if q is None:
        return spark.createDataFrame(
            [],
            "n bigint, mean double, min double, q1 double, median double, q3 double, max double, "
            "lower_whisker double, upper_whisker double, outliers bigint",
        )
    q1, med, q3 = float(q["q1"]), float(q["median"]), float(q["q3"])
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - whisker * iqr, q3 + whisker * iqr
    x = F.col("_v")
    return vals.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(x).alias("mean"),
        F.min(x).alias("min"),
        F.lit(q1).alias("q1"),
        F.lit(med).alias("median"),
        F.lit(q3).alias("q3"),
        F.max(x).alias("max"),
        F.min(F.when(x >= lo_fence, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi_fence, x)).alias("upper_whisker"),
        F.count_if((x < lo_fence) | (x > hi_fence)).cast("bigint").alias("outliers"),
    )


def iqr_bounds(df: DataFrame, value: str = "price", whisker: float = 1.5) -> tuple[float, float] | None:
    q = exact_quantiles(df, value, [0.25, 0.75], ["q1", "q3"]).first()
    if q is None:
        return None
    q1, q3 = float(q["q1"]), float(q["q3"])
    iqr = q3 - q1
    return q1 - whisker * iqr, q3 + whisker * iqr


def iqr_outlier_removal(df: DataFrame, value: str = "price", whisker: float = 1.5) -> DataFrame:
    """Keep rows within the fences q1 − k·iqr and q3 + k·iqr, fences included."""
    bounds = iqr_bounds(df, value, whisker)
    if bounds is None:
        return df.limit(0)
    lo, hi = bounds
    return df.where((F.col(value) >= lo) & (F.col(value) <= hi))


def actual_vs_predicted_fit(scored: DataFrame) -> DataFrame:
    """Least-squares line of predicted on actual, joint range and error figures."""
    a, p = F.col("actual_price"), F.col("predicted_price")
    varying = F.var_pop(a) > 0
    rm = metric_aggs()
    return scored.agg(
        F.when(varying, F.regr_slope(p, a)).alias("slope"),
        F.when(varying, F.regr_intercept(p, a)).alias("intercept"),
        F.least(F.min(a), F.min(p)).alias("min_value"),
        F.greatest(F.max(a), F.max(p)).alias("max_value"),
        rm[0],
        rm[1],
        rm[3],
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair; null for a constant column or n < 2."""
    cols = list(columns)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs.append(F.stddev_samp(F.col(c).cast("double")).alias(f"_s{i}"))
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"_c{i}_{j}"))
    row = df.agg(*aggs)
    entries = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            ok = f"(_n >= 2 AND _s{i} > 0 AND _s{j} > 0)"
            if i == j:
                r = f"CASE WHEN {ok} THEN 1.0D END"
            else:
                a, b = min(i, j), max(i, j)
                r = f"CASE WHEN {ok} THEN _c{a}_{b} / (_s{i} * _s{j}) END"
            entries.append(f"{_sql_str(x)}, {_sql_str(y)}, {r}")
    return row.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) as (x, y, r)").select(
        "x", "y", F.col("r").cast("double")
    )


def metric_bands(scored: DataFrame) -> DataFrame:
    """Grade RMSE, MAE and R² as good, fair or poor; RMSE's distance from 500."""
    m = scored.agg(*metric_aggs())
    long = m.selectExpr("stack(3, 'rmse', rmse, 'mae', mae, 'r2', r2) as (metric, value)")
    v = F.col("value")
    metric = F.col("metric")
    band = (
        F.when(metric == "rmse", F.when(v < 300, "good").when(v < 600, "fair").otherwise("poor"))
        .when(metric == "mae", F.when(v < 150, "good").when(v < 300, "fair").otherwise("poor"))
        .otherwise(F.when(v >= 0.5, "good").when(v >= 0, "fair").otherwise("poor"))
    )
    return long.select(
        "metric",
        v.cast("double").alias("value"),
        F.when(v.isNull(), F.lit(None).cast("string")).otherwise(band).alias("band"),
        F.when(metric == "rmse", v - 500.0).cast("double").alias("delta"),
    )


def ranked(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str], reverse: bool = False) -> DataFrame:
    """The first ``k`` rows by ``order`` with rank 1..k (a top-k, not a sort).

    ``orderBy().limit()`` plans as a TakeOrderedAndProject; the rank window
    then runs over at most k rows. With ``reverse`` the ranks count back, so
    rank k is the first row taken.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    rank = F.row_number().over(w)
    if reverse:
        rank = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))) - rank + 1
    return top.select(rank.cast("int").alias("rank"), *columns).orderBy("rank")


def best_predictions(scored: DataFrame, k: int = 5) -> DataFrame:
    return ranked(
        scored,
        [F.col("error").asc(), F.col("item_id").asc()],
        k,
        ["item_id", "actual_price", "predicted_price", "error"],
    )


def worst_predictions(scored: DataFrame, k: int = 5) -> DataFrame:
    return ranked(
        scored,
        [F.col("error").desc(), F.col("item_id").desc()],
        k,
        ["item_id", "actual_price", "predicted_price", "error"],
        reverse=True,
    )


def prediction_sample(scored: DataFrame, n: int = 20) -> DataFrame:
    return ranked(
        scored,
        [F.col("item_id").asc()],
        n,
        ["item_id", "actual_price", "predicted_price", "error", "error_percent"],
    )


def prediction_summary(scored: DataFrame) -> DataFrame:
    """n, RMSE, MAE and MAPE (MAPE divides by every row); fails with no rows."""
    row = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sqrt(F.avg((F.col("predicted_price") - F.col("actual_price")) ** 2)).alias("rmse"),
        F.avg("error").alias("mae"),
        F.avg("error_percent").alias("mape"),
    )
    return row.select(
        F.when(F.col("n") == 0, F.raise_error(F.lit("no scored rows to summarise"))).otherwise(F.col("n")).alias("n"),
        "rmse",
        "mae",
        "mape",
    )


def error_cdf(scored: DataFrame, range_values: int = 1_000_000, chunk: int = 1_000_000) -> DataFrame:
    """Position i of the sorted absolute errors with cum_percent = 100·i/n.

    Positions are assigned without a global sort: rows are first reduced to
    distinct error values with counts, those values are cut into ranges by
    approximate bounds (about ``range_values`` in each), each range gets its row offset from the range totals,
    and a window within each range numbers its values. A value shared by many
    rows is expanded in chunks of ``chunk`` positions so no task builds more.
    """
    spark = scored.sparkSession
    errs = scored.select(F.col("error").cast("double").alias("e")).where(F.col("e").isNotNull())
    distinct = materialize(errs.groupBy("e").agg(F.count(F.lit(1)).alias("c")), "error-values")
    buckets = distinct.count() // range_values + 2
    splits = [i / buckets for i in range(1, buckets)]
    row = distinct.agg(F.percentile_approx("e", splits, 10000).alias("b"), F.sum("c").alias("n")).first()
    n = int(row["n"] or 0)
    if n == 0:
        return spark.createDataFrame(
            [], "position bigint, error double, cum_percent double, is_median boolean, is_p90 boolean"
        )
    bounds = [float(b) for b in row["b"]]
    bound_arr = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<double>")
    bucketed = distinct.withColumn("bk", F.size(F.filter(bound_arr, lambda b: b < F.col("e"))))
    totals = sorted((r["bk"], r["t"]) for r in bucketed.groupBy("bk").agg(F.sum("c").alias("t")).collect())
    offsets, acc = {}, 0
    for bk, t in totals:
        offsets[bk] = acc
        acc += int(t)
    offset_of = F.element_at(
        F.create_map(*[x for bk, off in offsets.items() for x in (F.lit(bk), F.lit(off).cast("bigint"))]), F.col("bk")
    )
    within = Window.partitionBy("bk").orderBy("e").rowsBetween(Window.unboundedPreceding, 0)
    placed = bucketed.withColumn("end", offset_of + F.sum("c").over(within)).withColumn(
        "start", F.col("end") - F.col("c")
    )
    chunks = placed.select(
        "e", "start", "end", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("c") - 1) / F.lit(chunk)))).alias("k")
    )
    chunks = chunks.repartition(max(1, min(spark.sparkContext.defaultParallelism, (n // chunk) + 1)))
    positions = chunks.select(
        F.col("e").alias("error"),
        F.explode(
            F.sequence(
                F.col("start") + 1 + F.col("k") * chunk,
                F.least(F.col("end"), F.col("start") + (F.col("k") + 1) * chunk),
            )
        ).alias("position"),
    )
    cum = F.lit(100.0) * F.col("position") / F.lit(n)
    prev = F.lit(100.0) * (F.col("position") - 1) / F.lit(n)
    return positions.select(
        F.col("position").cast("bigint"),
        "error",
        cum.alias("cum_percent"),
        (F.col("position") == F.lit(n // 2 + 1)).alias("is_median"),
        ((cum >= 90.0) & (prev < 90.0)).alias("is_p90"),
    )


def run_summary(processed: DataFrame, scored: DataFrame, n_features: int, iterations: int) -> DataFrame:
    counts = processed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    ).first()
    total, tr, te = int(counts["total"]), int(counts["train_rows"]), int(counts["test_rows"])
    m = scored.agg(*metric_aggs())
    share = (lambda x: F.lit(100.0 * x / total) if total else F.lit(None).cast("double"))
    return m.select(
        "rmse",
        "mae",
        "r2",
        F.lit(total).cast("bigint").alias("total"),
        F.lit(tr).cast("bigint").alias("train_rows"),
        F.lit(te).cast("bigint").alias("test_rows"),
        share(tr).alias("train_share"),
        share(te).alias("test_share"),
        F.lit(n_features).cast("int").alias("n_features"),
        F.lit(iterations).cast("int").alias("iterations"),
    )


def price_change_across_fetches(raw: DataFrame) -> DataFrame:
    """First and latest observed price of items fetched at two or more times.

    Two grouped aggregates, both combined map-side: the first folds repeats
    of one (item, fetch time) into its lowest and highest price with a
    fixed-width hash aggregate; the second takes, per item, the earliest and
    latest fetch time with their prices and counts the distinct times. A
    heavily re-fetched item is never collected into one task.
    """
    priced = raw.where(F.col("price").isNotNull() & ~F.isnan("price"))
    per_time = priced.groupBy("item_id", "fetched_at").agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    first = F.struct(F.col("fetched_at").alias("t"), F.col("lo").alias("p"))
    last = F.struct(F.col("fetched_at").alias("t"), F.col("hi").alias("p"))
    agg = per_time.groupBy("item_id").agg(
        F.min(first).alias("_first"), F.max(last).alias("_last"), F.count(F.lit(1)).alias("fetches")
    )
    change = F.col("_last.p") - F.col("_first.p")
    return agg.where(F.col("fetches") >= 2).select(
        "item_id",
        F.col("_first.t").alias("first_fetched_at"),
        F.col("_last.t").alias("last_fetched_at"),
        F.col("_first.p").alias("first_price"),
        F.col("_last.p").alias("last_price"),
        F.col("fetches").cast("bigint"),
        change.alias("change"),
        F.when(F.col("_first.p") > 0, F.lit(100.0) * change / F.col("_first.p")).alias("change_percent"),
    )


def mispriced_listings(predicted: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose residual exceeds ``threshold`` population deviations."""
    res = predicted.withColumn("residual", F.col("price") - F.col("predicted_price"))
    sd = res.agg(F.stddev_pop("residual").alias("sd")).first()["sd"]
    if sd is None or not math.isfinite(sd) or sd == 0:
        return res.limit(0).select(
            "item_id", "split", "price", "predicted_price", "residual", F.lit(None).cast("double").alias("z")
        )
    return res.where(F.abs(F.col("residual")) > threshold * sd).select(
        "item_id", "split", "price", "predicted_price", "residual", (F.col("residual") / F.lit(sd)).alias("z")
    )

