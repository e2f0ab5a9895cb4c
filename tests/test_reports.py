import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import reports


@pytest.fixture(scope="module")
def prices(spark):
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.lognormal(5.5, 0.6, 3000).round(2), [50.0, 5000.0, 50.0]])
    df = spark.createDataFrame([(f"i{k}", float(v)) for k, v in enumerate(vals)], "item_id string, price double")
    return vals, df


def test_histogram_matches_numpy(prices):
    vals, df = prices
    out = reports.histogram(df, "price", 50).collect()
    counts, edges = np.histogram(vals, bins=50, range=(vals.min(), vals.max()))
    assert [r["count"] for r in out] == list(counts)
    assert sum(r["count"] for r in out) == len(vals)
    assert out[0]["lower"] == pytest.approx(edges[0]) and out[-1]["upper"] == pytest.approx(edges[-1])


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    out = reports.histogram(df, "v", 5).collect()
    assert [r["count"] for r in out] == [2, 0, 0, 0, 0]


def test_box_stats_match_numpy(prices):
    vals, df = prices
    r = reports.box_stats(df, "price").first()
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3), rel=1e-12)
    assert r["lower_whisker"] == vals[vals >= lo].min() and r["upper_whisker"] == vals[vals <= hi].max()
    assert r["outliers"] == int(((vals < lo) | (vals > hi)).sum()) and r["n"] == len(vals)
    kept = reports.iqr_outlier_removal(df, "price").count()
    assert kept == int(((vals >= lo) & (vals <= hi)).sum())


def test_correlation_matches_numpy(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=400)
    b = a * 0.5 + rng.normal(size=400)
    df = spark.createDataFrame([(float(x), float(y), 1.0) for x, y in zip(a, b)], "a double, b double, c double")
    out = {(r["x"], r["y"]): r["r"] for r in reports.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(out) == 9
    assert out[("a", "b")] == pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-10) == out[("b", "a")]
    assert out[("a", "a")] == 1.0 and out[("c", "c")] is None and out[("a", "c")] is None


def test_error_cdf_with_heavy_ties(spark):
    # 700 tied errors and 300 distinct ones, expanded in small chunks.
    errs = [5.0] * 700 + [float(k) for k in range(300)]
    df = spark.createDataFrame([(f"i{k}", e) for k, e in enumerate(errs)], "item_id string, error double")
    out = reports.error_cdf(df, range_values=100, chunk=64).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, 1001))
    assert [r["error"] for r in out] == sorted(errs)
    assert [r["position"] for r in out if r["is_median"]] == [501]
    assert [r["position"] for r in out if r["is_p90"]] == [900]


def test_top_k_orders(spark):
    rows = [("b", 1.0, 2.0, 1.0), ("a", 1.0, 2.0, 1.0), ("c", 1.0, 9.0, 8.0), ("d", 1.0, 6.0, 5.0)]
    df = spark.createDataFrame(rows, "item_id string, actual_price double, predicted_price double, error double")
    best = reports.best_predictions(df, 2).collect()
    assert [(r["rank"], r["item_id"]) for r in best] == [(1, "a"), (2, "b")]
    worst = reports.worst_predictions(df, 2).collect()
    assert [(r["rank"], r["item_id"]) for r in worst] == [(1, "d"), (2, "c")]


def test_bands_and_buckets_list_empty_ranges(spark):
    df = spark.createDataFrame([("a", 40.0, 10.0, 30.0)], "item_id string, actual_price double, predicted_price double, error double")
    bands = reports.error_by_price_band(df).collect()
    assert len(bands) == 5 and all(r["n"] == 0 and r["mae"] is None for r in bands)
    assert [r["count"] for r in reports.error_buckets(df).collect()] == [1, 0, 0, 0, 0, 0]
    graded = {r["metric"]: (r["band"], r["delta"]) for r in reports.metric_bands(df.withColumn("predicted_price", F.col("predicted_price"))).collect()}
    assert graded["rmse"] == ("good", 30.0 - 500.0) and graded["mae"][1] is None


@pytest.mark.parametrize(
    "error, rmse, mae", [(149.5, "good", "good"), (150.0, "good", "fair"), (299.5, "good", "fair"), (300.0, "fair", "poor"), (599.5, "fair", "poor"), (600.0, "poor", "poor")]
)
def test_error_grades_at_their_edges(spark, error, rmse, mae):
    rows = spark.createDataFrame([(0.0, error), (1000.0, 1000.0 - error)], "actual_price double, predicted_price double")
    graded = {r["metric"]: r["band"] for r in reports.metric_bands(rows.withColumn("error", F.lit(error))).collect()}
    assert (graded["rmse"], graded["mae"]) == (rmse, mae)


@pytest.mark.parametrize("off, band", [((8, 8, 0, 0), "good"), ((8, 8, 1, 0), "fair"), ((8, 8, 8, 8), "fair"), ((8, 8, 8, 9), "poor")])
def test_fit_grades_at_their_edges(spark, off, band):
    # Squared errors of 128 out of 256 give exactly one half, 256 give 0.
    rows = [(float(a), float(a + o), float(o)) for a, o in zip((0, 0, 16, 16), off)]
    scored = spark.createDataFrame(rows, "actual_price double, predicted_price double, error double")
    assert {r["metric"]: r["band"] for r in reports.metric_bands(scored).collect()}["r2"] == band


def test_error_positions_do_not_depend_on_the_ranges(spark):
    errors = spark.createDataFrame([(float(i * 7 % 50),) for i in range(300)], "error double")
    few, many = (sorted(map(tuple, reports.error_cdf(errors, range_values=n).collect())) for n in (1_000_000, 3))
    assert few == many and [r[1] for r in few] == sorted(float(i * 7 % 50) for i in range(300))
