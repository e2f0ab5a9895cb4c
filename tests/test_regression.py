import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import regression, reports


def frame(spark, X, y, ids=None):
    ids = ids or [f"i{k}" for k in range(len(y))]
    rows = [(i, [float(v) for v in x], float(t)) for i, x, t in zip(ids, X, y)]
    return spark.createDataFrame(rows, "item_id string, features array<double>, price double")


def textbook_gd(X, y, iterations, rate, penalty=0.0):
    """Row-level full-batch gradient descent, as a plain NumPy loop."""
    Z = np.hstack([np.ones((len(y), 1)), np.asarray(X, float)])
    w = np.zeros(Z.shape[1])
    hist = []
    for _ in range(iterations):
        e = Z @ w - y
        hist.append(np.sqrt(np.mean(e**2)))
        slopes = w.copy()
        slopes[0] = 0
        w = w - rate * ((Z.T @ e) / len(y) + penalty * slopes)
    return w, hist


def test_one_and_fifty_steps(spark):
    df = frame(spark, [[-1.0], [0.0], [1.0]], [100.0, 200.0, 300.0])
    m = regression.moments(df, 1)[None]
    w1, h1 = regression.gradient_descent(m, 1, 0.01)
    assert h1[0] == pytest.approx(216.0247, abs=1e-4)
    assert w1 == pytest.approx([2.0, 0.6667], abs=1e-4)
    w50, _ = regression.gradient_descent(m, 50, 0.01)
    assert w50 == pytest.approx([78.9988, 28.4268], abs=1e-4)


def test_moments_descent_equals_row_loop(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(500, 6))
    y = X @ rng.normal(size=6) * 50 + 300 + rng.normal(size=500) * 20
    df = frame(spark, X, y).repartition(5)
    m = regression.moments(df, 6)[None]
    for penalty in (0.0, 0.1):
        w, hist = regression.gradient_descent(m, 50, 0.05, penalty)
        w_ref, hist_ref = textbook_gd(X, y, 50, 0.05, penalty)
        assert np.allclose(w, w_ref, rtol=1e-10, atol=1e-10)
        assert np.allclose(hist, hist_ref, rtol=1e-10)
    sums = regression.gradient_sums(df, [1.0] * 7).first()
    Z = np.hstack([np.ones((500, 1)), X])
    e = Z @ np.ones(7) - y
    assert np.allclose(sums["grad"], Z.T @ e, rtol=1e-10)
    assert sums["sse"] == pytest.approx(float(e @ e), rel=1e-10) and sums["n"] == 500


def test_least_squares_is_minimum_norm(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=300)
    X = np.column_stack([a, 2 * a, rng.normal(size=300)])
    y = 3 * a + rng.normal(size=300)
    m = regression.moments(frame(spark, X, y), 3)[None]
    w = regression.least_squares(m)
    Z = np.hstack([np.ones((300, 1)), X])
    ref = np.linalg.pinv(Z) @ y
    assert np.allclose(w, ref, rtol=1e-6, atol=1e-8)


def scored_example(spark):
    rows = [("a", 100.0, 150.0), ("b", 200.0, 100.0), ("c", 400.0, 400.0), ("d", 0.0, 500.0)]
    df = spark.createDataFrame(rows, "item_id string, actual_price double, predicted_price double")
    err = F.abs(F.col("predicted_price") - F.col("actual_price"))
    return df.withColumn("error", err).withColumn(
        "error_percent", F.when(F.col("actual_price") > 0, 100 * F.col("error") / F.col("actual_price")).otherwise(0.0)
    )


def test_metrics_example(spark):
    s = scored_example(spark)
    m = regression.regression_metrics(s).first()
    assert m["rmse"] == pytest.approx(256.1738, abs=1e-4)
    assert m["mae"] == 162.5 and m["r2"] == pytest.approx(-2.0) and m["n"] == 4
    assert reports.prediction_summary(s).first()["mape"] == pytest.approx(25.0)
    assert [r["count"] for r in reports.error_buckets(s).collect()] == [1, 1, 1, 0, 0, 1]
    cdf = reports.error_cdf(s).orderBy("position").collect()
    assert [r["cum_percent"] for r in cdf] == [25.0, 50.0, 75.0, 100.0]
    assert [r["error"] for r in cdf if r["is_median"]] == [100.0]


def test_constant_label_r2_is_zero(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0)], "actual_price double, predicted_price double")
    assert regression.regression_metrics(df).first()["r2"] == 0.0
    empty = df.limit(0)
    m = regression.regression_metrics(empty).first()
    assert m["n"] == 0 and m["rmse"] is None and m["r2"] is None
