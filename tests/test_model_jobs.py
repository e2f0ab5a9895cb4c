"""Model jobs compared with a NumPy model built from the listing columns alone."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from pricelens.operators import regression
from pricelens.plans import listing_jobs, model_jobs


def descend(X, y, rate=0.01, steps=50):
    w = np.zeros(X.shape[1])
    for _ in range(steps):
        w = w - rate * X.T @ (X @ w - y) / len(y)
    return w


def figures(actual, predicted):
    e = predicted - actual
    return np.sqrt(np.mean(e**2)), np.mean(np.abs(e)), 1 - np.sum(e**2) / np.sum((actual - actual.mean()) ** 2)


def one_hot(values):
    counts = Counter(v for v in values if v is not None)
    labels = sorted(counts, key=lambda label: (-counts[label], label))
    return labels, np.array([[float(v == label) for label in labels] for v in values])


class Expected:
    def __init__(self, rows):
        self.rows = sorted(rows, key=lambda r: r["item_id"])
        self.ids = [r["item_id"] for r in self.rows]
        self.price = np.array([r["price"] for r in self.rows])
        storage, ram, camera, screen = (
            np.array([r[c] for r in self.rows]) for c in ("storage_gb", "ram_gb", "camera_mp", "screen_inches")
        )
        scores = [
            next((s for word, s in (("New", 1.0), ("Refurbished", 0.7), ("Used", 0.5)) if word in (r["condition"] or "")), 0.3)
            for r in self.rows
        ]
        per_gb = np.divide(self.price, storage, out=np.zeros_like(self.price), where=storage > 0)
        brands, brand_slots = one_hot([r["brand"] for r in self.rows])
        conditions, condition_slots = one_hot([r["condition"] for r in self.rows])
        numbers = np.column_stack([storage, ram, camera, screen, per_gb, camera / 100, scores])
        self.raw = np.hstack([numbers, brand_slots, condition_slots])
        spread = self.raw.std(axis=0, ddof=1)
        self.scaled = np.where(spread > 0, (self.raw - self.raw.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
        self.slots = [
            "storage_gb", "ram_gb", "camera_mp", "screen_inches", "price_per_gb", "camera_score", "condition_score",
            *[f"brand={b}" for b in brands], *[f"condition={c}" for c in conditions],
        ]
        self.X = np.hstack([np.ones((len(self.rows), 1)), self.scaled])
        self.train = np.array([int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2**32 < 0.8 for i in self.ids])
        self.weights = descend(self.X[self.train], self.price[self.train])
        self.predicted = self.X @ self.weights
        self.test = np.flatnonzero(~self.train)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def expected(spark, folder):
    return Expected(listing_jobs.processed_listings(spark, folder).collect())


def by_id(df, column):
    return np.array([r[column] for r in sorted(df.collect(), key=lambda r: r["item_id"])])


def test_vectors_and_scaling(spark, folder, expected):
    assert by_id(listing_jobs.assembled_features(spark, folder), "features_raw") == pytest.approx(expected.raw)
    assert by_id(listing_jobs.scaled_features(spark, folder), "features") == pytest.approx(expected.scaled, abs=1e-9)


def test_prediction_errors_and_samples(spark, folder, expected):
    e = (expected.predicted - expected.price)[expected.test]
    errors = model_jobs.test_errors(spark, folder)
    assert by_id(errors, "squared_error") == pytest.approx(e**2)
    assert by_id(errors, "error_percent") == pytest.approx(100 * np.abs(e) / expected.price[expected.test])
    sample = model_jobs.first_predictions(spark, folder, 7).orderBy("rank").collect()
    assert [r["item_id"] for r in sample] == [expected.ids[i] for i in expected.test[:7]]


def test_errors_by_band_and_group(spark, folder, expected):
    price, error = expected.price[expected.test], (expected.predicted - expected.price)[expected.test]
    bands = {r["band"]: (r["n"], r["mae"]) for r in model_jobs.price_band_errors(spark, folder).collect()}
    edges = {"$50-200": (50, 200), "$200-400": (200, 400), "$400-600": (400, 600), "$600-1000": (600, 1000), "$1000+": (1000, np.inf)}
    assert bands.keys() == edges.keys()
    for band, (low, high) in edges.items():
        inside = np.abs(error[(price >= low) & (price < high)])
        assert bands[band] == pytest.approx((len(inside), inside.mean())) if len(inside) else bands[band] == (0, None)
    groups = {}
    for i, e in zip(expected.test, error, strict=True):
        groups.setdefault((expected.rows[i]["brand"], expected.rows[i]["condition"]), []).append(e)
    found = {(r["brand"], r["condition"]): r[2:] for r in model_jobs.brand_condition_errors(spark, folder).collect()}
    assert found.keys() == groups.keys()
    for key, e in groups.items():
        assert found[key] == pytest.approx((len(e), np.abs(e).mean(), np.sqrt(np.mean(np.square(e))), np.mean(e)))


def test_fit_line_and_summary(spark, folder, expected):
    actual, predicted = expected.price[expected.test], expected.predicted[expected.test]
    rmse, mae, r2 = figures(actual, predicted)
    slope, intercept = np.polyfit(actual, predicted, 1)
    both = np.concatenate([actual, predicted])
    line = model_jobs.fit_line(spark, folder).first()
    assert tuple(line) == pytest.approx((slope, intercept, both.min(), both.max(), rmse, mae, len(actual)))
    n, k = len(expected.ids), len(actual)
    run = model_jobs.training_summary(spark, folder).first()
    shares = (100 * (n - k) / n, 100 * k / n)
    assert tuple(run) == pytest.approx((rmse, mae, r2, n, n - k, k, *shares, len(expected.slots), 50))


def test_largest_weights_are_named(spark, folder, expected):
    size = np.round(np.abs(expected.weights[1:]), 9)
    order = sorted(range(len(size)), key=lambda i: (-size[i], i))[:15]
    found = model_jobs.largest_weights(spark, folder).orderBy("rank").collect()
    assert [r["abs_weight"] for r in found] == pytest.approx([size[i] for i in order], abs=1e-6)
    named = dict(zip(expected.slots, expected.weights[1:], strict=True))
    assert all(r["weight"] == pytest.approx(named[r["feature"]]) for r in found)


def test_rates_and_folds(spark, folder, expected):
    X, y, train = expected.X, expected.price, expected.train
    for r in model_jobs.rate_sweep(spark, folder).collect():
        w = descend(X[train], y[train], r["rate"])
        assert r["test_rmse"] == pytest.approx(figures(y[~train], X[~train] @ w)[0], rel=1e-6)
    fold = np.array([int(5 * int(hashlib.md5(f"cv:{i}".encode()).hexdigest()[:8], 16) / 2**32) for i in expected.ids])
    folds = model_jobs.cross_validation(spark, folder).collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3, 4]
    for r in folds:
        fit, valid = train & (fold != r["fold"]), train & (fold == r["fold"])
        w = descend(X[fit], y[fit])
        assert tuple(r)[1:] == pytest.approx((fit.sum(), valid.sum(), *figures(y[valid], X[valid] @ w)), rel=1e-6)


def test_mispriced_listings(spark, folder, expected):
    residual = expected.price - expected.predicted
    far = np.abs(residual) > 3 * residual.std()
    found = {r["item_id"]: r["z"] for r in model_jobs.mispriced(spark, folder).collect()}
    assert found == pytest.approx({expected.ids[i]: residual[i] / residual.std() for i in np.flatnonzero(far)})
    assert found


def test_approximate_quantiles_are_within_one_percent_of_rank(spark, folder, expected):
    for r in listing_jobs.brand_price_quartiles(spark, folder).collect():
        prices = np.sort([p["price"] for p in expected.rows if p["brand"] == r["brand"]])
        assert r["n"] == len(prices)
        for share, value in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            low, high = np.searchsorted(prices, value), np.searchsorted(prices, value, "right")
            assert low - 1 <= share * len(prices) + 0.01 * len(prices) and high + 1 >= share * len(prices) - 0.01 * len(prices)


def test_contributions_add_up_to_the_prediction(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = model_jobs.explained_predictions(spark, folder).collect()
    predicted = {r["item_id"]: r["predicted_price"] for r in model_jobs.all_predictions(spark, folder).where("split = 'test'").collect()}
    by_item = {}
    for r in rows:
        by_item.setdefault(r["item_id"], {})[r["feature"]] = r["contribution"]
    assert len(rows) == 9 * len(predicted) and by_item.keys() == predicted.keys()
    base = {r["base_price"] for r in rows}
    assert len(base) == 1
    for item, parts in by_item.items():
        assert len(parts) == 9 and next(iter(base)) + sum(parts.values()) == pytest.approx(predicted[item])


def test_each_slot_counts_for_its_feature(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0, 3.0])], "item_id string, features array<double>")
    got = regression.contributions(df, [10.0, 1.0, 10.0, 100.0], ["size", "brand=x", "brand=y=z"], ("brand", "condition")).collect()
    assert {r["feature"]: r["contribution"] for r in got} == {"size": 1.0, "brand": 320.0, "condition": 0.0}
    assert {(r["base_price"], r["predicted_price"]) for r in got} == {(10.0, 331.0)}
