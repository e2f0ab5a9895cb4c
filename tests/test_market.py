"""Market jobs on small listings made up for the tests."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.functions.times import utc_day, utc_week
from pricelens.operators import history, regression
from pricelens.operators.advice import price_advice
from pricelens.operators.cleaning import accessory_exclude, phone_include, price_range_filter
from pricelens.operators.features import SPEC_COLUMNS, ListingFeatures, with_title_specs
from pricelens.plans import market_jobs, pipeline, stream_jobs
from pricelens.session import run_dir
from pricelens.sources import model_store
from pricelens.streaming import price_alerts, price_scoring

MONDAY = datetime(2026, 3, 2)


def listings(spark, rows):
    """Raw listings from dicts; whatever a row doesn't name is null."""
    names = schemas.RAW_LISTING.fieldNames()
    base = {"snapshot": "20260302_000000", "title": "Apple iPhone 128GB"}
    return spark.createDataFrame([tuple((base | r).get(n) for n in names) for r in rows], schemas.RAW_LISTING)


def at(days, **values):
    return {"fetched_at": MONDAY + timedelta(days=days), **values}


def test_a_value_that_returns_starts_a_new_version(spark):
    rows = [
        at(0, item_id="a", price=100.0),
        at(1, item_id="a", price=100.0),
        at(1, item_id="a", price=100.0),
        at(2, item_id="a", price=90.0),
        at(2, item_id="a", price=None),
        at(3, item_id="a", price=None),
        at(4, item_id="a", price=float("nan")),
        at(5, item_id="a", price=90.0),
    ]
    found = history.listing_versions(listings(spark, rows)).orderBy("version")
    got = [(r["version"], r["price"], (r["valid_from"] - MONDAY).days, r["fetches"]) for r in found.collect()]
    assert got == [(1, 100.0, 0, 2), (2, 90.0, 2, 1), (3, None, 3, 2), (4, 90.0, 5, 1)]


def test_items_of_one_week_do_not_move_the_index(spark):
    rows = [
        at(0, item_id="a", price=100.0),
        at(7, item_id="a", price=120.0),
        at(8, item_id="a", price=110.0),
        at(8, item_id="new", price=4000.0),
        at(21, item_id="a", price=55.0),
        at(14, item_id="other", price=500.0),
    ]
    found = history.brand_price_index(listings(spark, rows)).orderBy("week").collect()
    assert [(r["items"], r["matched"]) for r in found] == [(1, 0), (2, 1), (1, 0), (1, 0)]
    assert [r["index"] for r in found] == pytest.approx([100.0, 110.0, 110.0, 110.0])
    assert found[0]["change"] is None


def test_week_starts_on_monday_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT explode(array(timestamp'2026-03-01 23:59:59.999999Z', timestamp'2026-03-02 00:00:00Z')) AS t")
        assert [str(r[0]) for r in times.select(utc_week("t")).collect()] == ["2026-02-23", "2026-03-02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_own_prices_never_change_the_advice(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        seller = None if i % 11 == 0 else f"s{int(rng.integers(0, 6)) if i % 3 else 0}"
        rows.append((f"i{i}", float(rng.integers(60, 90)), seller, "Apple" if i % 4 else None, 128 if i % 5 else None, None))
    table = spark.createDataFrame(rows, "item_id string, price double, seller_username string, brand string, storage_gb int, condition string")
    got = {r["item_id"]: r[2:] for r in price_advice(table).collect()}
    assert len(got) == len(rows)
    for item, _, seller, brand, storage, _ in rows:
        others = [r[1] for r in rows if r[3:5] == (brand, storage) and r[0] != item and (seller is None or r[2] != seller)]
        assert got[item] == pytest.approx((len(others), *np.quantile(others, [0.25, 0.5, 0.75])))


def test_advice_without_comparables_is_null(spark):
    table = spark.createDataFrame(
        [("a", 100.0, "s", "Apple", 64, "New"), ("b", 90.0, "s", "Apple", 64, "New")],
        "item_id string, price double, seller_username string, brand string, storage_gb int, condition string",
    )
    assert {tuple(r)[2:] for r in price_advice(table).collect()} == {(0, None, None, None)}


def test_backtest_models_see_only_earlier_days(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [
        at(i % 3, item_id=f"i{i}", price=float(rng.integers(100, 900)), title=f"Apple iPhone {64 << i % 3}GB", condition="New" if i % 2 else None)
        for i in range(60)
    ]
    later = [r | {"price": r["price"] * 3} if r["fetched_at"].day == 4 else r for r in rows]
    results = []
    for name, table in (("one", rows), ("two", later)):
        listings(spark, table).write.parquet(f"{tmp_path}/{name}/raw_listings.parquet")
        results.append(market_jobs.daily_backtest(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}/models").collect())
    first, second = results
    assert [(str(r["day"]), r["n_train"], r["n_test"]) for r in first] == [("2026-03-03", 20, 20), ("2026-03-04", 40, 20)]
    assert first[0] == second[0]
    weights = [model_store.load_weights(spark, f"{tmp_path}/{name}/models/2026-03-04/weights") for name in ("one", "two")]
    assert weights[0] == pytest.approx(weights[1])
    assert first[1]["mean_residual"] > second[1]["mean_residual"]


def test_backtest_equals_training_each_day_anew_without_doing_so(spark, tmp_path):
    # Made-up listings: specs, brands and conditions come and go, and some features are constant at first.
    rng = np.random.default_rng(4)
    titles = ["Apple iPhone {}GB", "Samsung Galaxy phone", "Apple iPhone {}GB 8GB RAM", "Google Pixel phone {}GB 48MP", "Xiaomi phone 6.1\" {}GB"]

    def rows(days):
        return [
            at(day, item_id=f"i{i}", price=float(rng.integers(100, 900)), title=titles[rng.integers(0, min(day + 1, 5))].format(64 << int(rng.integers(0, 3))),
               condition=[None, "New", "Used", f"Grade {day % 3}"][rng.integers(0, 4)])
            for day in range(days) for i in range(30)
        ]

    jobs = []
    for days in (3, 9):
        folder = f"{tmp_path}/{days}"
        listings(spark, rows(days)).write.parquet(f"{folder}/raw_listings.parquet")
        spark.sparkContext.setJobGroup(folder, "backtest")
        got = market_jobs.daily_backtest(spark, folder, f"{folder}/models").orderBy("day").collect()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder)))
        spark.sparkContext.setJobGroup("", "")
    assert jobs[1] - jobs[0] <= 3 * (9 - 3)  # only what saves a day's model

    table = with_title_specs(spark.read.parquet(f"{folder}/raw_listings.parquet").withColumn("day", utc_day("fetched_at"))).cache()
    for r in got[::3]:
        earlier, today = table.where(F.col("day") < F.lit(r["day"])), table.where(F.col("day") == F.lit(r["day"]))
        state = ListingFeatures.fit(earlier, median_fallback=dict.fromkeys(SPEC_COLUMNS, 0.0))
        state.stds = [s if s > 1e-9 else 0.0 for s in state.stds]  # a constant's deviation may be a rounding error
        weights, _ = regression.gradient_descent(regression.moments(state.transform(earlier), state.width)[None])
        want = regression.score(state.transform(today), weights).agg(*regression.metric_aggs()).first()
        assert (r["n_train"], r["n_test"]) == (earlier.count(), want["n"])
        assert (r["rmse"], r["mae"], r["r2"]) == pytest.approx((want["rmse"], want["mae"], want["r2"]))
        saved = model_store.load_feature_state(spark, f"{folder}/models/{r['day']}/features")
        assert (saved.medians, saved.labels) == (state.medians, state.labels)
        assert saved.means == pytest.approx(state.means) and saved.stds == pytest.approx(state.stds)
        assert model_store.load_weights(spark, f"{folder}/models/{r['day']}/weights") == pytest.approx(list(weights))
    assert len(got) == 8


def expected_drops(rows):
    prices = {}
    for r in rows:
        seen = prices.setdefault(r["item_id"], {})
        seen[r["fetched_at"]] = min(r["price"], seen.get(r["fetched_at"], r["price"]))
    drops = set()
    for item, seen in prices.items():
        times = sorted(seen)
        drops |= {(item, b, seen[b], a, seen[a]) for a, b in zip(times, times[1:]) if seen[b] <= 0.9 * seen[a]}
    return drops


def test_late_rows_correct_price_alerts(spark):
    work = run_dir(spark, "test-price-alerts")
    first = [at(0, item_id="a", price=200.0), at(4, item_id="a", price=170.0), at(0, item_id="b", price=100.0)]
    late = [at(2, item_id="a", price=171.0), at(1, item_id="b", price=80.0), at(4, item_id="a", price=170.0)]
    withdrawn = [at(1, item_id="b", price=70.0), at(0.5, item_id="b", price=75.0), at(0.7, item_id="c", price=75.0)]
    seen = []
    for part in (first, late, withdrawn):
        listings(spark, part).write.mode("append").parquet(f"{work}/src")
        seen += part
        found = price_alerts.run_to_end(spark, f"{work}/src", f"{work}/state", f"{work}/out", max_files=1)
        assert {tuple(r)[:5] for r in found.collect()} == expected_drops(seen)


def test_price_alerts_hold_no_history_in_memory(spark):
    work = run_dir(spark, "test-price-memory")
    listings(spark, [at(0, item_id="a", price=200.0), at(4, item_id="a", price=170.0)]).write.parquet(f"{work}/src")
    query = price_alerts.start(spark, f"{work}/src", f"{work}/state", f"{work}/out")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    assert [r["drop_percent"] for r in price_alerts.current_alerts(spark, f"{work}/out").collect()] == [15.0]


def test_price_alerts_of_a_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    raw = spark.read.parquet(f"{folder}/raw_listings.parquet")
    kept = price_range_filter(phone_include(accessory_exclude(raw)))
    rows = [r.asDict() for r in kept.select("item_id", "fetched_at", "price").collect()]
    found = stream_jobs.streamed_price_drops(spark, folder).collect()
    assert {tuple(r)[:5] for r in found} == expected_drops(rows)
    assert found


def test_streamed_scores_equal_the_model_in_batch(spark, data_dir):
    folder, work = f"{data_dir}/sf0.001", run_dir(spark, "test-scoring")
    raw = spark.read.parquet(f"{folder}/raw_listings.parquet").select(*schemas.RAW_COLUMNS)
    stream_jobs.save_price_model(spark, raw, f"{work}/model")
    prepared = pipeline.preprocess(raw)
    assert model_store.load_feature_state(spark, f"{work}/model/features").slots == prepared.features.slots

    pages = spark.read.parquet(f"{folder}/search_pages.parquet")
    pages.orderBy(F.xxhash64("page_id")).repartition(3).write.parquet(f"{work}/src")
    for _ in range(2):  # a restart finds nothing new
        got = price_scoring.run_to_end(spark, f"{work}/src", f"{work}/model", f"{work}/checkpoint", f"{work}/out", max_files=1)
    weights = model_store.load_weights(spark, f"{work}/model/weights")
    want = price_scoring.scored_items(pages, prepared.features, weights)
    assert got.count() == want.count() > 0
    both = got.join(want.withColumnRenamed("predicted_price", "expected"), ["page_id", "position"])
    assert both.where(F.abs(F.col("predicted_price") - F.col("expected")) < 1e-6).count() == want.count()


def test_later_snapshots_never_change_the_drift_report(spark, tmp_path, caplog):
    # Made-up snapshots: the third one has only phones that weren't on offer before.
    def snapshot(label, titles):
        return [at(0, snapshot=label, item_id=f"{label}-{i}", title=t, price=300.0 + i) for i, t in enumerate(titles)]

    rows = snapshot("1", ["iPhone 64GB", "Galaxy phone"] * 10) + snapshot("2", ["iPhone 64GB", "Galaxy phone"] * 10)
    listings(spark, rows).write.parquet(f"{tmp_path}/two/raw_listings.parquet")
    listings(spark, rows + snapshot("3", ["Pixel phone 1TB"] * 20)).write.parquet(f"{tmp_path}/three/raw_listings.parquet")
    two = market_jobs.snapshot_drift(spark, f"{tmp_path}/two").collect()
    assert {r["feature"] for r in two} == {"brand", "condition", "storage_gb", "ram_gb", "price"}
    assert not any(r["drifted"] for r in two) and not caplog.records
    three = market_jobs.snapshot_drift(spark, f"{tmp_path}/three").collect()
    assert sorted(r for r in three if r["snapshot"] == "2") == sorted(two)
    assert {r["feature"] for r in three if r["drifted"]} == {"brand", "storage_gb"}
    assert len(caplog.records) == 2


def test_a_word_that_every_title_has_makes_no_difference(spark, tmp_path):
    rows = [
        at(0, item_id="a", title="Apple iPhone Gold", price=200.0),
        at(0, item_id="b", title="iphone APPLE apple", price=800.0),
        at(0, item_id="c", title="Apple iPhone 64GB Gold", price=900.0),  # nothing to compare it with
    ]
    listings(spark, rows).write.parquet(f"{tmp_path}/raw_listings.parquet")
    got = {r["word"]: (r["listings"], round(r["price_ratio"], 9)) for r in market_jobs.title_word_prices(spark, str(tmp_path)).collect()}
    assert got == {"apple": (3, 1.0), "iphone": (3, 1.0), "gold": (2, round(0.5**0.5, 9)), "64gb": (1, 1.0)}
