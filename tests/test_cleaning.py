from datetime import datetime, timedelta

from pricelens import schemas
from pricelens.operators import cleaning

T0 = datetime(2026, 1, 1)


def raw_rows(spark, rows):
    full = []
    for item_id, title, price, minutes in rows:
        full.append(
            (item_id, title, price, "USD", "Used", "3000", "Phones", "US", "s", 1, None, None, None, T0 + timedelta(minutes=minutes), "20260101_000000")
        )
    return spark.createDataFrame(full, schemas.RAW_LISTING)


def test_dedup_keeps_latest_fetch_and_is_idempotent(spark):
    # Made-up fetches: item a three times (latest at minute 9), b twice with a tie.
    df = raw_rows(
        spark,
        [("a", "iPhone 1", 100.0, 1), ("a", "iPhone 2", 200.0, 9), ("a", "iPhone 3", 300.0, 5), ("b", "x", 1.0, 2), ("b", "y", 2.0, 2), (" a", "z", 3.0, 0)],
    )
    once = cleaning.listing_dedup(df)
    got = {r["item_id"]: (r["title"], r["price"]) for r in once.collect()}
    assert got["a"] == ("iPhone 2", 200.0)
    assert got["b"] in {("x", 1.0), ("y", 2.0)}
    assert got[" a"] == ("z", 3.0)
    twice = cleaning.listing_dedup(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    shuffled = cleaning.listing_dedup(df.repartition(5))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, once.collect()))


def test_narrow_dedup_picks_the_same_values(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/raw_listings.parquet")
    full = cleaning.listing_dedup(raw).select("item_id", "title", "price", "condition")
    narrow = cleaning.listing_dedup(raw, ["item_id", "title", "price", "condition"])
    assert sorted(map(tuple, full.collect()), key=repr) == sorted(map(tuple, narrow.collect()), key=repr)


def test_price_bounds(spark):
    df = raw_rows(spark, [(str(i), "iPhone", p, 0) for i, p in enumerate([None, 49.99, 50.0, 5000.0, 5000.01, float("nan")])])
    assert sorted(r["price"] for r in cleaning.price_range_filter(df).collect()) == [50.0, 5000.0]


def test_priced_filter_keeps_negatives(spark):
    df = raw_rows(spark, [(str(i), "iPhone", p, 0) for i, p in enumerate([None, 0.0, -0.0, -5.0, 3.0, float("nan")])])
    assert sorted(r["price"] for r in cleaning.priced_filter(df).collect()) == [-5.0, 3.0]


def test_validation_rules_in_order(spark):
    # Made-up rows, each breaking one rule (or none).
    rows = [
        ("v1|123|0", "iPhone", 10.0, "3000"),
        ("v1|123|0 ", "iPhone", 10.0, "3000"),
        ("123", None, None, "9"),
        ("v1|1|2", "iPhone", 0.0, "3000"),
        ("v1|1|2", " \t", 5.0, "3000"),
        ("v1|1|2", "iPhone", 5.0, "9999"),
        ("v1|1|2", "iPhone", -5.0, None),
    ]
    full = [
        (i, t, p, "USD", "Used", c, None, None, None, None, None, None, None, T0, "s") for i, t, p, c in rows
    ]
    df = spark.createDataFrame(full, schemas.RAW_LISTING)
    codes = spark.createDataFrame([("3000", "Used")], "condition_id string, condition string")
    out = cleaning.validate_raw_listings(df, codes).collect()
    reasons = [r["reason"] for r in out]
    assert sorted(reasons, key=str) == sorted(
        [None, "bad_item_id", "bad_item_id", "no_price", "no_title", "unknown_condition", None], key=str
    )
    assert all(r["valid"] == (r["reason"] is None) for r in out)
