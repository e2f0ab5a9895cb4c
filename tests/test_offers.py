"""Relistings and price ranges on listings made up for the tests."""

import random
import re
import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pricelens.operators import price_ranges, relisting
from pricelens.operators.features import with_title_specs

START = datetime(2024, 1, 1)
OFFERS = "item_id string, seller_username string, title string, price double, first_fetch timestamp, last_fetch timestamp"


def _want(rows):
    words = {r[0]: set(re.findall(r"[^\W_]+", r[2].lower())) for r in rows}
    want = set()
    for b in rows:
        earlier = []
        for a in rows:
            common = len(words[a[0]] & words[b[0]])
            either = len(words[a[0]] | words[b[0]])
            if a[1] is not None and a[1] == b[1] and a[5] < b[4] and common and 100 * common >= 85 * either:
                earlier.append((-common / either, START - a[5], a[0], a[3]))
        if earlier:
            similarity, _, original, price = min(earlier)
            want.add((b[0], original, round(-similarity, 9), b[3] - price))
    return want


def test_relistings_match_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        title = [*"iphone unlocked phone with box and charger in good order from shop".split(), str(rng.randint(11, 13)), rng.choice(["64GB", "128gb"])]
        rng.shuffle(title)
        first = START + timedelta(hours=rng.randint(0, 60))
        rows.append((f"i{i}", rng.choice(["a", "a", "a", "b", "A", None]), " ".join(title[: rng.randint(11, 14)]), float(rng.randint(50, 60)), first, first + timedelta(hours=rng.randint(0, 9))))
    got = relisting.relisted(spark.createDataFrame(rows, OFFERS)).collect()
    assert {(r["item_id"], r["original_item_id"], round(r["similarity"], 9), r["price_change"]) for r in got} == _want(rows)
    assert len(got) == len({r["item_id"] for r in got}) > 100


def test_long_titles_that_lack_several_words_are_relistings(spark):
    rng = random.Random(5)
    rows = []
    for i in range(240):
        words = [f"word{n}" for n in range(24)]
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"other{rng.randint(0, 2)}"
        first = START + timedelta(hours=rng.randint(0, 60))
        rows.append((f"i{i}", "a", " ".join(words[: rng.randint(15, 24)]), 60.0, first, first + timedelta(hours=rng.randint(0, 9))))
    got = relisting.relisted(spark.createDataFrame(rows, OFFERS)).collect()
    assert {(r["item_id"], r["original_item_id"], round(r["similarity"], 9), r["price_change"]) for r in got} == _want(rows)


def test_similar_titles_of_one_seller_are_never_paired(spark):
    # Each title differs from all others in one word: pairs would be 450 million.
    number = F.col("id").cast("string")
    titles = F.concat(F.lit("apple iphone unlocked phone with box and charger in good working order "), F.lit("n"), number)
    times = [F.timestamp_seconds(F.col("id") * 10 + seconds) for seconds in (0, 5)]
    offers = spark.range(30_000).select(number.alias("item_id"), F.lit("a").alias("seller_username"), titles.alias("title"), F.lit(60.0).alias("price"), times[0].alias("first_fetch"), times[1].alias("last_fetch"))
    started = time.monotonic()
    latest = F.col("original_item_id").cast("int") == F.col("item_id").cast("int") - 1
    assert relisting.relisted(offers).filter(latest).count() == 29_999
    assert time.monotonic() - started < 120


def test_only_titles_that_are_alike_in_part_are_searched(spark):
    stock = [(f"i{i}", "a", 60.0, i, i, [f"word{i}x{n}" for n in range(10)], None) for i in range(200)]
    words = [f"word{n}" for n in range(10)]
    alike = [("old", "a", 60.0, 1, 1, words, None), ("new", "a", 60.0, 2, 2, words[1:], None), ("elsewhere", "b", 60.0, 3, 3, words, None)]
    offers = spark.createDataFrame(stock + alike, "item_id string, seller_username string, price double, first long, last long, words array<string>, settled boolean")
    searched = {r["item_id"] for r in relisting._alike_in_part(offers).collect()}
    # A few others have no words at all in one of the parts.
    assert {"old", "new"} <= searched and "elsewhere" not in searched and len(searched) < 30


def test_equal_titles_are_shuffled_once(spark):
    offers = spark.createDataFrame([("i", "a", 60.0, 1, 2, ["phone"])], "item_id string, seller_username string, price double, first long, last long, words array<string>")
    plan = relisting._same_words(offers)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_listings_without_fetch_times_count_as_ended_first(spark):
    title = "apple iphone unlocked phone with box and charger"
    day = [START + timedelta(days=n) for n in range(4)]
    rows = [
        ("undated", "a", title, 70.0, None, None), ("dated", "a", title, 60.0, day[0], day[0]), ("same", "a", title.upper(), 50.0, day[2], day[2]),
        ("similar", "a", f"{title} new", 40.0, day[3], day[3]), ("undated-b", "b", title, 70.0, None, None), ("same-b", "b", title, 60.0, day[0], day[0]),
        ("untitled", "a", None, 60.0, day[3], day[3]), ("wordless", "a", "***", 60.0, day[3], day[3]), ("unsold", None, title, 60.0, day[3], day[3]),
    ]
    got = {r["item_id"]: (r["original_item_id"], r["gap_days"]) for r in relisting.relisted(spark.createDataFrame(rows, OFFERS)).collect()}
    assert got == {"dated": ("undated", None), "same": ("dated", 2.0), "similar": ("undated", None), "same-b": ("undated-b", None)}


def test_price_ranges_cover_unseen_listings_and_ignore_their_prices(spark):
    rng = random.Random(6)

    def listing(i):
        brand, storage = rng.choice(["iPhone 12", "Samsung Galaxy"]), rng.choice([64, 128, 256])
        price = 200 + storage + (200 if brand[0] == "i" else 0) + rng.gauss(0, 40 if brand[0] == "i" else 15)
        return f"i{i}", f"{brand} {storage}GB", float(price), "Used"

    rows = with_title_specs(spark.createDataFrame([listing(i) for i in range(4000)], "item_id string, title string, price double, condition string"))
    unseen = F.substring("item_id", -1, 1).isin("0", "1", "2")
    model = price_ranges.fit_price_ranges(rows.filter(~unseen))
    ranges = price_ranges.price_ranges(rows.filter(unseen), model).collect()
    for brand, width in (("Apple", 132), ("Samsung", 50)):
        mine = [r for r in ranges if r["brand"] == brand]
        assert sum(r["low"] <= r["price"] <= r["high"] for r in mine) / len(mine) > 0.85
        assert sum(r["high"] - r["low"] for r in mine) / len(mine) < 1.2 * width
    changed = price_ranges.price_ranges(rows.filter(unseen).withColumn("price", F.lit(60.0)), model).collect()
    assert {(r["item_id"], r["low"], r["high"]) for r in changed} == {(r["item_id"], r["low"], r["high"]) for r in ranges}
