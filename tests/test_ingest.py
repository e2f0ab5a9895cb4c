import json
from datetime import datetime

import pytest

from pricelens import schemas
from pricelens.operators import ingest

T0 = datetime(2026, 1, 1)


def item(k, price="100.00", **extra):
    # Made-up search result items.
    it = {"itemId": f"v1|{k}|0", "title": f"iPhone {k}", "price": {"value": price, "currency": "GBP"}}
    it.update(extra)
    return it


def body(items, limit=2):
    return json.dumps({"limit": limit, "itemSummaries": items})


def pages_df(spark, pages):
    rows = [(pid, "s1", kw, page, T0, b) for pid, kw, page, b in pages]
    return spark.createDataFrame(rows, schemas.SEARCH_PAGE)


def flat_ids(spark, pages):
    out = ingest.flatten(ingest.stage(pages_df(spark, pages))).select("keyword", "page_id", "position", "item_id").collect()
    return sorted((r[0], r[1], r[2], r[3]) for r in out)


def test_short_page_stops_after(spark):
    pages = [(1, "k", 0, body([item(1), item(2)])), (2, "k", 1, body([item(3)])), (3, "k", 2, body([item(4), item(5)]))]
    assert [r[3] for r in flat_ids(spark, pages)] == ["v1|1|0", "v1|2|0", "v1|3|0"]


def test_failed_page_stops_before(spark):
    pages = [(1, "k", 0, body([item(1), item(2)])), (2, "k", 1, "{}"), (3, "k", 2, body([item(4), item(5)]))]
    assert len(flat_ids(spark, pages)) == 2


def test_missing_page_and_repeat_landing(spark):
    pages = [
        (5, "k", 0, body([item(1), item(2)])),
        (4, "k", 0, body([item(1), item(2)])),
        (6, "k", 1, body([item(3), item(4)])),
        (7, "k", 3, body([item(7), item(8)])),
        (8, "j", 0, None),
        (9, "m", 0, "not json"),
        (10, "n", 0, body([])),
    ]
    got = flat_ids(spark, pages)
    assert {r[1] for r in got} == {4, 6}
    log = {r["keyword"]: r for r in ingest.stop_table(ingest.decisions_of(ingest.stage(pages_df(spark, pages)))).collect()}
    assert log["k"]["stop"] == "missing" and log["k"]["pages_taken"] == 2 and log["k"]["pages_landed"] == 3
    assert log["j"]["stop"] == "failed" and log["m"]["stop"] == "failed" and log["n"]["stop"] == "empty"


def test_page_199_is_the_last(spark):
    pages = [(p + 1, "k", p, body([item(p)], limit=1)) for p in range(201)]
    got = flat_ids(spark, pages)
    assert len(got) == 200
    stops = ingest.stop_table(ingest.decisions_of(ingest.stage(pages_df(spark, pages)))).first()
    assert stops["stop"] == "max_pages"


def test_normalize_prices_and_currency(spark):
    items = [
        {"itemId": "bid", "currentBidPrice": {"value": "80.00", "currency": "EUR"}},
        {"itemId": "novalue", "price": {}, "currentBidPrice": {"value": "80.00", "currency": "EUR"}},
        {"itemId": "exponent", "price": {"value": " 1.5e2\n"}},
        {"itemId": "point", "price": {"value": "."}},
        {"itemId": "comma", "price": {"value": "1,234.56", "currency": "USD"}},
        {"itemId": "nulls", "price": None, "seller": None, "itemLocation": None, "shippingOptions": [{"a": 1}]},
        {"itemId": "ok", "price": {"value": "12.5"}, "seller": {"username": "u", "feedbackScore": 7}},
    ]
    df = pages_df(spark, [(1, "k", 0, body(items, limit=200))])
    rows = {r["item_id"]: r for r in ingest.normalize(ingest.stage(df)).collect()}
    assert (rows["bid"]["price"], rows["bid"]["currency"]) == (80.0, "USD")
    assert rows["novalue"]["price"] == 0.0
    assert "comma" not in rows and "point" not in rows
    assert rows["exponent"]["price"] == 150.0
    assert rows["nulls"]["price"] is None and rows["nulls"]["seller_username"] is None
    assert json.loads(rows["nulls"]["shipping_options"]) == [{"a": 1}]
    assert (rows["ok"]["price"], rows["ok"]["currency"], rows["ok"]["seller_feedback_score"]) == (12.5, "USD", 7)
    kept = {r["item_id"] for r in ingest.priced(ingest.normalize(ingest.stage(df))).collect()}
    assert kept == {"bid", "ok", "exponent"}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_taken_items_equal_a_python_walk(spark, data_dir, sf):
    pages = spark.read.parquet(f"{data_dir}/{sf}/search_pages.parquet").collect()
    groups = {}
    for p in sorted(pages, key=lambda r: r["page_id"]):
        groups.setdefault((p["snapshot"], p["keyword"]), {}).setdefault(p["page"], p)
    expected = set()
    for grp in groups.values():
        page = 0
        while page in grp and page <= 199:
            p = grp[page]
            try:
                b = json.loads(p["body"]) if p["body"] is not None else None
            except ValueError:
                b = None
            items = b.get("itemSummaries") if isinstance(b, dict) else None
            if not items:
                break
            expected.update((p["page_id"], i) for i in range(len(items)))
            if len(items) < (b.get("limit") if isinstance(b.get("limit"), int) else 200):
                break
            page += 1
    staged = ingest.stage(spark.read.parquet(f"{data_dir}/{sf}/search_pages.parquet"))
    got = ingest.flatten(staged).select("page_id", "position").collect()
    assert {(r[0], r[1]) for r in got} == expected
