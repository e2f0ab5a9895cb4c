"""Searches and their pages, on search results made up for the tests."""

import json
from datetime import datetime

from pricelens import schemas
from pricelens.operators import searches

AT = datetime(2024, 1, 1)


def _body(items, **about):
    return json.dumps(about | {"itemSummaries": [{"itemId": f"v1|{i}|0"} for i in range(items)]})


def test_pages_to_refetch(spark):
    pages = [
        # 25 items on pages of 10: page 1 failed, page 2 never landed.
        ("s", "gaps", 0, _body(10, total=25, limit=10)),
        ("s", "gaps", 1, None),
        # A page that failed and then landed well isn't asked for again.
        ("s", "mended", 0, "{}"),
        ("s", "mended", 0, _body(3, total=3, limit=10)),
        # An unusable limit counts as 200; without a total the last landed page ends the search.
        ("s", "untold", 1, _body(3, limit=0)),
        ("s", "untold", 3, "broken"),
        # Nothing but an empty page, or a failed one.
        ("s", "empty", 0, _body(0, total=0, limit=10)),
        ("s", "failed", 4, None),
        # A search never has more than 200 pages.
        ("s", "long", 0, _body(1, total=10**12, limit=1)),
    ]
    rows = [(i, s, k, p, AT, body) for i, (s, k, p, body) in enumerate(pages)]
    got = [tuple(r)[1:] for r in searches.pages_to_refetch(spark.createDataFrame(rows, schemas.SEARCH_PAGE)).collect()]
    assert sorted(r for r in got if r[0] != "long") == [
        ("failed", 0, 0, 200, "missing"),
        ("gaps", 1, 10, 10, "failed"),
        ("gaps", 2, 20, 10, "missing"),
        ("untold", 0, 0, 200, "missing"),
        ("untold", 2, 400, 200, "missing"),
        ("untold", 3, 600, 200, "failed"),
    ]
    assert sorted(r[1] for r in got if r[0] == "long") == list(range(1, 200))


def test_keywords_that_share_items(spark):
    found = {"a": [1, 2, 3, 3], "b": [2, 3, 4, 5], "c": [9], "B": [1, 2, 3], "none": [None]}
    rows = [(k, i and str(i)) for k, items in found.items() for i in items]
    got = {tuple(r) for r in searches.keyword_overlap(spark.createDataFrame(rows, "keyword string, item_id string")).collect()}
    assert got == {
        ("a", "b", 3, 4, 2, 200 / 3), ("a", "c", 3, 1, 0, 0.0), ("b", "c", 4, 1, 0, 0.0),
        ("B", "a", 3, 3, 3, 100.0), ("B", "b", 3, 4, 2, 200 / 3), ("B", "c", 3, 1, 0, 0.0),
    }
