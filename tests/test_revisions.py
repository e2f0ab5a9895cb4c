"""Streams that correct themselves, on listings made up for the tests."""

import random
from datetime import datetime, timedelta

from pricelens import schemas
from pricelens.session import run_dir
from pricelens.streaming import seller_sessions, stale_listings

START = datetime(2024, 1, 1)
HOUR = timedelta(hours=1)


def _land(spark, rows, folder):
    """One file of listings; each row is item, seller, price and time of fetch."""
    columns = {"item_id": 0, "seller_username": 1, "price": 2, "fetched_at": 3}
    full = [tuple("iPhone 12" if c == "title" else r[columns[c]] if c in columns else None for c in schemas.RAW_COLUMNS) for r in rows]
    spark.createDataFrame(full, schemas.RAW_LISTING).coalesce(1).write.mode("append").parquet(folder)


def _stale(rows):
    """The same rule over all rows at once."""
    newest, found = max(r[3] for r in rows), set()
    for item in {r[0] for r in rows}:
        times = sorted({r[3] for r in rows if r[0] == item})
        for at, again in zip(times, [*times[1:], None], strict=True):
            if (again or newest) > at + 168 * HOUR:
                found.add((item, at, at + 168 * HOUR, again))
    return found


def _sessions(rows):
    found = set()
    for seller in {r[1] for r in rows if r[1]}:
        own = [r for r in rows if r[1] == seller]
        seen = sorted(min((r[3], r[2]) for r in own if r[0] == item) for item in {r[0] for r in own})
        runs = []
        for at, price in seen:
            if runs and at - runs[-1][-1][0] <= 24 * HOUR:
                runs[-1].append((at, price))
            else:
                runs.append([(at, price)])
        found |= {(seller, run[0][0], run[-1][0], len(run), min(p for _, p in run)) for run in runs}
    return found


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_streams_equal_the_rule_over_all_rows_after_every_landing(spark):
    rng = random.Random(5)
    hours = [0, 1, 23, 24, 25, 48, 167, 168, 169, 336, 337, 500, 700]
    rows = [
        (f"i{rng.randrange(6)}", rng.choice(["a", "b", None]), float(rng.randrange(60, 90)), START + rng.choice(hours) * HOUR)
        for _ in range(60)
    ]
    work = run_dir(spark, "test-revisions")
    landed = []
    for part in (rows[:5], rows[5:20], rows[5:25], rows[25:]):  # the third one repeats rows
        _land(spark, part, f"{work}/source")
        landed += part
        alerts = stale_listings.run_to_end(spark, f"{work}/source", f"{work}/stale")
        sessions = seller_sessions.run_to_end(spark, f"{work}/source", f"{work}/sessions")
        assert alerts.count() == len(_stale(landed)) and _rows(alerts) == _stale(landed)
        assert sessions.count() == len(_sessions(landed)) and _rows(sessions) == _sessions(landed)


def test_an_alert_comes_without_further_rows_and_goes_when_a_late_one_fills_the_gap(spark):
    work = run_dir(spark, "test-stale")
    landings = [
        ([("quiet", "a", 100.0, START)], 0),
        ([("other", "a", 100.0, START + 168 * HOUR)], 0),
        ([("other", "a", 100.0, START + 169 * HOUR)], 1),
        ([("quiet", "a", 100.0, START + 24 * HOUR)], 0),
    ]
    for rows, alerts in landings:
        _land(spark, rows, f"{work}/source")
        assert stale_listings.run_to_end(spark, f"{work}/source", f"{work}/stale").count() == alerts
