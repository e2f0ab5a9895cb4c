"""Laws that must hold for any input, checked on generated rows."""

from datetime import datetime, timedelta

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelens import schemas
from pricelens.functions.scores import train_test_label
from pricelens.operators import cleaning, reports
from pricelens.operators.quantiles import exact_quantiles

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
T0 = datetime(2026, 1, 1)

fetches = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", " a", "A"]),
        st.one_of(st.none(), st.sampled_from(["iPhone 1", "Galaxy", "", "case"])),
        st.one_of(st.none(), st.floats(-10, 6000), st.just(float("nan"))),
        st.integers(0, 5),
    ),
    min_size=1,
    max_size=40,
)


def frame(spark, rows):
    full = [
        (i, t, p, "USD", None, None, None, None, None, None, None, None, None, T0 + timedelta(minutes=m), "s")
        for i, t, p, m in rows
    ]
    return spark.createDataFrame(full, schemas.RAW_LISTING)


def _norm(v):
    return "nan" if isinstance(v, float) and v != v else v


def key_rows(df, cols):
    return sorted((tuple(_norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


@SETTINGS
@given(rows=fetches, parts=st.integers(1, 5))
def test_dedup_laws(spark, rows, parts):
    df = frame(spark, rows)
    once = cleaning.listing_dedup(df)
    got = {r["item_id"]: r["fetched_at"] for r in once.collect()}
    want = {}
    for i, _, _, m in rows:
        want[i] = max(want.get(i, T0 + timedelta(minutes=m)), T0 + timedelta(minutes=m))
    assert got == want
    cols = ["item_id", "title", "price", "fetched_at"]
    assert key_rows(cleaning.listing_dedup(once), cols) == key_rows(once, cols)
    assert key_rows(cleaning.listing_dedup(df.repartition(parts)), cols) == key_rows(once, cols)


@SETTINGS
@given(ids=st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=50, unique=True))
def test_split_is_disjoint_and_complete(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "item_id string")
    labels = {r[0]: r[1] for r in df.select("item_id", train_test_label("item_id")).collect()}
    assert set(labels) == set(ids) and set(labels.values()) <= {"train", "test"}


@SETTINGS
@given(errors=st.lists(st.floats(0, 2000, allow_nan=False), min_size=1, max_size=60))
def test_bucket_and_histogram_counts_add_up(spark, errors):
    df = spark.createDataFrame([(f"i{k}", 100.0, e) for k, e in enumerate(errors)], "item_id string, actual_price double, error double")
    assert sum(r["count"] for r in reports.error_buckets(df).collect()) == len(errors)
    assert sum(r["count"] for r in reports.histogram(df, "error", 7).collect()) == len(errors)
    cdf = reports.error_cdf(df, range_values=2, chunk=4).orderBy("position").collect()
    assert [r["error"] for r in cdf] == sorted(errors)
    assert sum(r["is_median"] for r in cdf) == 1 and sum(r["is_p90"] for r in cdf) == 1


@SETTINGS
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=1, max_size=60),
    direct=st.booleans(),
)
def test_exact_quantiles_law(spark, values, direct):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    present = np.array([v for v in values if v is not None])
    out = exact_quantiles(df, "v", [0.0, 0.3, 0.5, 1.0], ["a", "b", "c", "d"], range_values=10**6 if direct else 2).collect()
    if present.size == 0:
        assert out == []
        return
    r = out[0]
    assert r["n"] == present.size
    for name, q in zip("abcd", (0.0, 0.3, 0.5, 1.0)):
        assert abs(r[name] - np.quantile(present, q)) <= 1e-9 * max(1.0, abs(np.quantile(present, q)))
