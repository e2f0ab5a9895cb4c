import numpy as np
import pytest

from pricelens.operators.quantiles import exact_quantiles


def lower_rank_value(values, q):
    v = np.sort(values)
    r = max(1, int(np.ceil(q * len(v))))
    return v[r - 1]


@pytest.mark.parametrize("range_values", [2_000_000, 50])
def test_exact_quantiles_match_numpy(spark, range_values):
    rng = np.random.default_rng(7)
    # A third of the rows share one value, the rest are spread out.
    values = np.concatenate([np.full(1000, 42.0), rng.normal(100, 30, 2000).round(2)])
    keys = ["a" if i % 3 else "b" for i in range(len(values))]
    df = spark.createDataFrame([(k, float(v)) for k, v in zip(keys, values)], "k string, v double")
    out = exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["q1", "med", "q3"], keys=["k"], range_values=range_values)
    got = {r["k"]: r for r in out.collect()}
    for key in ("a", "b"):
        vals = values[np.array(keys) == key]
        assert got[key]["n"] == len(vals)
        for name, q in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert got[key][name] == pytest.approx(np.quantile(vals, q), rel=1e-12)
    low = exact_quantiles(df, "v", [0.5], ["m"], interpolation="lower", range_values=range_values).first()
    assert low["m"] == lower_rank_value(values, 0.5)


def test_lower_median_of_four(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    assert exact_quantiles(df, "v", [0.5], ["m"], interpolation="lower").first()["m"] == 2.0
    assert exact_quantiles(df, "v", [0.5], ["m"], interpolation="linear").first()["m"] == 2.5


@pytest.mark.parametrize("range_values", [1000, 2])
def test_a_null_key_is_a_group(spark, range_values):
    rows = [(None, float(i)) for i in range(9)] + [("a", 5.0), ("a", 7.0), ("b", None)]
    out = exact_quantiles(spark.createDataFrame(rows, "k string, v double"), "v", [0.5], ["m"], keys=["k"], range_values=range_values)
    assert {(r["k"], r["n"], r["m"]) for r in out.collect()} == {(None, 9, 4.0), ("a", 2, 6.0)}
