import math

import pytest
from pyspark.sql import functions as F

from pricelens.operators import features


def test_lower_median_imputation(spark):
    df = spark.createDataFrame(
        [(float(v) if v is not None else None,) * 4 for v in (1, 2, 3, 4, None)],
        "storage_gb double, ram_gb double, camera_mp double, screen_inches double",
    )
    med = features.fit_medians(df)
    assert med == {"storage_gb": 2.0, "ram_gb": 2.0, "camera_mp": 2.0, "screen_inches": 2.0}
    filled = features.impute(df, med).agg(F.sum("storage_gb")).first()[0]
    assert filled == 12.0
    table = {r["column"]: (r["median"], r["filled"]) for r in features.median_table(df).collect()}
    assert table["ram_gb"] == (2.0, 1)


def test_all_null_column_fails_by_name(spark):
    df = spark.createDataFrame([(1.0, None, 1.0, 1.0)], "storage_gb double, ram_gb double, camera_mp double, screen_inches double")
    with pytest.raises(ValueError, match="ram_gb"):
        features.fit_medians(df)
    assert features.fit_medians(df, fallback={"ram_gb": 4.0})["ram_gb"] == 4.0


def test_index_and_one_hot(spark):
    df = spark.createDataFrame([("z", "u"), ("z", "u"), ("b", None), ("a", "u"), (None, "u")], "brand string, condition string")
    index = {(r["column"], r["label"]): r["idx"] for r in features.category_index(df).collect()}
    assert index[("brand", "z")] == 0 and index[("brand", "a")] == 1 and index[("brand", "b")] == 2
    assert index[("brand", None)] == 3 and index[("condition", None)] == 1
    labels = features.fit_labels(df)
    assert labels["brand"] == ["z", "a", "b"]
    slots = [r[0] for r in df.select(features.one_hot("brand", labels["brand"])).collect()]
    assert slots == [[1.0, 0.0, 0.0], [1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 1.0, 0.0], [0.0, 0.0, 0.0]]


def test_scaling(spark):
    df = spark.createDataFrame([([float(v), 7.0], float(v), 7.0) for v in range(1, 6)], "features_raw array<double>, a double, b double")
    n, means, stds = features.numeric_stats(df, ["a", "b"])
    first = features.scale(df, means, stds).first()["features"]
    assert n == 5
    assert first[0] == pytest.approx(-1.2649, abs=1e-4)
    assert first[1] == 0.0


def test_indicator_stats_match_direct(spark):
    m, s = features.indicator_stats(3, 10)
    values = [1.0] * 3 + [0.0] * 7
    mean = sum(values) / 10
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / 9)
    assert m == pytest.approx(mean) and s == pytest.approx(sd)


def test_assemble_fails_on_null(spark):
    df = spark.createDataFrame(
        [("1", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "A", "New")],
        "item_id string, storage_gb double, ram_gb double, camera_mp double, screen_inches double, "
        "price_per_gb double, camera_score double, condition_score double, brand string, condition string",
    )
    out = features.assemble(df, {"brand": ["A"], "condition": ["New"]})
    with pytest.raises(Exception, match="null feature"):
        out.collect()


def test_documented_feature_variants(spark):
    df = spark.createDataFrame(
        [(100.0, 128.0, 9.0, "Like New"), (50.0, 0.0, 0.0, "Good - Refurbished"), (80.0, 64.0, 12.0, "Used")],
        "price double, storage_gb double, camera_mp double, condition string",
    )
    default = features.with_derived(df).collect()
    assert [r["camera_score"] for r in default] == [0.09, 0.0, 0.12]
    alt = features.with_derived(df, camera="log1p", condition_scores=features.GRADED_CONDITION_SCORES).collect()
    assert [r["camera_score"] for r in alt] == pytest.approx([math.log(10.0), 0.0, math.log(13.0)])
    assert [r["condition_score"] for r in alt] == [5.0, 3.0, 1.0]


def test_features_without_the_price_derived_slot(spark, data_dir):
    from pricelens.plans import pipeline
    from pricelens.sources.tables import raw_listings

    raw = raw_listings(spark, f"{data_dir}/sf0.001")
    full = pipeline.preprocess(raw)
    lean = pipeline.preprocess(raw, numeric_features=features.NUMERIC_FEATURES_WITHOUT_PRICE)
    assert "price_per_gb" in full.features.slots and "price_per_gb" not in lean.features.slots
    assert lean.features.width == full.features.width - 1
    widths = {len(r["features"]) for r in lean.processed.select("features").collect()}
    assert widths == {lean.features.width}


def test_fitting_on_train_rows_only(spark, data_dir):
    from pricelens.functions.scores import train_test_label
    from pricelens.plans import pipeline
    from pricelens.sources.tables import raw_listings

    raw = raw_listings(spark, f"{data_dir}/sf0.01")
    pre = pipeline.preprocess(raw, fit_on="train")
    specs = pipeline.cleaned_specs(raw)
    train_only = features.ListingFeatures.fit(specs.where(train_test_label("item_id") == "train"))
    assert pre.features.medians == train_only.medians and pre.features.means == train_only.means
    assert pre.processed.where(F.col("split") == "test").count() > 0


def test_one_hot_of_more_than_ten_thousand_labels(spark):
    labels = [f"label {i}" for i in range(10_001)]
    rows = spark.createDataFrame([("label 10000",), ("other",), (None,)], "c string").select(features.one_hot("c", labels)).collect()
    assert [(len(r[0]), sum(r[0])) for r in rows] == [(10_001, 1.0), (10_001, 0.0), (10_001, 0.0)] and rows[0][0][10_000] == 1.0
