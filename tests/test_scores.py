from pricelens.functions.scores import camera_score, clip_price, condition_score, hash_unit, price_per_gb, train_test_label


def test_condition_score_cases(spark):
    df = spark.createDataFrame(
        [("Like New",), ("Good - Refurbished",), ("Used",), ("Seller refurbished",), ("Open box",), (None,)],
        "condition string",
    )
    assert [r[0] for r in df.select(condition_score("condition")).collect()] == [1.0, 0.7, 0.5, 0.3, 0.3, 0.3]


def test_derived_scores(spark):
    df = spark.createDataFrame([(100.0, 0.0, 0.0), (256.0, 128.0, 200.0), (90.0, -1.0, -5.0)], "p double, s double, c double")
    rows = df.select(price_per_gb("p", "s"), camera_score("c")).collect()
    assert [tuple(r) for r in rows] == [(0.0, 0.0), (2.0, 2.0), (0.0, 0.0)]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(10.0,), (6000.0,), (300.0,), (None,)], "p double")
    assert [r[0] for r in df.select(clip_price("p")).collect()] == [50.0, 5000.0, 300.0, None]


def test_split_is_a_pure_function_of_the_id(spark):
    import hashlib

    ids = [f"v1|{100000000000 + i}|0" for i in range(2000)]
    df = spark.createDataFrame([(i,) for i in ids], "item_id string").repartition(7)
    got = {r[0]: (r[1], r[2]) for r in df.select("item_id", hash_unit("item_id"), train_test_label("item_id")).collect()}
    for i in ids:
        u = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2**32
        assert abs(got[i][0] - u) < 1e-15
        assert got[i][1] == ("train" if u < 0.8 else "test")
    share = sum(1 for v in got.values() if v[1] == "train") / len(got)
    assert 0.75 < share < 0.85
