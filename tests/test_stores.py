import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.operators import merge
from pricelens.operators.cleaning import listing_dedup
from pricelens.session import run_dir
from pricelens.sources import model_store, predictions_store, processed_store, raw_store, training_text


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def odd_raw(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/raw_listings.parquet").select(*schemas.RAW_COLUMNS)


def test_snapshot_round_trip_is_exact(spark, odd_raw):
    store = run_dir(spark, "test-store")
    raw_store.write_snapshots(odd_raw.limit(0), store)
    assert not os.path.exists(store) or not any(n.startswith("snapshot=") for n in os.listdir(store))
    raw_store.write_snapshots(odd_raw, store)
    back = raw_store.read_snapshots(spark, store)
    assert rows_of(back) == rows_of(odd_raw)
    raw_store.write_snapshots(odd_raw.limit(10), store)
    assert raw_store.read_snapshots(spark, store).count() == odd_raw.count() + 10


def test_snapshots_take_less_room_than_their_text(spark, odd_raw, tmp_path):
    raw_store.write_snapshots(odd_raw, f"{tmp_path}/store")
    stored = sum(f.stat().st_size for f in (tmp_path / "store").glob("snapshot=*/part-*"))
    text = odd_raw.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    assert 0 < stored < text / 2


def test_array_layout_scan(spark, tmp_path):
    # A hand-landed snapshot: one JSON array per file, made up for the test.
    folder = tmp_path / "store" / "snapshot=20260101_000000"
    folder.mkdir(parents=True)
    records = [
        {"item_id": "v1|1|0", "title": "iPhone  13 ", "price": 1.1, "fetched_at": "2026-01-01T00:00:00.123456Z"},
        {"item_id": "v1|2|0", "price": None, "extra": 1, "fetched_at": "2026-01-01T00:00:01"},
    ]
    (folder / "part-0.json").write_text(json.dumps(records, indent=2))
    df = raw_store.read_snapshots(spark, str(tmp_path / "store"), layout="array")
    got = {r["item_id"]: r for r in df.collect()}
    assert got["v1|1|0"]["title"] == "iPhone  13 " and got["v1|1|0"]["fetched_at"].microsecond == 123456
    assert got["v1|2|0"]["snapshot"] == "20260101_000000" and got["v1|2|0"]["condition"] is None


def test_training_text_round_trip(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(f"v1|{k}|0", [float(x) for x in rng.normal(size=4) * 10.0 ** rng.integers(-8, 8)], float(k) + 0.1) for k in range(50)]
    rows.append(("v1|x|0", None, 1.0))
    df = spark.createDataFrame(rows, "item_id string, features array<double>, price double")
    out = str(tmp_path / "tsv")
    assert training_text.write_training_text(df, out) == 51
    with open(os.path.join(out, "extra.txt"), "w") as fh:
        fh.write("   \t1,2\t3\nonlyone\n")
    back = {r["item_id"]: r for r in training_text.read_training_text(spark, out, "lenient").collect()}
    assert len(back) == 51
    for item_id, feats, price in rows:
        assert back[item_id]["price"] == price
        assert back[item_id]["features"] == (feats if feats is not None else [])


def test_strict_parsing_fails_on_bad_tokens(spark, tmp_path):
    out = tmp_path / "bad"
    out.mkdir()
    (out / "part.txt").write_text("a\t1,x\t2\n")
    with pytest.raises(Exception, match="not a number"):
        training_text.read_training_text(spark, str(out), "strict").collect()
    lenient = training_text.read_training_text(spark, str(out), "lenient").first()
    assert lenient["features"] == [1.0, 0.0]


def test_model_and_predictions_store(spark):
    path = run_dir(spark, "test-model")
    model_store.save_model(spark, [1.5, -2.0, 1e-17], ["a", "b"], path)
    model_store.save_model(spark, [0.5, -2.0, 1e-17], ["a", "b"], path)
    coef = model_store.coefficient_table(model_store.load_model(spark, path)).orderBy("position").collect()
    assert [(r["position"], r["feature"], r["weight"], r["n_features"]) for r in coef] == [
        (0, "intercept", 0.5, 3),
        (1, "a", -2.0, 3),
        (2, "b", 1e-17, 3),
    ]
    preds = spark.createDataFrame([("a", 1.0, 0.1 + 0.2, 2.0 / 3.0, 0.0)], schemas.PREDICTION)
    ppath = run_dir(spark, "test-preds")
    predictions_store.save_predictions(preds, ppath)
    predictions_store.save_predictions(preds, ppath)
    assert rows_of(predictions_store.load_predictions(spark, ppath)) == rows_of(preds)


def test_merge_equals_dedup_and_replay_is_a_no_op(spark, odd_raw):
    table = run_dir(spark, "test-current")
    merged = merge.merge_snapshots_in_order(odd_raw, table)
    expected = listing_dedup(odd_raw)
    assert merged.count() == expected.count()
    exp_latest = {r["item_id"]: r["fetched_at"] for r in expected.collect()}
    assert {r["item_id"]: r["fetched_at"] for r in merged.collect()} == exp_latest
    before = rows_of(merge.current(spark, table))
    n_versions = len(merge.versions(spark, table))
    assert rows_of(merge.merge_snapshots_in_order(odd_raw, table)) == before
    assert len(merge.versions(spark, table)) == n_versions
    last = odd_raw.select("snapshot").distinct().orderBy(F.col("snapshot").desc()).first()[0]
    merge.merge_batch(spark, table, odd_raw.where(F.col("snapshot") == last))
    assert rows_of(merge.current(spark, table)) == before


def test_text_to_vector_rejects_non_numbers(spark):
    from pricelens.functions.vectors import text_to_vector

    df = spark.createDataFrame([("1.5,-2e-3,NaN,12d, 7",)], "t string")
    assert df.select(text_to_vector("t", "lenient")).first()[0][:2] == [1.5, -0.002]
    assert df.select(text_to_vector("t", "lenient")).first()[0][3:] == [0.0, 0.0]
    with pytest.raises(Exception, match="not a number"):
        df.select(text_to_vector("t", "strict")).collect()


def test_rows_appended_to_a_merged_snapshot_are_merged(spark, odd_raw):
    table = run_dir(spark, "test-appended")
    some = odd_raw.where(F.crc32("item_id") % 2 == 0)
    merge.merge_snapshots_in_order(some, table)
    merged = merge.merge_snapshots_in_order(odd_raw, table)
    assert rows_of(merged.select("item_id", "fetched_at")) == rows_of(listing_dedup(odd_raw).select("item_id", "fetched_at"))


def test_empty_batch_leaves_an_empty_store(spark, tmp_path):
    store = f"{tmp_path}/raw"
    raw_store.write_snapshots(spark.createDataFrame([], schemas.RAW_LISTING), store)
    assert raw_store.read_snapshots(spark, store).schema.fieldNames() == schemas.RAW_LISTING.fieldNames()
    assert raw_store.read_snapshots(spark, store).count() == raw_store.read_snapshots(spark, f"{tmp_path}/none").count() == 0


def test_second_write_replaces_both_splits(spark, tmp_path):
    path = f"{tmp_path}/processed"
    rows = [("a", [1.0], 60.0, "train"), ("b", [2.0], 70.0, "test"), ("c", [3.0], 80.0, "train")]
    listings = spark.createDataFrame(rows, "item_id string, features array<double>, price double, split string")
    processed_store.write_splits(listings, path)
    processed_store.write_splits(listings.filter("item_id <> 'a'"), path)
    assert [r["item_id"] for r in processed_store.read_split(spark, path, "train").collect()] == ["c"]
    assert [r["item_id"] for r in processed_store.read_split(spark, path, "test").collect()] == ["b"]
