"""Whole jobs over the given tables, checked by held-out accuracy and by
consistency between jobs."""

import pytest

from pricelens.plans import model_jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_forest_beats_the_mean_on_held_out_rows(spark, folder):
    rows = {r["model"]: r for r in model_jobs.forest_price_model(spark, folder, trees=20, depth=6).collect()}
    assert set(rows) == {"random_forest", "linear_gd"}
    assert rows["random_forest"]["n"] == rows["linear_gd"]["n"] > 0
    assert rows["random_forest"]["r2"] > 0.3
    assert rows["random_forest"]["rmse"] < rows["linear_gd"]["rmse"]


def test_metric_jobs_agree(spark, folder):
    metrics = model_jobs.test_metrics(spark, folder).first()
    summary = model_jobs.summary(spark, folder).first()
    evaluated = model_jobs.train_and_evaluate(spark, folder).first()
    assert metrics["n"] == summary["n"] == evaluated["n_test"]
    assert metrics["rmse"] == pytest.approx(summary["rmse"]) == pytest.approx(evaluated["rmse"])
    assert metrics["mae"] == pytest.approx(summary["mae"])
    history = [r["rmse"] for r in model_jobs.training_curve(spark, folder).orderBy("iteration").collect()]
    assert len(history) == 50 and all(a >= b for a, b in zip(history, history[1:]))


def test_end_to_end_run_matches_the_in_memory_chain(spark, data_dir):
    from pricelens import schemas
    from pricelens.operators import ingest
    from pricelens.plans import ingest_jobs, pipeline
    from pricelens.sources.tables import search_pages

    folder = f"{data_dir}/sf0.001"
    stored = {r["item_id"]: r for r in ingest_jobs.price_run_from_pages(spark, folder).collect()}
    raw = ingest.ingested_rows(ingest.stage(search_pages(spark, folder))).select(*schemas.RAW_COLUMNS)
    pre = pipeline.preprocess(raw)
    model = pipeline.fit_price_model(pre.processed, pre.features.width, pre.features.slots)
    direct = {r["item_id"]: r for r in pipeline.score_split(pre.processed, model.weights, "test").collect()}
    assert set(stored) == set(direct) and stored
    for item_id, row in direct.items():
        assert stored[item_id]["actual_price"] == row["actual_price"]
        assert stored[item_id]["predicted_price"] == pytest.approx(row["predicted_price"], rel=1e-9, abs=1e-9)


def test_validation_routes_rows_and_keeps_them_all(spark, data_dir, tmp_path):
    from pricelens.plans import store_jobs

    folder = f"{data_dir}/odd"
    out = str(tmp_path / "validated")
    checked = store_jobs.validate_and_route(spark, folder, out)
    clean = spark.read.parquet(f"{out}/routed/valid=true")
    quarantine = spark.read.parquet(f"{out}/routed/valid=false")
    total = spark.read.parquet(f"{folder}/raw_listings.parquet").count()
    assert clean.count() + quarantine.count() == total == checked.count()
    assert quarantine.where("reason IS NULL").count() == 0 and clean.where("reason IS NOT NULL").count() == 0
