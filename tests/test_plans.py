"""Physical-plan properties: pruned scans, no row-at-a-time Python, no
unpartitioned window over row data."""

from pricelens.plans import pipeline
from pricelens.sources.tables import raw_listings


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_scan_reads_only_needed_columns(spark, data_dir):
    raw = raw_listings(spark, f"{data_dir}/sf0.001")
    specs = pipeline.cleaned_specs(raw, checkpoint=False)
    text = plan_text(specs)
    assert "image_url" not in text and "shipping_options" not in text and "seller_username" not in text
    assert "BatchEvalPython" not in text


def test_preprocess_plan_has_no_python_udf_or_global_window(spark, data_dir):
    pre = pipeline.preprocess(raw_listings(spark, f"{data_dir}/sf0.001"))
    text = plan_text(pre.processed)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text


def test_stages_are_counted_while_listings_are_written(spark, data_dir):
    raw = raw_listings(spark, f"{data_dir}/sf0.001")
    counted = pipeline.preprocess(raw, log_counts=True).funnel
    assert counted == pipeline.cleaning_funnel(raw)
    assert counted["loaded"] == raw.count() and counted["train"] + counted["test"] == counted["price_filtered"] > 0


def test_dedup_combines_before_the_shuffle(spark):
    from datetime import datetime, timedelta

    from pricelens import schemas
    from pricelens.operators.cleaning import listing_dedup

    # One made-up item holds a third of the rows; every other item appears twice.
    t0 = datetime(2026, 1, 1)
    rows = [("hot", f"iPhone {k}", float(k), t0 + timedelta(seconds=k)) for k in range(300)]
    rows += [(f"i{k % 300}", "Pixel", 1.0, t0 + timedelta(seconds=k)) for k in range(600)]
    full = [(i, t, p, None, None, None, None, None, None, None, None, None, None, ts, "s") for i, t, p, ts in rows]
    df = spark.createDataFrame(full, schemas.RAW_LISTING).repartition(6)
    out = listing_dedup(df)
    text = plan_text(out)
    assert text.index("partial_max") > text.index("Exchange")  # partial aggregate sits below the shuffle
    got = {r["item_id"]: r["title"] for r in out.collect()}
    assert got["hot"] == "iPhone 299" and len(got) == 301
