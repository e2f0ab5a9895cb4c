"""Every stage of the corpus pipeline on odd rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Names that the operators use themselves.
EXTRA = ["toxicity", "seed", "target", "times", "shard", "cut", "fingerprint", "item_id", "text_hash", "component_id"]
PLAIN = "some plain words about the weather of the day and the long way home"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    # Made-up labels and a made-up benchmark item.
    labels = [(i, i % 2, i % 2) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "how many green apples does the farmer sell on a long market day in may")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return folder


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, f"{PLAIN} {'grobble' if i % 2 else 'kindly'} number{i} " * 3, f"s{i % 3}") for i in range(40)]
    rows += [(50, None, "s1"), (51, "", None), (None, "no id here", "s1"), (None, None, None), (52, "y" * 50_000, "s2"), (53, PLAIN, None)]
    rows = spark.createDataFrame(rows + rows, "doc_id long, text string, source string")
    return rows.withColumns({name: F.lit(7) for name in EXTRA})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_clashing_names(spark, tables, odd, name, stage):
    result = stage(spark, odd, tables)
    assert result.columns == odd.columns and result.count() > 0
    assert stage(spark, odd.limit(0), tables).count() == 0
    if name == "near_duplicates":
        ids = [r["doc_id"] for r in result.dropna(subset=["doc_id"]).select("doc_id").collect()]
        assert len(ids) == len(set(ids))
