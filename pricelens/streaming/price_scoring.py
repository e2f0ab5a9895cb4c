"""Scoring of listings as their search pages land, with a saved model.

The model and its feature state are loaded once and never refitted, so a
prediction depends on nothing but its own item. Scored rows are folders named
by batch; a batch replayed after a restart overwrites its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricelens import schemas
from pricelens.functions.vectors import dot_with
from pricelens.operators import ingest
from pricelens.operators.cleaning import accessory_exclude, phone_include, price_range_filter
from pricelens.operators.features import ListingFeatures, with_title_specs
from pricelens.session import path_exists
from pricelens.sources import model_store

SCORED = "page_id bigint, position int, item_id string, price double, predicted_price double"


def scored_items(pages: DataFrame, features: ListingFeatures, weights: Sequence[float]) -> DataFrame:
    """Every phone on the landed pages with its price and the model's."""
    items = ingest.normalize(ingest.stage(pages, materialize_to_work_dir=False))
    phones = with_title_specs(price_range_filter(phone_include(accessory_exclude(items))))
    return features.transform(phones).select(
        "page_id", "position", "item_id", "price", dot_with("features", weights).alias("predicted_price")
    )


def start(
    spark: SparkSession, source: str, model: str, checkpoint: str, out: str, max_files: int | None = None
) -> StreamingQuery:
    """Score the pages that ``source`` names with the model saved under ``model``."""
    features = model_store.load_feature_state(spark, f"{model}/features")
    weights = model_store.load_weights(spark, f"{model}/weights")
    reader = spark.readStream.schema(schemas.SEARCH_PAGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def score(batch: DataFrame, batch_id: int) -> None:
        scored_items(batch, features, weights).write.mode("overwrite").parquet(f"{out}/batch={batch_id:08d}")

    return (
        reader.parquet(source)
        .writeStream.foreachBatch(score)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_to_end(
    spark: SparkSession, source: str, model: str, checkpoint: str, out: str, max_files: int | None = None
) -> DataFrame:
    q = start(spark, source, model, checkpoint, out, max_files)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    if not path_exists(spark, out):
        return spark.createDataFrame([], SCORED)
    return spark.read.schema(SCORED).parquet(f"{out}/batch=*")
