"""Streaming upsert of raw listings into the current-listings table.

Each micro-batch is merged by item id into the versioned table of
``pricelens.operators.merge``, which may exist already. A stored row is only
replaced by a later fetch, so a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricelens import schemas
from pricelens.operators import merge


def start(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    reader = spark.readStream.schema(schemas.RAW_LISTING)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(source)

    def process(batch: DataFrame, batch_id: int) -> None:
        merge.merge_batch(batch.sparkSession, table, batch)

    return (
        rows.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_to_end(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    q = start(spark, source, table, checkpoint, max_files)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return merge.current(spark, table)
