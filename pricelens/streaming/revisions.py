"""Results per key that follow raw listings read as a stream, however late rows arrive.

Each batch is reduced to partial results, which are kept in a folder named by
the batch, so that a replayed batch overwrites its own. The results of the keys
that the batch concerns are then worked out from all their partial results and
written as a revision, which replaces what earlier ones said of these keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelens import schemas
from pricelens.session import path_exists


def start(
    spark: SparkSession,
    source: str,
    work: str,
    reduce: Callable[[DataFrame], DataFrame],
    revise: Callable[[DataFrame, int], DataFrame],
    max_files: int | None = None,
    out: str | None = None,
) -> StreamingQuery:
    """Follow the raw listings that ``source`` names; keep progress and results under ``work``.

    Revisions go to ``out`` if it is given.

    ``reduce`` turns rows into partial results. ``revise`` gets all of them so
    far, with the ``batch`` that each came with, and the number of the newest
    batch; it returns the key and an array ``results`` for each key concerned.
    """
    reader = spark.readStream.schema(schemas.RAW_LISTING)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def process(batch: DataFrame, batch_id: int) -> None:
        partial = reduce(batch)
        partial.write.mode("overwrite").parquet(f"{work}/partials/batch={batch_id}")
        schema = T.StructType([*partial.schema.fields, T.StructField("batch", T.LongType())])
        known = batch.sparkSession.read.schema(schema).parquet(f"{work}/partials")
        revise(known, batch_id).write.mode("overwrite").parquet(f"{out or f'{work}/revisions'}/batch={batch_id}")

    return (
        reader.parquet(source)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current(spark: SparkSession, out: str, key: str, fields: str) -> DataFrame:
    """The newest results of every key in the revisions under ``out``; none before the first batch."""
    schema = f"{key} string, results array<struct<{fields}>>, batch bigint"
    if path_exists(spark, out):
        revisions = spark.read.schema(schema).parquet(out)
    else:
        revisions = spark.createDataFrame([], schema)
    return revisions.groupBy(key).agg(F.max_by("results", "batch").alias("results")).select(key, F.inline("results"))


def finish(query: StreamingQuery) -> None:
    """Wait until the stream has read its input; raise what stopped it, if anything did."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
