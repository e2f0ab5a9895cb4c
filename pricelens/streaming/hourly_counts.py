"""Hourly listing counts per keyword from the streamed ingestion output.

The stream reads the emitted listing rows and keeps partial counts per emission
and page, written per batch id, so a replayed batch overwrites its own. A total
adds up the partial counts of each group's newest emission, so a group emitted
again after a late page replaces what it counted before. Nothing is dropped for
lateness: a page that lands days late counts in the window of its own fetch
time. Each batch also writes the refreshed totals of the windows it touched
under ``updates/batch=<id>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.session import path_exists
from pricelens.streaming import ingest_stream


#: What is counted of the emitted listings; snapshot and emission are the names of their folders.
COUNTED = "keyword string, fetched_at timestamp, page_id bigint, snapshot string, emit string"
PARTIAL = "snapshot string, keyword string, emit string, window_start timestamp, page_id bigint, items bigint"


def hourly(rows: DataFrame) -> DataFrame:
    """Partial counts per emission, window and page."""
    window = F.window("fetched_at", "1 hour").start.alias("window_start")
    return rows.groupBy("snapshot", "keyword", "emit", window, "page_id").agg(F.count(F.lit(1)).alias("items"))


def roll_up(partials: DataFrame) -> DataFrame:
    per_page = partials.groupBy("keyword", "window_start", "page_id").agg(F.sum("items").alias("items"))
    return per_page.groupBy("keyword", "window_start").agg(
        F.sum("items").cast("bigint").alias("items"), F.count(F.lit(1)).cast("bigint").alias("pages")
    )


def start(spark: SparkSession, emitted: str, state: str) -> StreamingQuery:
    """Count the rows that the ingestion stream emits to the folder ``emitted``."""
    rows = (
        spark.readStream.schema(COUNTED)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
        .option("basePath", emitted)
        .json(f"{emitted}/emit=*/snapshot=*")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        tag, session = f"{batch_id:08d}", batch.sparkSession
        hourly(batch).write.mode("overwrite").parquet(f"{state}/partials/batch={tag}")
        partials = session.read.schema(PARTIAL).parquet(f"{state}/partials/batch=*")
        groups = session.read.schema(PARTIAL).parquet(f"{state}/partials/batch={tag}").select("snapshot", "keyword").distinct()
        windows = partials.join(groups, ["snapshot", "keyword"], "left_semi").select("keyword", "window_start").distinct()
        touched = partials.join(windows, ["keyword", "window_start"], "left_semi")
        roll_up(_newest(touched, emitted)).write.mode("overwrite").parquet(f"{state}/updates/batch={tag}")

    return (
        rows.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def _newest(partials: DataFrame, emitted: str) -> DataFrame:
    newest = ingest_stream.newest_emissions(partials.sparkSession, emitted)
    return partials.join(newest, ["snapshot", "keyword", "emit"], "left_semi")


def current_counts(spark: SparkSession, emitted: str, state: str) -> DataFrame:
    """Listings and pages per keyword and hour so far; none before the first batch."""
    if not path_exists(spark, f"{state}/partials"):
        return roll_up(spark.createDataFrame([], PARTIAL))
    return roll_up(_newest(spark.read.schema(PARTIAL).parquet(f"{state}/partials/batch=*"), emitted))


def run_to_end(spark: SparkSession, emitted: str, state: str) -> DataFrame:
    q = start(spark, emitted, state)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return current_counts(spark, emitted, state)
