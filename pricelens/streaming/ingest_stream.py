"""Streaming ingestion of landed search pages.

Pages arrive in any order and any batch split. The stop rule needs every page
of a (snapshot, keyword) up to its stop point, so each micro-batch parses its
pages once into the staging layout of ``pricelens.operators.ingest``, lands
them in a page store with a small outline of each page beside it, and then
decides the groups it touched anew. Only outlines are read for that; the items
of a group are read when it is emitted. A group whose stop point is known (a
failed, empty or short page, or page 199, with all pages before it present) is
emitted whole. If a later landing touches it again, it is emitted again, and its
newest emission replaces the earlier ones. Groups that end at a missing page can
only be decided once the input is exhausted; ``finish`` emits them.

Emissions are folders named by batch, listed in ``decided`` once complete. A
complete emission is never rewritten, so jobs may read the folders as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelens import schemas
from pricelens.operators import ingest
from pricelens.session import path_exists

LANDED = T.StructType(ingest.STAGED.fields + [T.StructField("batch", T.StringType())])
OUTLINE = T.StructType([f for f in LANDED.fields if f.name in (*ingest.PAGE_COLUMNS, "position", "batch")])


def landed_pages(spark: SparkSession, state: str) -> DataFrame | None:
    """All staged page rows landed so far (None before the first batch).

    Stored as ``batch=<tag>/snapshot=<label>/keyword=<kw>`` folders, so a
    filter on (snapshot, keyword) reads only those groups' files.
    """
    if not path_exists(spark, f"{state}/landed"):
        return None
    return spark.read.schema(LANDED).option("basePath", f"{state}/landed").parquet(f"{state}/landed")


def _outlines(spark: SparkSession, state: str) -> DataFrame:
    """The first staged row of every page landed so far, without its item."""
    return spark.read.schema(OUTLINE).parquet(f"{state}/outlines")


def _add_missing_outlines(spark: SparkSession, state: str) -> None:
    """Outline the pages of a stream that began before outlines were kept."""
    landed = landed_pages(spark, state)
    if landed is not None and not path_exists(spark, f"{state}/outlines/batch=*"):
        ingest.first_rows(landed).select(*OUTLINE.fieldNames()).write.mode("overwrite").partitionBy("batch").parquet(f"{state}/outlines")


def newest_emissions(spark: SparkSession, out: str) -> DataFrame:
    """Which emission counts for each group emitted so far: ``snapshot``, ``keyword``, ``emit``."""
    if not path_exists(spark, f"{out}/_decided"):
        return spark.createDataFrame([], "snapshot string, keyword string, emit string")
    decided = spark.read.schema("snapshot string, keyword string, emit string").parquet(f"{out}/_decided/*")
    return decided.groupBy(*ingest.GROUP).agg(F.max("emit").alias("emit"))


def emitted_rows(spark: SparkSession, out: str) -> DataFrame:
    """The rows of each group's newest emission."""
    if not path_exists(spark, f"{out}/_decided"):
        return spark.createDataFrame([], schemas.INGESTED_LISTING)
    rows = (
        spark.read.schema(T.StructType(schemas.INGESTED_LISTING.fields + [T.StructField("emit", T.StringType())]))
        .option("basePath", out)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
        .json(f"{out}/emit=*")
    )
    return rows.join(newest_emissions(spark, out), [*ingest.GROUP, "emit"], "left_semi")


def _emit(spark: SparkSession, state: str, out: str, tag: str, groups: DataFrame, missing: bool) -> None:
    """Emit those of ``groups`` that can be decided; with ``missing`` also those that end at a missing page."""
    if path_exists(spark, f"{out}/_decided/{tag}/_SUCCESS"):
        return
    decisions = ingest.decisions_of(_outlines(spark, state).join(groups, list(ingest.GROUP), "left_semi"))
    decided = ingest.stop_table(decisions)
    if not missing:
        decided = decided.where(F.col("stop") != "missing")
    decided = decided.select(*ingest.GROUP)
    if not path_exists(spark, f"{out}/emit={tag}/_SUCCESS"):
        rows = ingest.ingested_rows(landed_pages(spark, state).join(decided, list(ingest.GROUP), "left_semi"), decisions)
        (
            rows.write.mode("overwrite")
            .partitionBy("snapshot")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("ignoreNullFields", "false")
            .json(f"{out}/emit={tag}")
        )
    decided.withColumn("emit", F.lit(tag)).write.mode("overwrite").parquet(f"{out}/_decided/{tag}")


def start(
    spark: SparkSession, source: str, state: str, out: str, max_files: int | None = None
) -> StreamingQuery:
    """Start the ingestion stream over the Parquet page files that ``source`` names."""
    reader = spark.readStream.schema(schemas.SEARCH_PAGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    pages = reader.parquet(source)
    _add_missing_outlines(spark, state)

    def process(batch: DataFrame, batch_id: int) -> None:
        tag, session = f"b{batch_id:08d}", batch.sparkSession
        staged = ingest.stage(batch, materialize_to_work_dir=False)
        staged.write.mode("overwrite").partitionBy("snapshot", "keyword").parquet(f"{state}/landed/batch={tag}")
        outline = ingest.first_rows(landed_pages(session, state).where(F.col("batch") == tag))
        outline.select(*OUTLINE.fieldNames()).drop("batch").write.mode("overwrite").parquet(f"{state}/outlines/batch={tag}")
        touched = _outlines(session, state).where(F.col("batch") == tag).select(*ingest.GROUP).distinct()
        _emit(session, state, out, tag, touched, missing=False)

    return (
        pages.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def finish(spark: SparkSession, state: str, out: str) -> None:
    """After the input is exhausted, emit the groups still waiting for a page.

    Those are the groups that have had pages since they were last emitted, if
    ever. Finishing again without new pages does nothing.
    """
    if landed_pages(spark, state) is None:
        return
    _add_missing_outlines(spark, state)
    last = _outlines(spark, state).groupBy(*ingest.GROUP).agg(F.max("batch").alias("batch"))
    emitted = newest_emissions(spark, out)
    waiting = last.join(emitted, list(ingest.GROUP), "left").where(F.col("emit").isNull() | (F.col("emit") < F.col("batch")))
    if waiting.isEmpty():
        return
    tag = last.agg(F.max("batch")).first()[0] + "-end"
    _emit(spark, state, out, tag, waiting.select(*ingest.GROUP), missing=True)


def run_to_end(
    spark: SparkSession, source: str, state: str, out: str, max_files: int | None = None
) -> DataFrame:
    q = start(spark, source, state, out, max_files)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    finish(spark, state, out)
    return emitted_rows(spark, out).select(*schemas.INGESTED_LISTING.fieldNames())
