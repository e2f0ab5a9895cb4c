"""The raw listing store: one folder per snapshot label, JSON records.

Snapshots are appended, never overwritten: ``partitionBy('snapshot')`` creates
a folder only for labels present in the batch, so an empty batch writes
nothing. Each completed snapshot also gets a marker under ``_committed/`` so
an interrupted ingestion can tell finished snapshots from partial ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelens import schemas
from pricelens.session import path_exists

COMMITTED = "_committed"


def write_snapshots(batch: DataFrame, store: str) -> None:
    """Append a batch, one folder per snapshot label (gzipped JSON Lines).

    Rows are first gathered by label, in pieces of even size, so that a folder
    gets few large files instead of one from every task. The pieces also bound
    what a single task reads back, since a gzipped file is never split.
    """
    (
        batch.hint("rebalance", "snapshot")
        .write.mode("append")
        .partitionBy("snapshot")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("ignoreNullFields", "false")
        .option("compression", "gzip")
        .json(store)
    )


def read_snapshots(
    spark: SparkSession,
    store: str,
    pattern: str = "*",
    layout: str = "lines",
    schema: T.StructType = schemas.RAW_LISTING,
) -> DataFrame:
    """Read every snapshot folder matching ``pattern`` with a declared schema.

    ``layout`` is ``lines`` (JSON Lines) or ``array`` (one JSON
    array per file, read whole-file). The label comes from the folder name. A
    store without a matching folder, such as one that only got empty batches,
    gives an empty table.
    """
    if layout not in ("lines", "array"):
        raise ValueError("layout must be 'lines' or 'array'")
    root = store.rstrip("/")
    if not path_exists(spark, f"{root}/snapshot={pattern}"):
        return spark.createDataFrame([], schema)
    reader = (
        spark.read.schema(schema)
        .option("basePath", root)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
        .option("mode", "PERMISSIVE")
    )
    if layout == "array":
        reader = reader.option("multiLine", "true")
    # The snapshot label is the partition folder's value.
    return reader.json(f"{root}/snapshot={pattern}").select(*schema.fieldNames())


def committed_snapshots(spark: SparkSession, store: str) -> set[str]:
    """Labels of snapshots whose write completed (marker present)."""
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    path = jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/{COMMITTED}")
    fs = path.getFileSystem(jsc.hadoopConfiguration())
    if not fs.exists(path):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(path)}


def mark_committed(spark: SparkSession, store: str, labels) -> None:
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    for label in labels:
        path = jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/{COMMITTED}/{label}")
        fs = path.getFileSystem(jsc.hadoopConfiguration())
        fs.create(path, True).close()

