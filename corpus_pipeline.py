"""From raw documents to sharded training data, in five steps.

Toxic documents go; of near copies one stays; documents that hold benchmark
items go; sources are mixed to their target weights; and what is left is dealt
out to shards. Each step reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import decontamination, jobs, mixing, sharding, simhash, toxicity
from pricelens.llm.text import word_count
from pricelens.session import materialize
from pricelens.sources.tables import read_table

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity below one half, by a model fitted on the labels not held out.

    Null text counts as empty. Repeated rows are judged alike, an empty table
    stays empty, and columns may have any names.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~jobs.held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), keep=docs.columns, score="__toxicity")
    return scored.filter(F.col("__toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id.

    Rows equal in id and text are one document, of which one row stays; rows
    without an id stay. Null text counts as empty.
    """
    groups = simhash.near_copies(docs)
    dropped = materialize(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "near-copies-dropped")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.dropna(subset=["doc_id"]).groupBy("doc_id").count().filter("count > 1").select("doc_id")
    repeated = materialize(repeated, "near-copies-repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; those without text or id are judged like others."""
    found = decontamination.find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = found.select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct()
    leaks = materialize(leaks, "benchmark-leaks")
    leaks = leaks.toDF("__leak_id", "__leak_hash")
    leaked = F.col("doc_id").eqNullSafe(F.col("__leak_id")) & (F.xxhash64("text") == F.col("__leak_hash"))
    return docs.join(leaks, leaked, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    Documents without a source are a source of their own. Columns may have any names.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-documents")
    shares = mixing.source_shares(sizes, jobs.position_weights(sizes), max_epochs=jobs.MAX_EPOCHS)
    times = F.array_repeat(F.lit(0), F.col("times").cast("int"))
    rows = docs.select("doc_id", "source", F.struct("*").alias("__row"))
    return mixing.with_repetitions(rows, shares).withColumn("__copy", F.explode(times)).select("__row.*")


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` each document belongs to, in place of a column of that name. Documents without an id share one."""
    return docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), [1.0] * jobs.SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to what the one before wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
