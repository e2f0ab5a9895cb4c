"""Whole-table corpus jobs: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm import personal_data as pii
from pricelens.llm import decontamination, divergence, exact_dedup, manifest, mixing, ngram_join, sharding, simhash, token_counts, token_records, toxicity
from pricelens.llm.text import without_white_space, word_count
from pricelens.session import materialize, run_dir
from pricelens.sources.tables import read_table

SHARDS = 8
END_OF_TEXT_ID = 1
MAX_EPOCHS = 3


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents out to eight shards and number them inside each.

    ``grown_shard`` is where a document would go if a ninth shard were added.
    """
    documents = read_table(spark, folder, "documents")
    key, text = F.col("doc_id"), F.coalesce("text", F.lit(""))
    dealt = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(key, [1.0] * SHARDS).alias("shard"),
        sharding.shard_of(key, [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.with_slots(dealt, "shard", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def position_weights(documents: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return documents.select("source").distinct().select("source", (place % 3 + 1).cast("double").alias("weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix with weights 1, 2 and 3.

    The mix is as large as all documents together; no source is repeated more
    than three times.
    """
    documents = materialize(
        read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-documents"
    )
    shares = mixing.source_shares(documents, position_weights(documents), max_epochs=MAX_EPOCHS)
    mixed = mixing.with_repetitions(documents, shares)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source", "times"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are equal without white space; say which one stays."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), without_white_space(F.col("text")).alias("text")
    )
    identified = exact_dedup.text_identities(documents.withColumn("text_sha256", F.sha2("text", 256)), "text")
    return exact_dedup.choose_copies(identified).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, and tell from the files what each holds and where it starts."""
    documents = read_table(spark, folder, "documents")
    path = run_dir(spark, "token-records")
    index = token_records.write_records(documents, path, _tokenizer_file("word_bpe_49k.json"), END_OF_TEXT_ID)
    return token_records.with_starts(index).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document under a unigram reading of the 32k vocabulary."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), _tokenizer_file("piece_bpe_32k.model"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_copies(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the basic spans, and all spans."""
    found = pii.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    found = found.select("doc_id", F.transform("personal_data", lambda s: s.dropFields("text")).alias("spans"))
    basic = [kind.name for kind in pii.KINDS if kind.basic]
    found = found.withColumn("kinds", F.col("spans.kind"))
    counts = [(F.size("kinds") - F.size(F.array_remove("kinds", name))).cast("long").alias(f"n_{name}") for name in basic]
    basic_spans = F.filter("spans", lambda s: s["kind"].isin(basic))
    return found.select(
        "doc_id", *counts, F.sha2(pii.span_list(basic_spans), 256).alias("base_sha256"), pii.span_list(F.col("spans")).alias("spans")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, word for word or with other numbers and names."""
    documents, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return decontamination.find_benchmark_items(documents, benchmark).select("doc_id", "item_id", "share", "changed")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is set aside for testing: every fifth, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def audited_documents(documents: DataFrame) -> DataFrame:
    """Prove every document against the root of all, and check what was received in its place.

    ``received_text`` holds the text as it arrived. A row is verified if its
    proof leads from the received document to the root of the original ones.
    """
    digests = {
        name: manifest.leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])
        for name, text in (("leaf", "text"), ("received", "received_text"))
    }
    proved = manifest.prove_rows(documents.select("doc_id", "source", *[d.alias(n) for n, d in digests.items()]), "leaf", "source", ["doc_id"])
    checked = proved.withColumn("folded_root", manifest.folded_root(F.col("received"), F.col("path")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source are from those of the others, and the terms that set it apart."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share four fifths of their five-word shingles."""
    linked = ngram_join.linked_documents(read_table(spark, folder, "documents"))
    return linked.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")
