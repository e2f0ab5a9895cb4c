"""Exact deduplication by deterministic block naming.

A text is cut into blocks of fixed size. The distinct blocks are sorted and
named by integers; then adjacent names are paired, the distinct pairs are
sorted and named in turn, and so on until one name is left for each text. Two
texts have the same identity exactly when they are equal: names stand for
sorted contents, not for hashes.

Blocks travel to their names by a 64-bit hash, so that text is shuffled once
and only as distinct blocks. The distinct blocks themselves show whether two of
them share a hash; if so, all blocks are hashed again with another seed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import materialize

BLOCK_BYTES = 4096


def _seeded_hash(block: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), block)


def sorted_names(distinct: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Name distinct rows by integers, each its place in sorted order.

    Rows are dealt to buckets by a hash and sorted there; place ``i`` of bucket
    ``b`` out of ``n`` gives the name ``i * n + b``. Rows must be distinct.
    """
    buckets = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.hash(*columns), F.lit(buckets))
    place = F.row_number().over(Window.partitionBy("__bucket").orderBy(*columns)).cast("long") - 1
    return distinct.withColumn("__bucket", bucket).withColumn(name, place * buckets + F.col("__bucket")).drop("__bucket")


def _blocks(text: Column, block_bytes: int) -> Column:
    """The UTF-8 bytes of ``text`` in blocks; an empty text has one empty block."""
    content = text.cast("binary")
    last = F.greatest(F.lit(0), F.floor((F.octet_length(text) - 1) / block_bytes)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(content, i * block_bytes + 1, F.lit(block_bytes)))


def text_identities(
    rows: DataFrame,
    text: str,
    *,
    block_bytes: int = BLOCK_BYTES,
    block_hash: Callable[[Column, int], Column] = _seeded_hash,
) -> DataFrame:
    """Replace the column ``text`` of ``rows`` by ``identity`` (``levels``, ``name``).

    Equal texts get equal identities, different texts different ones; null
    counts as empty. All other columns and all rows are kept. Texts may have any
    length, and any number of rows may be equal. ``rows`` is scanned twice.
    """
    names = [c for c in rows.columns if c != text]
    content = F.coalesce(F.col(text), F.lit(""))
    seed = 0
    while True:
        hashes = F.transform(_blocks(content, block_bytes), lambda b: block_hash(b, seed))
        hashed = materialize(
            rows.withColumn("__hashes", hashes).withColumn("__row", F.monotonically_increasing_id()).drop(text), "dedup-blocks"
        )
        distinct = rows.select(F.explode(_blocks(content, block_bytes)).alias("block")).distinct()
        named = materialize(
            distinct.groupBy(block_hash(F.col("block"), seed).alias("hash")).agg(F.count("*").alias("blocks")), "dedup-distinct"
        )
        if named.filter("blocks > 1").isEmpty():
            break
        seed += 1
    block_names = materialize(sorted_names(named.select("hash"), ["hash"], "name"), "dedup-names")
    state = (
        hashed.select("__row", F.size("__hashes").alias("left"), F.posexplode("__hashes").alias("place", "hash"))
        .join(block_names, "hash")
        .select("__row", "left", "place", "name")
    )
    finished, level = [], 0
    while True:
        state = materialize(state, "dedup-level")
        finished.append(state.filter("left = 1").select(F.col("__row").alias("of"), F.lit(level).alias("levels"), "name"))
        state = state.filter("left > 1")
        if state.isEmpty():
            break
        second = F.col("place") % 2 == 1
        pairs = materialize(
            state.groupBy("__row", "left", F.floor(F.col("place") / 2).alias("pair")).agg(
                F.max(F.when(~second, F.col("name"))).alias("first"),
                F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("second"),
            ),
            "dedup-pairs",
        )
        pair_names = materialize(sorted_names(pairs.select("first", "second").distinct(), ["first", "second"], "name"), "dedup-names")
        state = pairs.join(pair_names, ["first", "second"]).select(
            "__row", F.ceil(F.col("left") / 2).cast("int").alias("left"), F.col("pair").alias("place"), "name"
        )
        level += 1
    identities = finished[0]
    for more in finished[1:]:
        identities = identities.unionByName(more)
    return (
        hashed.join(identities, F.col("__row") == F.col("of"))
        .select(*names, F.struct("levels", "name").alias("identity"))
    )


def choose_copies(rows: DataFrame) -> DataFrame:
    """Mark which row of each group of equal ``identity`` stays.

    The row with the most characters (``n_chars``) stays, of those the one with
    the smallest ``doc_id`` (null last). Adds ``keep_id``, ``group_size`` and
    ``kept``. Of rows that also share their ``doc_id`` any one stays. The
    groups are counted before the shuffle and joined back from a stored table,
    so Spark can split a hot group. ``rows`` is written once.
    """
    rows = materialize(rows.withColumn("__row", F.monotonically_increasing_id()), "dedup-rows")
    best = F.max(F.struct(F.col("n_chars"), (-F.col("doc_id")).alias("id"), F.col("__row").alias("row"))).alias("best")
    groups = materialize(
        rows.groupBy("identity.levels", "identity.name")
        .agg(F.count("*").alias("group_size"), best)
        .select(F.struct("levels", "name").alias("group"), (-F.col("best.id")).alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size"),
        "dedup-groups",
    )
    return (
        rows.join(groups, F.col("identity") == F.col("group"))
        .withColumn("kept", F.col("__row") == F.col("keep_row"))
        .drop("group", "__row", "keep_row")
    )
